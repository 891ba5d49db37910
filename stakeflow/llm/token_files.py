"""Token ids of a corpus as Parquet files for training jobs.

The files hold the documents in order of their ids, one list of token ids each.
Row groups and pages are small and carry their smallest and largest document id,
so a reader that wants some documents, or only their lengths and places, reads
little more than that. Places are counted in tokens from the start of the corpus;
a file keeps those from its own start, and a small table beside the files tells
where each of them begins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stakeflow.llm.bpe import WordEncoder, check_word_based
from stakeflow.llm.common import load_tokenizer, rows_of

#: How the lists of ids are stored: as places in a dictionary of the ids that a
#: row group uses, or as differences between neighbours.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}
#: Bytes of ids that are handed to Spark at once.
BATCH_BYTES = 4 << 20


@functools.lru_cache(maxsize=1)
def word_encoder(config: str) -> WordEncoder:
    """The encoder of this process. The tasks that a worker runs one after another
    share it, and with it the words that it remembers."""
    return WordEncoder(config)


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 1,
    encoding: str = "dictionary",
    row_group_bytes: int = 16 << 20,
    page_bytes: int = 128 << 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids, each document's followed by
    ``end_id``, under ``folder`` in ascending order of document id.

    Null and empty texts give the end id alone. Null ids come first; rows with
    equal ids follow each other in an order that depends on their texts only. An
    empty table gives files without rows. Other columns are not read. The
    tokenizer must treat white space only as a separator of words.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        config = file.read()
    check_word_based(load_tokenizer(config))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn("tie", F.xxhash64("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(config), np.array([end_id], "<u4").tobytes()
        part, at = TaskContext.get().partitionId(), 0

        def result(ids: list, lists: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
            nonlocal at
            edges = np.cumsum([0, *(len(ids) // 4 for ids in lists)])
            tokens = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(lists), np.int32)))
            columns = [pa.array(ids, id_type), pa.array([part] * len(ids), pa.int32()), pa.array(at + edges[:-1]), pa.array(np.diff(edges)), tokens]
            at += int(edges[-1])
            return pa.RecordBatch.from_arrays(columns, ["id", "part", "at", "n_tokens", "tokens"])

        for batch in batches:
            ids, lists, size = [], [], 0
            for doc, text in rows_of(batch.select([0, 1])):
                ids.append(doc)
                lists.append(encoder.encode(text or b"") + end)
                size += len(lists[-1])
                if size > BATCH_BYTES:
                    yield result(ids, lists, batch.schema[0].type)
                    ids, lists, size = [], [], 0
            yield result(ids, lists, batch.schema[0].type)

    # Texts are put in order before they are encoded: Spark looks at its input
    # once more to find the ranges, which must not mean encoding it twice.
    ordered = texts.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, part int, at long, n_tokens long, tokens array<int>"
    layout = {"parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes)} | ENCODINGS[encoding]
    ordered.mapInArrow(encode, schema).write.options(**layout).parquet(f"{folder}/tokens")
    sizes = docs.sparkSession.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row for each file.
    first = F.sum("size").over(W.orderBy("part")) - F.col("size")
    sizes.select("part", first.alias("first")).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """id, start (tokens of all documents before this one), n_tokens and tokens of
    every document in ``folder``. Only the columns that are used are read, and a
    condition on id skips the row groups and pages without a match."""
    tokens, parts = spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/parts")
    return tokens.join(parts, "part").select("id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "tokens")
