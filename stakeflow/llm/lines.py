"""Removal of lines that repeat across documents.

Two Bloom filters find the lines that may occur in a second document. Only
those are shuffled, to confirm the repeat exactly and to find the document that
keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakeflow.llm.common import SPACES, free_name, rows_of, stored
from stakeflow.llm.repeats import FILTER_BITS, contains, repeated_items

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> str:
    """What two equal lines share: the text without outer white space, with
    A-Z in lower case."""
    line = line.strip(SPACES)
    return line.lower() if line.isascii() else line.translate(LOWER)


def long_keys(text: str | None, least: int) -> set[str]:
    """The distinct keys of a text's lines that have at least ``least`` characters."""
    return {key for line in (text or "").split("\n") if len(key := line_key(line)) >= least}


def hashed(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(key) for key in keys), np.uint64, len(keys))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` with every repeated line removed from all documents but the one
    with the smallest id, plus ``n_lines`` (before the removal) and
    ``n_dropped``.

    Lines are equal if their keys are (``line_key``); keys under ``least``
    characters never count as repeated. A line that repeats only within one
    document stays. A null or empty text is one empty line and comes back as an
    empty text. Rows with the same id are one document. Rows without an id keep
    all their lines and take none from others. Columns of ``docs`` that are
    named like an added one are replaced.
    """
    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found: list[np.ndarray] = []
        for _, text in rows_of(batch):
            found.append(hashed(list(long_keys(text, least))))
            if len(found) == 1000:
                yield np.concatenate(found)
                found = []
        if found:
            yield np.concatenate(found)

    again = repeated_items(pairs, hashes_of, filter_bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc, text in rows_of(batch):
                keys = list(long_keys(text, least))
                hits = np.flatnonzero(contains(again.value, hashed(keys)))
                ids += [doc] * len(hits)
                lines += [keys[i] for i in hits]
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema[0].type), pa.array(lines, pa.string())], ["id", "line"])

    id_type = pairs.schema["id"].dataType
    suspected = stored(pairs.mapInArrow(suspects, T.StructType([T.StructField("id", id_type), T.StructField("line", T.StringType())])))
    # Stored, so that the join below can split a line that very many documents have.
    owners = stored(suspected.groupBy("line").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last"))
    dropped = (
        suspected.join(owners, "line").where("id > owner").groupBy(F.col("id").alias("dropped_from")).agg(F.collect_set("line").alias("lines"))
    )

    # The lines to drop travel beside the row, under a name that it does not use.
    extra = free_name(docs, "repeated_lines")
    kept_columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    dropped = dropped.select(F.col("dropped_from").alias(free_name(docs, "dropped_from")), F.col("lines").alias(extra))
    marked = docs.join(dropped, docs[id_col] == dropped[dropped.columns[0]], "left").select(*kept_columns, extra)
    at = kept_columns.index(next(c for c in kept_columns if c.lower() == text_col.lower()))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, drop in rows_of(batch.select([at, batch.num_columns - 1])):
                lines = (text or "").split("\n")
                stay = lines
                if drop:
                    drop = set(drop)
                    stay = [line for line in lines if line_key(line) not in drop]
                texts.append("\n".join(stay))
                before.append(len(lines))
                gone.append(len(lines) - len(stay))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], [*batch.schema.names[:-1], "n_lines", "n_dropped"]
            )

    schema = T.StructType([*marked.schema.fields[:-1], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return marked.mapInArrow(rebuild, schema)
