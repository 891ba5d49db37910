"""Corpus jobs: each takes a SparkSession and the folder holding the corpus
tables as Parquet (``<name>.parquet``) and returns the result DataFrame."""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow import session
from stakeflow.llm import bpe, licences, lines, mixing, neighbours, personal, resampling, rules, similarity, token_files, tokens, vector_codes, warc
from stakeflow.llm.common import stored


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines of each document go because an earlier document has them,
    and a digest of the text that stays."""
    kept = lines.drop_repeated_lines(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, source_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    counted = tokens.count_tokens(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of each document and whether the learned quality rules keep it."""
    statistics = stored(rules.document_statistics(table(spark, source_dir, "documents")))
    judged = rules.judge_quality(statistics, table(spark, source_dir, "labels"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return judged.select(F.col("id").alias("doc_id"), *columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    plan = mixing.sampled_copies(table(spark, source_dir, "documents"))
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows"))).withColumn("copies", mixing.copies_of_row(F.col("row")))
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the
    text that they decode to."""
    file = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, source_dir, "documents"), file), file)
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    grouped = similarity.similar_groups(table(spark, source_dir, "documents"))
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    folder = session.shared_dir(spark, "archives", uuid.uuid4().hex)
    warc.write_archive(table(spark, source_dir, "pages"), folder)
    columns = (F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
    return warc.read_archive(spark, folder).select(*columns)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and places of the fixed
    patterns' matches, and all places including those found by context."""
    found = personal.personal_spans(table(spark, source_dir, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    base, spans = personal.written(F.col("base")), personal.written(F.concat("base", "added"))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def file_licences(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The licence of each of ``files`` (doc_id, path, text), own or inherited."""
    return licences.scan_licences(files, "doc_id").withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    found = neighbours.nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words lean towards the benchmark's."""
    drawn = resampling.resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list what the files hold:
    place, length and checksum of each document's ids."""
    folder = session.shared_dir(spark, "tokens", uuid.uuid4().hex)
    token_files.write_token_files(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy()) for ids in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    read = token_files.read_token_files(spark, folder)
    return read.mapInArrow(check, f"doc_id {read.schema['id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def vector_codes_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of each vector, the error of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(table(spark, source_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
