"""Corpus preparation in stages: each keeps, cuts or repeats documents, is
written as Parquet and read again as the input of the next."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow import session
from stakeflow.llm import bpe, jobs, lines, mixing, rules, similarity
from stakeflow.llm.common import free_name, stored


def document_key() -> Column:
    """Tells documents apart that have no id or share one. Smaller ids come first, none last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("text"))


def without(docs: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose ``key`` is an ``id`` in ``gone``, and without that column."""
    gone = gone.select(F.col("id").alias("gone")).distinct()
    return docs.join(gone, docs[key] == gone["gone"], "left_anti").drop(key)


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules accept. Each text is judged by itself, also
    if its document has no id or shares one; null and empty texts go."""
    key = free_name(docs, "key")
    docs = docs.withColumn(key, document_key())
    statistics = stored(rules.document_statistics(docs, key))
    judged = rules.judge_quality(statistics, jobs.table(spark, source_dir, "labels"), id_col="id.doc_id")
    return without(docs, key, judged.where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has. A document that
    loses all its lines stays, with an empty text, as do null texts."""
    return lines.drop_repeated_lines(docs).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; one without
    an id only stays if no other has one. Rows equal in id and text are one
    document. Texts without words are nobody's copies."""
    key = free_name(docs, "key")
    docs = docs.withColumn(key, document_key())
    grouped = similarity.similar_groups(docs, key)
    return without(docs, key, grouped.where(F.col("id") != F.col("component_id"))).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them; those
    without words cost nothing and may come along."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id, ids (packed token ids), n_tokens and text (what the ids decode to)
    of every document. A null text is encoded as an empty one."""
    file = jobs.tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, file), file)
    return decoded.select(F.col("id").alias("doc_id"), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_near_copy),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = jobs.table(spark, source_dir, "documents")
    folder = session.shared_dir(spark, "pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
