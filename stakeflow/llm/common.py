"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from stakeflow import session
from stakeflow.sources import fs

#: The characters that separate words and pad lines: space, tab, line feed,
#: vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


class Workspace:
    """Tables that one run writes under the session's shared folder and reads
    back. Later steps then share one computation, whose rows survive lost
    executors. ``clear`` deletes them all once nothing reads them any more."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = session.shared_dir(spark, "corpus", uuid.uuid4().hex)
        self.tables = 0

    def stored(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        fs.delete_own(self.spark, self.folder)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, for as long as the session's shared folder is kept."""
    return Workspace(df.sparkSession).stored(df)


def rows_of(batch: pa.RecordBatch, rows: int = 256) -> Iterator[tuple]:
    """The rows of an Arrow batch as tuples, made a few at a time so that long
    texts do not all become Python objects at once."""
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def load_tokenizer(config: str) -> Tokenizer:
    """Tokenizer for use in a task: Spark already keeps every core busy."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
