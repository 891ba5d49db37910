"""Tables and lake objects that are replaced whole, safely.

A stored dataset is a folder of *versions*: ``<path>/v=<stamp>/``. A write
goes to a fresh version folder through Spark's output committer, which only
publishes files when the job succeeds. Then a ``_COMMITTED`` marker is added and
the small file ``_CURRENT`` is switched to the new version in one step. Readers
follow that file, so a failed or half-done write is never visible, the previous
version keeps serving, and a read lists no versions however many there are.

Older versions stay in place for audit. A writer that replaces a table over and
over, such as a stream, can keep a number of its own versions only: of those that
the same process wrote, the oldest ones then go.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from stakeflow.sources import fs

VERSION_PREFIX = "v="
MARKER = "_COMMITTED"
CURRENT = "_CURRENT"

#: Versions that this process wrote with a limit, by table path, oldest first.
_own_versions: dict[str, list[str]] = {}


def new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """The current version under ``path``: the one that ``_CURRENT`` names, or
    the newest committed one of a table without that file."""
    current = fs.read_small_text(spark, f"{path}/{CURRENT}")
    if current:
        return f"{path}/{current}"
    for name in reversed(fs.list_names(spark, path, dirs=True)):
        if name.startswith(VERSION_PREFIX) and fs.exists(spark, f"{path}/{name}/{MARKER}"):
            return f"{path}/{name}"
    return None


def commit_version(spark: SparkSession, path: str, version: str) -> str:
    """Make an already written version folder the current one."""
    target = f"{path}/{version}"
    fs.touch(spark, f"{target}/{MARKER}", version)
    fs.touch(spark, f"{target}/{CURRENT}", version)
    fs.replace(spark, f"{target}/{CURRENT}", f"{path}/{CURRENT}")
    return target


def drop_own_versions(spark: SparkSession, path: str, version: str, keep: int) -> None:
    """Delete what this process wrote at ``path`` before its last ``keep`` versions."""
    own = _own_versions.setdefault(path, [])
    own.append(version)
    while len(own) > keep:
        fs.delete_own(spark, own.pop(0))


def write_version(write: Callable[[str], None], spark: SparkSession, path: str) -> str:
    """Run ``write(version_path)`` and commit the version when it returns.
    If ``write`` raises, nothing is committed and the error propagates."""
    version = new_version_name()
    write(f"{path}/{version}")
    return commit_version(spark, path, version)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", keep: int | None = None, **options: str) -> str:
    """Replace the dataset at ``path`` with the rows and schema of ``df``. Of the
    versions written with ``keep`` by this process, only the last so many stay.
    Returns the committed version path."""
    version = overwrite_table_counted(df, path, fmt, **options)[0]
    if keep:
        drop_own_versions(df.sparkSession, path, version, keep)
    return version


def overwrite_table_counted(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> tuple[str, int]:
    """``overwrite_table`` that also returns the number of rows written,
    observed during the write itself (no second pass over the data)."""
    spark = df.sparkSession
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))

    def write(target: str) -> None:
        writer: DataFrameWriter = observed.write.format(fmt).mode("errorifexists")
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save(target)

    version = write_version(write, spark, path)
    return version, int(observation.get["rows"])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Rows of the current version of the dataset at ``path``."""
    latest = latest_version_path(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(latest)


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def save_table(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` under ``warehouse``, replacing it whole,
    register it as a temporary view of that name and return the stored rows."""
    return save_table_counted(df, warehouse, name)[0]


def save_table_counted(df: DataFrame, warehouse: str, name: str) -> tuple[DataFrame, int]:
    """``save_table`` that also returns the number of rows stored."""
    path = table_path(warehouse, name)
    version, rows = overwrite_table_counted(df, path)
    stored = df.sparkSession.read.parquet(version)
    stored.createOrReplaceTempView(name)
    return stored, rows


def name_table(spark: SparkSession, dataset: str, name: str, path: str) -> None:
    """Give the rows at ``path`` the lasting name ``dataset.name``, which other
    sessions of the same catalog can read. The name moves to the new rows in one
    step; until then it stands for the old ones."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{dataset}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def load_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_table(spark, table_path(warehouse, name))
