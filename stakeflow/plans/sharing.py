"""Sharing tables: published as plain CSV files, stored under lasting names, and
turned into marts by sessions that know only the names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.plans import refresh
from stakeflow.sources import csv as csv_source
from stakeflow.sources import store
from stakeflow.sources.tables import SOURCE_SCHEMAS, SOURCE_TABLES


def publish_tables(tables: Mapping[str, DataFrame], prefix: str) -> None:
    """Write each table as the plain file ``<prefix>/<name>.csv``, in place of an
    earlier one."""
    for name, table in tables.items():
        csv_source.write_csv_file(table, f"{prefix}/{name}.csv", f"{prefix}-staging/{uuid.uuid4().hex}")


def load_named_tables(spark: SparkSession, prefix: str, warehouse: str, dataset: str, names: Iterable[str] = SOURCE_TABLES) -> None:
    """Load published source tables under their declared schemas and name them
    ``<dataset>.<name>``. If a load fails, the name keeps its earlier rows. A file
    is read by many tasks unless one of its values holds a line break."""
    for name in names:
        path = f"{prefix}/{name}.csv"
        rows = csv_source.read_csv(spark, path, SOURCE_SCHEMAS[name], csv_source.has_line_breaks(spark, path))
        store.name_table(spark, dataset, name, store.overwrite_table(rows, store.table_path(warehouse, name)))


def build_named_marts(spark: SparkSession, warehouse: str, dataset: str) -> None:
    """Build both ownership marts from the named source tables and name them too."""
    refresh.build_marts({name: spark.table(f"`{dataset}`.`{name}`") for name in SOURCE_TABLES}, warehouse)
    for mart in (refresh.INVESTMENT_MART, refresh.RESERVES_MART):
        store.name_table(spark, dataset, mart, store.latest_version_path(spark, store.table_path(warehouse, mart)))


def describe_named_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """table_name, object_name (the published file, null for marts), row_count and
    column_count of every table as read by its name."""
    described = None
    for name in (*SOURCE_TABLES, refresh.INVESTMENT_MART, refresh.RESERVES_MART):
        table = spark.table(f"`{dataset}`.`{name}`")
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(f"{name}.csv" if name in SOURCE_TABLES else None).cast("string").alias("object_name"),
            "row_count",
            F.lit(len(table.columns)).cast("bigint").alias("column_count"),
        )
        described = row if described is None else described.unionByName(row)
    return described
