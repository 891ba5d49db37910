"""The source tables the marts read, their declared schemas, and how to
scan, register and (re)load them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.sources import csv as csv_source
from stakeflow.sources import store

STAKES = "empresas_participantes"
INVESTMENTS = "inversion_detalle"
RESERVES = "reservas_detalle"
PRODUCTION = "produccion_detalle"
WORKBOOK_CELLS = "libros_celdas"

# Declared schemas of the four source tables (text as string, years, months
# and well counts as bigint, measures and stakes as double).
SOURCE_SCHEMAS = {
    STAKES: "bloque string, empresa string, rol string, interes_de_participacion double, pais string",
    INVESTMENTS: (
        "bloque string, ano bigint, mes bigint, actividad string, ejercido double, aprobado double, "
        "fecha_publicacion timestamp_ntz"
    ),
    RESERVES: (
        "fecha date, bloque string, campo string, categoria string, petroleo_mmb double, gas_mmmpc double, "
        "condensado_mmb double, fecha_publicacion timestamp_ntz"
    ),
    PRODUCTION: (
        "fecha date, bloque string, campo string, pozos_operando bigint, aceite_mbd double, gas_mmpcd double, "
        "condensado_mbd double, agua_mbd double, fecha_publicacion timestamp_ntz"
    ),
}

SOURCE_TABLES = (STAKES, INVESTMENTS, RESERVES, PRODUCTION)


def scan_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan source table ``name`` stored as Parquet under ``source_dir``
    (``<name>.parquet``, a file or a folder)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def scan_source_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: scan_source_table(spark, source_dir, n) for n in names}


def register_source_views(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Expose each table as a temporary view under its source name, replacing
    earlier views, and report the rows each view returns."""
    counts = None
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        spark = df.sparkSession
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def load_csv_table(
    spark: SparkSession, csv_path: str, schema: str, warehouse: str, name: str, multi_line: bool = True
) -> DataFrame:
    """Load one CSV object into table ``name`` under a declared schema,
    replacing the table. A malformed record fails the load; the previous
    version of the table stays readable."""
    rows = csv_source.read_csv(spark, csv_path, schema, multi_line)
    return store.save_table(rows, warehouse, name)


def load_source_tables(
    spark: SparkSession,
    lake_dir: str,
    warehouse: str,
    names: Iterable[str] = SOURCE_TABLES,
    parallelism: int = 4,
) -> DataFrame:
    """Load each declared source table from its CSV object ``<lake_dir>/<name>.csv``
    under its declared schema, replacing each table. Loads run as concurrent
    Spark jobs. Returns (table_name, row_count)."""
    names = list(names)

    def load(name: str) -> tuple[str, int]:
        rows = csv_source.read_csv(spark, f"{lake_dir.rstrip('/')}/{name}.csv", SOURCE_SCHEMAS[name])
        return name, store.save_table_counted(rows, warehouse, name)[1]

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        results = list(pool.map(load, names))
    return spark.createDataFrame(results, "table_name string, row_count bigint")


REGISTER_SOURCE_VIEWS_SQL = """
SELECT 'empresas_participantes' AS view_name, count(*) AS row_count FROM empresas_participantes
UNION ALL SELECT 'inversion_detalle', count(*) FROM inversion_detalle
UNION ALL SELECT 'reservas_detalle', count(*) FROM reservas_detalle
UNION ALL SELECT 'produccion_detalle', count(*) FROM produccion_detalle
"""

# A CSV round trip of the stake table: empty text comes back as NULL.
STAKE_CSV_ROUNDTRIP_SQL = """
SELECT nullif(bloque, '') AS bloque, nullif(empresa, '') AS empresa, nullif(rol, '') AS rol,
       interes_de_participacion, nullif(pais, '') AS pais
FROM empresas_participantes
"""
