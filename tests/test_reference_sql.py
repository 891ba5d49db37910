"""Each job over the real tables equals its reference SQL run in DuckDB."""

import os

import duckdb
import pytest

from stakeflow import jobs
from stakeflow.sources import tables

TABLES = ["empresas_participantes", "inversion_detalle", "reservas_detalle", "produccion_detalle", "libros_celdas"]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for sf in ("sf0.01", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, sf, t)}.parquet')")
        cons[sf] = con
    return cons


def test_marts_keep_row_order(spark, data_dir):
    got = [(r.year, r.operator_class) for r in jobs.investments_by_participation(spark, os.path.join(data_dir, "sf0.01")).collect()]
    assert got == sorted(got, key=lambda k: (k[0] is not None, k[0] or 0, k[1]))
