"""Plan shape: filters reach the scan, facts are scanned once per mart and
partially aggregated before any shuffle, and no Python runs in the marts."""

import os

import pytest

from stakeflow.operators import marts, reports
from stakeflow.sources.tables import scan_source_table


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def tables(spark, data_dir, *names):
    return [scan_source_table(spark, os.path.join(data_dir, "sf0.01"), n) for n in names]


MARTS = {
    "investments": (marts.investments_by_participation, "inversion_detalle", "ejercido"),
    "reserves": (marts.reserves_by_participation, "reservas_detalle", "petroleo_mmb"),
    "production": (marts.production_by_participation, "produccion_detalle", "aceite_mbd"),
    "by_company": (marts.investment_by_company, "inversion_detalle", "ejercido"),
}


@pytest.mark.parametrize("name", sorted(MARTS))
def test_mart_plan(spark, data_dir, name):
    fn, fact, measure = MARTS[name]
    facts, stakes = tables(spark, data_dir, fact, "empresas_participantes")
    df = fn(facts, stakes)
    df.collect()
    text = formatted(df)
    assert text.count(f"{fact}.parquet") == 1
    assert "Python" not in text
    # The raw fact measure is summed map-side (per block and group) before the
    # first shuffle, so a hot block never reaches one task row by row.
    assert f"partial_sum({measure}#" in text


def test_filters_pushed_to_scan(spark, data_dir):
    facts, stakes = tables(spark, data_dir, "inversion_detalle", "empresas_participantes")
    text = formatted(marts.investments_by_participation(facts, stakes))
    assert "PushedFilters: [IsNotNull(ejercido), GreaterThan(ejercido,0.0)]" in text
    assert "ReadSchema: struct<bloque:string,ano:bigint,ejercido:double>" in text
    assert "PushedFilters: [IsNotNull(interes_de_participacion)" in text


def test_top_k_is_limited_before_shuffle(spark, data_dir):
    (reserves,) = tables(spark, data_dir, "reservas_detalle")
    assert "WindowGroupLimit" in formatted(reports.top_blocks_by_reserves(reserves))
