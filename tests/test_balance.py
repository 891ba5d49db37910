"""Balances on invented rows whose results were worked out by hand."""

import datetime as dt
import math

import pytest

from stakeflow.operators import balance, marts

STAKES = [("A", "Alfa", "Operador", 0.25, "X"), ("A", "Pemex", "Socio", 0.75, "X"), ("B", "Beta", "Operador", 1.0, "X")]
STAKE_SCHEMA = "bloque string, empresa string, rol string, interes_de_participacion double, pais string"
RESERVES = "fecha date, bloque string, campo string, categoria string, petroleo_mmb double, fecha_publicacion timestamp_ntz"
PRODUCTION = "fecha date, bloque string, campo string, aceite_mbd double, fecha_publicacion timestamp_ntz"
INVESTMENTS = "bloque string, ano bigint, ejercido double, aprobado double, fecha_publicacion timestamp_ntz"


def at(year, month, day=1, hour=0):
    return dt.datetime(year, month, day, hour)


@pytest.fixture(scope="module")
def stakes(spark):
    return spark.createDataFrame(STAKES, STAKE_SCHEMA)


@pytest.fixture(scope="module")
def reserves(spark):
    rows = [
        (dt.date(2020, 1, 1), "A", "F1", "2P", 100.0, at(2020, 2)),  # closes 2019
        (dt.date(2020, 7, 1), "A", "F1", "2P", 500.0, at(2020, 8)),  # revised again before the close
        (dt.date(2021, 1, 1), "A", "F1", "2P", 90.0, at(2021, 2)),
        (dt.date(2021, 1, 1), "A", "F1", "2P", 96.0, at(2021, 3)),  # restated: closes 2020
        (dt.date(2021, 1, 1), "A", "F2", "2P", 4.0, at(2021, 2)),
        (dt.date(2021, 1, 1), "A", "F2", "3P", 999.0, at(2021, 2)),
    ]
    return spark.createDataFrame(rows, RESERVES)


@pytest.fixture(scope="module")
def production(spark):
    rows = [
        (dt.date(2020, 1, 1), "A", "F1", 500.0, at(2020, 2)),
        (dt.date(2020, 1, 1), "A", "F1", 1000.0, at(2020, 5)),  # restated: 31 million barrels
        (dt.date(2020, 2, 1), "A", "F2", 1000.0, at(2020, 3)),  # 29 million barrels
        (dt.date(2021, 2, 1), "B", None, None, at(2021, 3)),
    ]
    return spark.createDataFrame(rows, PRODUCTION)


def test_reserve_replacement_rate(reserves, production, stakes):
    got = {(r.year, r.operator_class): tuple(r)[2:] for r in balance.reserve_replacement_rate(reserves, production, stakes).collect()}
    # 100 at the close of 2020 as of 2019, and 60 produced: exactly replaced.
    assert got == {
        (2019, "PEMEX"): (75.0, None, None, None), (2019, "Private company"): (25.0, None, None, None),
        (2020, "PEMEX"): (75.0, 0.0, 45.0, 1.0), (2020, "Private company"): (25.0, 0.0, 15.0, 1.0),
    }


def test_block_year_panel(spark, reserves, production, stakes):
    spent = [("A", 2020, 120.0, None, None), ("A", 2020, -5.0, None, None), ("C", 2020, 7.0, None, None), (None, 2020, 1.0, None, None), ("C", None, 1.0, None, None)]
    panel = balance.block_year_panel(spark.createDataFrame(spent, INVESTMENTS), reserves, production, stakes)
    assert {(r.bloque, r.year): tuple(r)[2:] for r in panel.collect()} == {
        ("A", 2019): (None, 100.0, None, None, None, 0.25),
        ("A", 2020): (120.0, 100.0, 60.0, pytest.approx(100 / 60), 2.0, 0.25),
        ("B", 2021): (None, None, None, None, None, 1.0),
        ("C", 2020): (7.0, None, None, None, None, None),
    }


def test_production_decline(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(24)]
    rows = [(d, "D", f, 50 * math.exp(-0.02 * m), at(2022, 1)) for m, d in enumerate(months) for f in ("F", "G")]
    rows += [(months[3], "D", "F", 9999.0, at(2021, 1)), (dt.date(2022, 6, 1), "D", "F", 0.0, at(2022, 7))]
    rows += [(d, "S", "F", 1.0, at(2022, 1)) for d in months[:11]]
    (got,) = balance.production_decline_by_block(spark.createDataFrame(rows, PRODUCTION)).collect()
    assert (got.bloque, got.months) == ("D", 24)
    assert got.decline_pct_per_year == pytest.approx(100 * (1 - math.exp(-0.24)))
    # The table ends in June 2022, month 29 from the first.
    assert got.next_year_mbd == pytest.approx(sum(100 * math.exp(-0.02 * (29 + k)) for k in range(1, 13)) / 12)


def test_investment_revisions(spark, stakes):
    rows = [
        ("B", 2020, 10.0, None, at(2021, 3)), ("B", 2020, 5.0, None, at(2021, 3, 1, 1)), ("B", 2020, 2.0, None, at(2021, 12, 31)),
        ("A", 2020, 8.0, None, at(2021, 2, 5)), ("B", 2020, 99.0, None, None), ("B", 2020, -1.0, None, at(2021, 3)),
    ]
    got = balance.investment_revision_history(spark.createDataFrame(rows, INVESTMENTS), stakes)
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2021, 3, 1), 2020, "PEMEX", 6.0, 6.0, False), (dt.date(2021, 3, 1), 2020, "Private company", 12.0, 12.0, False),
        (dt.date(2021, 4, 1), 2020, "Private company", 5.0, 17.0, True), (dt.date(2022, 1, 1), 2020, "Private company", 2.0, 19.0, True),
    ]


def test_budget_execution_nets_reversals(spark, stakes):
    rows = [("B", 2020, 60.0, 100.0, None), ("B", 2020, -10.0, None, None), ("B", 2020, float("nan"), -20.0, None)]
    got = marts.budget_execution_by_class(spark.createDataFrame(rows, INVESTMENTS), stakes).collect()
    assert list(map(tuple, got)) == [(2020, "Private company", 80.0, 50.0, 62.5)]
