import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakeflow.operators import allocation, marts, reports
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(golden.STAKES, golden.STAKES_SCHEMA),
        spark.createDataFrame(golden.INVESTMENTS, golden.INVESTMENTS_SCHEMA),
        spark.createDataFrame(golden.RESERVES, golden.RESERVES_SCHEMA),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_investment_mart_golden(tables):
    stakes, investments, _ = tables
    assert rows(marts.investments_by_participation(investments, stakes)) == golden.EXPECTED_INVESTMENT_MART


def test_reserves_mart_golden(tables):
    stakes, _, reserves = tables
    assert rows(marts.reserves_by_participation(reserves, stakes)) == golden.EXPECTED_RESERVES_MART


def test_reserve_shares_golden(tables):
    stakes, _, reserves = tables
    mart = marts.reserves_by_participation(reserves, stakes)
    got = sorted(rows(reports.reserve_shares(mart)))
    assert got == golden.EXPECTED_RESERVE_SHARES


def test_reserve_share_shift_golden(tables):
    stakes, _, reserves = tables
    mart = marts.reserves_by_participation(reserves, stakes)
    got = {r.operator_class: r for r in reports.reserve_share_shift(mart).collect()}
    assert got["Private company"].oil_shift_pts == pytest.approx(22.1)
    assert got["PEMEX"].oil_shift_pts == pytest.approx(-22.1)
    assert got["Private company"].gas_shift_pts is None


def test_row_allocation_sums_to_mart(tables):
    stakes, investments, _ = tables
    alloc = rows(marts.allocate_investment_by_stake(investments, stakes))
    totals = {}
    for _, year, _, cls, _, amount in alloc:
        totals[(year, cls)] = totals.get((year, cls), 0.0) + amount
    expected = {(y, c): t for y, c, t in golden.EXPECTED_INVESTMENT_MART}
    assert {k: round(v, 2) for k, v in totals.items()} == expected


def test_fallback_rows_have_no_company(tables):
    stakes, investments, _ = tables
    alloc = rows(marts.allocate_investment_by_stake(investments, stakes))
    fallback = [r for r in alloc if r[4] is None]
    assert sorted((r[0], r[1], r[5]) for r in fallback if r[0] is not None) == [
        ("B3", 2017, 20.0),
        ("B9", 2016, 10.0),
        ("b8", 2021, 4.0),
    ]
    assert all(r[2] is None and r[3] == "PEMEX" for r in fallback)


def test_semi_and_anti_join_partition_facts(tables):
    stakes, investments, _ = tables
    with_owners = rows(allocation.facts_with_owners(investments, stakes))
    without = rows(allocation.facts_without_owners(investments, stakes))
    assert len(with_owners) + len(without) == investments.count()
    assert {r[0] for r in without} == {"B9", "B3", None, "b8"}
    assert all(r[0] != "B7" for r in without)


def test_production_mart_rounds_once(spark):
    stakes = spark.createDataFrame([("P1", "Privada SA", "Operador", 0.5, "X")], golden.STAKES_SCHEMA)
    prod = spark.createDataFrame(
        [("2020-01-01", "P1", 0.005, None), ("2020-02-01", "P1", 0.005, None), ("2020-03-01", "P2", 1.0, 2.0)],
        "fecha string, bloque string, aceite_mbd double, gas_mmpcd double",
    ).selectExpr("CAST(fecha AS DATE) AS fecha", "bloque", "aceite_mbd", "gas_mmpcd")
    got = sorted(rows(marts.production_by_participation(prod, stakes)))
    assert got == [(2020, "PEMEX", 1.0, 2.0), (2020, "Private company", 0.01, None)]


block_ids = st.sampled_from(["B1", "B2", "B3", "B4", None])
companies = st.sampled_from(["Pemex Sur", "Alfa SA", " pemex ", None, "Beta"])


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(block_ids, st.integers(2015, 2017), st.integers(1, 10_000)), min_size=1, max_size=30),
    st.lists(st.tuples(st.sampled_from(["B1", "B2", "B3"]), st.lists(companies, min_size=1, max_size=3))),
)
def test_totals_conserved_when_stakes_sum_to_one(spark, facts, owners):
    stakes = []
    for block, holders in {b: h for b, h in owners}.items():
        share = 1.0 / len(holders)
        stakes += [(block, h, "Operador", share, None) for h in holders]
    inv = spark.createDataFrame([(b, y, v / 100.0) for b, y, v in facts], golden.INVESTMENTS_SCHEMA)
    stake_df = spark.createDataFrame(stakes, golden.STAKES_SCHEMA) if stakes else spark.createDataFrame([], golden.STAKES_SCHEMA)
    totals = {}
    for r in marts.investment_by_company(inv, stake_df).collect():
        totals[r.year] = totals.get(r.year, 0.0) + r.total_mmusd
    expected = {}
    for _, y, v in facts:
        expected[y] = expected.get(y, 0.0) + v / 100.0
    assert totals.keys() == expected.keys()
    assert all(abs(totals[y] - expected[y]) < 1e-6 for y in expected)


def test_marts_do_not_depend_on_partitioning(spark, data_dir):
    import os

    from stakeflow.sources.tables import scan_source_table

    folder = os.path.join(data_dir, "odd")
    stakes = scan_source_table(spark, folder, "empresas_participantes")
    inv = scan_source_table(spark, folder, "inversion_detalle")
    reserves = scan_source_table(spark, folder, "reservas_detalle")
    base_inv = rows(marts.investments_by_participation(inv, stakes))
    base_res = rows(marts.reserves_by_participation(reserves, stakes))
    for n in (1, 7, 31):
        assert rows(marts.investments_by_participation(inv.repartition(n), stakes.repartition(n))) == base_inv
        assert rows(marts.reserves_by_participation(reserves.repartition(n), stakes.repartition(3))) == base_res
