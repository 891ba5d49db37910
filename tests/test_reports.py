import math
import random

import pytest

from stakeflow.operators import reports


def inv_mart(spark, rows):
    return spark.createDataFrame(rows, "year bigint, operator_class string, total_investment_mmusd double")


def res_mart(spark, rows):
    return spark.createDataFrame(rows, "year string, operator_class string, total_oil_reserves double, total_gas_reserves double")


MART = [
    (None, "PEMEX", 5.0),
    (2014, "PEMEX", 1.0),
    (2015, "PEMEX", 10.0),
    (2015, "Private company", 2.0),
    (2016, "PEMEX", 8.0),
    (2018, "PEMEX", 0.0),
    (2018, "Private company", 4.0),
    (2019, "Private company", 6.0),
]


def test_investment_trend(spark):
    got = [tuple(r) for r in reports.investment_trend(inv_mart(spark, MART)).collect()]
    assert got == [(2015, 10.0, 2.0), (2016, 8.0, None), (2018, 0.0, 4.0), (2019, None, 6.0)]


def test_yoy_uses_calendar_year_before(spark):
    got = {(r.year, r.operator_class): r for r in reports.investment_yoy_change(inv_mart(spark, MART)).collect()}
    assert got[(2016, "PEMEX")].prev_mmusd == 10.0 and got[(2016, "PEMEX")].change_pct == -20.0
    assert got[(2018, "PEMEX")].prev_mmusd is None
    assert got[(2019, "Private company")].change_mmusd == 2.0 and got[(2019, "Private company")].change_pct == 50.0
    assert (None, "PEMEX") not in got


def test_cumulative(spark):
    got = {(r.year, r.operator_class): r.cumulative_mmusd for r in reports.cumulative_investment_by_class(inv_mart(spark, MART)).collect()}
    assert got[(2016, "PEMEX")] == 19.0 and got[(2018, "PEMEX")] == 19.0
    assert got[(2019, "Private company")] == 12.0


def test_shares_by_year(spark):
    got = {(r.year, r.operator_class): r.share_pct for r in reports.investment_shares_by_year(inv_mart(spark, MART)).collect()}
    assert got[(2015, "PEMEX")] == 83.3 and got[(2015, "Private company")] == 16.7
    assert got[(2018, "PEMEX")] == 0.0


def test_private_share_trend_matches_least_squares(spark):
    rng = random.Random(7)
    rows = []
    for y in range(2015, 2025):
        rows.append((y, "PEMEX", round(rng.uniform(10, 100), 2)))
        if y != 2017:
            rows.append((y, "Private company", round(rng.uniform(0, 50), 2)))
    got = reports.private_share_trend(inv_mart(spark, rows)).collect()[0]
    pts = {}
    for y, c, v in rows:
        pts.setdefault(y, [0.0, 0.0])
        pts[y][0] += v
        if c == "Private company":
            pts[y][1] += v
    xs = list(pts)
    ys = [100 * pts[x][1] / pts[x][0] for x in xs]
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    slope = sxy / sxx
    assert got.n_years == 10
    assert got.slope_pts_per_year == pytest.approx(slope)
    assert got.forecast_2025 == pytest.approx(my + slope * (2025 - mx))
    assert got.r_squared == pytest.approx(sxy * sxy / (sxx * syy))


def test_private_share_trend_degenerate(spark):
    got = reports.private_share_trend(inv_mart(spark, [(2016, "PEMEX", 3.0)])).collect()[0]
    assert got.n_years == 1 and got.slope_pts_per_year is None and got.r_squared is None


def test_lag_correlation(spark):
    rng = random.Random(3)
    inv, res = [], []
    for y in range(2015, 2025):
        inv += [(y, "PEMEX", rng.uniform(10, 20)), (y, "Private company", rng.uniform(1, 10))]
        res += [(str(y), "PEMEX", rng.uniform(50, 60), 1.0), (str(y), "Private company", rng.uniform(1, 20), 1.0)]
    got = reports.investment_reserve_lag_correlation(inv_mart(spark, inv), res_mart(spark, res)).collect()[0]
    x = {y: 100 * p / (s + p) for (y, _, s), (_, _, p) in zip(inv[::2], inv[1::2])}
    s = {int(y): 100 * p / (q + p) for (y, _, q, _), (_, _, p, _) in zip(res[::2], res[1::2])}
    pairs = [(x[y], s[y + 1] - s[y]) for y in range(2015, 2024)]
    n = len(pairs)
    mx = sum(a for a, _ in pairs) / n
    md = sum(b for _, b in pairs) / n
    cov = sum((a - mx) * (b - md) for a, b in pairs)
    corr = cov / math.sqrt(sum((a - mx) ** 2 for a, _ in pairs) * sum((b - md) ** 2 for _, b in pairs))
    assert got.n_years == 9
    assert got.correlation == pytest.approx(corr)


def test_reserve_change(spark):
    mart = res_mart(spark, [("2016", "PEMEX", 10.0, None), ("2017", "PEMEX", 7.5, 3.0), ("2019", "PEMEX", 1.0, 1.0)])
    got = {r.year: (r.prev_oil, r.oil_change, r.prev_gas, r.gas_change) for r in reports.reserve_change_by_class(mart).collect()}
    assert got == {"2016": (None, None, None, None), "2017": (10.0, -2.5, None, None), "2019": (None, None, None, None)}


def test_top_blocks_ties_and_limit(spark):
    import datetime as dt

    rows = [(dt.date(2020, 1, 1), f"B{i:02d}", "2P", float(i % 5), 0.0) for i in range(14)]
    rows += [(dt.date(2020, 6, 1), "B00", "2P", 10.0, 0.0), (dt.date(2020, 1, 1), "BX", "2P", None, 0.0)]
    df = spark.createDataFrame(rows, "fecha date, bloque string, categoria string, petroleo_mmb double, gas_mmmpc double")
    got = [(r.rank_no, r.bloque, r.oil_mmb) for r in reports.top_blocks_by_reserves(df).orderBy("rank_no").collect()]
    assert got[0] == (1, "B00", 10.0)
    assert got[1:4] == [(2, "B04", 4.0), (3, "B09", 4.0), (4, "B03", 3.0)]
    assert len(got) == 10 and all(b != "BX" for _, b, _ in got)


def test_top_private_investors(spark):
    rows = [(2020, f"C{i}", "Private company", float(i // 2), 1) for i in range(15)]
    rows += [(2020, None, "Private company", 100.0, 1), (2020, "Pemex", "PEMEX", 100.0, 1), (None, "C1", "Private company", 5.0, 1)]
    df = spark.createDataFrame(rows, "year bigint, company string, operator_class string, total_mmusd double, row_count bigint")
    got = [(r.rank_no, r.company) for r in reports.top_private_investors(df).orderBy("rank_no").collect()]
    assert got[:3] == [(1, "C14"), (2, "C12"), (3, "C13")]
    assert len(got) == 10
