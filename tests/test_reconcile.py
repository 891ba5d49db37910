"""Exact totals on made-up rows, against fractions."""

import random
from fractions import Fraction

from stakeflow.operators.reconcile import exact_sums, reconcile_investment_totals
from tests import golden


def account(investments, stakes):
    exact = lambda x: Fraction(repr(x))
    want = {}
    for block, year, amount in investments:
        if amount is None or not 0 < amount < float("inf"):
            continue
        own = [("pemex" in (company or "").strip().lower(), exact(stake)) for b, company, _, stake, _ in stakes if b == block and b is not None and stake is not None]
        total, row = exact(amount), want.setdefault(year, [Fraction(0)] * 6)
        sum_ = sum(s for _, s in own)
        state = sum(s for is_state, s in own if is_state) if own else 1
        parts = [1, state, sum_ - state if own else 0, 0 if own else 1, max(1 - sum_, 0) if own else 0, max(sum_ - 1, 0) if own else 0]
        want[year] = [a + total * b for a, b in zip(row, parts, strict=True)]
    return want


def test_every_amount_is_accounted_for(spark):
    rng = random.Random(1)
    rows = golden.INVESTMENTS + [(f"B{rng.randrange(1, 11)}", 2016 + rng.randrange(4), rng.choice([0.1, 0.7, 1e-9, 123456.789, 1e17, 3.3]) * rng.random()) for _ in range(500)]
    rows += [("B1", 2016, float("inf")), ("B1", 2016, 1e300), ("B2", 2017, 5e-324)]
    want = account(rows, golden.STAKES)
    assert all(a[0] == a[1] + a[2] + a[4] - a[5] for a in want.values())
    stakes = spark.createDataFrame(golden.STAKES, golden.STAKES_SCHEMA)
    for tasks in (1, 7):
        rng.shuffle(rows)
        got = reconcile_investment_totals(spark.createDataFrame(rows, golden.INVESTMENTS_SCHEMA).repartition(tasks), stakes).collect()
        assert {r.year: [*r][1:] for r in got} == {year: [float(x) for x in figures] for year, figures in want.items()}
    assert reconcile_investment_totals(spark.createDataFrame([], golden.INVESTMENTS_SCHEMA), stakes).collect() == []


def test_exact_sums_skip_nulls(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), (None, 1e22), (None, -1e22), ("b", None)], "k string, v double")
    assert {r.k: float(r.v) for r in exact_sums(df, ["k"], ["v"]).collect()} == {"a": 0.3, None: 0.0, "b": 0.0}
