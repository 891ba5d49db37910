"""Report queries over the ownership marts: the data behind the investment
bars and reserve donuts, shares, year-over-year changes, running totals,
trend fits and rankings.

Marts hold one row per (year, owner class), so these run on tiny inputs;
rankings over companies or blocks use ``row_number() <= k``, which Spark
plans as a partial top-k per task before the shuffle (WindowGroupLimit).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions.ownership import PRIVATE_CLASS, STATE_CLASS, share_pct, year_label
from stakeflow.operators.allocation import STAKES, StakeSchema, allocated_totals
from stakeflow.operators.marts import INVESTMENT_BY_COMPANY_SQL, reserve_category

REPORT_FIRST_YEAR = 2015
REPORT_LAST_YEAR = 2024
DONUT_YEARS = ("2016", "2024")


def investment_trend(
    mart: DataFrame, first_year: int = REPORT_FIRST_YEAR, last_year: int = REPORT_LAST_YEAR
) -> DataFrame:
    """Yearly investment with one column per owner class (stacked bars); a
    class missing in a year is NULL, years without rows are absent."""
    m = F.col("total_investment_mmusd")
    return (
        mart.where(F.col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(
            F.max(F.when(F.col("operator_class") == STATE_CLASS, m)).alias("pemex_mmusd"),
            F.max(F.when(F.col("operator_class") == PRIVATE_CLASS, m)).alias("private_mmusd"),
        )
        .orderBy("year")
    )


def _reserve_shares_unrounded(mart: DataFrame) -> DataFrame:
    by_year = Window.partitionBy("year")
    oil, gas = F.col("total_oil_reserves"), F.col("total_gas_reserves")
    return mart.select(
        "year",
        "operator_class",
        share_pct(oil, F.sum(oil).over(by_year)).alias("oil_share_pct"),
        share_pct(gas, F.sum(gas).over(by_year)).alias("gas_share_pct"),
    )


def reserve_shares(mart: DataFrame, years: Sequence[str] = DONUT_YEARS) -> DataFrame:
    """Each class's percentage of oil and of gas reserves in the given years
    (donut charts), from the rounded mart values, rounded to 1 decimal."""
    shares = _reserve_shares_unrounded(mart.where(F.col("year").isin(list(years))))
    return shares.select(
        "year",
        "operator_class",
        F.round("oil_share_pct", 1).alias("oil_share_pct"),
        F.round("gas_share_pct", 1).alias("gas_share_pct"),
    )


def reserve_share_shift(mart: DataFrame, from_year: str = "2016", to_year: str = "2024") -> DataFrame:
    """How each class's oil and gas share moved between two years, in
    percentage points; rounding happens once, after the subtraction."""
    shares = _reserve_shares_unrounded(mart.where(F.col("year").isin(from_year, to_year)))

    def at(year: str, c: str) -> F.Column:
        return F.max(F.when(F.col("year") == year, F.col(c)))

    wide = shares.groupBy("operator_class").agg(
        at(from_year, "oil_share_pct").alias("oil_from"),
        at(to_year, "oil_share_pct").alias("oil_to"),
        at(from_year, "gas_share_pct").alias("gas_from"),
        at(to_year, "gas_share_pct").alias("gas_to"),
    )
    return wide.select(
        "operator_class",
        F.round("oil_from", 1).alias("oil_share_from"),
        F.round("oil_to", 1).alias("oil_share_to"),
        F.round(F.col("oil_to") - F.col("oil_from"), 1).alias("oil_shift_pts"),
        F.round("gas_from", 1).alias("gas_share_from"),
        F.round("gas_to", 1).alias("gas_share_to"),
        F.round(F.col("gas_to") - F.col("gas_from"), 1).alias("gas_shift_pts"),
    )


def reserve_share_shift_by_block(
    reserves: DataFrame, stakes: DataFrame, from_year: str = "2016", to_year: str = "2024", schema: StakeSchema = STAKES
) -> DataFrame:
    """How much each block moved the private share of 2P reserves between two
    years, in percentage points that add up to the whole shift.

    With private reserves p and all reserves t of a block, and the capitals for
    their totals, the shift P1/T1 - P0/T0 equals the sum over blocks of
    ((p1 - p0) - s (t1 - t0)) / mean(T0, T1), where s is the mean private share: a
    block counts by how much its change differs from one that keeps the shares. A
    block without change has 0. All are NULL if a total is 0."""
    dated = reserve_category(reserves).withColumn("year", year_label("fecha")).where(F.col("year").isin(from_year, to_year))
    split = allocated_totals(dated, stakes, {"block": "bloque", "year": "year"}, {"oil": "petroleo_mmb", "gas": "gas_mmmpc"}, schema=schema)
    private = F.col("operator_class") == PRIVATE_CLASS
    years = {"0": from_year, "1": to_year}
    sums = {}
    for measure in ("oil", "gas"):
        for n, year in years.items():
            in_year = F.when(F.col("year") == year, F.col(measure))
            sums[f"{measure}_t{n}"] = F.coalesce(F.sum(in_year), F.lit(0.0))
            sums[f"{measure}_p{n}"] = F.coalesce(F.sum(F.when(private, in_year)), F.lit(0.0))
    blocks = split.groupBy("block").agg(*[e.alias(n) for n, e in sums.items()])
    totals = blocks.agg(*[F.sum(n).alias(f"all_{n}") for n in sums])

    def points(m: str) -> F.Column:
        p0, p1, t0, t1 = (F.col(f"all_{m}_{n}") for n in ("p0", "p1", "t0", "t1"))
        change = {n: F.col(f"{m}_{n}1") - F.col(f"{m}_{n}0") for n in "pt"}
        share = (p0 / t0 + p1 / t1) / 2
        return F.when((t0 != 0) & (t1 != 0) & (t0 + t1 != 0), 100 * (change["p"] - share * change["t"]) / ((t0 + t1) / 2))

    # The totals are one row.
    return blocks.crossJoin(totals).select(F.col("block").alias("bloque"), points("oil").alias("oil_pts"), points("gas").alias("gas_pts"))


RESERVE_SHARE_SHIFT_BY_BLOCK_SQL = """
WITH valid AS (SELECT bloque, empresa, interes_de_participacion AS w FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL),
split AS (
    SELECT r.bloque, year(r.fecha) AS y, coalesce(v.w, 1.0) * r.petroleo_mmb AS oil, coalesce(v.w, 1.0) * r.gas_mmmpc AS gas,
           v.w IS NOT NULL AND coalesce(lower(trim(v.empresa)) NOT LIKE '%pemex%', true) AS private
    FROM reservas_detalle r LEFT JOIN valid v ON r.bloque = v.bloque
    WHERE r.categoria = '2P' AND year(r.fecha) IN (2016, 2024)
),
b AS (
    SELECT bloque, coalesce(sum(oil) FILTER (private AND y = 2016), 0) AS op0, coalesce(sum(oil) FILTER (private AND y = 2024), 0) AS op1,
           coalesce(sum(oil) FILTER (y = 2016), 0) AS ot0, coalesce(sum(oil) FILTER (y = 2024), 0) AS ot1,
           coalesce(sum(gas) FILTER (private AND y = 2016), 0) AS gp0, coalesce(sum(gas) FILTER (private AND y = 2024), 0) AS gp1,
           coalesce(sum(gas) FILTER (y = 2016), 0) AS gt0, coalesce(sum(gas) FILTER (y = 2024), 0) AS gt1
    FROM split GROUP BY bloque
),
s AS (
    SELECT nullif(sum(ot0), 0) AS o0, nullif(sum(ot1), 0) AS o1, nullif(sum(gt0), 0) AS g0, nullif(sum(gt1), 0) AS g1,
           sum(op0) AS po0, sum(op1) AS po1, sum(gp0) AS pg0, sum(gp1) AS pg1 FROM b
)
SELECT bloque, 100 * ((op1 - op0) - (po0 / o0 + po1 / o1) / 2 * (ot1 - ot0)) / nullif((o0 + o1) / 2, 0) AS oil_pts,
       100 * ((gp1 - gp0) - (pg0 / g0 + pg1 / g1) / 2 * (gt1 - gt0)) / nullif((g0 + g1) / 2, 0) AS gas_pts
FROM b, s
"""


def investment_shares_by_year(mart: DataFrame) -> DataFrame:
    """Each class's percentage of yearly investment (1 decimal)."""
    m = F.col("total_investment_mmusd")
    return mart.where(F.col("year").isNotNull()).select(
        "year",
        "operator_class",
        m.alias("total_investment_mmusd"),
        share_pct(m, F.sum(m).over(Window.partitionBy("year")), scale=1).alias("share_pct"),
    )


def investment_yoy_change(mart: DataFrame) -> DataFrame:
    """Change of each class's investment against the calendar year before
    (not the previous row), in million USD and percent."""
    cur = mart.where(F.col("year").isNotNull())
    prev = cur.select(
        (F.col("year") + 1).alias("year"), "operator_class", F.col("total_investment_mmusd").alias("prev_mmusd")
    )
    change = F.col("total_investment_mmusd") - F.col("prev_mmusd")
    return cur.join(prev, on=["year", "operator_class"], how="left").select(
        "year",
        "operator_class",
        "total_investment_mmusd",
        "prev_mmusd",
        F.round(change, 2).alias("change_mmusd"),
        F.round(F.when(F.col("prev_mmusd") != 0, F.lit(100.0) * change / F.col("prev_mmusd")), 1).alias("change_pct"),
    )


def cumulative_investment_by_class(mart: DataFrame) -> DataFrame:
    """Running total of each class's investment up to each year."""
    running = (
        Window.partitionBy("operator_class").orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return mart.where(F.col("year").isNotNull()).select(
        "year", "operator_class", F.round(F.sum("total_investment_mmusd").over(running), 2).alias("cumulative_mmusd")
    )


def reserve_change_by_class(mart: DataFrame) -> DataFrame:
    """Change of each class's oil and gas reserves against the calendar year
    before (year as 4-digit text)."""
    cur = mart.where(F.col("year").isNotNull())
    prev = cur.select(
        F.lpad((F.col("year").cast("int") + 1).cast("string"), 4, "0").alias("year"),
        "operator_class",
        F.col("total_oil_reserves").alias("prev_oil"),
        F.col("total_gas_reserves").alias("prev_gas"),
    )
    return cur.join(prev, on=["year", "operator_class"], how="left").select(
        "year",
        "operator_class",
        "prev_oil",
        F.round(F.col("total_oil_reserves") - F.col("prev_oil"), 2).alias("oil_change"),
        "prev_gas",
        F.round(F.col("total_gas_reserves") - F.col("prev_gas"), 2).alias("gas_change"),
    )


def _private_investment_share(inv_mart: DataFrame) -> DataFrame:
    """(year, x): unrounded private share of yearly investment; absent when
    the private row is missing or the year total is zero."""
    m = F.col("total_investment_mmusd")
    return (
        inv_mart.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum(m).alias("__total"), F.max(F.when(F.col("operator_class") == PRIVATE_CLASS, m)).alias("__private"))
        .select(F.col("year").cast("bigint").alias("year"), share_pct(F.col("__private"), F.col("__total")).alias("x"))
        .where(F.col("x").isNotNull())
    )


def investment_reserve_lag_correlation(
    inv_mart: DataFrame,
    reserves_mart: DataFrame,
    first_year: int = REPORT_FIRST_YEAR,
    last_year: int = REPORT_LAST_YEAR - 1,
) -> DataFrame:
    """Pearson correlation between the private share of investment in year y
    and the change of the private oil reserve share from y to y + 1."""
    x = _private_investment_share(inv_mart)
    s = (
        _reserve_shares_unrounded(reserves_mart.where(F.col("year").isNotNull()))
        .where((F.col("operator_class") == PRIVATE_CLASS) & F.col("oil_share_pct").isNotNull())
        .select(F.col("year").cast("bigint").alias("year"), F.col("oil_share_pct").alias("s"))
    )
    nxt = s.select((F.col("year") - 1).alias("year"), F.col("s").alias("s_next"))
    points = (
        x.join(s, "year")
        .join(nxt, "year")
        .where(F.col("year").between(first_year, last_year))
        .select("x", (F.col("s_next") - F.col("s")).alias("d"))
    )
    stats = points.agg(
        F.count(F.lit(1)).alias("n_years"),
        F.corr("x", "d").alias("__corr"),
        F.var_pop("x").alias("__vx"),
        F.var_pop("d").alias("__vd"),
    )
    valid = (F.col("n_years") >= 3) & (F.col("__vx") > 0) & (F.col("__vd") > 0)
    return stats.select("n_years", F.when(valid, F.col("__corr")).alias("correlation"))


def private_share_trend(
    inv_mart: DataFrame, first_year: int = REPORT_FIRST_YEAR, last_year: int = REPORT_LAST_YEAR
) -> DataFrame:
    """Least-squares line through the private share of yearly investment,
    with its value at the last year and projected one year ahead."""
    m = F.col("total_investment_mmusd")
    points = (
        inv_mart.where(F.col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(
            F.sum(m).alias("__total"),
            F.coalesce(F.sum(F.when(F.col("operator_class") == PRIVATE_CLASS, m)), F.lit(0.0)).alias("__private"),
        )
        .where(F.col("__total") != 0)
        .select(F.col("year").cast("double").alias("x"), (F.lit(100.0) * F.col("__private") / F.col("__total")).alias("y"))
    )
    stats = points.agg(
        F.count(F.lit(1)).alias("n_years"),
        F.covar_pop("x", "y").alias("__cxy"),
        F.var_pop("x").alias("__vx"),
        F.var_pop("y").alias("__vy"),
        F.avg("x").alias("__mx"),
        F.avg("y").alias("__my"),
    )
    enough = (F.col("n_years") >= 2) & (F.col("__vx") > 0)
    slope = F.when(enough, F.col("__cxy") / F.col("__vx"))
    intercept = F.col("__my") - slope * F.col("__mx")
    r2 = F.when(enough & (F.col("__vy") > 0), F.col("__cxy") * F.col("__cxy") / (F.col("__vx") * F.col("__vy")))
    return stats.select(
        "n_years",
        slope.alias("slope_pts_per_year"),
        (intercept + slope * F.lit(float(last_year))).alias("fitted_2024"),
        (intercept + slope * F.lit(float(last_year + 1))).alias("forecast_2025"),
        r2.alias("r_squared"),
    )


def top_blocks_by_reserves(reserves: DataFrame, k: int = 10, category: str = "2P") -> DataFrame:
    """The ``k`` blocks with the largest oil reserves of ``category`` in each
    year; ties go to the smaller block id."""
    per_block = (
        reserve_category(reserves, category)
        .where(F.col("fecha").isNotNull() & F.col("bloque").isNotNull())
        .groupBy(year_label("fecha").alias("year"), "bloque")
        .agg(F.sum("petroleo_mmb").alias("oil_mmb"))
        .where(F.col("oil_mmb").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("oil_mmb"), F.asc("bloque")))
    return (
        per_block.withColumn("rank_no", rank)
        .where(F.col("rank_no") <= k)
        .select("year", F.col("rank_no").cast("bigint").alias("rank_no"), "bloque", "oil_mmb")
    )


TOP_BLOCKS_BY_RESERVES_SQL = """
WITH b AS (
    SELECT strftime(CAST(fecha AS DATE), '%Y') AS year, bloque, sum(petroleo_mmb) AS oil_mmb
    FROM reservas_detalle WHERE categoria = '2P' AND fecha IS NOT NULL AND bloque IS NOT NULL
    GROUP BY ALL HAVING sum(petroleo_mmb) IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY oil_mmb DESC, bloque) AS rank_no FROM b)
SELECT year, CAST(rank_no AS BIGINT) AS rank_no, bloque, oil_mmb FROM r WHERE rank_no <= 10
"""


def top_private_investors(by_company: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` private companies with the largest allocated investment in
    each year, ties to the smaller name."""
    rows = by_company.where(
        (F.col("operator_class") == PRIVATE_CLASS) & F.col("company").isNotNull() & F.col("year").isNotNull()
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_mmusd"), F.asc("company")))
    return (
        rows.withColumn("rank_no", rank)
        .where(F.col("rank_no") <= k)
        .select("year", F.col("rank_no").cast("bigint").alias("rank_no"), "company", "total_mmusd")
    )


TOP_PRIVATE_INVESTORS_SQL = f"""
WITH c AS ({INVESTMENT_BY_COMPANY_SQL}),
r AS (
    SELECT year, company, total_mmusd,
           row_number() OVER (PARTITION BY year ORDER BY total_mmusd DESC, company) AS rank_no
    FROM c WHERE operator_class = 'Private company' AND company IS NOT NULL AND year IS NOT NULL
)
SELECT year, CAST(rank_no AS BIGINT) AS rank_no, company, total_mmusd FROM r WHERE rank_no <= 10
"""
