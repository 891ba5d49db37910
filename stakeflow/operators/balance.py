"""Reserves and production as balances: what a block held at the close of a year
and what it produced, from snapshots and reports that get restated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions.ownership import positive_measure
from stakeflow.operators.allocation import STAKES, StakeSchema, allocated_totals
from stakeflow.operators.marts import RESERVE_CATEGORY, positive_investments, reserve_category
from stakeflow.operators.quality import block_ownership_profile


def closing_reserves(reserves: DataFrame, category: str = RESERVE_CATEGORY) -> DataFrame:
    """bloque, year and petroleo_mmb: the last snapshot of each block and field
    in a year. A snapshot of 1 January closes the year before. Of snapshots of
    one day the last published counts, then the larger."""
    closed = F.year(F.date_sub("fecha", 1)).cast("bigint").alias("year")
    latest = F.max(F.struct("fecha", "fecha_publicacion", "petroleo_mmb")).alias("last")
    last = reserve_category(reserves, category).where("fecha is not null").groupBy("bloque", "campo", closed).agg(latest)
    return last.select("bloque", "year", "last.petroleo_mmb")


def latest_production(production: DataFrame) -> DataFrame:
    """fecha, bloque and aceite_mbd: of reports for the same month, block and
    field the last published, then the larger."""
    latest = F.max(F.struct("fecha_publicacion", "aceite_mbd")).alias("last")
    return production.groupBy("fecha", "bloque", "campo").agg(latest).select("fecha", "bloque", "last.aceite_mbd")


def produced_volume() -> Column:
    """Million barrels of a month, from its rate in thousand barrels a day."""
    return F.col("aceite_mbd") * F.dayofmonth(F.last_day("fecha")) / F.lit(1000.0)


def reserve_replacement_rate(
    reserves: DataFrame, production: DataFrame, stakes: DataFrame, category: str = RESERVE_CATEGORY, schema: StakeSchema = STAKES
) -> DataFrame:
    """Yearly oil reserve replacement rate per owner class.

    Reserves are the balance at the year's close, production what was produced
    in the year, both split by stake. ``replacement_rate = (reserves - reserves a
    year before + production) / production``: at 1 the production was exactly
    replaced. NULL without production or without a balance a year before."""

    def by_class(facts: DataFrame, name: str, measure: Column) -> DataFrame:
        return allocated_totals(facts, stakes, group_by={"year": F.col("year")}, measures={name: measure}, schema=schema)

    held = by_class(closing_reserves(reserves, category), "reserves", F.col("petroleo_mmb"))
    produced = latest_production(production).withColumn("year", F.year("fecha").cast("bigint"))
    produced = by_class(produced, "produced", produced_volume())
    before = held.select((F.col("year") + 1).alias("year"), "operator_class", F.col("reserves").alias("before"))
    joined = held.join(before, ["year", "operator_class"], "left").join(produced, ["year", "operator_class"], "left")
    change = F.col("reserves") - F.col("before")
    rate = F.when(F.col("produced") != 0, (change + F.col("produced")) / F.col("produced"))
    return joined.select(
        "year",
        "operator_class",
        F.round("reserves", 2).alias("oil_reserves_mmb"),
        F.round(change, 2).alias("reserve_change_mmb"),
        F.round("produced", 2).alias("oil_production_mmb"),
        F.round(rate, 3).alias("replacement_rate"),
    )


def investment_per_barrel_added(
    investments: DataFrame,
    reserves: DataFrame,
    production: DataFrame,
    stakes: DataFrame,
    first_year: int = 2015,
    last_year: int = 2024,
    schema: StakeSchema = STAKES,
) -> DataFrame:
    """What each owner class invested since ``first_year`` for every barrel of oil
    that it added to its reserves since then.

    Oil added is the change of the closing reserves since the year before
    ``first_year``, plus the oil produced meanwhile. One row per class and year with
    closing reserves; the price is NULL unless oil was added."""
    none = F.lit(None).cast("double")

    def by_class(facts: DataFrame, name: str, measure: Column) -> DataFrame:
        totals = allocated_totals(facts, stakes, group_by={"year": F.col("year")}, measures={name: measure}, schema=schema)
        others = [none.alias(c) for c in ("spent", "held", "produced") if c != name]
        return totals.select("year", "operator_class", name, *others, F.lit(name == "held").alias("closed"))

    spent = by_class(positive_investments(investments).withColumn("year", F.col("ano")), "spent", F.col("ejercido"))
    held = by_class(closing_reserves(reserves), "held", F.col("petroleo_mmb"))
    produced = by_class(latest_production(production).withColumn("year", F.year("fecha").cast("bigint")), "produced", produced_volume())
    # From here on there is one row per year and class.
    measures = [F.sum(c).alias(c) for c in ("spent", "held", "produced")]
    years = spent.unionByName(held).unionByName(produced).groupBy("year", "operator_class").agg(*measures, F.bool_or("closed").alias("closed"))
    years = years.where(F.col("year").between(first_year - 1, last_year))
    within = F.col("year") >= first_year
    until = Window.partitionBy("operator_class").orderBy("year")

    def since(measure: str) -> Column:
        return F.coalesce(F.sum(F.when(within, F.col(measure))).over(until), F.lit(0.0))

    before = F.max(F.when(~within, F.col("held"))).over(until)
    table = years.select(
        "year", "operator_class", "closed", since("spent").alias("invested_mmusd"), (F.col("held") - before + since("produced")).alias("oil_added_mmb")
    )
    price = F.when(positive_measure("oil_added_mmb"), F.col("invested_mmusd") / F.col("oil_added_mmb"))
    return table.where(within & F.col("closed")).select("year", "operator_class", "invested_mmusd", "oil_added_mmb", price.alias("usd_per_barrel"))


# The same result in plain SQL over the source tables.
INVESTMENT_PER_BARREL_ADDED_SQL = """
WITH holders AS (
    SELECT bloque, interes_de_participacion AS stake,
           CASE WHEN lower(trim(empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS class
    FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL
),
closing AS (
    SELECT bloque, year(fecha - INTERVAL 1 DAY) AS year, petroleo_mmb AS amount
    FROM reservas_detalle WHERE categoria = '2P' AND fecha IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bloque, campo, year(fecha - INTERVAL 1 DAY)
        ORDER BY fecha DESC, fecha_publicacion DESC NULLS LAST, petroleo_mmb DESC NULLS LAST) = 1
),
monthly AS (
    SELECT bloque, year(fecha) AS year, aceite_mbd * day(last_day(fecha)) / 1000 AS amount
    FROM produccion_detalle
    QUALIFY row_number() OVER (
        PARTITION BY fecha, bloque, campo ORDER BY fecha_publicacion DESC NULLS LAST, aceite_mbd DESC NULLS LAST) = 1
),
facts AS (
    SELECT 'spent' AS kind, bloque, ano AS year, ejercido AS amount FROM inversion_detalle WHERE ejercido > 0 AND NOT isnan(ejercido)
    UNION ALL SELECT 'held', * FROM closing
    UNION ALL SELECT 'produced', * FROM monthly
),
yearly AS (
    SELECT kind, year, coalesce(class, 'PEMEX') AS class, sum(amount * coalesce(stake, 1)) AS amount
    FROM facts LEFT JOIN holders USING (bloque) GROUP BY ALL
),
added AS (
    SELECT h.year, h.class,
           coalesce((SELECT sum(amount) FROM yearly s WHERE s.kind = 'spent' AND s.class = h.class AND s.year BETWEEN 2015 AND h.year), 0) AS invested,
           h.amount - (SELECT sum(amount) FROM yearly b WHERE b.kind = 'held' AND b.class = h.class AND b.year = 2014)
           + coalesce((SELECT sum(amount) FROM yearly p WHERE p.kind = 'produced' AND p.class = h.class AND p.year BETWEEN 2015 AND h.year), 0) AS oil
    FROM yearly h WHERE h.kind = 'held' AND h.year BETWEEN 2015 AND 2024
)
SELECT year, class AS operator_class, invested AS invested_mmusd, oil AS oil_added_mmb,
       CASE WHEN oil > 0 AND NOT isnan(oil) THEN invested / oil END AS usd_per_barrel
FROM added
"""


def block_year_panel(
    investments: DataFrame, reserves: DataFrame, production: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """Investment, closing oil reserves, oil produced and private stake of each
    block and year that has any of them, with the years that the reserves last
    and the spend per barrel. Missing measures stay NULL."""
    none = F.lit(None).cast("double")
    spent = positive_investments(investments).select("bloque", F.col("ano").alias("year"), F.col("ejercido").alias("spent"), none.alias("held"), none.alias("produced"))
    held = closing_reserves(reserves).select("bloque", "year", none.alias("spent"), F.col("petroleo_mmb").alias("held"), none.alias("produced"))
    year = F.year("fecha").cast("bigint").alias("year")
    produced = latest_production(production).select("bloque", year, none.alias("spent"), none.alias("held"), produced_volume().alias("produced"))
    rows = spent.unionByName(held).unionByName(produced).where("bloque is not null and year is not null")
    panel = rows.groupBy("bloque", "year").agg(*[F.sum(c).alias(c) for c in ("spent", "held", "produced")])
    private = block_ownership_profile(stakes, schema).select("bloque", "private_stake")
    volume = F.when(F.col("produced") != 0, F.col("produced"))
    return panel.join(private, "bloque", "left").select(
        "bloque",
        "year",
        F.col("spent").alias("invested_mmusd"),
        F.col("held").alias("oil_reserves_mmb"),
        F.col("produced").alias("oil_produced_mmb"),
        (F.col("held") / volume).alias("reserve_life_years"),
        (F.col("spent") / volume).alias("usd_per_barrel"),
        "private_stake",
    )


def production_decline_by_block(production: DataFrame, least_months: int = 12) -> DataFrame:
    """Exponential decline of each block's monthly oil rate, fitted by least
    squares on its logarithm, and the mean rate of the 12 months after the last
    month in the table. Months without a positive rate are left out; blocks with
    fewer than ``least_months`` others have no row."""
    month = (F.year("fecha") * 12 + F.month("fecha")).cast("bigint")
    last = production.agg(F.max(month).alias("last"))
    rates = latest_production(production).where("bloque is not null").groupBy("bloque", month.alias("month")).agg(F.sum("aceite_mbd").alias("rate"))
    # Months count from the last one, which keeps the sums of squares small.
    points = rates.where(positive_measure("rate")).crossJoin(F.broadcast(last)).select("bloque", (F.col("month") - F.col("last")).cast("double").alias("x"), F.log("rate").alias("y"))
    fits = points.groupBy("bloque").agg(F.count(F.lit(1)).alias("months"), F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"))
    ahead = sum((F.exp(F.col("a") + F.col("b") * m) for m in range(2, 13)), F.exp(F.col("a") + F.col("b"))) / 12
    return fits.where(F.col("months") >= least_months).select(
        "bloque", "months", (100 * (1 - F.exp(12 * F.col("b")))).alias("decline_pct_per_year"), ahead.alias("next_year_mbd")
    )


def investment_revision_history(investments: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """What each monthly refresh, at the start of a month, added to the investment
    of a year and owner class, and the total that it then showed. Rows without a
    publication time never enter."""
    day = F.to_date("fecha_publicacion")
    month = F.trunc(day, "month")
    on_time = F.col("fecha_publicacion") == month.cast("timestamp_ntz")
    refresh = F.when(on_time, month).otherwise(F.add_months(month, 1))
    dated = positive_investments(investments).where("fecha_publicacion is not null")
    added = allocated_totals(dated, stakes, group_by={"refresh_date": refresh, "year": F.col("ano")}, measures={"added": F.col("ejercido")}, schema=schema)
    before = Window.partitionBy("year", "operator_class").orderBy("refresh_date")
    return added.select(
        "refresh_date", "year", "operator_class", F.col("added").alias("added_mmusd"),
        F.sum("added").over(before).alias("total_mmusd"), (F.row_number().over(before) > 1).alias("revised"),
    )
