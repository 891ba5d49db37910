"""Ownership marts: yearly measures split between the state company and
private companies by stake, with unowned blocks given wholly to the state
company.

Each mart is a function of DataFrames. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their source names; the
tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.ownership import positive_measure, round_total, year_label
from stakeflow.functions.text import ascii_fold, strip_whitespace
from stakeflow.operators.allocation import STAKES, StakeSchema, allocate_rows, allocated_totals

RESERVE_CATEGORY = "2P"


def positive_investments(investments: DataFrame, measure: str = "ejercido") -> DataFrame:
    """Investment rows with spend not NULL, not NaN and above zero."""
    return investments.where(positive_measure(measure))


def reserve_category(reserves: DataFrame, category: str = RESERVE_CATEGORY) -> DataFrame:
    """Reserve rows of one category, compared exactly (``2p`` and `` 2P`` are
    other categories)."""
    return reserves.where(F.col("categoria") == F.lit(category))


def sorted_mart(mart: DataFrame) -> DataFrame:
    """Rows of a mart by year (NULL first), then class. A mart has one row per
    (year, owner class), so the finished rows are moved into one partition
    and sorted there, which avoids the sampling pass of a global range sort
    while the aggregation before it keeps all its tasks."""
    return mart.repartition(1).sortWithinPartitions("year", "operator_class")


def side_by_side(marts: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of both ownership marts in one frame: ``mart`` (its name), ``year``
    as text, the class, and the totals, NULL where a mart has no such total."""
    parts = [part.withColumns({"mart": F.lit(name), "year": F.col("year").cast("string")}) for name, part in marts.items()]
    stacked = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select("mart", "year", "operator_class", "total_investment_mmusd", "total_oil_reserves", "total_gas_reserves")


def company_name(c: str = "empresa"):
    """Company as reported: folded to ASCII and stripped, case kept."""
    return strip_whitespace(ascii_fold(c))


def investments_by_participation(
    investments: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """Yearly positive investment by owner class (flagship mart).

    Columns: ``year`` (type of ``ano``), ``operator_class``,
    ``total_investment_mmusd`` rounded once to 2 decimals. Sorted by year
    (NULL first) then class."""
    totals = allocated_totals(
        positive_investments(investments),
        stakes,
        group_by={"year": F.col("ano")},
        measures={"total": F.col("ejercido")},
        schema=schema,
    )
    return sorted_mart(totals.select("year", "operator_class", round_total("total").alias("total_investment_mmusd")))


def reserves_by_participation(
    reserves: DataFrame,
    stakes: DataFrame,
    category: str = RESERVE_CATEGORY,
    schema: StakeSchema = STAKES,
) -> DataFrame:
    """Yearly reserves of one category (2P by default) by owner class.

    ``year`` is the calendar year of ``fecha`` as 4-digit text. Oil and gas
    sum separately, skipping NULLs (NULL for a group with only NULLs), and are
    rounded once. No sign filter: every snapshot of a year adds up."""
    totals = allocated_totals(
        reserve_category(reserves, category),
        stakes,
        group_by={"year": year_label("fecha")},
        measures={"oil": F.col("petroleo_mmb"), "gas": F.col("gas_mmmpc")},
        schema=schema,
    )
    return sorted_mart(
        totals.select(
            "year",
            "operator_class",
            round_total("oil").alias("total_oil_reserves"),
            round_total("gas").alias("total_gas_reserves"),
        )
    )


def reserves_all_categories_by_participation(
    reserves: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """The reserves mart for every category label as stored, with
    ``categoria`` as an extra group column (byte for byte, NULL its own)."""
    totals = allocated_totals(
        reserves,
        stakes,
        group_by={"year": year_label("fecha"), "categoria": F.col("categoria")},
        measures={"oil": F.col("petroleo_mmb"), "gas": F.col("gas_mmmpc")},
        schema=schema,
    )
    return totals.select(
        "year",
        "categoria",
        "operator_class",
        round_total("oil").alias("total_oil_reserves"),
        round_total("gas").alias("total_gas_reserves"),
    )


RESERVES_ALL_CATEGORIES_BY_PARTICIPATION_SQL = """
WITH valid AS (
    SELECT bloque, empresa, interes_de_participacion AS w FROM empresas_participantes
    WHERE interes_de_participacion IS NOT NULL
),
split AS (
    SELECT strftime(CAST(r.fecha AS DATE), '%Y') AS year, r.categoria,
           CASE WHEN v.w IS NULL THEN 'PEMEX'
                WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
           r.petroleo_mmb * coalesce(v.w, 1.0) AS oil, r.gas_mmmpc * coalesce(v.w, 1.0) AS gas
    FROM reservas_detalle r LEFT JOIN valid v ON r.bloque = v.bloque
)
SELECT year, categoria, operator_class, round(sum(oil), 2) AS total_oil_reserves, round(sum(gas), 2) AS total_gas_reserves
FROM split GROUP BY ALL
"""


def production_by_participation(
    production: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """Yearly oil and gas production by owner class; every row counts,
    restatements and repeats included. ``year`` is the calendar year of
    ``fecha`` (bigint); sums are rounded once to 2 decimals."""
    totals = allocated_totals(
        production,
        stakes,
        group_by={"year": F.year("fecha").cast("bigint")},
        measures={"oil": F.col("aceite_mbd"), "gas": F.col("gas_mmpcd")},
        schema=schema,
    )
    return totals.select(
        "year",
        "operator_class",
        round_total("oil").alias("oil_mbd_sum"),
        round_total("gas").alias("gas_mmpcd_sum"),
    )


PRODUCTION_BY_PARTICIPATION_SQL = """
WITH valid AS (
    SELECT bloque, empresa, interes_de_participacion AS w FROM empresas_participantes
    WHERE interes_de_participacion IS NOT NULL
),
split AS (
    SELECT CAST(year(p.fecha) AS BIGINT) AS year,
           CASE WHEN v.w IS NULL THEN 'PEMEX'
                WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
           p.aceite_mbd * coalesce(v.w, 1.0) AS oil, p.gas_mmpcd * coalesce(v.w, 1.0) AS gas
    FROM produccion_detalle p LEFT JOIN valid v ON p.bloque = v.bloque
)
SELECT year, operator_class, round(sum(oil), 2) AS oil_mbd_sum, round(sum(gas), 2) AS gas_mmpcd_sum
FROM split GROUP BY ALL
"""


def allocate_investment_by_stake(
    investments: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """Row-level allocation of positive investment: one row per (investment
    row, valid stake), or one row with NULL company and stake holding the
    whole spend for the state company. Bag semantics; repeats each count."""
    rows = allocate_rows(
        positive_investments(investments),
        stakes,
        measures={"allocated_mmusd": "ejercido"},
        keep={"bloque": "bloque", "year": "ano"},
        schema=schema,
    )
    return rows.select(
        "bloque", "year", F.col(schema.company).alias("empresa"), "operator_class", "stake", "allocated_mmusd"
    )


ALLOCATE_INVESTMENT_BY_STAKE_SQL = """
WITH f AS (
    SELECT bloque, ano, ejercido FROM inversion_detalle WHERE ejercido > 0 AND NOT isnan(ejercido)
),
v AS (SELECT * FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL)
SELECT f.bloque, f.ano AS year, v.empresa,
       CASE WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
       v.interes_de_participacion AS stake, f.ejercido * v.interes_de_participacion AS allocated_mmusd
FROM f JOIN v ON f.bloque = v.bloque
UNION ALL
SELECT f.bloque, f.ano, NULL, 'PEMEX', NULL, f.ejercido
FROM f WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.bloque = f.bloque)
"""


def investment_by_company(
    investments: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """Positive investment allocated to each holding company per year.

    ``company`` is the holder's name folded to ASCII and stripped; fallback
    rows (unowned blocks) have a NULL company and the state class.
    ``total_mmusd`` is unrounded; ``row_count`` counts allocation rows."""
    return allocated_totals(
        positive_investments(investments),
        stakes,
        group_by={"year": F.col("ano")},
        measures={"total_mmusd": F.col("ejercido")},
        stake_group={"company": company_name(schema.company)},
        schema=schema,
        row_count="row_count",
    ).select("year", "company", "operator_class", "total_mmusd", "row_count")


INVESTMENT_BY_COMPANY_SQL = """
WITH f AS (
    SELECT bloque, ano, ejercido FROM inversion_detalle WHERE ejercido > 0 AND NOT isnan(ejercido)
),
v AS (SELECT * FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL),
a AS (
    SELECT f.ano AS year,
           regexp_replace(strip_accents(replace(replace(v.empresa, 'ß', 'ss'), chr(160), ' ')), '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g') AS company,
           CASE WHEN v.interes_de_participacion IS NULL THEN 'PEMEX'
                WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
           f.ejercido * coalesce(v.interes_de_participacion, 1.0) AS amount
    FROM f LEFT JOIN v ON f.bloque = v.bloque
)
SELECT year, company, operator_class, sum(amount) AS total_mmusd, count(*) AS row_count
FROM a GROUP BY ALL
"""


def reserves_by_company(
    reserves: DataFrame,
    stakes: DataFrame,
    category: str = RESERVE_CATEGORY,
    schema: StakeSchema = STAKES,
) -> DataFrame:
    """Reserves of one category allocated to each holding company per year
    (year as text); unrounded sums, unowned blocks on a NULL company."""
    return allocated_totals(
        reserve_category(reserves, category),
        stakes,
        group_by={"year": year_label("fecha")},
        measures={"oil_mmb": F.col("petroleo_mmb"), "gas_mmmpc": F.col("gas_mmmpc")},
        stake_group={"company": company_name(schema.company)},
        schema=schema,
    ).select("year", "company", "operator_class", "oil_mmb", "gas_mmmpc")


RESERVES_BY_COMPANY_SQL = """
WITH r AS (SELECT * FROM reservas_detalle WHERE categoria = '2P'),
v AS (SELECT * FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL),
a AS (
    SELECT strftime(CAST(r.fecha AS DATE), '%Y') AS year,
           regexp_replace(strip_accents(replace(replace(v.empresa, 'ß', 'ss'), chr(160), ' ')), '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g') AS company,
           CASE WHEN v.interes_de_participacion IS NULL THEN 'PEMEX'
                WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
           r.petroleo_mmb * coalesce(v.interes_de_participacion, 1.0) AS oil,
           r.gas_mmmpc * coalesce(v.interes_de_participacion, 1.0) AS gas
    FROM r LEFT JOIN v ON r.bloque = v.bloque
)
SELECT year, company, operator_class, sum(oil) AS oil_mmb, sum(gas) AS gas_mmmpc
FROM a GROUP BY ALL
"""


def investment_by_block_year(investments: DataFrame) -> DataFrame:
    """Positive investment per (block, year) before any ownership split."""
    return (
        positive_investments(investments)
        .groupBy("bloque", F.col("ano").alias("year"))
        .agg(round_total(F.sum("ejercido")).alias("total_mmusd"), F.count(F.lit(1)).alias("row_count"))
    )


INVESTMENT_BY_BLOCK_YEAR_SQL = """
SELECT bloque, ano AS year, round(sum(ejercido), 2) AS total_mmusd, count(*) AS row_count
FROM inversion_detalle WHERE ejercido > 0 AND NOT isnan(ejercido)
GROUP BY bloque, ano
"""


def activity_label(c: str = "actividad"):
    """Activity folded to ASCII, stripped and lower-cased, so 'Exploración',
    'exploracion' and 'Desarrollo ' group together."""
    return F.lower(strip_whitespace(ascii_fold(c)))


def investment_by_activity_and_class(
    investments: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """The investment mart with the cleaned activity as an extra group."""
    totals = allocated_totals(
        positive_investments(investments),
        stakes,
        group_by={"year": F.col("ano"), "activity": activity_label("actividad")},
        measures={"total": F.col("ejercido")},
        schema=schema,
    )
    return totals.select("year", "activity", "operator_class", round_total("total").alias("total_mmusd"))


INVESTMENT_BY_ACTIVITY_AND_CLASS_SQL = """
WITH f AS (
    SELECT bloque, ano, lower(regexp_replace(strip_accents(replace(replace(actividad, 'ß', 'ss'), chr(160), ' ')),
                                             '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g')) AS activity, ejercido
    FROM inversion_detalle WHERE ejercido > 0 AND NOT isnan(ejercido)
),
v AS (SELECT * FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL),
a AS (
    SELECT f.ano AS year, f.activity,
           CASE WHEN v.interes_de_participacion IS NULL THEN 'PEMEX'
                WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
           f.ejercido * coalesce(v.interes_de_participacion, 1.0) AS amount
    FROM f LEFT JOIN v ON f.bloque = v.bloque
)
SELECT year, activity, operator_class, round(sum(amount), 2) AS total_mmusd FROM a GROUP BY ALL
"""


def production_by_company(production: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """Yearly oil and gas production allocated by stake to each holding
    company (folded and stripped name); unowned blocks on a NULL company of
    the state class. Unrounded sums, NULL when a group has only NULLs."""
    return allocated_totals(
        production,
        stakes,
        group_by={"year": F.year("fecha").cast("bigint")},
        measures={"oil_mbd_sum": F.col("aceite_mbd"), "gas_mmpcd_sum": F.col("gas_mmpcd")},
        stake_group={"company": company_name(schema.company)},
        schema=schema,
    ).select("year", "company", "operator_class", "oil_mbd_sum", "gas_mmpcd_sum")


PRODUCTION_BY_COMPANY_SQL = """
WITH v AS (SELECT * FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL),
a AS (
    SELECT CAST(year(p.fecha) AS BIGINT) AS year,
           regexp_replace(strip_accents(replace(replace(v.empresa, 'ß', 'ss'), chr(160), ' ')), '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g') AS company,
           CASE WHEN v.interes_de_participacion IS NULL THEN 'PEMEX'
                WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
           p.aceite_mbd * coalesce(v.interes_de_participacion, 1.0) AS oil,
           p.gas_mmpcd * coalesce(v.interes_de_participacion, 1.0) AS gas
    FROM produccion_detalle p LEFT JOIN v ON p.bloque = v.bloque
)
SELECT year, company, operator_class, sum(oil) AS oil_mbd_sum, sum(gas) AS gas_mmpcd_sum FROM a GROUP BY ALL
"""


def budget_execution_by_class(investments: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """How much of its approved budget each owner class spent, per year.

    All rows are split by stake like the investment mart (unowned blocks to the
    state class). ``approved_mmusd`` sums the allocated budget and
    ``spent_mmusd`` the allocated spend, each over all rows that have it, so
    that reversals are netted; both are rounded to 2 decimals.
    ``execution_pct = 100 x spent / approved`` (unrounded sums), 1 decimal."""
    approved, spent = (F.when(~F.isnan(c), F.col(c)) for c in ("aprobado", "ejercido"))
    totals = allocated_totals(
        investments,
        stakes,
        group_by={"year": F.col("ano")},
        measures={"approved": approved, "spent": spent},
        schema=schema,
    )
    return totals.select(
        "year",
        "operator_class",
        round_total("approved").alias("approved_mmusd"),
        round_total("spent").alias("spent_mmusd"),
        F.round(F.when(F.col("approved") != 0, F.lit(100.0) * F.col("spent") / F.col("approved")), 1).alias(
            "execution_pct"
        ),
    )


BUDGET_EXECUTION_BY_CLASS_SQL = """
WITH f AS (
    SELECT bloque, ano, CASE WHEN NOT isnan(aprobado) THEN aprobado END AS aprobado,
           CASE WHEN NOT isnan(ejercido) THEN ejercido END AS ejercido
    FROM inversion_detalle
),
v AS (SELECT * FROM empresas_participantes WHERE interes_de_participacion IS NOT NULL),
a AS (
    SELECT f.ano AS year,
           CASE WHEN v.interes_de_participacion IS NULL THEN 'PEMEX'
                WHEN lower(trim(v.empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
           f.aprobado * coalesce(v.interes_de_participacion, 1.0) AS approved,
           f.ejercido * coalesce(v.interes_de_participacion, 1.0) AS spent
    FROM f LEFT JOIN v ON f.bloque = v.bloque
)
SELECT year, operator_class, round(sum(approved), 2) AS approved_mmusd, round(sum(spent), 2) AS spent_mmusd,
       round(CASE WHEN sum(approved) <> 0 THEN 100 * sum(spent) / sum(approved) END, 1) AS execution_pct
FROM a GROUP BY ALL
"""
