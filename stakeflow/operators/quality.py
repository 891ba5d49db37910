"""Checks and profiles of the stake and fact tables.

These make the data problems that silently change the marts visible: stakes
that do not add up to one, repeated holders, fact keys that match no stake,
untidy category labels, rows the investment mart drops and late or restated
rows. All are grouped aggregations (map-side combined) or joins against small
per-key summaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.ownership import is_state, owner_class, positive_measure
from stakeflow.functions.text import clean_name, normalized_key, sql_clean_name, sql_strip
from stakeflow.sources.tables import SOURCE_SCHEMAS
from stakeflow.sources.workbooks import cell_value
from stakeflow.operators.allocation import STAKES, StakeSchema, owned_blocks, valid_stakes
from stakeflow.operators.marts import RESERVE_CATEGORY, positive_investments

REPORT_FIRST_YEAR = 2015
REPORT_LAST_YEAR = 2024


def blocks_with_valid_stakes(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """Blocks with at least one non-NULL stake and how many such rows."""
    return owned_blocks(stakes, schema).select(schema.key, "valid_stakes")


BLOCKS_WITH_VALID_STAKES_SQL = """
SELECT bloque, count(*) AS valid_stakes FROM empresas_participantes
WHERE bloque IS NOT NULL AND interes_de_participacion IS NOT NULL GROUP BY bloque
"""


def classify_owners(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """One row per distinct company name (NULL one row) with its owner class
    and number of stake rows."""
    return stakes.groupBy(schema.company).agg(F.count(F.lit(1)).alias("stake_rows")).select(
        F.col(schema.company).alias("empresa"),
        owner_class(schema.company).alias("operator_class"),
        "stake_rows",
    )


CLASSIFY_OWNERS_SQL = """
SELECT empresa,
       CASE WHEN lower(trim(empresa)) LIKE '%pemex%' THEN 'PEMEX' ELSE 'Private company' END AS operator_class,
       count(*) AS stake_rows
FROM empresas_participantes GROUP BY empresa
"""


def validate_stake_sums(stakes: DataFrame, schema: StakeSchema = STAKES, tolerance: float = 1e-6) -> DataFrame:
    """Per non-NULL block: valid holders, their stake sum and a status of
    ``no_valid_stake``, ``ok`` (within ``tolerance`` of 1), ``under`` or
    ``over``. Repeated rows count twice."""
    w = F.col(schema.weight)
    per_block = stakes.where(F.col(schema.key).isNotNull()).groupBy(schema.key).agg(
        F.count(w).alias("holders"), F.sum(w).alias("stake_sum")
    )
    total = F.col("stake_sum")
    status = (
        F.when(F.col("holders") == 0, "no_valid_stake")
        .when(F.abs(total - F.lit(1.0)) <= tolerance, "ok")
        .when(total < 1.0, "under")
        .otherwise("over")
    )
    return per_block.select(schema.key, "holders", "stake_sum", status.alias("status"))


VALIDATE_STAKE_SUMS_SQL = """
SELECT bloque, count(interes_de_participacion) AS holders, sum(interes_de_participacion) AS stake_sum,
       CASE WHEN count(interes_de_participacion) = 0 THEN 'no_valid_stake'
            WHEN abs(sum(interes_de_participacion) - 1) <= 1e-6 THEN 'ok'
            WHEN sum(interes_de_participacion) < 1 THEN 'under' ELSE 'over' END AS status
FROM empresas_participantes WHERE bloque IS NOT NULL GROUP BY bloque
"""


def duplicate_stake_rows(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """(block, company) pairs listed more than once (NULL equal to NULL), with
    the number of copies and whether all copies are identical in every
    column. Distinct whole rows are counted first, so no group is collected."""
    key = [schema.key, schema.company]
    distinct_rows = stakes.groupBy(*stakes.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        distinct_rows.groupBy(*key)
        .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("__variants"))
        .where(F.col("copies") > 1)
        .select(
            F.col(schema.key).alias("bloque"),
            F.col(schema.company).alias("empresa"),
            F.col("copies").cast("bigint").alias("copies"),
            (F.col("__variants") == 1).alias("identical"),
        )
    )


DUPLICATE_STAKE_ROWS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM empresas_participantes GROUP BY ALL)
SELECT bloque, empresa, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM d GROUP BY bloque, empresa HAVING sum(n) > 1
"""


def unmatched_fact_keys(
    facts: Mapping[str, DataFrame], stakes: DataFrame, schema: StakeSchema = STAKES, fact_key: str = "bloque"
) -> DataFrame:
    """For each fact table, its non-NULL keys that equal no stake key byte for
    byte (any stake, NULL included), with the row count and the smallest stake
    key equal to it after trimming and lower-casing (``near_match``)."""
    stake_keys = stakes.where(F.col(schema.key).isNotNull()).select(F.col(schema.key).alias(fact_key)).distinct()
    near = stake_keys.groupBy(normalized_key(fact_key).alias("__norm")).agg(F.min(fact_key).alias("near_match"))
    parts = []
    for name, df in facts.items():
        counts = (
            df.where(F.col(fact_key).isNotNull())
            .groupBy(fact_key)
            .agg(F.count(F.lit(1)).alias("fact_rows"))
            .join(stake_keys, on=fact_key, how="left_anti")
        )
        parts.append(counts.select(F.lit(name).alias("source_table"), fact_key, "fact_rows"))
    unmatched = parts[0]
    for p in parts[1:]:
        unmatched = unmatched.unionByName(p)
    return (
        unmatched.withColumn("__norm", normalized_key(fact_key))
        .join(near, on="__norm", how="left")
        .select("source_table", F.col(fact_key).alias("bloque"), "fact_rows", "near_match")
    )


def quarantine_investment_rows(investments: DataFrame, measure: str = "ejercido") -> DataFrame:
    """Investment rows the mart drops, with the reason: ``null_spend`` (NULL or
    NaN), ``zero_spend`` or ``negative_spend``. Positive rows never appear."""
    m = F.col(measure)
    reason = (
        F.when(m.isNull() | F.isnan(m), "null_spend").when(m == 0, "zero_spend").when(m < 0, "negative_spend")
    )
    return investments.where(~F.coalesce(positive_measure(m), F.lit(False))).withColumn("reason", reason)


QUARANTINE_INVESTMENT_ROWS_SQL = """
SELECT *, CASE WHEN ejercido IS NULL OR isnan(ejercido) THEN 'null_spend'
               WHEN ejercido = 0 THEN 'zero_spend' ELSE 'negative_spend' END AS reason
FROM inversion_detalle WHERE ejercido IS NULL OR isnan(ejercido) OR ejercido <= 0
"""


def reserve_category_profile(reserves: DataFrame, category: str = RESERVE_CATEGORY) -> DataFrame:
    """Rows per category label as stored (byte for byte, NULL one row), and
    whether the label is the one the reserves mart keeps."""
    return reserves.groupBy("categoria").agg(F.count(F.lit(1)).alias("row_count")).select(
        "categoria", "row_count", F.coalesce(F.col("categoria") == category, F.lit(False)).alias("in_mart")
    )


RESERVE_CATEGORY_PROFILE_SQL = """
SELECT categoria, count(*) AS row_count, coalesce(categoria = '2P', false) AS in_mart
FROM reservas_detalle GROUP BY categoria
"""


def column_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): the table's row count and the column's
    NULL count (NaN and empty text are not NULL). One scan per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__total"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__null_{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_rows"))
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), F.col("__total").alias("total_rows"), F.inline(entries))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "total_rows", "null_rows")


def _fact_years(facts: Mapping[str, DataFrame]) -> DataFrame:
    """(source_table, year) per fact row: ``ano`` when present, else the year
    of ``fecha``."""
    parts = []
    for name, df in facts.items():
        year = F.col("ano") if "ano" in df.columns else F.year("fecha")
        parts.append(df.select(F.lit(name).alias("source_table"), year.cast("bigint").alias("year")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def year_coverage(
    facts: Mapping[str, DataFrame], first_year: int = REPORT_FIRST_YEAR, last_year: int = REPORT_LAST_YEAR
) -> DataFrame:
    """Rows per fact table and year (NULL its own group), flagging years
    outside the reporting period."""
    return (
        _fact_years(facts)
        .groupBy("source_table", "year")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("in_period", F.coalesce(F.col("year").between(first_year, last_year), F.lit(False)))
    )


YEAR_COVERAGE_SQL = """
WITH y AS (
    SELECT 'inversion_detalle' AS source_table, ano AS year FROM inversion_detalle
    UNION ALL SELECT 'reservas_detalle', CAST(year(fecha) AS BIGINT) FROM reservas_detalle
    UNION ALL SELECT 'produccion_detalle', CAST(year(fecha) AS BIGINT) FROM produccion_detalle
)
SELECT source_table, year, count(*) AS row_count, coalesce(year BETWEEN 2015 AND 2024, false) AS in_period
FROM y GROUP BY ALL
"""


def company_name_variants(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """Spellings of one company that clean to the same key (fold, drop
    punctuation, strip, spaces to ``_``, lower-case). Distinct spellings are
    found first, so only those are gathered per key."""
    spellings = (
        stakes.where(F.col(schema.company).isNotNull())
        .groupBy(clean_name(schema.company).alias("name_key"), F.col(schema.company).alias("__raw"))
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return (
        spellings.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("__rows").cast("bigint").alias("row_count"),
            F.sort_array(F.collect_list("__raw")).alias("variant_list"),
        )
        .where(F.col("variants") >= 2)
    )


def restated_production_rows(production: DataFrame) -> DataFrame:
    """(month, block, field) keys reported with at least two distinct
    (oil, gas) figure pairs (NULLs equal), with row count and first and last
    publication time."""
    key = ["fecha", "bloque", "campo"]
    versions = production.groupBy(*key, "aceite_mbd", "gas_mmpcd").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("fecha_publicacion").alias("__first"),
        F.max("fecha_publicacion").alias("__last"),
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("__rows").cast("bigint").alias("row_count"),
            F.min("__first").alias("first_published"),
            F.max("__last").alias("last_published"),
        )
        .where(F.col("versions") >= 2)
    )


RESTATED_PRODUCTION_ROWS_SQL = """
WITH v AS (
    SELECT fecha, bloque, campo, aceite_mbd, gas_mmpcd, count(*) AS n,
           min(fecha_publicacion) AS f, max(fecha_publicacion) AS l
    FROM produccion_detalle GROUP BY ALL
)
SELECT fecha, bloque, campo, count(*) AS versions, CAST(sum(n) AS BIGINT) AS row_count,
       min(f) AS first_published, max(l) AS last_published
FROM v GROUP BY fecha, bloque, campo HAVING count(*) >= 2
"""


def block_ownership_profile(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """Per owned block: valid holders, state and private stake, and ``mix``:
    ``state`` when every holder is the state company, ``private`` when none
    is, else ``mixed``."""
    state = is_state(schema.company)
    w = F.col(schema.weight)
    per_block = (
        valid_stakes(stakes, schema)
        .where(F.col(schema.key).isNotNull())
        .groupBy(schema.key)
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.coalesce(F.sum(F.when(state, w)), F.lit(0.0)).alias("state_stake"),
            F.coalesce(F.sum(F.when(~state, w)), F.lit(0.0)).alias("private_stake"),
            F.count(F.when(state, 1)).alias("__state_rows"),
        )
    )
    mix = (
        F.when(F.col("__state_rows") == F.col("holders"), "state")
        .when(F.col("__state_rows") == 0, "private")
        .otherwise("mixed")
    )
    return per_block.select(
        F.col(schema.key).alias("bloque"), "holders", "state_stake", "private_stake", mix.alias("mix")
    )


BLOCK_OWNERSHIP_PROFILE_SQL = """
WITH v AS (
    SELECT bloque, interes_de_participacion AS w, coalesce(lower(trim(empresa)) LIKE '%pemex%', false) AS st
    FROM empresas_participantes WHERE bloque IS NOT NULL AND interes_de_participacion IS NOT NULL
)
SELECT bloque, count(*) AS holders,
       coalesce(sum(CASE WHEN st THEN w END), 0.0) AS state_stake,
       coalesce(sum(CASE WHEN NOT st THEN w END), 0.0) AS private_stake,
       CASE WHEN bool_and(st) THEN 'state' WHEN NOT bool_or(st) THEN 'private' ELSE 'mixed' END AS mix
FROM v GROUP BY bloque
"""


def ownership_mix_summary(profile: DataFrame) -> DataFrame:
    """Blocks per ownership mix and their mean number of holders."""
    return profile.groupBy("mix").agg(
        F.count(F.lit(1)).alias("blocks"), F.avg("holders").alias("mean_holders")
    )


def blocks_without_investment(
    stakes: DataFrame, investments: DataFrame, schema: StakeSchema = STAKES
) -> DataFrame:
    """Owned blocks with no positive investment row under the exact same key."""
    owned = owned_blocks(stakes, schema).select(
        F.col(schema.key).alias("bloque"), F.col("valid_stakes").alias("holders")
    )
    # Distinct keys: a block with very many rows then sends one per task.
    invested = positive_investments(investments).select("bloque").distinct()
    return owned.join(invested, on="bloque", how="left_anti")


BLOCKS_WITHOUT_INVESTMENT_SQL = """
SELECT bloque, count(*) AS holders FROM empresas_participantes p
WHERE bloque IS NOT NULL AND interes_de_participacion IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inversion_detalle i
                  WHERE i.bloque = p.bloque AND i.ejercido > 0 AND NOT isnan(i.ejercido))
GROUP BY bloque
"""


def _month_end_of(year: F.Column, month: F.Column) -> F.Column:
    valid_month = month.between(1, 12)
    first = F.make_date(year.cast("int"), F.when(valid_month, month).otherwise(F.lit(12)).cast("int"), F.lit(1))
    return F.when(year.isNull(), F.lit(None).cast("date")).otherwise(
        F.when(valid_month, F.last_day(first)).otherwise(F.make_date(year.cast("int"), F.lit(12), F.lit(31)))
    )


def late_published_rows(facts: Mapping[str, DataFrame], lag_days: int = 365) -> DataFrame:
    """Per (fact table, year): rows considered and rows published more than
    ``lag_days`` after the end of the period they describe.

    Period end is the last day of (``ano``, ``mes``) for investment (31
    December when the month is missing or out of range), ``fecha`` for
    reserve snapshots and the last day of ``fecha``'s month for production.
    """
    parts = []
    for name, df in facts.items():
        if "ano" in df.columns:
            end = _month_end_of(F.col("ano"), F.col("mes"))
            year = F.col("ano")
        elif "categoria" in df.columns:
            end = F.col("fecha").cast("date")
            year = F.year("fecha")
        else:
            end = F.last_day(F.col("fecha").cast("date"))
            year = F.year("fecha")
        published = F.col("fecha_publicacion")
        published_type = df.schema["fecha_publicacion"].dataType.simpleString()
        limit = F.date_add(end, lag_days).cast(published_type)
        parts.append(
            df.select(
                F.lit(name).alias("source_table"),
                year.cast("bigint").alias("year"),
                end.alias("__end"),
                (published > limit).alias("__late"),
                published.alias("__published"),
            ).where(F.col("__end").isNotNull() & F.col("__published").isNotNull())
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("source_table", "year").agg(
        F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col("__late"), 1)).alias("late_rows")
    )


LATE_PUBLISHED_ROWS_SQL = """
WITH e AS (
    SELECT 'inversion_detalle' AS source_table, ano AS year,
           CASE WHEN ano IS NULL THEN NULL
                WHEN mes BETWEEN 1 AND 12 THEN last_day(make_date(CAST(ano AS INT), CAST(mes AS INT), 1))
                ELSE make_date(CAST(ano AS INT), 12, 31) END AS period_end, fecha_publicacion
    FROM inversion_detalle
    UNION ALL
    SELECT 'reservas_detalle', CAST(year(fecha) AS BIGINT), CAST(fecha AS DATE), fecha_publicacion FROM reservas_detalle
    UNION ALL
    SELECT 'produccion_detalle', CAST(year(fecha) AS BIGINT), last_day(fecha), fecha_publicacion FROM produccion_detalle
)
SELECT source_table, year, count(*) AS row_count,
       count(*) FILTER (WHERE fecha_publicacion > CAST(period_end AS TIMESTAMP) + INTERVAL 365 DAY) AS late_rows
FROM e WHERE period_end IS NOT NULL AND fecha_publicacion IS NOT NULL
GROUP BY ALL
"""


UNMATCHED_FACT_KEYS_SQL = """
WITH facts AS (
    SELECT 'inversion_detalle' AS source_table, bloque FROM inversion_detalle
    UNION ALL SELECT 'reservas_detalle', bloque FROM reservas_detalle
    UNION ALL SELECT 'produccion_detalle', bloque FROM produccion_detalle
),
keys AS (SELECT DISTINCT bloque FROM empresas_participantes WHERE bloque IS NOT NULL),
counts AS (
    SELECT source_table, bloque, count(*) AS fact_rows FROM facts
    WHERE bloque IS NOT NULL AND bloque NOT IN (SELECT bloque FROM keys)
    GROUP BY ALL
)
SELECT c.source_table, c.bloque, c.fact_rows,
       (SELECT min(k.bloque) FROM keys k WHERE lower(""" + sql_strip("k.bloque") + """) = lower(""" + sql_strip("c.bloque") + """)) AS near_match
FROM counts c
"""

COMPANY_NAME_VARIANTS_SQL = f"""
SELECT {sql_clean_name("empresa")} AS name_key, count(DISTINCT empresa) AS variants, count(*) AS row_count,
       list(DISTINCT empresa ORDER BY empresa) AS variant_list
FROM empresas_participantes WHERE empresa IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT empresa) >= 2
"""

OWNERSHIP_MIX_SUMMARY_SQL = f"""
SELECT mix, count(*) AS blocks, avg(holders) AS mean_holders
FROM ({BLOCK_OWNERSHIP_PROFILE_SQL}) GROUP BY mix
"""


def workbook_sheet_profile(cells: DataFrame) -> DataFrame:
    """Extent and health of every sheet, to notice a delivery that changed its
    shape: rows below the header, columns, stored cells, and of those the ones that
    read as missing and the ones that hold an error."""
    return cells.groupBy("file_name", "sheet_no", "sheet").agg(
        F.max("row_no").alias("n_rows"),
        (F.max("col_no") + 1).alias("n_columns"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(cell_value().isNull()).alias("n_missing"),
        F.count_if(F.col("value_type") == "e").alias("n_errors"),
    )


def _null_count_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) - count({c}) AS null_rows FROM {table}"
        for c in columns
    )


COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    _null_count_sql(t, [c.split()[0] for c in ddl.split(", ")]) for t, ddl in SOURCE_SCHEMAS.items()
)
