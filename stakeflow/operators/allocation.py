"""Weighted allocation of fact measures to the stake holders of each block.

A fact row (investment, reserves, production) belongs to a block. A block is
*owned* when it has at least one valid stake, i.e. a stake row whose weight is
not NULL (a zero stake counts). A fact of an owned block is split among the
block's valid stakes, ``measure x stake`` each; a fact of any other block,
including a NULL or misspelt key, goes whole to the state company. Stakes are
used as they are: never rescaled, never deduplicated.

Two physical forms are offered:

* ``allocate_rows`` keeps one output row per (fact, stake) pair. It is a single
  left outer join of the facts with the valid stakes, so the facts are scanned
  once; an unmatched fact keeps a NULL weight, which marks the fallback.
* ``allocated_totals`` returns grouped sums. It first aggregates the facts per
  (block, group) -- a map-side partial aggregate, so a block holding a third
  of all rows shrinks to one row per task before any shuffle -- and joins the
  small result with the valid stake rows. ``sum_i(e_i) * s_j`` summed over
  the stakes equals ``sum(e_i * s_j)``, so only the order of floating-point
  additions changes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.ownership import STATE_CLASS, owner_class, weighted


@dataclass(frozen=True)
class StakeSchema:
    """Column names of a stake table (block, holder, weight)."""

    key: str = "bloque"
    company: str = "empresa"
    weight: str = "interes_de_participacion"


STAKES = StakeSchema()

_KEY = "__block"
_W = "__weight"
_F = "__facts"


def valid_stakes(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """Stake rows whose weight is not NULL; no range check, repeats kept."""
    return stakes.where(F.col(schema.weight).isNotNull())


def owned_blocks(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """One row per non-NULL block with at least one valid stake, with the number
    of valid stake rows (``valid_stakes``), repeats included."""
    return (
        valid_stakes(stakes, schema)
        .where(F.col(schema.key).isNotNull())
        .groupBy(schema.key)
        .agg(F.count(F.lit(1)).alias("valid_stakes"))
    )


def _by_owned_block(facts: DataFrame, stakes: DataFrame, schema: StakeSchema, fact_key: str, how: str) -> DataFrame:
    # The stake rows stay as they are: a semi or anti join needs no distinct
    # keys, and without them adaptive execution can split a block that holds a
    # large share of all facts.
    keys = valid_stakes(stakes, schema).select(F.col(schema.key).alias(_KEY))
    return facts.join(keys, facts[fact_key] == keys[_KEY], how)


def facts_with_owners(
    facts: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES, fact_key: str = "bloque"
) -> DataFrame:
    """Fact rows whose key equals, byte for byte, a block with a valid stake.
    A semi join: each fact appears once however many holders its block has."""
    return _by_owned_block(facts, stakes, schema, fact_key, "left_semi")


def facts_without_owners(
    facts: DataFrame, stakes: DataFrame, schema: StakeSchema = STAKES, fact_key: str = "bloque"
) -> DataFrame:
    """Fact rows with no valid stake under their exact key, NULL keys included.
    An anti join (NOT EXISTS), so a NULL key is kept rather than dropped."""
    return _by_owned_block(facts, stakes, schema, fact_key, "left_anti")


def allocate_rows(
    facts: DataFrame,
    stakes: DataFrame,
    measures: Mapping[str, Column | str],
    keep: Mapping[str, Column | str],
    schema: StakeSchema = STAKES,
    fact_key: str = "bloque",
    default_class: str = STATE_CLASS,
) -> DataFrame:
    """One row per (fact, valid stake), or one fallback row for a fact whose
    block has no valid stake.

    Output columns: ``keep`` (fact-side expressions), ``empresa``,
    ``operator_class``, ``stake`` and each measure times the stake. Fallback
    rows have NULL company and stake, the whole measure and ``default_class``.
    """
    stake_side = valid_stakes(stakes, schema).select(
        F.col(schema.key).alias(_KEY),
        F.col(schema.company).alias("__company"),
        F.col(schema.weight).cast("double").alias(_W),
        owner_class(schema.company).alias("__class"),
    )
    fact_side = facts.select(
        F.col(fact_key).alias(_KEY),
        *[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in keep.items()],
        *[(F.col(e) if isinstance(e, str) else e).alias(f"__m_{n}") for n, e in measures.items()],
    )
    joined = fact_side.join(stake_side, on=_KEY, how="left")
    weight = F.col(_W)
    return joined.select(
        *keep.keys(),
        F.col("__company").alias(schema.company),
        F.when(weight.isNull(), F.lit(default_class)).otherwise(F.col("__class")).alias("operator_class"),
        weight.alias("stake"),
        *[weighted(f"__m_{n}", weight).alias(n) for n in measures],
    )


def allocated_totals(
    facts: DataFrame,
    stakes: DataFrame,
    group_by: Mapping[str, Column | str],
    measures: Mapping[str, Column | str],
    stake_group: Mapping[str, Column | str] | None = None,
    schema: StakeSchema = STAKES,
    fact_key: str = "bloque",
    default_class: str = STATE_CLASS,
    row_count: str | None = None,
) -> DataFrame:
    """Sums of measures allocated by stake, grouped by fact-side ``group_by``
    columns, ``operator_class`` and optional stake-side ``stake_group`` columns
    (for example a cleaned company name).

    Each measure sums skipping NULLs and is NULL for a group with only NULLs.
    ``row_count``, when given, names a column counting allocation rows, that
    is (fact, stake) pairs plus fallback facts. Fallback rows have NULL
    ``stake_group`` values and ``default_class``.
    """
    stake_group = dict(stake_group or {})

    def as_col(e: Column | str) -> Column:
        return F.col(e) if isinstance(e, str) else e

    fact_part = facts.groupBy(
        F.col(fact_key).alias(_KEY), *[as_col(e).alias(n) for n, e in group_by.items()]
    ).agg(
        *[F.sum(as_col(e)).alias(n) for n, e in measures.items()],
        F.count(F.lit(1)).alias(_F),
    )
    stake_part = valid_stakes(stakes, schema).select(
        F.col(schema.key).alias(_KEY),
        owner_class(schema.company).alias("operator_class"),
        *[as_col(e).alias(n) for n, e in stake_group.items()],
        F.col(schema.weight).cast("double").alias(_W),
    )
    # Each (block, group) fact sum meets each valid stake row of its block:
    # the join output has (block, group) x holders rows, however many facts.
    joined = fact_part.join(stake_part, on=_KEY, how="left")
    weight = F.col(_W)
    allocated = joined.select(
        *group_by.keys(),
        F.when(weight.isNull(), F.lit(default_class)).otherwise(F.col("operator_class")).alias("operator_class"),
        *stake_group.keys(),
        *[weighted(n, weight).alias(n) for n in measures],
        F.col(_F),
    )
    aggs = [F.sum(n).alias(n) for n in measures]
    if row_count:
        aggs.append(F.sum(_F).cast("bigint").alias(row_count))
    return allocated.groupBy(*group_by.keys(), "operator_class", *stake_group.keys()).agg(*aggs)
