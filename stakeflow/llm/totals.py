"""Running totals over groups of any size.

A window over a group puts the whole group into one task. Here the rows are
dealt by range, each range is summed, and only one row for each range and group
meets in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stakeflow.llm.common import stored


def running_totals(df: DataFrame, group: str, order: list[str | Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the total of ``value`` over the rows of the same
    ``group`` (nulls are a group) up to and including this one in ``order``.
    ``order`` must leave no ties if the result is to be the same on every run.

    The rows are written once between the two passes, so that both see the same
    ranges even if an executor is lost meanwhile.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    dealt = stored(df.repartitionByRange(F.col(group).asc_nulls_first(), *order).withColumn("range_", F.spark_partition_id()))
    sums = dealt.groupBy(group, "range_").agg(F.sum(value).alias("sum_"))
    before = sums.select(
        F.col(group).alias("group_"),
        F.col("range_").alias("of_"),
        (F.sum("sum_").over(W.partitionBy(group).orderBy("range_")) - F.col("sum_")).alias("before_"),
    )
    within = F.sum(value).over(W.partitionBy("range_", group).orderBy(*order).rowsBetween(W.unboundedPreceding, 0))
    return (
        dealt.withColumn("within_", within)
        .join(before, (F.col("range_") == F.col("of_")) & F.col(group).eqNullSafe(F.col("group_")))
        .select(*df.columns, (F.col("before_") + F.col("within_")).alias(name))
    )
