"""Connected groups of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """item and root (the smallest item reachable) for every item in ``links``
    (a, b). Each round takes the smallest root among the neighbours and then the
    root of that root, until no root changes."""
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = stored(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("item"), F.least("a", "near").alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["item"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["item"] == near["a"]).select("item", F.least("root", "near").alias("next"), "root")
        above = roots.select(F.col("item").alias("via"), F.col("root").alias("top"))
        jumped = stored(
            lower.join(above, F.col("next") == F.col("via")).select("item", F.least("next", "top").alias("next"), "root")
        )
        roots = jumped.select("item", F.col("next").alias("root"))
        if jumped.where("next != root").isEmpty():
            return roots
