"""Mixing sources to target weights by systematic sampling.

Every document has an expected number of copies. Within a source these are
summed up in order of size; one random offset is added, and a document is
emitted once for each whole number that the sum passes. Each source so comes
near its target in every range of document sizes, and a rerun takes the same
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import stored
from stakeflow.llm.totals import running_totals

WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are summed as fixed-point numbers, which add up alike in any order.
COPIES = "decimal(23,12)"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: int = 3, cycle: int = 3) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: its share of all
    sizes by weight.

    Sources weigh 1, 2, ... ``cycle``, over and over, in code point order, null
    last. No target exceeds ``most`` times the source's size; what is over is
    shared out by weight among the others until no target is above its limit.
    """
    ranked = running_totals(
        sources.withColumns({"one": F.lit(1), "all_": F.lit(0)}), "all_", [F.col("source").asc_nulls_last()], "one", "rank"
    )
    weighed = stored(
        ranked.select("source", "source_size", ((F.col("rank") - 1) % cycle + 1).alias("weight"), (most * F.col("source_size")).alias("limit"))
    )
    # Words for each unit of weight: it only rises as sources reach their limit.
    level, full = 0.0, -1
    while True:
        above = F.col("limit") <= F.lit(level) * F.col("weight")
        total, limits, weights, count = weighed.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("limit"))), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)
        ).first()
        if count == full or not weights:
            break
        level, full = ((total or 0) - (limits or 0)) / weights, count
    return weighed.select("source", "source_size", F.least(F.col("limit").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def sampled_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each document: id, source, size (words),
    source_size, target (of the source), copies, taken (copies times size) and
    n_rows.

    Rows that are equal in id, source and size are one row here, with their
    number as ``n_rows``; ``copies`` and ``taken`` are for all of them together
    (``copies_of_row`` tells the share of each), and ``source_size`` counts them all. Null texts have size 0. Documents of
    sources without words are not taken. Null ids and null sources are values
    like any other. An empty table gives an empty result.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .groupBy("id", "source", "size")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"))
    targets = source_targets(sources, most)
    targets = targets.withColumnRenamed("source", "of")
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    weighed = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("expected", (expected * F.col("n_rows")).cast(COPIES))
    summed = running_totals(weighed, "source", [F.col("size"), F.col("id").asc_nulls_first()], "expected", "until")
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1_000_000)) / 1_000_000).cast(COPIES)
    copies = F.floor(F.col("until") + offset) - F.floor(F.col("until") - F.col("expected") + offset)
    return summed.withColumn("copies", copies.cast("long")).select(
        "id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "n_rows"
    )


def copies_of_row(number: Column) -> Column:
    """How many of the ``copies`` of ``n_rows`` equal rows fall to the one with this
    number, from 1."""
    copies, rows = F.col("copies"), F.col("n_rows")
    return (F.floor(copies / rows) + F.when(number <= copies % rows, 1).otherwise(0)).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as
    ``sampled_copies`` says. Copies of equal rows are spread evenly over them."""
    plan = sampled_copies(docs, id_col, text_col, source_col, most, seed).where("copies > 0")
    # Stored, so that the join below can split a document that very many rows repeat.
    plan = stored(plan.select(F.struct("id", "source", "size").alias("of"), "copies", "n_rows"))
    key = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), F.xxhash64(text_col).alias("digest"), F.monotonically_increasing_id().alias("place"))

    def planned(part: DataFrame) -> DataFrame:
        same = [F.col(f"key.{c}").eqNullSafe(F.col(f"of.{c}")) for c in ("id", "source", "size")]
        return rows.join(part, same[0] & same[1] & same[2]).drop("of")

    taken = planned(plan.where("n_rows = 1")).select("row", "copies")
    repeated = plan.where("n_rows > 1")
    if not repeated.isEmpty():
        numbered = running_totals(planned(repeated).withColumn("one", F.lit(1)), "key", ["digest", "place"], "one", "number")
        taken = taken.unionByName(numbered.select("row", copies_of_row(F.col("number")).alias("copies")).where("copies > 0"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
