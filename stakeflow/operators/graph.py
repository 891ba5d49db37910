"""Consortia: blocks linked, directly or through a chain, by a shared private
stake holder.

The block-company graph is bipartite. Its connected components are found by
iterative minimum-label propagation over the edges: each company takes the
smallest label of its blocks, each block the smallest label of its companies,
and a pointer-jumping step lets a block adopt its label's own label, which
shortens long chains. No block-to-block pairs are formed, so a company
holding a third of all blocks costs one grouped minimum, not a quadratic
fan-out. Each round is written once as a table in the shared folder and read
back, which cuts the lineage, so a lost executor recomputes at most one
round.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow import session
from stakeflow.functions.ownership import is_state
from stakeflow.functions.text import clean_name
from stakeflow.operators.allocation import STAKES, StakeSchema
from stakeflow.sources import fs


def private_holder_edges(stakes: DataFrame, schema: StakeSchema = STAKES) -> DataFrame:
    """Distinct (bloque, company_key) edges of valid private stakes; the
    company key is the cleaned name."""
    return (
        stakes.where(
            F.col(schema.key).isNotNull()
            & F.col(schema.company).isNotNull()
            & F.col(schema.weight).isNotNull()
            & ~is_state(schema.company)
        )
        .select(F.col(schema.key).alias("bloque"), clean_name(schema.company).alias("company_key"))
        .distinct()
    )


def connected_blocks(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """(bloque, group_id) where ``group_id`` is the smallest block id, in
    binary order, of the block's connected component.

    Each round's labels are written once as a table under ``work_dir`` (by
    default a fresh folder under the session's shared folder) and read back,
    which cuts the lineage with a single pass; the previous round's folder,
    made by this call, is then removed."""
    spark = edges.sparkSession
    root = work_dir or session.shared_dir(spark, "components", uuid.uuid4().hex)
    # The edges are read by every round: compute them once.
    edges.write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    labels = edges.select("bloque").distinct().select("bloque", F.col("bloque").alias("label"))
    previous = None
    # Labels only ever get smaller, so the rounds end.
    for round_no in itertools.count():
        # Written, so that the join with it can split a company that holds a
        # large share of all blocks.
        company_label = edges.join(labels, "bloque").groupBy("company_key").agg(F.min("label").alias("__c"))
        company_label.write.parquet(f"{root}/companies-{round_no:04d}")
        company_label = spark.read.parquet(f"{root}/companies-{round_no:04d}")
        via_company = edges.join(company_label, "company_key").groupBy("bloque").agg(F.min("__c").alias("__b"))
        stepped = labels.join(via_company, "bloque", "left").select(
            "bloque", F.least("label", F.coalesce("__b", "label")).alias("__l")
        )
        jump = stepped.select(F.col("bloque").alias("__l"), F.col("__l").alias("__ll"))
        updated = stepped.join(jump, "__l", "left").select(
            "bloque", F.least("__l", F.coalesce("__ll", "__l")).alias("label")
        )
        compared = updated.join(labels.withColumnRenamed("label", "__old"), "bloque")
        current = f"{root}/round-{round_no:04d}"
        compared.write.parquet(current)
        compared = spark.read.parquet(current)
        if previous is not None:
            fs.delete_own(spark, previous)
        previous = current
        labels = compared.select("bloque", "label")
        if compared.where(F.col("label") != F.col("__old")).isEmpty():
            return labels.withColumnRenamed("label", "group_id")


def partner_groups(
    stakes: DataFrame, schema: StakeSchema = STAKES, work_dir: str | None = None
) -> DataFrame:
    """One row per block with a private holder: its consortium id (smallest
    block of the component), the component's block count and distinct
    company count."""
    edges = private_holder_edges(stakes, schema)
    groups = connected_blocks(edges, work_dir)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_blocks"))
    companies = (
        edges.join(groups, "bloque")
        .select("group_id", "company_key")
        .distinct()
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("group_companies"))
    )
    return groups.join(sizes, "group_id").join(companies, "group_id").select(
        "bloque", "group_id", "group_blocks", "group_companies"
    )
