"""Approximate nearest neighbours by inner product: NN-descent and graph search.

A neighbour of a neighbour is likely a neighbour. Each round joins every node's
neighbour list, forwards and backwards, with the vectors in it, compares the
pairs within the list and keeps the better ones, until hardly any list changes.
A query then walks the finished graph: it visits the neighbours of the best
nodes that it has found, as long as there are unvisited ones among them.

Numbers are crunched for blocks of nodes with NumPy; joins, shuffles and state
are Spark's. Each block needs the distinct vectors in its lists only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stakeflow.llm.common import Workspace, stored

#: Nodes that are handled together.
BLOCK_NODES = 4096
GRAPH = "node long, near array<long>, scores array<float>, fresh array<boolean>"


def block_of(node: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(blocks)).alias("block")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of the lists in a column, and the row of each."""
    rows = column.combine_chunks()
    lengths = pa.compute.list_value_length(rows).fill_null(0).to_numpy(zero_copy_only=False)
    return rows.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(rows)), lengths)


def best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, most: int, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``most`` highest scores of each owner, every other node once; the
    first entry of a repeated pair counts."""
    order = np.lexsort((other, owner))
    owner, other, score, *more = (a[order] for a in (owner, other, score, *more))
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])])[: len(owner)]
    owner, other, score, *more = (a[new] for a in (owner, other, score, *more))
    order = np.lexsort((other, -score, owner))
    owner, other, score, *more = (a[order] for a in (owner, other, score, *more))
    keep = np.arange(len(owner)) - np.searchsorted(owner, owner) < most
    return tuple(a[keep] for a in (owner, other, score, *more))


def first_graph(vectors: DataFrame, blocks: int, most: int) -> DataFrame:
    """Each node's best neighbours within two random blocks that hold it. The
    second block links nodes that the first one keeps apart."""

    def compare(block: pa.Table) -> pa.Table:
        nodes, data = block["node"].to_numpy(), matrix(block["vector"])
        near, scores = [], []
        for start in range(0, len(nodes), 512):
            found = data[start : start + 512] @ data.T
            found[np.arange(len(found)), np.arange(start, start + len(found))] = -np.inf
            size = min(most // 2, len(nodes) - 1)
            top = np.argpartition(-found, size - 1, axis=1)[:, :size] if size else np.zeros((len(found), 0), int)
            near.append(nodes[top])
            scores.append(np.take_along_axis(found, top, 1).astype(np.float32))
        near, scores = np.concatenate(near), np.concatenate(scores)
        lengths = np.full(len(nodes), near.shape[1])
        return pa.table({"node": nodes, "near": lists(near.ravel(), lengths), "scores": lists(scores.ravel(), lengths), "fresh": lists(np.ones(near.size, bool), lengths)})

    deals = F.explode(F.array(F.lit(0), F.lit(1))).alias("deal")
    dealt = vectors.select("node", "vector", deals).withColumn("part", F.pmod(F.xxhash64("node", "deal"), F.lit(blocks)))
    halves = dealt.groupBy("deal", "part").applyInArrow(compare, GRAPH)
    both = halves.groupBy("node").agg(F.collect_list(F.struct("near", "scores", "fresh")).alias("half"))
    return both.select("node", *[F.flatten(F.col(f"half.{c}")).alias(c) for c in ("near", "scores", "fresh")])


def neighbour_graph(vectors: DataFrame, most: int = 50, sample: int = 20, least_change: float = 0.005) -> DataFrame:
    """node, near and scores: about the ``most`` best neighbours of each node of
    ``vectors`` (node, vector). Each round compares up to ``sample`` new and as
    many old neighbours in either direction; the rounds end when fewer than
    ``least_change`` of all entries are new."""
    blocks = vectors.count() // BLOCK_NODES + 1
    work, number = Workspace(vectors.sparkSession), 0
    graph = work.stored(first_graph(vectors, blocks, most))

    def improve(by_node: pa.Table, needed: pa.Table) -> pa.Table:
        """Compare the pairs within each node's list: new ones with all."""
        others, data, worst = needed["other"].to_numpy(), matrix(needed["vector"]), needed["worst"].to_numpy()
        order = np.argsort(others)
        home = needed["home"].to_numpy()[order]
        others, data, worst = others[order], np.vstack([data[order], np.zeros((1, data.shape[1]), data.dtype)]), np.append(worst[order], np.inf)
        padded = []
        for name in ("fresh", "old"):
            ids, row = flat(by_node[name])
            table = np.full((by_node.num_rows, 2 * sample), len(others))
            table[row, np.arange(len(row)) - np.searchsorted(row, row)] = np.searchsorted(others, ids)
            padded.append(table)
        found: list[tuple[np.ndarray, ...]] = []
        for start in range(0, by_node.num_rows, 256):
            one = padded[0][start : start + 256]
            two = np.concatenate([one, padded[1][start : start + 256]], axis=1)
            scores = data[one] @ data[two].transpose(0, 2, 1)
            a, b = np.broadcast_to(one[:, :, None], scores.shape), np.broadcast_to(two[:, None, :], scores.shape)
            real = (a != b) & (a < len(others)) & (b < len(others))
            for owner, other in ((a, b), (b, a)):
                better = real & (scores > worst[owner])
                found.append((owner[better], other[better], scores[better]))
            if len(found) >= 16:
                found = [best(*map(np.concatenate, zip(*found, strict=True)), most)]
        owner, other, score = best(*map(np.concatenate, zip(*found, strict=True)), most)
        # One row for each block that the improved nodes belong to.
        by_home = np.argsort(home[owner], kind="stable")
        owner, other, score = owner[by_home], other[by_home], score[by_home]
        homes, lengths = np.unique(home[owner], return_counts=True)
        return pa.table({"home": homes, "nodes": lists(others[owner], lengths), "near": lists(others[other], lengths), "scores": lists(score.astype(np.float32), lengths)})

    def merge(old: pa.Table, new: pa.Table) -> pa.Table:
        """Old lists with the better entries; those that stay keep their mark."""
        nodes = np.sort(old["node"].to_numpy())
        near, row = flat(old["near"])
        better = flat(new["near"])[0]
        owner, near, score, fresh = best(
            np.searchsorted(nodes, np.concatenate([old["node"].to_numpy()[row], flat(new["nodes"])[0]])),
            np.concatenate([near, better]),
            np.concatenate([flat(old["scores"])[0], flat(new["scores"])[0]]),
            most,
            np.concatenate([flat(old["fresh"])[0], np.ones(len(better), bool)]),
        )
        lengths = np.bincount(owner, minlength=len(nodes))
        return pa.table({"node": nodes, "near": lists(near, lengths), "scores": lists(score, lengths), "fresh": lists(fresh, lengths)})

    while True:
        number += 1
        last, work = work, Workspace(vectors.sparkSession)
        entries = F.arrays_zip("near", "fresh")
        new = F.filter(entries, lambda e: e["fresh"])["near"]
        old = F.filter(entries, lambda e: ~e["fresh"])["near"]
        picked = work.stored(
            graph.withColumns({"new": F.slice(F.shuffle(new, number), 1, sample), "old": F.slice(F.shuffle(old, number), 1, sample)}).withColumn(
                "worst", F.when(F.size("scores") < most, F.lit(float("-inf"))).otherwise(F.array_min("scores")).cast("float")
            )
        )
        forward = picked.select("node", F.explode("new").alias("other"), F.lit(True).alias("fresh")).unionByName(
            picked.select("node", F.explode("old").alias("other"), F.lit(False).alias("fresh"))
        )
        # A node that very many have as a neighbour gets a random few of them.
        draw = F.row_number().over(W.partitionBy("other", "fresh").orderBy(F.xxhash64("node", F.lit(number))))
        backward = forward.withColumn("draw", draw).where(F.col("draw") <= sample).select(F.col("other").alias("node"), F.col("node").alias("other"), "fresh")
        edges = forward.unionByName(backward).groupBy("node").agg(
            F.collect_set(F.when(F.col("fresh"), F.col("other"))).alias("fresh"), F.collect_set(F.when(~F.col("fresh"), F.col("other"))).alias("old")
        )
        edges = work.stored(edges.where(F.size("fresh") > 0).withColumn("block", block_of("node", blocks)))
        needed = edges.select(F.col("block").alias("for_block"), F.explode(F.array_union("fresh", "old")).alias("other")).distinct()
        known = vectors.join(picked.select("node", "worst"), "node").withColumnRenamed("node", "other")
        needed = needed.join(known, "other").withColumn("home", block_of("other", blocks))
        better = edges.groupBy("block").cogroup(needed.groupBy("for_block")).applyInArrow(improve, "home long, nodes array<long>, near array<long>, scores array<float>")
        marked = F.transform(F.arrays_zip("near", "fresh"), lambda e: e["fresh"] & ~F.array_contains("new", e["near"]))
        left = picked.select("node", "near", "scores", marked.alias("fresh"), block_of("node", blocks))
        graph = work.stored(left.groupBy("block").cogroup(better.groupBy("home")).applyInArrow(merge, GRAPH))
        last.clear()
        fresh, total = graph.agg(F.sum(F.size(F.filter("fresh", lambda f: f))), F.sum(F.size("near"))).first()
        if not fresh or fresh <= least_change * total:
            return graph.select("node", "near", "scores")


def equally_long(vectors: DataFrame) -> DataFrame:
    """``vectors`` with a component that makes them all as long as the longest.
    Without it the longest vectors would be everybody's neighbours, and the
    graph would not connect the others."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.agg(F.max(square)).first()[0]
    rest = F.sqrt(F.greatest(F.lit(longest) - square, F.lit(0.0))).cast("float")
    return vectors.select("node", F.concat(F.col("vector").cast("array<float>"), F.array(rest)).alias("vector"))


def walk(vectors: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = 80, steps: int = 10) -> DataFrame:
    """node, near and scores (in double precision): for each node of ``queries``
    the ``beam`` best nodes that a greedy search of the graph finds, itself
    included. Each round visits the neighbours of the ``steps`` best unvisited
    nodes; the search ends when all nodes in every beam have been visited."""
    blocks = queries.count() // BLOCK_NODES + 1
    nothing = F.array().cast("array<long>")
    state = queries.select("node", nothing.alias("near"), F.array().cast("array<double>").alias("scores"), F.array().cast("array<boolean>").alias("visited"), F.array("node").alias("open"))
    schema = "node long, near array<long>, scores array<double>, visited array<boolean>, open array<long>"

    def visit(lists_: pa.Table, needed: pa.Table) -> pa.Table:
        others, data = needed["other"].to_numpy(), matrix(needed["vector"]).astype(np.float64)
        order = np.argsort(others)
        others, data = others[order], data[order]
        own = data[np.searchsorted(others, lists_["node"].to_numpy())]
        near, row = flat(lists_["near"])
        opened, opened_row = flat(lists_["open"])

        def key(row: np.ndarray, node: np.ndarray) -> np.ndarray:
            return row * len(others) + np.searchsorted(others, node)

        seen = flat(lists_["visited"])[0] | np.isin(key(row, near), key(opened_row, opened))
        new, new_row = flat(lists_["candidates"])
        place = np.searchsorted(others, new)
        scores = np.concatenate([np.einsum("ij,ij->i", own[new_row[i : i + 50_000]], data[place[i : i + 50_000]]) for i in range(0, len(new), 50_000)] or [np.zeros(0)])
        visited = np.isin(key(new_row, new), key(opened_row, opened))
        owner, near, score, seen = best(
            np.concatenate([row, new_row]), np.concatenate([near, new]), np.concatenate([flat(lists_["scores"])[0], scores]), beam, np.concatenate([seen, visited])
        )
        lengths = np.bincount(owner, minlength=lists_.num_rows)
        unseen = np.flatnonzero(~seen)
        unseen = unseen[np.arange(len(unseen)) - np.searchsorted(owner[unseen], owner[unseen]) < steps]
        return pa.table(
            {
                "node": lists_["node"].combine_chunks(), "near": lists(near, lengths), "scores": lists(score, lengths), "visited": lists(seen, lengths),
                "open": lists(near[unseen], np.bincount(owner[unseen], minlength=lists_.num_rows)),
            }
        )

    done = None
    while True:
        edges = state.select("node", F.explode("open").alias("via")).join(graph.select(F.col("node").alias("via"), F.col("near").alias("next")), "via")
        found = edges.groupBy(F.col("node").alias("of")).agg(F.array_distinct(F.flatten(F.collect_list(F.array_append("next", F.col("via"))))).alias("candidates"))
        lists_ = stored(state.join(found, F.col("node") == F.col("of")).drop("of").withColumn("block", block_of("node", blocks)))
        every = F.array_union(F.array_union("candidates", "near"), F.array("node"))
        needed = lists_.select(F.col("block").alias("for_block"), F.explode(every).alias("other")).distinct().join(vectors.withColumnRenamed("node", "other"), "other")
        state = stored(lists_.groupBy("block").cogroup(needed.groupBy("for_block")).applyInArrow(visit, schema))
        ended = state.where(F.size("open") == 0).select("node", "near", "scores")
        done = ended if done is None else done.unionByName(ended)
        state = state.where(F.size("open") > 0)
        if state.isEmpty():
            return done


def nearest_neighbours(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 20) -> DataFrame:
    """query, rank (from 1), id and score of the ``most`` rows with the largest
    inner product that the search finds for each query, ties to the smaller id.

    ``is_query`` is a condition on ``rows``. A row is no candidate for itself.
    Rows take no part if their id is null or their vector is null, zero, not of
    the usual length, or holds a null, infinite or undefined number. Of several
    rows with one id, the one with the smallest vector counts. Equal vectors are
    one node of the graph, so that groups of copies do not crowd out others.
    """
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    valid = rows.where(F.col(id_col).isNotNull() & F.coalesce(fine, F.lit(False)))
    usual = valid.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), "length").first()
    valid = valid.where(F.size(vector_col) == (usual["length"] if usual else 0))
    points = valid.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector_col).alias("vector"), F.max(is_query).alias("asks"))
    points = stored(points)

    # No query needs more copies of a vector than it may return, and itself.
    place = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    few = points.select("id", "vector").withColumn("place", place).where(F.col("place") <= most + 1)
    nodes = stored(few.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("copies")))
    if nodes.isEmpty():
        return rows.sparkSession.createDataFrame([], "query long, rank int, id long, score double")
    vectors = nodes.select("node", "vector")
    graph = neighbour_graph(equally_long(vectors))
    asking = stored(points.where("asks").select(F.col("id").alias("query"), "vector").join(nodes, "vector").select("query", "node"))
    found = walk(vectors, graph, asking.select("node").distinct())

    near = found.select("node", F.explode(F.arrays_zip("near", "scores")).alias("e")).select("node", F.col("e.near").alias("other"), F.col("e.scores").alias("score"))
    copies = near.join(nodes.select(F.col("node").alias("other"), "copies"), "other").select("node", "score", F.explode("copies").alias("id"))
    first = F.row_number().over(W.partitionBy("node").orderBy(F.desc("score"), "id"))
    short = copies.withColumn("place", first).where(F.col("place") <= most + 1).drop("place")
    ranked = asking.join(short, "node").where("id != query").withColumn("rank", F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= most).select("query", "rank", "id", "score")
