"""Similarity join of documents on word n-grams by vertical partitioning.

The n-grams of the corpus have one global order, by hash, which is cut into
fragments. Each document's n-gram set falls into one segment for each fragment.

1. Within a fragment, n-grams of only one text drop out. Texts that share too
   few n-grams with any other can have no link and drop out too.
2. The rest are compared if they share one of their rarest n-grams, which every
   linked pair does. Overlaps are counted for each fragment apart and summed up
   for each pair.

Large groups of near copies would give a square of pairs. So texts are first
compared with the most popular text under each n-gram; pairs within a group that
is linked already need no comparison. What is left is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import Workspace, rows_of, stored
from stakeflow.llm.groups import linked_groups
from stakeflow.llm.shingles import WIDTH, mixed, shingle_sets

#: N-grams of a fragment in the first step, and in one block of documents.
FRAGMENT = 2_000_000
BLOCK = 500_000
#: Fragments in which the overlaps of a pair are counted.
PARTS = 8


def class_key(grams: np.ndarray) -> int:
    """Equal for equal sets, as a signed 64-bit number."""
    total = mixed(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mixed(np.array([total + np.uint64(len(grams))])).view(np.int64)[0])


def n_gram_sets(docs: DataFrame, width: int) -> DataFrame:
    """id, size of the n-gram set, and ``class``, which texts with equal sets share."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes = [], []
            for start in range(0, batch.num_rows, 256):
                sets = shingle_sets(batch.column(1)[start : start + 256].to_pylist(), width)
                sizes += map(len, sets)
                classes += map(class_key, sets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())], ["id", "size", "class"])

    return docs.mapInArrow(measure, f"id {docs.schema['id'].dataType.simpleString()}, size long, class long")


def packed(grams: np.ndarray) -> bytes:
    """The low 40 bits of each hash; the fragment tells the rest."""
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def shared_grams(docs: DataFrame, width: int, fragments: int) -> DataFrame:
    """class and gram: the n-grams of every text that another text has too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = {}, 0
            for start in range(0, batch.num_rows, 256):
                for grams in shingle_sets(batch.column(0)[start : start + 256].to_pylist(), width):
                    if len(grams) and (key := class_key(grams)) not in held:
                        held[key] = grams
                        size += len(grams)
                if held and (size > BLOCK or start + 256 >= batch.num_rows):
                    lengths = [len(g) for g in held.values()]
                    grams = np.concatenate(list(held.values()))
                    owner = np.repeat(np.arange(len(held), dtype=np.int32), lengths)
                    fragment = (((grams >> np.uint64(40)) * np.uint64(fragments)) >> np.uint64(24)).astype(np.int32)
                    order = np.argsort(fragment, kind="stable")
                    classes, ends = np.array(list(held), np.int64), np.searchsorted(fragment[order], np.arange(fragments + 1))
                    rows = [(f, order[a:b]) for f, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
                    own = [np.unique(owner[at], return_counts=True) for _, at in rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([f for f, _ in rows], pa.int32()),
                            pa.array([classes[o].tobytes() for o, _ in own]),
                            pa.array([n.astype(np.uint32).tobytes() for _, n in own]),
                            pa.array([packed(grams[at]) for _, at in rows]),
                        ],
                        ["fragment", "classes", "lengths", "grams"],
                    )
                    held, size = {}, 0

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass on n-grams once a second text has them. Of n-grams seen in one
        text only, that text is remembered; so memory depends on the distinct
        n-grams of a fragment, not on how often they occur."""
        current, owners, grams, held = None, [], [], 0
        known, first, repeated = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal known, first, repeated, owners, grams, held
            # Remembered n-grams come first, so that each run starts with its first text.
            gram = np.concatenate([known, *grams])
            owner = np.concatenate([first, *owners])
            order = np.lexsort((owner, np.arange(len(gram)) >= len(known), gram))
            gram, owner, old = gram[order], owner[order], order < len(known)
            was_repeated = np.zeros(len(gram), bool)
            was_repeated[old] = repeated[order[old]]
            start = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, np.int64)
            run = np.repeat(np.arange(len(start)), np.diff([*start, len(gram)]))
            other = np.zeros(len(start), bool)
            np.logical_or.at(other, run, owner != owner[start][run])
            seen = np.zeros(len(start), bool)
            seen[run[was_repeated]] = True
            fresh = np.concatenate([[True], (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])]) if len(gram) else np.zeros(0, bool)
            send = (other | seen)[run] & fresh & ~was_repeated
            known, first, repeated = gram[start], owner[start], other | seen
            owners, grams, held = [], [], 0
            by = np.argsort(owner[send], kind="stable")
            sent = (gram[send][by] | np.uint64(current << 40)).view(np.int64)
            yield from pa.table({"class": owner[send][by], "gram": sent}).to_batches(max_chunksize=500_000)

        for batch in batches:
            for fragment, classes, lengths, data in rows_of(batch):
                if fragment != current:
                    if held:
                        yield from flush()
                    current, known, first, repeated = fragment, known[:0], first[:0], repeated[:0]
                owners.append(np.repeat(np.frombuffer(classes, np.int64), np.frombuffer(lengths, np.uint32)))
                grams.append(unpacked(data))
                held += len(grams[-1])
                if held > 2 * FRAGMENT:
                    yield from flush()
        if held:
            yield from flush()

    segments = docs.select("text").mapInArrow(cut, "fragment int, classes binary, lengths binary, grams binary")
    return segments.repartition("fragment").sortWithinPartitions("fragment").mapInArrow(share, "class long, gram long")


def rare_entries(parts: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of each text: gram, class, size, place (of the n-gram in
    the text's order, from 1) and popular (how many texts have an n-gram of this
    text, on average).

    Two linked texts share one of the first ``size - least overlap + 1`` n-grams
    of any common order. N-grams of one text only come first and need no entry.
    """
    entries = parts.select("class", F.explode("grams").alias("gram"))
    counts = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ranked = (
        entries.join(counts, "gram")
        .groupBy("class")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("order"), F.sum("texts").alias("held"))
        .join(sizes, "class")
    )
    single = F.col("size") - F.size("order")
    spare = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - single
    first = F.posexplode(F.slice("order", 1, spare.cast("int"))["gram"]).alias("after", "gram")
    rare = ranked.where(spare > 0).select("class", "size", single.alias("single"), ((F.col("held") + single) / F.col("size")).alias("popular"), first)
    return rare.select("gram", "class", "size", (F.col("single") + F.col("after") + 1).alias("place"), "popular")


def may_link(percent: int) -> Column:
    """Whether two texts (size_a, place_a, size_b, place_b) can still link if the
    n-gram at these places is the first that they share."""
    least = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    return 1 + F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) >= least


def sketches(parts: DataFrame, sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``held``, the n-grams of each text that other texts have too,
    and ``bits``: for each place of a bitmap, whether an odd number of these fall there."""
    words = [f"aggregate(filter(grams, g -> (g & 64) = {half}), 0L, (bits, g) -> bits ^ shiftleft(1L, cast(g & 63 AS int)))" for half in (0, 64)]
    own = parts.select("class", "part", F.size("grams").alias("held"), *[F.expr(word).alias(f"w{i}") for i, word in enumerate(words)])
    bits = [F.coalesce(F.max(F.when(F.col("part") == part, F.col(word))), F.lit(0)) for part in range(PARTS) for word in ("w0", "w1")]
    return own.groupBy("class").agg(F.sum("held").alias("held"), F.array(*bits).alias("bits")).join(sizes, "class")


def links_among(pairs: DataFrame, parts: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose overlaps, summed over the fragments, reach the threshold.

    Two bitmaps differ in no more places than the texts in n-grams, so they give the
    most that a pair can share. Pairs that cannot reach the threshold, such as the
    many texts that have one passage in common, go before any n-gram is looked at."""
    for side in "ab":
        pairs = pairs.join(described.select(F.col("class").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "held", "bits")]), side)
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    least = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    pairs = pairs.where(F.col("held_a") + F.col("held_b") - differing >= 2 * least).select("a", "b", least.alias("least"))
    left = parts.select(F.col("class").alias("a"), "part", F.col("grams").alias("left"))
    right = parts.select(F.col("class").alias("b"), "part", F.col("grams").alias("right"))
    partial = pairs.join(left, "a").join(right, ["b", "part"]).select("a", "b", "least", F.size(F.array_intersect("left", "right")).alias("common"))
    return partial.groupBy("a", "b", "least").agg(F.sum("common").alias("common")).where("common >= least").select("a", "b")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = WIDTH
) -> DataFrame:
    """id, n_shingles, class and component_id of every document.

    Texts are sets of ``width``-word n-grams with A-Z in lower case; one with
    fewer words is a single n-gram, one without words (or null) an empty set
    that links with nothing. Two documents link if the intersection of their
    sets has at least ``percent`` percent of the union. ``component_id`` is the
    smallest id that links reach, ``class`` is common to documents with equal
    sets. Repeated rows come back repeated; a null id is never the smallest
    unless a group has no other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    measured = stored(n_gram_sets(texts, width))
    sizes = measured.where("size > 0").select("class", "size").distinct()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    work = Workspace(docs.sparkSession)
    entries = work.stored(shared_grams(texts, width, total // FRAGMENT + 1))
    candidates = (
        entries.groupBy("class").agg(F.count(F.lit(1)).alias("common")).join(sizes, "class").where(100 * F.col("common") >= percent * F.col("size"))
    )
    sizes = work.stored(candidates.select("class", "size"))
    entries = entries.join(sizes.select("class"), "class")
    part = F.pmod(F.xxhash64("gram"), F.lit(PARTS)).alias("part")
    parts = work.stored(entries.groupBy("class", part).agg(F.collect_list("gram").alias("grams")))
    rare = work.stored(rare_entries(parts, sizes, percent))
    described = work.stored(sketches(parts, sizes))

    roots = links = None
    compared_all = False
    while not compared_all:
        if roots is None:
            member = rare.withColumn("root", F.col("class"))
        else:
            known = roots.select(F.col("item").alias("class"), "root")
            member = rare.join(known, "class", "left").withColumn("root", F.coalesce("root", "class"))
        member = work.stored(member)
        # Pairs still to compare: those of different groups under the same n-gram.
        within = member.groupBy("gram", "root").agg(F.max(F.struct("popular", "class", "size", "place", "root")).alias("best"))
        lists = within.groupBy("gram").agg(F.count(F.lit(1)).alias("groups"), F.max("best").alias("best")).where("groups > 1")
        if lists.isEmpty():
            break
        compared_all = links is not None
        one = member.select("gram", *[F.col(c).alias(f"{c}_a") for c in ("class", "size", "place", "root")])
        if compared_all:
            two = member.join(lists.select("gram"), "gram").select("gram", *[F.col(c).alias(f"{c}_b") for c in ("class", "size", "place", "root")])
            both = one.join(two, "gram").where((F.col("root_a") < F.col("root_b")) & may_link(percent))
        else:
            two = lists.select("gram", *[F.col(f"best.{c}").alias(f"{c}_b") for c in ("class", "size", "place", "root")])
            both = one.join(two, "gram").where((F.col("root_a") != F.col("root_b")) & may_link(percent))
        pairs = both.select(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).distinct()
        new = work.stored(links_among(pairs, parts, described, percent))
        links = new if links is None else links.unionByName(new)
        roots = linked_groups(links)
    work.clear()

    if roots is None:
        grouped = measured.withColumn("root", F.col("class"))
    else:
        grouped = measured.join(roots, measured["class"] == roots["item"], "left").withColumn("root", F.coalesce("root", "class"))
    # Stored, so that the join below can split a group that very many documents are in.
    smallest = stored(grouped.where("size > 0").groupBy("root").agg(F.min("id").alias("smallest")))
    joined = grouped.join(smallest.withColumnRenamed("root", "of"), (F.col("root") == F.col("of")) & (F.col("size") > 0), "left")
    return joined.select("id", F.col("size").alias("n_shingles"), "class", F.coalesce("smallest", "id").alias("component_id"))
