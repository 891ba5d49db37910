"""Short codes for vectors: each vector is cut into parts, and each part is
replaced by the number of the nearest entry in that part's codebook.

The search for the nearest entry measures few distances. A few fixed pivots are
chosen for each part, and every part's distances to them are computed once and
stored. The entries change from round to round, but by the triangle inequality
the distance of a part to an entry is at least the difference of their distances
to any pivot. The entry with the lowest such bound is measured first, and then
only those whose bound does not exceed the distance found. All decisive
distances are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import stored

PIVOTS = 3
#: Rows that are compared with a codebook at once.
BLOCK_ROWS = 4096
#: Beyond this size of a scaled component, sums of squares could exceed 64 bits.
LARGEST = 1 << 26


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return np.square(a - b).sum(axis=-1)


def choose_pivots(book: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Entries of ``book`` that lie far from each other."""
    chosen = [0]
    while len(chosen) < min(most, len(book)):
        chosen.append(int(squares(book[:, None], book[chosen]).min(axis=1).argmax()))
    return book[chosen]


def nearest_entries(parts: np.ndarray, reach: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of ``book`` and squared distance to it for each
    of ``parts``, whose distances to ``pivots`` are ``reach``. The lower number
    wins ties."""
    to_entries = np.sqrt(squares(pivots[:, None], book[None]))
    bounds = np.abs(reach[:, :, None] - to_entries).max(axis=1)
    found = np.sqrt(squares(parts, book[bounds.argmin(axis=1)]))
    # The distances to pivots are stored in single precision.
    rows, entries = np.nonzero(bounds <= (found + 1e-6 * (reach.max(axis=1) + found + 1))[:, None])
    measured = squares(parts[rows], book[entries])
    least = np.minimum.reduceat(measured, np.searchsorted(rows, np.arange(len(parts))))
    hits = np.flatnonzero(measured == least[rows])
    return entries[hits[np.searchsorted(rows[hits], np.arange(len(parts)))]], least


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """id, label, code, error and label_error of every vector, and the codebooks
    (part, entry, component) that the codes refer to.

    Components are multiplied by ``scale`` and rounded down. Each codebook starts
    with the parts of the vectors that have the ``entries`` (256 at most) smallest
    ids. In each of ``rounds`` every entry moves to the mean, rounded down, of the
    parts that are nearest to it; entries that are nearest to none stay. ``code``
    has two hexadecimal digits for each part, ``error`` is the squared distance to
    what the code stands for, ``label_error`` its sum over the rows with the same
    label (nulls are one label).

    Left out are null and empty vectors, vectors with null or non-finite
    components, and vectors whose length differs from that of the smallest id's
    vector; that length must be a multiple of ``parts``. Repeated rows each have
    their code; with equal ids the smaller vector comes first, null ids last. An
    empty table gives no rows and empty codebooks. Components of ``LARGEST`` or
    more after scaling are an error. Other columns are not read.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    given = given.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    by_id = [F.asc_nulls_last("id"), F.asc("vector")]
    first = given.select("id", "vector").orderBy(*by_id).first()
    kinds = ", ".join(f"{c} {given.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    if first is None:
        nothing = given.sparkSession.createDataFrame([], f"{kinds}, code string, error long, label_error long")
        return nothing, np.zeros((parts, 0, 0), np.int64)
    length = len(first["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    given = given.where(F.size("vector") == length)

    def scaled(values: np.ndarray) -> np.ndarray:
        whole = np.floor(values * scale)
        if np.abs(whole).max(initial=0) >= LARGEST:
            raise ValueError(f"a component times {scale} is beyond {LARGEST}")
        return whole.astype(np.int64).reshape(-1, parts, width)

    start = given.select("id", "vector").orderBy(*by_id).limit(entries).collect()
    books = scaled(np.array([row["vector"] for row in start])).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(book) for book in books])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The scaled vectors and their parts' distances to the pivots, packed."""
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                whole = scaled(block.column(2).flatten().to_numpy())
                reach = np.sqrt(squares(whole[:, :, None], pivots[None])).astype(np.float32)
                packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (whole.astype(np.int32), reach)]
                yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), *packed], ["id", "label", "parts", "reach"])

    measured = stored(given.mapInArrow(measure, f"{kinds}, parts binary, reach binary"))

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of rows with their parts, nearest entries and squared distances."""
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            packed = [b"".join(block.column(name).to_pylist()) for name in ("parts", "reach")]
            whole = np.frombuffer(packed[0], np.int32).reshape(-1, parts, width).astype(np.int64)
            reach = np.frombuffer(packed[1], np.float32).reshape(block.num_rows, parts, -1).astype(float)
            found = [nearest_entries(whole[:, p], reach[:, p], books[p], pivots[p]) for p in range(parts)]
            yield block, whole, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def moved(books: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            of_part = np.arange(parts)[None]
            for batch in batches:
                for _, whole, nearest, _ in assigned(batch, books):
                    np.add.at(sums, (of_part, nearest), whole)
                    np.add.at(counts, (of_part, nearest), 1)
            part, entry = np.nonzero(counts)
            columns = [part, entry, counts[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        names = ["part", "entry", "n", *(f"sum{i}" for i in range(width))]
        totals = measured.select("parts", "reach").mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
        after = books.copy()
        # One row for each entry of the codebooks reaches the driver.
        for part, entry, n, *sums in totals.groupBy("part", "entry").agg(*[F.sum(name) for name in names[2:]]).collect():
            after[part, entry] = np.array(sums) // n
        return after

    for _ in range(rounds):
        books = moved(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, nearest, distances in assigned(batch, books):
                codes = [row.tobytes().hex() for row in nearest.astype(np.uint8)]
                columns = [block.column(0), block.column(1), pa.array(codes, pa.string()), pa.array(distances.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    coded = stored(measured.mapInArrow(encode, f"{kinds}, code string, error long"))
    totals = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label"), books


def restore_vectors(coded: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """id and vector: what the codes of ``coded`` stand for."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_part = np.arange(len(books))[None]
        for batch in batches:
            codes = np.frombuffer(bytes.fromhex("".join(batch.column(1).to_pylist())), np.uint8).reshape(-1, len(books))
            vectors = books[of_part, codes].reshape(batch.num_rows, -1) / scale
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(vectors), pa.list_(pa.float64()))], ["id", "vector"])

    return coded.select("id", "code").mapInArrow(restore, f"id {coded.schema['id'].dataType.simpleString()}, vector array<double>")
