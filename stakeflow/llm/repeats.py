"""Which hashed items occur more than once in a corpus, found with two Bloom
filters instead of a shuffle of all items.

Every task keeps a filter of items that it has seen once and one of items that
it has seen again. Merging two tasks' filters marks the bits that both have set
as seen again. The merged "again" filter never misses a repeated item; of the
others it lets a few through, which the caller must rule out by an exact count.
Its size is fixed, whatever the size of the corpus; a larger filter lets fewer
single items through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Bits of one filter, a power of two: 8 MB.
FILTER_BITS = 1 << 26
#: Bits that each item sets.
PROBES = 4
#: Bytes of a filter that are merged as one row.
BLOCK = 1 << 14


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each 64-bit hash, one row for each probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    return (hashes[None, :] + probes * step[None, :] * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bits)


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each hash."""
    at = positions(hashes, bitmap.size * 8)
    return ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def insert(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    at = positions(hashes, bitmap.size * 8).ravel()
    np.bitwise_or.at(bitmap, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def see(once: np.ndarray, again: np.ndarray, hashes: np.ndarray) -> None:
    """Add items, each of which counts as often as it is listed."""
    unique, counts = np.unique(hashes, return_counts=True)
    insert(again, unique[(counts > 1) | contains(once, unique)])
    insert(once, unique)


def repeated_items(
    df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = FILTER_BITS
) -> Broadcast:
    """Broadcast filter of the items that occur more than once in ``df``.

    ``hashes_of`` turns a batch of rows into arrays of 64-bit hashes. An item
    that must count once for a row is to be listed once for that row.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for hashes in hashes_of(batch):
                see(once, again, hashes)
        for start in range(0, once.size, BLOCK):
            if once[start : start + BLOCK].any():
                row = [start], [once[start : start + BLOCK].tobytes()], [again[start : start + BLOCK].tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[0], pa.int64()), pa.array(row[1], pa.binary()), pa.array(row[2], pa.binary())],
                    ["start", "once", "again"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for start, once, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                o, a = np.frombuffer(once, np.uint8), np.frombuffer(again, np.uint8)
                if start in blocks:
                    old_o, old_a = blocks[start]
                    o, a = o | old_o, a | old_a | (o & old_o)
                blocks[start] = o, a
        for start, (_, a) in blocks.items():
            if a.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start], pa.int64()), pa.array([a.tobytes()], pa.binary())], ["start", "again"]
                )

    filled = df.mapInArrow(fill, "start long, once binary, again binary").repartition("start")
    bitmap = np.zeros(bits // 8, np.uint8)
    for start, block in filled.mapInArrow(merge, "start long, again binary").toLocalIterator():
        bitmap[start : start + BLOCK] = np.frombuffer(block, np.uint8)
    return df.sparkSession.sparkContext.broadcast(bitmap)
