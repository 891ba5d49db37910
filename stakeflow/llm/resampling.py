"""Importance resampling: documents drawn from a corpus so that their word
statistics lean towards those of a target corpus.

Every run of words falls into one of a fixed number of buckets. How much more
frequent a bucket is in the target than in the corpus is its gain, and a
document weighs the mean gain of its runs. With random noise added to the
weights, the highest scores are a random draw without replacement in which a
document's chance follows its weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import rows_of, stored
from stakeflow.llm.totals import running_totals

#: Makes A-Z lower case and every other ASCII character but a-z and 0-9 a space.
#: It works on UTF-8, where all bytes of other characters are 128 or more.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
#: About how many bytes of a text are cut into words at once.
SPAN = 1 << 20
#: Distinct runs that a task counts before it adds them to its buckets.
COUNTED = 200_000


def run_hashes(text: bytes | None, longest: int = 1) -> Iterator[tuple[int, list[int]]]:
    """Length and crc32 values of all runs of 1 to ``longest`` words, joined by
    one space, in portions. The value of a run is the seed of the next longer one."""
    raw = (text or b"").translate(WORD_BYTES)
    start, before = 0, []
    while start < len(raw):
        end = raw.find(b" ", start + SPAN)
        end = len(raw) if end < 0 else end
        words = before + raw[start:end].split()
        hashes = [crc32(w) for w in words]
        yield 1, hashes[len(before) :]
        for length in range(2, longest + 1):
            hashes = [crc32(b" " + word, seed) for seed, word in zip(hashes, words[length - 1 :], strict=False)]
            yield length, hashes[max(len(before) - length + 1, 0) :]
        start, before = end, words[len(words) - min(longest - 1, len(words)) :]


def bucket_totals(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all ``texts`` (one column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, found = np.zeros(buckets, np.int64), Counter()

        def add() -> None:
            keys = np.fromiter(found.keys(), np.int64, len(found)) % buckets
            np.add.at(totals, keys, np.fromiter(found.values(), np.int64, len(found)))
            found.clear()

        for batch in batches:
            for (text,) in rows_of(batch):
                for _, hashes in run_hashes(text, longest):
                    found.update(hashes)
                    if len(found) > COUNTED:
                        add()
        add()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    # At most one row for each bucket reaches the driver.
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much more frequent each bucket is in the
    target, rounded down; one is added to every count."""
    in_corpus, in_target = float(corpus.sum() + corpus.size), float(target.sum() + target.size)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in pairs], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """id, n_words, n_features (runs of up to ``longest`` words), weight, score and
    rank of every document. The documents drawn have ranks from 1; they are
    ``percent`` of those with at least ``least_words`` words, rounded down.

    A document's noise depends on ``seed`` and its id only, so reruns agree. Null
    and empty texts have no words and weigh 0. Equal scores go by id, then by
    number of words; repeated rows are drawn one by one, and a null id counts as
    an empty one. An empty target gives every bucket its gain as if it held
    nothing, an empty corpus gives no rows. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    corpus = bucket_totals(texts.select("text"), longest, buckets)
    gains = bucket_gains(corpus, bucket_totals(target.select(F.col(target_col).cast("binary")), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (text,) in rows_of(batch.select([1])):
                words = features = total = 0
                for length, hashes in run_hashes(text, longest):
                    words += len(hashes) * (length == 1)
                    features += len(hashes)
                    total += int(gains[np.array(hashes, np.int64) % buckets].sum())
                found.append((words, features, total // max(features, 1)))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(
        weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).withColumns(
            {"long_enough": F.col("n_words") >= least_words, "one": F.lit(1)}
        )
    )
    draws = scored.where("long_enough").count() * percent // 100
    placed = running_totals(scored, "long_enough", [F.desc("score"), F.asc("id"), F.asc("n_words")], "one", "place")
    rank = F.when(F.col("long_enough") & (F.col("place") <= draws), F.col("place"))
    return placed.select("id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
