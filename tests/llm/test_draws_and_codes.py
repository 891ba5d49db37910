"""Resampling, token files and vector codes on small made-up rows, each against
a plain version that looks at one row at a time."""

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stakeflow.llm import jobs, resampling, token_files, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta", "gamma,", "délta", "EPSILON", "zeta.", "λάμβδα", "x1-y2", "theta", "it's"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(80)]
    return [*texts, texts[0], texts[0], None, "", " \n\t", "one", "日本語 É ß" * 9, "word " * 300_000, "x" * 2_500_000 + " end"]


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn_documents(rows, target, longest, percent=10, buckets=10_000):
    """(id, features, weight, score, rank) by the definition."""
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    have, want = (Counter(bucket(r) for t in texts for r in runs(t, longest)) for texts in ([t for _, t in rows], target))
    size, target_size = sum(have.values()), sum(want.values())
    found = []
    for doc, text in rows:
        own = [bucket(r) for r in runs(text, longest)]
        gain = {b: math.floor(1000 * math.log((want[b] + 1) * (size + buckets) / ((have[b] + 1) * (target_size + buckets)))) for b in set(own)}
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append([doc, len(own), weight, score, None, len(runs(text, 1))])
    long_enough = sorted((f for f in found if f[5] >= 20), key=lambda f: (-f[3], f[0], f[5]))
    for rank, row in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        row[4] = rank
    return sorted((tuple(f[:5]) for f in found), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_the_definition(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "SPAN", 64 if longest == 3 else resampling.SPAN)
    rows = [(i, t) for i, t in enumerate(made_up_texts()) if longest == 1 or len(t or "") < 10_000] + [(5, made_up_texts()[5])]
    docs = spark.createDataFrame([(i, t, "a", 1, True) for i, t in rows], "doc_id long, text string, id string, score int, long_enough boolean").repartition(3)
    target = ["beta beta alpha", "THETA x1 theta", None]
    drawn = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert sorted(((r.id, r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()), key=str) == drawn_documents(rows, target, longest)


def test_runs_do_not_depend_on_spans(monkeypatch):
    text = " ".join(f"w{i % 7}" for i in range(200)).encode()
    whole = Counter(h for _, hashes in resampling.run_hashes(text, 4) for h in hashes)
    monkeypatch.setattr(resampling, "SPAN", 5)
    assert Counter(h for _, hashes in resampling.run_hashes(text, 4) for h in hashes) == whole
    assert whole == Counter(zlib.crc32(r.encode()) for r in runs(text.decode(), 4))


def test_resampling_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert resampling.resample(none, one).collect() == []
    assert [r["rank"] for r in resampling.resample(one, none).collect()] == [None, None]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_all_ids_in_order(spark, scratch, encoding):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = made_up_texts()
    rows = [(7 * i % 101 - 20, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "same id"), (3, "same id"), (3, None)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, at int, tokens string").repartition(5)
    token_files.write_token_files(docs, file, scratch, encoding=encoding)
    got = sorted(((r.start, r.id, r.n_tokens, list(r.tokens)) for r in token_files.read_token_files(spark, scratch).collect()))
    library = Tokenizer.from_file(file)
    want = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in rows)
    assert Counter((i, tuple(ids)) for _, i, _, ids in got) == want
    assert [i for _, i, _, _ in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [start for start, *_ in got] == np.cumsum([0, *(n for _, _, n, _ in got)])[:-1].tolist() and all(n == len(ids) for *_, n, ids in got)


def test_tasks_of_a_worker_share_the_words_they_remember():
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        config = file.read()
    ids = token_files.word_encoder(config).encode(b"shared words")
    assert b"shared" in token_files.word_encoder(config).words
    assert token_files.word_encoder(config).encode(b"shared words") == ids


def test_token_files_are_read_in_part(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), "id").alias("text"))
    token_files.write_token_files(docs, file, scratch, row_group_bytes=4096, page_bytes=512)
    read = token_files.read_token_files(spark, scratch)
    lengths, one = (df._jdf.queryExecution().executedPlan().toString() for df in (read.select("id", "start"), read.where("id = 1234")))
    assert "tokens:array" not in lengths and "EqualTo(id,1234)" in one
    assert [r.id for r in read.where("id = 1234").collect()] == [1234]
    none = docs.where("false")
    token_files.write_token_files(none, file, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []


def codes_by_definition(rows, parts, entries, rounds=2):
    """{id: (code, error)} and codebooks, with every distance measured."""
    kept = sorted((i, tuple(math.floor(256 * x) for x in v)) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [list(b) for b in zip(*(cut(v) for _, v in kept[:entries]), strict=True)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: [min((far(part, e), n) for n, e in enumerate(books[p])) for p, part in enumerate(cut(v))]
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            for p, ((_, n), part) in enumerate(zip(nearest(v), cut(v), strict=True)):
                groups.setdefault((p, n), []).append(part)
        for (p, n), group in groups.items():
            books[p][n] = tuple(sum(c) // len(group) for c in zip(*group, strict=True))
    found = sorted((i, "".join(f"{n:02x}" for _, n in nearest(v)), sum(d for d, _ in nearest(v))) for i, v in kept)
    return found, books


@pytest.mark.parametrize("entries", [5, 64, 200])
def test_vector_codes_equal_the_definition(spark, entries):
    rng = np.random.default_rng(entries)
    data = rng.normal(size=(150, 12)).astype(np.float32)
    data[40:60] = data[40]  # copies, and below coarse values with many ties
    data[100:] = np.round(data[100:])
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(rng.permutation(150), data, strict=True)] + [(3, [0.5] * 12), (3, [0.5] * 12)]
    odd = [(900, None), (-1, [None] * 12), (-2, [float("nan")] * 12), (-3, [1.0] * 11 + [float("inf")]), (901, []), (902, [1.0])]
    df = spark.createDataFrame([(i, v, [None, "a", "b"][i % 3], "x", 1) for i, v in rows + odd], "vec_id long, embedding array<float>, label string, parts string, error int")
    coded, books = vector_codes.compress_vectors(df.repartition(4), parts=4, entries=entries)
    got = coded.collect()
    want, want_books = codes_by_definition(rows, 4, entries)
    assert sorted((r.id, r.code, r.error) for r in got) == want
    assert books.tolist() == [[list(e) for e in b] for b in want_books]
    by_label = Counter()
    for r in got:
        by_label[r.label] += r.error
    assert all(r.label_error == by_label[r.label] for r in got)
    given = dict(rows)
    for r in vector_codes.restore_vectors(coded.where("id != 3"), books).collect():
        error = sum((math.floor(256 * x) - 256 * y) ** 2 for x, y in zip(given[r.id], r.vector, strict=True))
        assert error == next(e for i, _, e in want if i == r.id)


def test_vector_codes_without_rows(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(none)
    assert coded.collect() == [] and books.size == 0


def test_jobs_give_digests_of_their_results(spark, scratch):
    """The columns derived from the operators' results, on invented tables."""
    texts = ["one two three " * 9, None, "λ " * 30, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("three two",)], "text string").write.parquet(f"{scratch}/benchmark.parquet")
    vectors = [(i, [i / 7 + j for j in range(32)], i % 2) for i in range(9)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, want = 0, []
    for doc, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.stored_tokens(spark, scratch).collect()) == want
    assert sorted((tuple(r) for r in jobs.resampled_documents(spark, scratch).collect()), key=str) == drawn_documents(list(enumerate(texts)), ["three two"], 1)
    found, books = codes_by_definition([(i, np.float32(v).tolist()) for i, v, _ in vectors], 16, 64)
    got = sorted(tuple(r) for r in jobs.vector_codes_by_label(spark, scratch).collect())
    assert [r[:3] for r in got] == found and {r[4] for r in got} == {hashlib.sha256(re.sub(r"[^\d,-]", "", json.dumps(books)).encode()).hexdigest()}
