"""Stages of the corpus pipeline on small made-up tables with odd rows, and the
columns that the corpus jobs derive from their operators' results."""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stakeflow.llm import jobs, rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, copies int"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(10_000)}" for _ in range(words))


def rows_of(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0, "x", 1) for i, t, s in rows], DOCS).repartition(3)


@pytest.fixture()
def labels(spark, scratch):
    spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_rejected_texts_go_by_themselves(spark, labels):
    """A good document without an id, or with the id of a bad one, stays."""
    good, long = prose(1), prose(2, 300_000)
    rows = [(1, good, "a"), (1, "too short", "a"), (None, good, "a"), (None, "short", None), (3, None, "a"), (4, "", "a"), (5, long, "b"), (6, good, "b"), (6, good, "b")]
    docs = table(spark, rows)
    kept = corpus_pipeline.keep_good_documents(spark, docs, labels)
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([(1, good), (None, good), (5, long), (6, good), (6, good)])
    assert corpus_pipeline.keep_good_documents(spark, docs.where("false"), labels).collect() == []


def test_one_document_of_each_group_stays(spark, labels):
    one, two = prose(1), prose(2)
    rows = [(4, one, "a"), (2, f"{one} more", "a"), (None, one, "a"), (2, two, "a"), (7, two, None), (None, prose(3), "a"), (None, prose(3), "a"), (8, None, "a"), (9, "", "a"), (9, "", "a")]
    docs = table(spark, rows)
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, labels)
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([(2, f"{one} more"), (2, two), (None, prose(3)), (8, None), (9, "")])
    assert corpus_pipeline.keep_one_near_copy(spark, docs.where("false"), labels).collect() == []


def test_lines_mix_and_encoding(spark, labels):
    line = "a line that many documents have"
    docs = table(spark, [(2, f"{line}\nown", "a"), (1, line, "a"), (None, line, "b"), (3, None, "b"), (1, line, "a")])
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, labels)
    assert cut.columns == docs.columns
    assert rows_of(cut) == Counter([(2, "own"), (1, line), (1, line), (None, line), (3, "")])
    mixed = corpus_pipeline.mix_sources(spark, docs, labels)
    assert mixed.columns == docs.columns and set(rows_of(mixed)) <= set(rows_of(docs))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in corpus_pipeline.encode(spark, docs, labels).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.n_tokens == len(ids) and r.text == library.decode(ids, skip_special_tokens=False)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.mix_sources, corpus_pipeline.encode):
        assert stage(spark, docs.where("false"), labels).collect() == []


def test_job_columns(spark, scratch):
    """Digests and counts of the jobs, worked out one text at a time."""
    line = "a line that two documents have"
    texts = [f"{prose(1)}\n{line}", f"{line}\nmail a@b.cd or 10.0.0.1 today", None, "", f"{prose(1)} end"]
    spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    pages = ["<p>é</p>", None, "<p>é</p>"]
    spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    first = lambda df, n: sorted(tuple(r)[:n] for r in df.collect())

    assert first(jobs.repeated_lines(spark, scratch), 4) == [
        (i, (t or "").count("\n") + 1, int(i == 1), sha((t or "").removeprefix(f"{line}\n").encode())) for i, t in enumerate(texts)
    ]
    spans = "email:36:42,ip:46:54"
    assert first(jobs.personal_data(spark, scratch), 7) == [
        (i, int(i == 1), int(i == 1), 0, 0, sha(spans.encode() if i == 1 else b""), spans if i == 1 else "") for i in range(5)
    ]
    library = {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")) for name in ("word_bpe_49k", "byte_bpe_50k")}
    ids = {name: [t.encode(text or "", add_special_tokens=False).ids for text in texts] for name, t in library.items()}
    assert first(jobs.encoded_documents(spark, scratch), 4) == [
        (i, len(own), sha(np.array(own, "<u4").tobytes()), sha(library["word_bpe_49k"].decode(own, skip_special_tokens=False).encode())) for i, own in enumerate(ids["word_bpe_49k"])
    ]
    assert first(jobs.token_counts(spark, scratch, limit=50), 4) == [
        (i, len((texts[i] or "").encode()), len(own), len(own) > 50) for i, own in enumerate(ids["byte_bpe_50k"])
    ]
    assert first(jobs.near_duplicate_groups(spark, scratch), 3) == [(0, 82, 0), (1, 7, 1), (2, 0, 2), (3, 0, 3), (4, 77, 0)]
    assert first(jobs.quality_verdicts(spark, scratch), 8) == [
        (i, *rules.text_counts(t)[:5], i in (1, 2, 3), i in (0, 4)) for i, t in enumerate(texts)
    ]
    assert sum(r.taken for r in jobs.source_mix(spark, scratch).collect()) > 0
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    found = sorted((tuple(r)[:5] for r in jobs.archived_pages(spark, scratch).collect()))
    assert found == [(i, len((h or "").encode()), digest(h), "revisit" if i == 2 else "response", 0 if i == 2 else None) for i, h in enumerate(pages)]
