"""Corpus operators on small made-up texts, each against a plain version of the
same rule that looks at one text or one pair at a time."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stakeflow.llm import bpe, lines, mixing, rules, shingles, similarity, tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    """Words from a small vocabulary, so that passages repeat; then odd texts."""
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma,", "délta", "EPSILON", "zeta.", "eta", "theta-1", "iota", "kappa", "λάμβδα", "mu"]
    passage = " ".join(rng.choice(words) for _ in range(90))
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(3, 120))) for _ in range(25)]
    texts += [passage, passage, f"{passage} end", f"start {passage}", f"{passage}\n{passage}", passage.replace("iota", "IOTA")]
    texts += ["a shared line of text\nown line one\n\nA SHARED line of text \n", "other\n  a shared line of text\nother"]
    return texts + [None, "", " \n\t ", "one", "one two three four", "x" * 40_000, "<|endoftext|> it's<|endoftext|>  's  \n\n end ", "日本語" * 700, "ΑΣ İI ﬁ é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b", "a"][i % 4], 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs, texts, no_docs):
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = {r.id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, file).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    assert tokens.count_tokens(no_docs, file).collect() == []
    with pytest.raises(ValueError):
        tokens.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))


def test_pre_tokens_equal_the_tokenizer_for_every_character():
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as config:
        split = tokens.splitter(config.read())
    characters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 64):
        text = "".join(f"a{c}1{c} {c}!" for c in characters[start : start + 64])
        spans = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert split(text) == spans


def test_encoding_round_trip(docs, texts, no_docs):
    file = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    got = {r.id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in bpe.decode_documents(bpe.encode_documents(docs, file), file).collect()}
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {i: ids for i, (ids, _) in got.items()} == want
    assert {i: text for i, (_, text) in got.items()} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert bpe.encode_documents(no_docs, file).collect() == []


def test_simple_words_are_encoded_without_the_pattern():
    file = tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(file), bpe.WordEncoder(open(file, encoding="utf-8").read())
    cut, patterned = encoder.cut, []
    encoder.cut = lambda word: patterned.append(word) or cut(word)
    # Made-up words; the second half needs the pattern or the whole tokenizer.
    simple = ["Casa", "AÑO,", "está.", "ªµß", "What?!...", "ÿÀ;"]
    others = ["it's", "it's,", "a1b", "x²", "...", "İI", "Ǆa", "a<|endoftext|>", "a\x1cb", "a\xa0b,", "_a", "日本,"]
    for word in simple + others:
        assert encoder.encode(word.encode()) == np.array(library.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), word
    assert patterned and not {w.lower() for w in simple} & set(patterned)


def test_chunks_depend_on_content_only():
    rng = random.Random(8)
    passage = " ".join(f"word{rng.randrange(9999)}" for _ in range(2000)).encode()
    shifted = bpe.chunks(b"some other beginning " + passage)
    assert b"".join(shifted) == b"some other beginning " + passage
    shared = set(bpe.chunks(passage)) & set(shifted)
    assert len(shared) > 0.7 * len(shifted)


@pytest.mark.parametrize("bits", [lines.FILTER_BITS, 1 << 17])
def test_repeated_lines(docs, texts, no_docs, bits):
    owners = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            owners.setdefault(line.strip(" \t\n\x0b\x0c\r").translate(LOWER), set()).add(i)
    want = {}
    for i, text in texts.items():
        every = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in every]
        stay = [line for line, key in zip(every, keys) if len(key) < 10 or len(owners[key]) == 1 or min(owners[key]) == i]
        want[i] = ("\n".join(stay), len(every), len(every) - len(stay))
    got = lines.drop_repeated_lines(docs, filter_bits=bits)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want
    assert lines.drop_repeated_lines(no_docs).collect() == []


def test_repeated_lines_with_odd_ids_and_columns(spark):
    rows = [(2, "the same long line", 1, "x"), (1, "the same long line", 2, "y"), (1, "the same long line", 3, None), (None, "the same long line", 4, "z")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int, repeated_lines string"))
    assert sorted(((r.doc_id or 0, r.text, r.n_dropped, r.repeated_lines or "") for r in got.collect())) == [
        (0, "the same long line", 0, "z"), (1, "the same long line", 0, ""), (1, "the same long line", 0, "y"), (2, "", 1, "x"),
    ]


def grams(text, width=5):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(texts):
    sets, root = {i: grams(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_similar_groups(docs, texts, no_docs):
    got = {r.id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect()}
    assert got == components(texts)
    assert similarity.similar_groups(no_docs).collect() == []


def test_similar_groups_of_edited_copies(spark):
    """Copies with more and more edits, which link in chains rather than all with all."""
    rng = random.Random(3)
    texts = {}
    for family in range(3):
        words = [f"w{rng.randrange(5000)}" for _ in range(150)]
        for copy in range(30):
            edited = list(words)
            for _ in range(rng.randrange(12)):
                edited[rng.randrange(150)] = f"e{rng.randrange(5000)}"
            if copy % 7 == 0:
                words = edited
            texts[100 * family + copy] = " ".join(edited)
    got = similarity.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.id: (r.n_shingles, r.component_id) for r in got.collect()} == components(texts)


def test_shingles_across_spans(monkeypatch):
    text = " ".join(f"word{i % 50}" for i in range(400))
    whole = shingles.shingle_sets([text, "a b", None, text.upper()])
    monkeypatch.setattr(shingles, "SPAN", 100)
    parts = shingles.shingle_sets([text, "a b", None, text.upper()])
    assert [len(s) for s in whole] == [len(grams(text)), 1, 0, len(grams(text))]
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts)) and np.array_equal(whole[0], whole[3])


def test_words_longer_than_a_span(monkeypatch):
    texts = [f"one two three four {'Ab1' * 90}", f"{'x' * 200} b c d e", "y" * 250, f"a {'z' * 99} {'z' * 100} {'z' * 101}\n{'z' * 300} a b", "é" * 333]
    whole = shingles.shingle_sets(texts)
    assert [len(s) for s in whole] == [len(grams(t)) for t in texts] == [1, 1, 1, 3, 1]
    for span in (1, 7, 50, 100):
        monkeypatch.setattr(shingles, "SPAN", span)
        assert all(np.array_equal(a, b) for a, b in zip(whole, shingles.shingle_sets(texts), strict=True))


def test_source_mix(spark, no_docs):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(1, 60), "en", rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(3000)] + [(3000, None, "en", "d", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.sampled_copies(docs).collect()
    sizes, taken, targets = {}, {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"] * r.n_rows
        taken[r.source] = taken.get(r.source, 0) + r.taken * r.n_rows
        targets[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    weights = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    total, full = sum(sizes.values()), set()
    while True:  # the same rule source by source
        level = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        above = {s for s, w in weights.items() if s not in full and level * w >= 3 * sizes[s]}
        if not above:
            break
        full |= above
    for source, target in targets.items():
        assert target == pytest.approx(3 * sizes[source] if source in full else level * weights[source])
        assert taken[source] == pytest.approx(target, abs=120)
    assert sorted(map(repr, mixing.sampled_copies(docs).collect())) == sorted(map(repr, plan))
    copies = {r.id: r.copies for r in plan if r.copies}
    mixed = mixing.mix_sources(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == copies
    assert mixing.sampled_copies(no_docs).collect() == []


def test_mix_of_equal_rows(spark):
    rows = [(1, "one two", "en", "a", 0)] * 4 + [(None, "one", "en", None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = {r.id: r for r in mixing.sampled_copies(docs).collect()}
    assert plan[1].n_rows == 4 and plan[1].source_size == 8
    assert mixing.mix_sources(docs).count() == plan[1].copies + plan[None].copies


def test_equal_rows_reach_their_target(spark):
    """Equal rows share their copies out instead of all being taken alike."""
    rows = [(i, "w " * 100, "en", s, 0) for i, s in enumerate("abc") for _ in range(50)] + [(0, "v " * 100, "en", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    plan = {r.source: r for r in mixing.sampled_copies(docs).collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: 100 * r["count"] for r in mixed.groupBy("source").count().collect()}
    assert taken == {s: r.taken for s, r in plan.items()}
    assert all(abs(taken[s] - r.target) <= 100 for s, r in plan.items())
    number = F.explode(F.sequence(F.lit(1), "n_rows"))
    shares = mixing.sampled_copies(docs).withColumn("number", number).select("source", mixing.copies_of_row(F.col("number")).alias("copies")).collect()
    for source, row in plan.items():
        own = [r.copies for r in shares if r.source == source]
        assert sum(own) == row.copies and max(own) - min(own) <= 1 and max(own) <= 3


def test_text_counts():
    text = "a b c a b c\n# x\n# x\n\n\nÉa b c"
    words = WORD.findall(text)
    counts = dict(zip(rules.COUNTS, rules.text_counts(text)))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (len(words), sum(map(len, words)), 2, 1)
    assert counts["n_repeat_words"] == 6  # "a b c" twice; the last one starts with another word
    assert rules.text_counts(None) == rules.text_counts("")
    assert rules.repeated_window_words([b"a"] * 7) == 7 and rules.repeated_window_words([b"a"] * 3) == 0


def test_rules_learn_and_hold_out(spark):
    """Bad documents are made up: many symbols, or upper case with many marks."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words = [f"word{rng.randrange(10_000)}" for _ in range(80)]
        kind = i % 6
        if kind == 0:
            words = [w + rng.choice(["###", "$$$"]) for w in words]
        elif kind == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words)))
        if i % 2 or i % 5 == 0:
            labels.append((i, int(kind > 1)))
    labels += [(1, None), (None, 0), (5000, 0)]
    rows += [(900, None), (900, None), (None, " ".join(f"w{i}" for i in range(60)))]
    statistics = rules.document_statistics(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    judged = rules.judge_quality(statistics, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    unseen = [r for r in judged if r.id is not None and r.id < 900 and not (r.id % 2 or r.id % 5 == 0)]
    assert sum(r.kept == (r.id % 6 > 1) for r in unseen) >= 0.97 * len(unseen)
    assert [r.kept for r in judged if r.id == 900] == [False, False] and [r.kept for r in judged if r.id is None] == [True]
    nothing = rules.judge_quality(statistics, spark.createDataFrame([], "doc_id long, quality int"))
    assert nothing.where("kept").count() == 901


def test_digest_of_kept_text_is_stable(docs):
    """The same input gives the same texts in another partitioning."""
    one, two = (lines.drop_repeated_lines(d).select("doc_id", "text").collect() for d in (docs, docs.coalesce(1)))
    digest = [hashlib.sha256(repr(sorted(map(tuple, rows), key=repr)).encode()).hexdigest() for rows in (one, two)]
    assert digest[0] == digest[1]
