"""Archives, personal data, licences and neighbour search on small made-up rows."""

import gzip
import hashlib
import json
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakeflow.llm import licences, neighbours, personal, warc


def test_archive_round_trip(spark, scratch):
    big = "".join(random.Random(2).choices("abcdefghijkl", k=30_000))
    rows = [(5, "http://a/5", "same"), (3, "http://a/3", "same"), (9, "http://a/ 9\n", big), (1, None, None), (7, "http://a/7", ""), (8, "x", "É€"), (3, "http://a/3", "same"), (None, "n", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    names = warc.write_archive(pages, f"{scratch}/one", shard_bytes=20_000, file_bytes=2_000)
    assert len(names) > 2
    got = warc.read_archive(spark, f"{scratch}/one").collect()
    digests = {r.payload_digest: bytes(r.payload) for r in got if r.record_type == "response"}
    assert set(digests.values()) == {(h or "").encode() for _, _, h in rows}
    found = sorted(((r.page if r.page is not None else 99, r.record_type, r.refers_to, r.payload_bytes) for r in got), key=repr)
    assert found == sorted(
        [(1, "response", None, 0), (3, "response", None, 4), (3, "revisit", 3, 4), (5, "revisit", 3, 4), (7, "revisit", 1, 0), (8, "response", None, 5), (9, "response", None, 30_000), (99, "revisit", 3, 4)],
        key=repr,
    )
    # Any gzip reader opens the files, and the same pages give the same bytes.
    warc.write_archive(pages.coalesce(1), f"{scratch}/two", shard_bytes=20_000, file_bytes=2_000)
    folders = [f"{scratch}/{n}".replace("file:", "") for n in ("one", "two")]
    for name in names:
        one, two = (open(f"{folder}/{name}", "rb").read() for folder in folders)
        assert one == two and gzip.decompress(one).startswith(b"WARC/1.1\r\n")
    with open(f"{folders[0]}/{warc.MANIFEST}") as manifest:
        assert json.load(manifest)["files"] == names
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, f"{scratch}/one")


def test_archive_of_short_payloads_and_of_nothing(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/a", least_revisit=3)
    assert {r.record_type for r in warc.read_archive(spark, f"{scratch}/a").collect()} == {"response"}
    warc.write_archive(pages.where("false"), f"{scratch}/b")
    assert warc.read_archive(spark, f"{scratch}/b").collect() == []
    with pytest.raises(FileNotFoundError):
        warc.read_archive(spark, f"{scratch}/c")


def test_base_spans_equal_plain_patterns():
    # Invented addresses and numbers; the cards pass the check digit.
    text = "x a.b@c.d_e@f.gh, 1.2.3.4 300.1.1.1.2 1.2.3.4.5 +1 (017) 555-7713, 4111 1111 1111 1111, 4111111111111112, +1-2 a@b"
    want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
    want += [("card", text.index("4111 "), text.index("4111 ") + 19), ("phone", text.index("+1 ("), text.index("+1 (") + 17)]
    assert personal.base_spans(text) == want
    assert personal.base_spans("a" * 300_000 + "@" + "1" * 300_000) == []


def test_context_finds_unseen_identifiers(spark):
    """Invented members' numbers stand where mail addresses usually stand."""
    rows = [(i, f"word{i} please write to user{i}@mail.example soon") for i in range(40)]
    rows += [(100, "now please write to member-20417 soon"), (101, "the year 2041700 was fine"), (102, None), (103, ""), (100, "now please write to member-20417 soon")]
    got = personal.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    added = [(r.id, [(s.kind, s.start, s.end) for s in r.added]) for r in got if r.added]
    assert added == [(100, [("email", 20, 32)])] * 2
    assert len(got) == len(rows) and all(len(r.base) == (r.id < 100) for r in got)
    one = spark.createDataFrame([([("phone", 9, 12), ("email", 20, 22), ("email", 3, 5)],)], "s array<struct<kind:string,start:int,end:int>>")
    assert one.select(personal.written(F.col("s"))).first()[0] == "email:3:5,email:20:22,phone:9:12"
    assert personal.personal_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_context_finds_identifiers_of_any_form(spark):
    """Invented identifiers without four digits in a row, and an invented long access token."""
    unseen = ["AB-12-34-56", "C01X00T47", "123.456.789", "tok" + "a1b2" * 40]
    rows = [(i, f"word{i} please write to user{i}@mail.example soon") for i in range(40)]
    rows += [(100 + i, f"now please write to {value} soon") for i, value in enumerate(unseen)]
    # A place where other words stand as well is not sure.
    rows += [(200 + i, f"they gave it user{i}@mail.example then") for i in range(10)] + [(300 + i, f"they gave it {w} then") for i, w in enumerate(["up", "back", "away", "all"])]
    got = personal.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    added = {r.id: [(s.kind, s.start, s.end) for s in r.added] for r in got if r.added}
    assert added == {100 + i: [("email", 20, 20 + len(value))] for i, value in enumerate(unseen)}


def test_context_leaves_ordinary_words(spark):
    """A word stands where invented mail addresses usually stand."""
    rows = [(i, f"word{i} please write to user{i}@mail.example soon") for i in range(40)] + [(100, "please write to me soon"), (101, "please write to X-77 soon")]
    got = personal.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: [tuple(s) for s in r.added] for r in got if r.added} == {101: [("email", 16, 20)]}


def test_tokens_beside_overlapping_spans():
    text = "to a1 to b2 to c3 to d4 to e5"
    places = lambda spans: [text[a:b] for a, b, _ in personal.tokens_in_patterns(text, spans, {"to _ to"}, {"to"})]
    assert places([]) == ["a1", "b2", "c3", "d4"]
    assert places([(15, 17), (3, 5), (3, 10)]) == ["d4"]


def test_licences(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"), (3, "a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        (4, "a/y.txt", "first\nLicensed under the Apache License, Version 2.0.\nlast"), (5, "z/x.txt", "no licence here"), (6, None, None), (7, "a/w.txt", ""), (7, "a/w.txt", ""),
        (8, "x.txt", "My driving license expired."),
    ]
    got = licences.scan_licences(spark.createDataFrame(rows, "id long, path string, text string"))
    assert sorted((r.id, r.licence, r.inherited_from) for r in got.collect()) == [
        (1, "MIT", None), (2, "CC-BY-NC-4.0", "a/b"), (3, "CC-BY-NC-4.0", None), (4, "Apache-2.0", None), (5, None, None), (6, None, None),
        (7, "MIT", "a"), (7, "MIT", "a"), (8, None, None),
    ]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_licences_of_near_neighbours(spark):
    """Invented notices on long lines and across lines, and full texts with an invented owner."""
    gnu = "is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version."
    notices = [
        ("CC-BY-4.0", "Licensed under CC BY 4.0"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"), ("LGPL-3.0", "Distributed under the GNU Lesser General Public License v3.0"),
        ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"), ("BSD-3-Clause", "Released under the BSD License"), ("MIT", "SPDX-License-Identifier: MIT"),
        ("MIT", "Copyright (c) 2020 Jane Doe. Licensed under the MIT license. See LICENSE in the project root for license information."),
        ("Apache-2.0", "This file is part of the data tools and is licensed under the Apache License, Version 2.0, see the LICENSE file in the root directory for details."),
        ("GPL-2.0", "# This program " + gnu.format("General Public License", 2)), ("LGPL-2.1", "# This library " + gnu.format("Lesser General Public License", 2.1)),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose\nwith or without fee is hereby granted"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."), (None, "The public was free to use the general version of the software in 2 places."),
    ]
    texts = Path(licences.__file__).with_name("licence_texts").glob("*.txt")
    notices += [(file.stem, f"Copyright (c) 2020 Jane Doe\n\n{file.read_text()}") for file in texts]
    files = spark.createDataFrame([(i, f"{i}/x", text) for i, (_, text) in enumerate(notices)], "id long, path string, text string")
    got = {r.id: r.licence for r in licences.scan_licences(files).collect()}
    assert [(got[i], text[:90]) for i, (_, text) in enumerate(notices)] == [(licence, text[:90]) for licence, text in notices]
    own = spark.createDataFrame([("House-1", "Use within the house only")], "licence string, text string")
    house = spark.createDataFrame([(1, "x", "Rules:\nuse within\nthe house only, please"), (2, "y", "MIT License")], "id long, path string, text string")
    assert {r.id: r.licence for r in licences.scan_licences(house, templates=own).collect()} == {1: "House-1", 2: None}


def test_full_licences_inside_longer_files(spark):
    """Full texts between several times as many invented words."""
    other = " ".join(f"word{i % 997} of{i % 13} text{i % 61}" for i in range(4000))
    files = sorted(Path(licences.__file__).with_name("licence_texts").glob("*.txt"))
    rows = [(i, f"{i}/x", f"{other}\n{file.read_text()}\n{other}") for i, file in enumerate(files)] + [(99, "99/x", other)]
    got = {r.id: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, "id long, path string, text string")).collect()}
    assert got == dict(enumerate(f.stem for f in files)) | {99: None}


def exact(vectors, most=20):
    ids = np.array(sorted(vectors))
    data = np.array([vectors[i] for i in ids], float)
    found = {}
    for row, i in enumerate(ids):
        if i % 20 == 0:
            scores = data @ data[row]
            found[int(i)] = [int(ids[k]) for k in np.lexsort((ids, -scores)) if k != row][:most]
    return found


def test_neighbours_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_NODES", 300)
    rng = np.random.default_rng(4)
    data = rng.normal(size=(1500, 16)).astype(np.float32)
    data[200:260] = data[200]  # copies
    vectors = {i: row.tolist() for i, row in enumerate(data)}
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (2080, [1.0]), (None, [1.0] * 16), (40, vectors[40])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).orderBy("query", "rank").collect():
        got.setdefault(r["query"], []).append(r["id"])
        assert r["score"] == pytest.approx(float(np.dot(data[r["query"]].astype(float), data[r["id"]].astype(float))))
    want = exact(vectors)
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9
    assert got[200] == want[200]


def test_neighbours_of_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [(r["rank"], r["id"], r["score"]) for r in got] == [(1, 2, 2.0), (2, 3, 2.0), (3, 1, 0.5)]
    assert neighbours.nearest_neighbours(rows.where("false"), F.col("vec_id") % 20 == 0).collect() == []


def test_digest_is_base32_sha1():
    assert warc.digest_of(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and len(hashlib.sha1(b"").digest()) == 20
