"""Licences of files: from their own notices, else from the nearest directory
above them that holds a licence file.

Texts are compared with templates by the cosine of sparse TF-IDF vectors, all in
Spark's own operators: with a short template every passage of its length, with a
long one the whole text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakeflow.llm.common import stored

#: Names in notices by SPDX licence identifier.
NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPL 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPL 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial"}
CC_TERMS |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
#: Usual sentences that do not just name the licence.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
]
#: Passages start at every word; those of templates with more than twice as many
#: words as this start at fewer places.
LONG_PASSAGE = 250
#: A template of so many words that matches so well outweighs the shorter notices in it.
FULL_WORDS, FULL_MATCH = 50, 0.9
#: Words that many texts have; they say nothing about its licence.
COMMON = "a all an and any are as at be been by de do does for from has have he here if in is it its no not of on only or such than that the then this to under was were what when which will with you your".split()
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"


def usual_templates(spark: SparkSession) -> DataFrame:
    """licence and text of the usual notices and of the full texts in ``licence_texts``."""
    names = [(licence, name) for licence, every in NAMES.items() for name in every]
    for short, long in CC_TERMS.items():
        for version in ("3.0", "4.0"):
            scope = "International" if version == "4.0" else "Unported"
            names += [(f"CC-{short}-{version}", f"CC {short} {version}"), (f"CC-{short}-{version}", f"Creative Commons {long} {version} {scope} License")]
    known = [(licence, f"Licensed under the {name}") for licence, name in names] + [(licence, f"Licensed under {name}") for licence, name in names if name.startswith("CC")]
    known += [(licence, f"SPDX-License-Identifier: {licence}") for licence in dict(names)] + HEADERS
    known += [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))]
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(n).alias("licence"), F.lit(t).alias("text")) for n, t in known])))


def terms(text: Column) -> Column:
    """Words in lower case without the common ones. "Version 2.0", "v2" and "2" are the same, as are both
    spellings of licence. In "CC BY" the second word is no common one."""
    plain = F.regexp_replace(F.lower(text), "licence", "license")
    plain = F.regexp_replace(plain, r"\bcc[\s-]+by\b", "cc attribution")
    plain = F.regexp_replace(plain, r"(?:\bversion|\bv\.?|(?<=gpl)v)\s*(?=\d)|(?<=\d)\.0\b(?!\.\d)", " ")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda t: (t != "") & ~t.isin(COMMON))


def damped(count: Column) -> Column:
    return F.log(count) + 1


def weighed_templates(templates: DataFrame, least: float) -> DataFrame:
    """template, licence, length, term, places, idf,
    unknown (idf of other terms), w (weights of a template have
    norm 1), mark and needed: in a text that resembles a template, the squared
    weights of the template's marked terms there add up to ``needed`` or more."""
    known = templates.select("licence", terms(F.col("text")).alias("words")).distinct().withColumn("template", F.xxhash64("licence", "words"))
    placed = known.select("template", "licence", F.size("words").alias("length"), F.posexplode("words").alias("place", "term"))
    own = placed.groupBy("template", "licence", "length", "term").agg(F.collect_list("place").alias("places"))
    # How few licences use a term tells them apart.
    total = known.agg(F.count_distinct("licence").alias("licences"))
    rarity = own.groupBy("term").agg(F.count_distinct("licence").alias("users")).crossJoin(total)
    rarity = rarity.select("term", (F.log((F.col("licences") + 1) / (F.col("users") + 1)) + 1).alias("idf"), (F.log(F.col("licences") + 1) + 1).alias("unknown"))
    every = Window.partitionBy("template")
    weighed = own.join(rarity, "term").withColumn("w", damped(F.size("places")) * F.col("idf"))
    weighed = weighed.withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(every)))
    lighter = F.sum(F.col("w") * F.col("w")).over(every.orderBy("w", "term").rowsBetween(Window.unboundedPreceding, 0))
    weighed = weighed.withColumn("lighter", lighter).withColumn("mark", F.col("lighter") > least * least / 2)
    unmarked = F.coalesce(F.max(F.when(~F.col("mark"), F.col("lighter"))).over(every), F.lit(0.0))
    return weighed.withColumn("needed", least * least - unmarked - 1e-9).drop("lighter")


def likely_passages(texts: DataFrame, weighed: DataFrame, least: float) -> DataFrame:
    """row, template, length and start (in words) of the passages that may resemble a template.

    Of every text only the places of marked terms are kept. A template whose marked
    terms in the whole text do not reach ``needed`` has no such passage, which rules
    out nearly all texts before their places are looked at."""
    marks = weighed.where("mark").select("term", "template", "length", "needed", (F.col("w") * F.col("w")).alias("share"))
    marked = [row["term"] for row in marks.select("term").distinct().collect()]
    places = F.filter(F.transform(terms(F.col("text")), lambda term, at: F.struct(at.alias("at"), term.alias("term"))), lambda hit: hit["term"].isin(marked))
    held = stored(texts.select("row", places.alias("hits")).where(F.size("hits") > 0))
    own = held.select("row", F.explode(F.array_distinct("hits.term")).alias("term")).join(F.broadcast(marks), "term")
    worth = stored(own.groupBy("row", "template", "needed").agg(F.sum("share").alias("share")).where(F.col("share") >= F.col("needed")).select("row", "template"))

    hits = held.join(worth, "row").select("row", "template", F.inline("hits")).join(F.broadcast(marks), ["template", "term"])
    # Every passage lies in two neighbouring blocks as long as the template.
    block = F.floor(F.col("at") / F.col("length"))
    hits = hits.withColumn("block", F.explode(F.sequence(F.greatest(block - 1, F.lit(0)), block)))
    found = hits.groupBy("row", "template", "length", "needed", "block", "term").agg(F.first("share").alias("share"), F.collect_set("at").alias("at"))
    found = found.groupBy("row", "template", "length", "needed", "block").agg(F.sum("share").alias("share"), F.collect_list(F.struct("term", "at")).alias("hits"))
    found = found.where(F.col("share") >= F.col("needed")).select("row", "template", "length", "block", F.inline("hits"))
    found = found.join(F.broadcast(weighed.select("template", "term", "places")), ["template", "term"])
    # Long passages need no exact start.
    step = F.greatest(F.lit(1), F.floor(F.col("length") / LONG_PASSAGE))
    starts = F.flatten(F.transform("at", lambda a: F.transform("places", lambda p: F.floor(F.greatest(a - p, F.lit(0)) / step) * step)))
    votes = found.select("row", "template", "length", "block", F.explode(starts).alias("start")).groupBy("row", "template", "length", "block", "start").count()
    most = F.max("count").over(Window.partitionBy("row", "template", "block"))
    return votes.withColumn("most", most).where(F.col("count") * 2 >= F.col("most")).select("row", "template", "length", "start").distinct()


def matched_licences(texts: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """row and own (full, similarity, licence): the best match of every text that resembles a template."""
    weighed = stored(weighed_templates(templates, least))
    likely = stored(likely_passages(texts, weighed, least))
    words = texts.join(likely.select("row").distinct(), "row", "left_semi").select("row", terms(F.col("text")).alias("words")).dropDuplicates(["row"])
    start = F.greatest(F.lit(0), F.least("start", F.size("words") - F.col("length")))
    passage = F.slice("words", start + 1, F.col("length"))
    key = ["row", "template", "start"]
    counts = likely.join(words, "row").select(*key, F.explode(passage).alias("term")).groupBy(*key, "term").agg(damped(F.count(F.lit(1))).alias("tf"))
    rarity = weighed.select("term", "idf").distinct()
    unknown = weighed.agg(F.max("unknown").alias("rarest"))
    counts = counts.join(F.broadcast(rarity), "term", "left").crossJoin(F.broadcast(unknown)).withColumn("v", F.col("tf") * F.coalesce("idf", "rarest"))
    counts = counts.join(F.broadcast(weighed.select("template", "term", "w")), ["template", "term"], "left")
    cosine = F.sum(F.col("v") * F.coalesce("w", F.lit(0.0))) / F.sqrt(F.sum(F.col("v") * F.col("v")))
    scored = counts.groupBy(*key).agg(F.round(cosine, 9).alias("similarity")).where(F.col("similarity") >= least)
    scored = scored.join(F.broadcast(weighed.select("template", "licence", "length").distinct()), "template")
    full = (F.col("length") >= FULL_WORDS) & (F.col("similarity") >= FULL_MATCH)
    return scored.groupBy("row").agg(F.max(F.struct(full.alias("full"), "similarity", "licence")).alias("own"))


def scan_licences(files: DataFrame, id_col: str = "id", path_col: str = "path", text_col: str = "text", least: float = 0.6, templates: DataFrame | None = None) -> DataFrame:
    """id, path, licence, similarity and inherited_from (a directory, null for a
    licence of the file itself) of every file.

    ``templates`` (licence, text) are the notices and licence texts to look for,
    by default ``usual_templates``. The best match of any passage counts, a full
    licence text before the notices in it; ties go to the licence that sorts last. A
    file without a notice takes the licence of the nearest directory at or above
    its own that has a licence file (``LICENCE_FILE``) with a known licence; of
    several there, the best match. Without any, the licence is null. Null texts
    are empty, and files without a path inherit nothing. Repeated rows come back
    repeated.
    """
    texts = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Rows are told apart by a hash; equal rows have one answer.
    key = F.xxhash64("id", "path", "text").alias("row")
    known = usual_templates(files.sparkSession) if templates is None else templates
    own = stored(matched_licences(texts.select(key, "text"), known, least))
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licence_files = texts.where(F.col("path").rlike(LICENCE_FILE)).select(key, directory.alias("directory"))
    holders = licence_files.join(own, "row").groupBy("directory").agg(F.max("own").alias("above"))

    # Every directory above a file, joined to those that hold a licence.
    paths = texts.select(F.regexp_replace("path", "/?[^/]*$", "").alias("of")).where("of is not null").distinct()
    parts = F.split("of", "/")
    above = paths.select("of", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts"))
    above = above.select("of", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("directory"))
    nearest = above.join(stored(holders), "directory").groupBy("of").agg(F.max(F.struct("depth", "directory", "above")).alias("nearest"))

    keyed = texts.select("id", "path", key, F.regexp_replace("path", "/?[^/]*$", "").alias("folder"))
    own = own.withColumnRenamed("row", "own_row")
    result = keyed.join(own, F.col("row") == F.col("own_row"), "left").join(stored(nearest), F.col("folder") == F.col("of"), "left")
    found = F.coalesce("own", "nearest.above")
    source = F.when(F.col("own").isNull(), F.col("nearest.directory"))
    return result.select("id", "path", found["licence"].alias("licence"), found["similarity"].alias("similarity"), source.alias("inherited_from"))
