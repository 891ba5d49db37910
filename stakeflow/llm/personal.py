"""Personal data in texts: fixed patterns, and identifiers that only their
context gives away.

Values that the fixed patterns find are seeds. The words around them are lexical
patterns; these also stand around other identifier-like tokens. Patterns and
values form a graph: a pattern is as sure as the values that it surrounds, a
value as sure as the best pattern around it. After some rounds the texts are
searched for all tokens, whatever their form, that stand in the surest patterns;
patterns that stay sure with these mark them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import SPACES, rows_of, stored

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where its first run of characters begins or where the
# last match ended, which keeps the search linear in long runs.
EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What makes a token look like an identifier while patterns are learned, and the longest one considered then.
IDENTIFIER = re.compile(r"[0-9]{4}|@")
LONGEST = 64
TRIMMED = ".,;:!?()[]{}<>\"'|"
TOKEN = re.compile(f"[^{SPACES}]+")
DIGIT = re.compile("[1-9]")
LONG_GAP = re.compile(f"[{SPACES}]{{16}}")
OTHER_SPACE = re.compile(f"[^\\S{SPACES}]")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns' matches by kind, then start. A
    match that fails its check is dropped, not tried again in another place."""
    found = [("email", *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    numbers = list(CARD.finditer(text))  # two digits or more, as any of the others needs
    if numbers or "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in numbers:
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def other_identifiers(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Identifier-like tokens that touch no span."""
    taken, at = sorted((a, b) for _, a, b in spans), 0
    while match := IDENTIFIER.search(text, at):
        low, high = max(0, match.start() - LONGEST), match.end() + LONGEST
        start = max(text.rfind(c, low, match.start()) for c in SPACES) + 1 or low
        ends = [e for c in SPACES if (e := text.find(c, match.end(), high)) >= 0]
        end = min(ends, default=min(high, len(text)))
        at = max(end, match.end())
        token = text[start:end]
        start += len(token) - len(token.lstrip(TRIMMED))
        end -= len(token) - len(token.rstrip(TRIMMED))
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if end - start <= LONGEST and not (taken and taken[0][0] < end):
            yield start, end


def plain_word(word: str) -> str:
    """The word in lower case, with 0 for every digit."""
    return DIGIT.sub("0", word.lower())


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the two words before it, and one on each side."""
    before = [plain_word(w) for w in text[max(0, start - 80) : start].rsplit(None, 2)[-2:]]
    after = [plain_word(w) for w in text[end : end + 40].split(None, 1)[:1]]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def may_stand(i: int, tokens: list[str], words: list[str], patterns: set[str]) -> bool:
    """Whether ``contexts`` may give one of ``patterns`` for a token of a text without
    long gaps. Long words, which it cuts, and marks before the token are left to it."""
    token, before, after = tokens[i], words[max(0, i - 2) : i], words[i + 1 : i + 2]
    if token[0] in TRIMMED or max(map(len, (token, *before, *after))) > 20:
        return True
    after = [token[len(token.rstrip(TRIMMED)) :]] if token[-1] in TRIMMED else after
    return " ".join(before) + " _" in patterns or bool(before and after) and f"{before[-1]} _ {after[0]}" in patterns


def tokens_in_patterns(text: str, spans: list[tuple[int, int]], patterns: set[str], lasts: set[str]) -> Iterator[tuple[int, int, str]]:
    """(start, end, pattern) of all tokens that touch no span and stand in one of
    ``patterns``; ``lasts`` are the words right before the place of the token."""
    taken, at = sorted(spans), 0
    if OTHER_SPACE.search(text):
        # A token with white space of other kinds is several words, or none.
        tokens, last = TOKEN.findall(text), ""
        words = [last := (plain_word(token).split() or [last])[-1] for token in tokens]
    else:
        tokens, words = text.split(), plain_word(text).split()
    # Marks cut off the token's beginning, and the end of a very long word, are words before it too.
    places = [i for i, (last, token) in enumerate(zip(["", *words], tokens)) if last in lasts or token[0] in TRIMMED or len(last) >= 40]
    if not OTHER_SPACE.search(text) and not LONG_GAP.search(text):
        places = [i for i in places if may_stand(i, tokens, words, patterns)]
    if not places:
        return
    starts = [match.start() for match in TOKEN.finditer(text)]
    for i in places:
        token = tokens[i]
        start = starts[i] + len(token) - len(token.lstrip(TRIMMED))
        end = starts[i] + len(token.rstrip(TRIMMED))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < end and not (at < len(taken) and taken[at][0] < end):
            yield from ((start, end, p) for p in contexts(text, start, end) if p in patterns)


SPAN = "struct<kind:string,start:int,end:int>"
MENTION = "struct<kind:string,start:int,end:int,value:string,patterns:array<string>>"


def find_mentions(docs: DataFrame) -> DataFrame:
    """row, id, text, spans (of the fixed patterns) and mentions (these spans and other
    identifier-like tokens, with their patterns) of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        mention = pa.struct({**{f.name: f.type for f in span}, "value": pa.string(), "patterns": pa.list_(pa.string())})
        for batch in batches:
            spans, mentions = [], []
            for (text,) in rows_of(batch.select([1])):
                text = text or ""
                own = base_spans(text)
                every = own + [(None, *s) for s in other_identifiers(text, own)]
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
                mentions.append([{"kind": k, "start": a, "end": b, "value": text[a:b], "patterns": contexts(text, a, b)} for k, a, b in every])
            rows = pa.array(range(row, row + batch.num_rows), pa.int64())
            row += batch.num_rows
            yield pa.record_batch([rows, batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)), pa.array(mentions, pa.list_(mention))], ["row", "id", "text", "spans", "mentions"])

    return docs.mapInArrow(find, f"row long, id {docs.schema['id'].dataType.simpleString()}, text string, spans array<{SPAN}>, mentions array<{MENTION}>")


def sure_patterns(mentions: DataFrame, rounds: int, least_values: int, least_score: float) -> DataFrame:
    """pattern, kind, total (score of its values) and values (their number) of the patterns that stand, almost only, around values of one kind."""
    graph = stored(mentions.select("kind", "value", F.explode("patterns").alias("pattern")).distinct())
    # A pattern around a single value says nothing about others.
    useful = graph.groupBy("pattern").agg(F.count_distinct("value").alias("values")).where(F.col("values") >= least_values)
    graph = stored(graph.join(useful, "pattern"))
    seeds = stored(graph.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct())
    known = seeds
    for _ in range(rounds):
        edges = graph.select("pattern", "value", "values").distinct()
        patterns = edges.join(known, "value").groupBy("pattern", "kind", "values").agg(F.sum("score").alias("total"), F.count_if(F.col("score") == 1).alias("seeds"))
        patterns = stored(patterns.where(F.col("seeds") >= least_values).select("pattern", "kind", "total", "values", (F.col("total") / F.col("values")).alias("sure")))
        reached = edges.join(patterns, "pattern").groupBy("value", "kind").agg((F.max("sure") * 0.99).alias("score"))
        known = stored(seeds.unionByName(reached).groupBy("value", "kind").agg(F.max("score").alias("score")))
    best = patterns.groupBy("pattern").agg(F.max(F.struct("sure", "kind", "total", "values")).alias("best"))
    return best.where(F.col("best.sure") >= least_score).select("pattern", "best.kind", "best.total", "best.values")


def marked_tokens(found: DataFrame, patterns: DataFrame, least_score: float) -> DataFrame:
    """row, start, end and kind of the tokens outside all spans that stand in a
    pattern which is still sure when every token in it counts. Tokens without any
    digit or @ count against a pattern, but are ordinary words and not marked."""
    held = {r.pattern for r in patterns.select("pattern").collect()}
    lasts = {p.split(" _")[0].split(" ")[-1] for p in held}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for row, text, spans in rows_of(batch) if held else ():
                own = [(s["start"], s["end"]) for s in spans]
                places = list(tokens_in_patterns(text or "", own, held, lasts))
                learned = set(other_identifiers(text, [("", *s) for s in own])) if places else set()
                tokens += [(row, a, b, p, text[a:b], (a, b) not in learned) for a, b, p in places]
            columns = zip(*tokens, strict=True) if tokens else [[]] * 6
            types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.bool_()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "start", "end", "pattern", "value", "new"])

    source = found.select("row", "text", "spans") if held else found.select("row", "text", "spans").limit(0)
    tokens = stored(source.mapInArrow(search, "row long, start int, end int, pattern string, value string, new boolean"))
    added = tokens.where("new").groupBy("pattern").agg(F.count_distinct("value").alias("more"))
    sure = patterns.join(added, "pattern", "left").where(F.col("total") / (F.col("values") + F.coalesce("more", F.lit(0))) >= least_score)
    # Stored, so that the join can split a pattern that very many texts have.
    sure = stored(sure.select("pattern", "kind"))
    return tokens.where(F.col("value").rlike("[0-9@]")).join(sure, "pattern").groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))


def personal_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, least_values: int = 5, least_score: float = 0.8
) -> DataFrame:
    """id, base (spans of the fixed patterns) and added (spans found by context),
    both as arrays of (kind, start, end) in code points, end exclusive.

    A pattern counts if it surrounds at least ``least_values`` different seeds of
    a kind and reaches ``least_score``, also with all other tokens in it. Null and empty texts have no spans. Each
    row is searched on its own, so repeated rows come back repeated.
    """
    found = stored(find_mentions(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = stored(sure_patterns(mentions, rounds, least_values, least_score))
    marked = marked_tokens(found, patterns, least_score)
    added = marked.groupBy(F.col("row").alias("of")).agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    return found.join(added, F.col("row") == F.col("of"), "left").select(
        "id", F.col("spans").alias("base"), F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added")
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind in the order of ``KINDS``, then start."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
