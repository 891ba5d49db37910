"""Quality rules learned from labelled documents as a decision list.

Sequential covering: grow a conjunction of thresholds that covers many bad
documents and few good ones, prune it on rows that were held back, set aside
what it covers, and go on with the rest. The list becomes one ordered Spark
conditional expression over document statistics.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import SPACES, rows_of, stored

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            total += start + width - max(start, covered)
            covered = start + width
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; null counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # on the same six characters as SPACES
    seen: set[str] = set()
    lines = text.split("\n")
    repeats = 0
    for line in lines:
        if line in seen:
            repeats += 1
        elif line.strip(SPACES):
            seen.add(line)
    upper = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, SPACES.encode()))),
        len(raw) - len(raw.translate(None, SYMBOLS.encode())),
        repeats,
        repeated_window_words(words),
        len(lines),
        upper,
        len(raw) - len(raw.translate(None, b"0123456789")),
        len(raw) - len(raw.translate(None, b"!?")),
    )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``COUNTS`` for each document, beside its id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(text) for (text,) in rows_of(batch.select([1]))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in counts.T)], ["id", *COUNTS])

    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {pairs.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return pairs.mapInArrow(count, schema)


def base_failed() -> Column:
    """The fixed rule: under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> dict[str, Column]:
    """Measures that do not depend on a document's length, for thresholds."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "repeats_per_word": F.col("n_repeat_words") / words,
        "dup_lines_per_line": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "upper_per_char": F.col("n_upper") / chars,
        "digits_per_char": F.col("n_digits") / chars,
        "words_per_line": F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.value if self.above else table[self.feature] <= self.value

    def column(self) -> Column:
        measure = features()[self.feature]
        return measure > self.value if self.above else measure <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(table.values())))
    return np.logical_and.reduce([t.holds(table) for t in rule], initial=True, axis=0) if rule else np.ones(size, bool)


def candidate_thresholds(table: dict[str, np.ndarray], cuts: int = 48) -> list[Threshold]:
    found = []
    for name, values in table.items():
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, cuts))) if len(values) else values
        for value in (distinct[1:] + distinct[:-1]) / 2:
            found += [Threshold(name, True, float(value)), Threshold(name, False, float(value))]
    return found


def grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> Rule:
    """Add the threshold with the highest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (inside & ~bad).any():
        before = np.log2((inside & bad).sum() / inside.sum())
        best, best_gain = None, 1e-9
        for threshold in candidate_thresholds({k: v[inside] for k, v in table.items()}):
            covered = inside & threshold.holds(table)
            positives = (covered & bad).sum()
            if positives:
                gain = positives * (np.log2(positives / covered.sum()) - before)
                if gain > best_gain:
                    best, best_gain = threshold, gain
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(table)
    return rule


def precision(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """Share of bad rows among those covered, with one good row added in doubt."""
    covered = covers(rule, table)
    return float((covered & bad).sum() / (covered.sum() + 1))


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, seed: int = 1) -> list[Rule]:
    """The ordered rules for bad documents, found by sequential covering.

    ``table`` holds the features of labelled rows. Two thirds of them grow the
    rules, the rest prune them; a rule that does not reach ``least_precision``
    there ends the search. Without bad rows, or with too few rows to tell, the
    list is empty and everything is kept.
    """
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while (left & growing & bad).any():
        part = {k: v[left & growing] for k, v in table.items()}
        held = {k: v[left & ~growing] for k, v in table.items()}
        rule, held_bad = grow(part, bad[left & growing]), bad[left & ~growing]
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: precision(r, held, held_bad))
        if precision(rule, held, held_bad) < least_precision:
            break
        rules.append(rule)
        left &= ~covers(rule, table)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a document meets, else null."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        condition = F.lit(True)
        for threshold in rule:
            condition = condition & threshold.column()
        chosen = F.when(condition, F.lit(number)).otherwise(chosen)
    return chosen


def judge_quality(
    statistics: DataFrame, labels: DataFrame, label_id: str = "doc_id", label: str = "quality", most_labelled: int = 20_000, id_col: str = "id"
) -> DataFrame:
    """``statistics`` with ``base_failed``, ``rule`` (the first learned rule met)
    and ``kept``.

    The rules are learned from the labelled documents that pass the base rule: at
    most ``most_labelled`` of them, chosen by a hash of the id (``id_col`` of
    ``statistics``, which may be a field of a struct). They then judge every
    document. Labels that are null, or whose id has no document, are left out.
    Repeated rows are judged alike; an empty table gives an empty result.
    ``statistics`` is read twice, so it should be a stored table.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(label_id).alias("labelled"), (F.col(label) == 0).alias("bad"))
    labelled = stored(
        statistics.where(~base_failed())
        .join(known, F.col(id_col) == F.col("labelled"))
        .select(*[c.alias(n) for n, c in features().items()], "bad", F.xxhash64("labelled").alias("draw"), "labelled")
    )
    # Hashes are spread evenly, so the smallest ones lie below this value. Without it
    # every task would send ``most_labelled`` rows to the driver.
    share = min(1.0, 1.1 * most_labelled / max(1, labelled.count()))
    below = min(int(share * 2**64) - 2**63, 2**63 - 1)
    sample = labelled.where(F.col("draw") <= below).orderBy("draw", "labelled", "bad", *features()).limit(most_labelled).toPandas()
    table = {name: sample[name].to_numpy(float) for name in features()}
    rules = learn_rules(table, sample["bad"].to_numpy(bool))
    return statistics.withColumns({"base_failed": base_failed(), "rule": first_rule(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
