"""Token counts for whole documents without making their token ids.

A tokenizer splits a text into pre-tokens and each pre-token into pieces. The
corpus holds the same pre-tokens over and over, so each distinct one is split
into pieces once, and its count is added up over the documents that hold it.
"""

from __future__ import annotations

import itertools
import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.common import load_tokenizer, rows_of

#: The split of byte-level tokenizers: contractions, words, numbers, signs, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIRST_UNASSIGNED = "\u0378"
#: Documents of one block at most; their places fit 16 bits.
BLOCK_DOCS = 1 << 16
#: Distinct (document, pre-token) pairs that a task gathers before it passes them on.
BLOCK_PAIRS = 1_500_000


def splitter(config: str) -> Callable[[str], list[str]]:
    """Function that splits a text into pre-tokens as the tokenizer with this
    JSON configuration does. Special tokens in a text are pre-tokens of their own."""
    parts = json.loads(config)
    pre, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
    if parts["normalizer"] or (pre.get("type"), pre.get("use_regex"), pre.get("add_prefix_space")) != ("ByteLevel", True, False):
        raise ValueError("only byte-level tokenizers with the standard split and no normalizer can be counted by pre-token")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("special tokens that take in their surroundings are not supported")
    known, pattern = load_tokenizer(config).pre_tokenizer, regex.compile(PRE_TOKEN)

    def find(text: str) -> list[str]:
        # Unicode versions differ in what they call unassigned characters; the
        # tokenizer decides.
        if not text.isascii() and max(text) >= FIRST_UNASSIGNED and any(unicodedata.category(c) == "Cn" for c in set(text)):
            return [text[start:end] for _, (start, end) in known.pre_tokenize_str(text)]
        return pattern.findall(text)

    if not added:
        return find
    contents = sorted((t["content"] for t in added), key=len, reverse=True)
    special = regex.compile("(" + "|".join(map(regex.escape, contents)) + ")")

    def split(text: str) -> list[str]:
        if not any(c in text for c in contents):
            return find(text)
        return [t for i, part in enumerate(special.split(text)) for t in ([part] if i % 2 else find(part))]

    return split


def packed(**columns: pa.Array | np.ndarray) -> bytes:
    """Columns of equal length as one value, in Arrow's own format."""
    batch = pa.record_batch({name: pa.array(c) if isinstance(c, np.ndarray) else c for name, c in columns.items()})
    with pa.BufferOutputStream() as out:
        with pa.ipc.new_stream(out, batch.schema) as writer:
            writer.write_batch(batch)
        return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


class Block:
    """Pre-token frequencies of some documents, gathered document by document."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.codes: dict[str, int] = defaultdict(itertools.count().__next__)
        self.found: list[np.ndarray] = []
        self.often: list[np.ndarray] = []
        self.sizes: list[int] = []
        self.pairs = 0

    def add(self, text: str, split: Callable[[str], list[str]]) -> None:
        codes = np.fromiter(map(self.codes.__getitem__, split(text)), np.int32)
        found, often = np.unique(codes, return_counts=True)
        self.found.append(found)
        self.often.append(often.astype(np.uint32))
        self.sizes.append(len(text.encode()))
        self.pairs += len(found)

    def full(self) -> bool:
        return len(self.sizes) == BLOCK_DOCS or self.pairs > BLOCK_PAIRS

    def rows(self, ids: pa.Array, shares: int) -> Iterator[tuple[int, int, str, bytes]]:
        """(share, block, kind, data): the documents, and the frequencies cut into
        ``shares`` by a hash of the pre-token."""
        yield self.number % shares, self.number, "documents", packed(id=ids, size=np.array(self.sizes, np.int64))
        if not self.pairs:
            return
        words = list(self.codes)
        share = np.fromiter((xxhash.xxh3_64_intdigest(w) % shares for w in words), np.int32, len(words))
        by_share = np.argsort(share, kind="stable")
        place = np.empty(len(words), np.int32)
        place[by_share] = np.arange(len(words), dtype=np.int32)
        code = place[np.concatenate(self.found)]
        order = np.argsort(code, kind="stable")
        document = np.repeat(np.arange(len(self.found), dtype=np.uint16), [len(f) for f in self.found])[order]
        often, code = np.concatenate(self.often)[order], code[order]
        words = pa.array(words, pa.string()).take(pa.array(by_share))
        cuts = np.searchsorted(share[by_share], np.arange(shares + 1))
        pairs = np.searchsorted(code, cuts)
        lengths = np.bincount(code, minlength=len(words)).astype(np.int32)
        for number in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
            own, held = slice(cuts[number], cuts[number + 1]), slice(pairs[number], pairs[number + 1])
            yield number, self.number, "words", packed(word=words[own], documents=lengths[own])
            yield number, self.number, "counts", packed(document=document[held], often=often[held])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes (UTF-8) and n_tokens of every document, as the tokenizer in
    ``tokenizer_file`` counts them without adding special tokens.

    Null and empty texts have no bytes and no tokens. Each row is counted on its
    own, so repeated rows come back repeated and null ids stay. ``docs`` should
    be a scan or a stored table, whose rows come in the same order if a task is
    run again.

    The pre-tokens are dealt to as many shares as the session has shuffle
    partitions; the distinct ones of a share must fit one task.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        config = file.read()
    splitter(config)  # fails here if the tokenizer is of another kind
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def batch_of(rows: list[tuple[int, int, str, bytes]]) -> pa.RecordBatch:
        kinds = {"share": pa.int32(), "block": pa.int64(), "kind": pa.string(), "data": pa.binary()}
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number = splitter(config), TaskContext.get().partitionId() << 32
        for batch in batches:
            block, first = Block(number), 0
            for row, (text,) in enumerate(rows_of(batch.select([1])), 1):
                block.add(text or "", split)
                if block.full() or row == batch.num_rows:
                    yield batch_of(list(block.rows(batch.column(0)[first:row], shares)))
                    number, first = number + 1, row
                    block = Block(number)

    def add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the pieces of each distinct pre-token of a share once, and add
        them up for the documents of each block."""
        tokenizer, share, pieces = load_tokenizer(config), None, {}
        for batch in batches:
            for of, block, kind, data in rows_of(batch, 8):
                if kind == "documents":
                    yield batch_of([(0, block, kind, data)])
                    continue
                if kind == "words":
                    if of != share:
                        share, pieces = of, {}
                    words, lengths = unpacked(data).columns
                    words = words.to_pylist()
                    new = [w for w in words if w not in pieces]
                    pieces.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                    each = np.repeat(np.fromiter(map(pieces.__getitem__, words), np.int64, len(words)), lengths.to_numpy())
                    continue
                document, often = (c.to_numpy() for c in unpacked(data).columns)  # those of the words just read
                sums = np.bincount(document, each * often).astype(np.int64)
                found = np.flatnonzero(sums)
                yield batch_of([(0, block, kind, packed(document=found.astype(np.uint16), tokens=sums[found].astype(np.uint32)))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the sums of each block and give them to its documents."""
        current, documents, sums = None, None, np.zeros(BLOCK_DOCS, np.int64)

        def result() -> pa.RecordBatch:
            return pa.record_batch([*documents.columns, pa.array(sums[: documents.num_rows])], ["id", "n_bytes", "n_tokens"])

        for batch in batches:
            for _, block, kind, data in rows_of(batch, 64):
                if block != current:
                    if documents:
                        yield result()
                    current, documents, sums = block, None, np.zeros(BLOCK_DOCS, np.int64)
                if kind == "documents":
                    documents = unpacked(data)
                else:
                    document, tokens = (c.to_numpy() for c in unpacked(data).columns)
                    sums[document] += tokens
        if documents:
            yield result()

    schema = "share int, block long, kind string, data binary"
    found = pairs.mapInArrow(frequencies, schema).repartition(shares, "share").sortWithinPartitions("share", "block", F.desc("kind"))
    summed = found.mapInArrow(add_pieces, schema).repartition("block").sortWithinPartitions("block")
    return summed.mapInArrow(finish, f"id {pairs.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
