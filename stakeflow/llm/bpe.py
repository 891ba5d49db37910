"""Byte-pair encoding and decoding of a corpus with content-defined chunk reuse.

A rolling hash cuts every text where its own bytes say so; equal passages thus
give equal chunks wherever they stand. A chunk that occurs in several documents
is encoded once and its token ids go to all of them. A cut may fall inside a
word, so the words at the joins are put together again and encoded whole: the
result equals the encoding of the whole text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from stakeflow.llm.common import load_tokenizer, rows_of, stored
from stakeflow.llm.repeats import FILTER_BITS, contains, repeated_items

WINDOW = 32
#: A cut is made at one of 2**CUT_BITS places, at least LEAST_CHUNK bytes apart.
CUT_BITS = 9
LEAST_CHUNK = 128
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
#: Words, and parts of words, whose ids a task remembers.
CACHED = 120_000
#: The first character after the Latin letters that have no combining marks.
BEYOND_LATIN = "\u0250"
#: Bytes of UTF-8 text below this one are of characters up to U+00FF.
BEYOND_LATIN_1 = 0xC4
#: Cuts words into runs of letters, single digits and runs of other characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters at the end of a word that this pattern keeps together.
ENDINGS = ",.;:!?"
#: Size of a batch of results.
BATCH_BYTES = 4 << 20


def chunks(raw: bytes) -> list[bytes]:
    """Cut UTF-8 text where the hash of the last ``WINDOW`` bytes has
    ``CUT_BITS`` leading zeros, never inside a character."""
    if len(raw) <= LEAST_CHUNK:
        return [raw] if raw else []
    data = np.frombuffer(raw, np.uint8)
    rolling, width, factor = BYTE_VALUES[data], 1, FACTOR
    while width < WINDOW:
        rolling[width:] += rolling[:-width] * np.uint64(factor)
        width, factor = 2 * width, factor * factor % (1 << 64)
    cuts, last = [0], 0
    for at in (np.flatnonzero(rolling[:-1] >> np.uint64(64 - CUT_BITS) == 0) + 1).tolist():
        if at - last >= LEAST_CHUNK and raw[at] & 0xC0 != 0x80:
            cuts.append(at)
            last = at
    return [raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)], strict=True)]


def edges(chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
    """A chunk as the rest of its first word, the whole words, and the start of
    its last word. The last part is None if no white space ends the first."""
    words = chunk.split(None, 1)
    head = b"" if chunk[:1].isspace() else words[0]
    if len(head) == len(chunk):
        return chunk, b"", None
    rest = chunk[len(head) :]
    tail = b"" if rest[-1:].isspace() else rest.rsplit(None, 1)[-1]
    return head, rest[: len(rest) - len(tail)], tail


def latin_splitter(config: str) -> tuple[Callable[[str], list[str]], dict[int, str], bool] | None:
    """For tokenizers that put words in lower case and cut them by a pattern: a
    function that cuts a lower-case Latin word, the letters that the model knows for
    the characters of its pieces, and whether letters and ``ENDINGS`` are cut as
    ``WORD_PATTERN`` does. The tokenizer does the same, with much more bookkeeping.
    None for others."""
    parts = json.loads(config)
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    if not cuts[0]["invert"] or cuts[0]["behavior"] != "Removed" or cuts[1]["use_regex"] or cuts[1]["add_prefix_space"]:
        return None
    pattern = cuts[0]["pattern"]["Regex"]
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, ord(BEYOND_LATIN))}
    # A special token may only be missed where no word of this kind can hold it.
    special = [t["content"] for t in parts["added_tokens"]]
    simple = pattern == WORD_PATTERN and all(any(not c.isalpha() and c not in ENDINGS for c in s) for s in special)
    return regex.compile(pattern).findall, letters, simple


class Remembered(dict):
    """Results of ``make`` by argument; the first ``CACHED`` ones are kept. The
    frequent words of a corpus are among its first ones."""

    def __init__(self, make: Callable) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key):
        found = self.make(key)
        if len(self) < CACHED:
            self[key] = found
        return found


class WordEncoder:
    """Encodes text word by word. White space never joins two words into one
    token, so the ids of a text are those of its words in a row."""

    def __init__(self, config: str) -> None:
        self.tokenizer = load_tokenizer(config)
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in json.loads(config)["added_tokens"]]
        self.cut, self.letters, self.simple = latin_splitter(config) or (None, {}, False)
        self.words, self.pieces = Remembered(self.word_ids), Remembered(self.piece_ids)

    def piece_ids(self, piece: str) -> bytes:
        known = piece if piece.isascii() else piece.translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(known)]).tobytes()

    def word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        if self.simple and (text.isascii() or max(word) < BEYOND_LATIN_1):
            # Most words are letters alone or end in a comma or full stop.
            lower = text.lower()
            if lower.isalpha():
                return self.pieces[lower]
            stem = lower.rstrip(ENDINGS)
            if stem.isalpha():
                return self.pieces[stem] + self.pieces[lower[len(stem) :]]
        # Control characters count as white space here, but not in the tokenizer.
        if self.cut and text.isprintable() and (text.isascii() or max(text + text.lower()) < BEYOND_LATIN) and not any(s in text for s in self.special):
            return b"".join(map(self.pieces.__getitem__, self.cut(text.lower())))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Token ids as 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.split()))


def check_word_based(tokenizer: Tokenizer) -> None:
    """Refuse tokenizers for which white space is part of the tokens."""
    for text in ("one two", " one\n\ttwo  "):
        if tokenizer.encode(text, add_special_tokens=False).ids != [
            i for w in text.split() for i in tokenizer.encode(w, add_special_tokens=False).ids
        ]:
            raise ValueError("this tokenizer does not encode texts word by word")


def results(ids: list, encoded: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids, id_type), pa.array(encoded, pa.binary())], ["id", "ids"])


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """id and ids of every document: the token ids of its whole text as
    ``tokenizer_file`` gives them, without added special tokens, packed as
    little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Each row is encoded on its own, so
    repeated rows come back repeated and null ids stay. The tokenizer must treat
    white space only as a separator of words.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        config = file.read()
    check_word_based(load_tokenizer(config))
    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = pairs.schema["id"].dataType.simpleString()

    def hashes(parts: list[bytes]) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(p) for p in parts), np.uint64, len(parts))

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found: list[np.ndarray] = []
        for (text,) in rows_of(batch.select([1])):
            found.append(np.unique(hashes(chunks((text or "").encode()))))
            if len(found) == 1000:
                yield np.concatenate(found)
                found = []
        if found:
            yield np.concatenate(found)

    shared = repeated_items(pairs, hashes_of, filter_bits)

    def encode_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents without a shared chunk, encoded in place."""
        encoder = WordEncoder(config)
        for batch in batches:
            ids, encoded, size = [], [], 0
            for doc, text in rows_of(batch):
                raw = (text or "").encode()
                parts = chunks(raw)
                if parts and contains(shared.value, hashes(parts)).any():
                    continue
                ids.append(doc)
                encoded.append(encoder.encode(raw))
                size += len(encoded[-1])
                if size > BATCH_BYTES:
                    yield results(ids, encoded, batch.schema[0].type)
                    ids, encoded, size = [], [], 0
            yield results(ids, encoded, batch.schema[0].type)

    def cut_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other documents, cut up: shared chunks under their key, and what
        lies between them without one."""
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out: list[tuple] = []
            for doc, text in rows_of(batch):
                row += 1
                parts = chunks((text or "").encode())
                hits = contains(shared.value, hashes(parts)) if parts else np.zeros(0, bool)
                if not hits.any():
                    continue
                part, own = 0, []
                for chunk, hit in zip([*parts, b""], [*hits.tolist(), True], strict=True):
                    if not hit:
                        own.append(chunk)
                        continue
                    if own:
                        out.append((row, part, doc, None, b"".join(own)))
                        part, own = part + 1, []
                    if chunk:
                        out.append((row, part, doc, xxhash.xxh3_128_digest(chunk), chunk))
                        part += 1
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), batch.schema[0].type, pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["row", "part", "id", "key", "chunk"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(config)
        for batch in batches:
            heads, bodies, tails = [], [], []
            for (chunk,) in rows_of(batch.select([1])):
                head, body, tail = edges(chunk)
                heads.append(head)
                bodies.append(encoder.encode(body))
                tails.append(tail)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.binary()) for c in (heads, bodies, tails))], ["key", "head", "body", "tail"])

    def join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the parts of each document together in their order."""
        encoder = WordEncoder(config)
        ids, encoded, size = [], [], 0
        row, doc, out, word = None, None, [], []
        for batch in batches:
            for at, _, this, own, head, body, tail in rows_of(batch):
                if at != row:
                    if row is not None:
                        out.append(encoder.encode(b"".join(word)))
                        ids.append(doc)
                        encoded.append(b"".join(out))
                        size += len(encoded[-1])
                        if size > BATCH_BYTES:
                            yield results(ids, encoded, batch.schema[2].type)
                            ids, encoded, size = [], [], 0
                    row, doc, out, word = at, this, [], []
                if own is not None:
                    head, text, tail = edges(own)
                    body = encoder.encode(text)
                word.append(head)
                if tail is not None:  # white space ended the word that spans the join
                    out += [encoder.encode(b"".join(word)), body]
                    word = [tail]
            kind = batch.schema[2].type
        if row is not None:
            out.append(encoder.encode(b"".join(word)))
            yield results([*ids, doc], [*encoded, b"".join(out)], kind)

    parts = stored(pairs.mapInArrow(cut_shared, f"row long, part int, id {id_type}, key binary, chunk binary"))
    repeated = parts.where("key is not null")
    encoded = repeated.select("key", "chunk").dropDuplicates(["key"]).mapInArrow(encode_chunks, "key binary, head binary, body binary, tail binary")
    nothing = F.lit(None).cast("binary")
    reused = repeated.select("row", "part", "id", "key").join(encoded, "key").select("row", "part", "id", nothing.alias("own"), "head", "body", "tail")
    rest = parts.where("key is null").select("row", "part", "id", F.col("chunk").alias("own"), *[nothing.alias(c) for c in ("head", "body", "tail")])
    dealt = rest.unionByName(reused).repartition("row").sortWithinPartitions("row", "part")
    schema = f"id {id_type}, ids binary"
    return pairs.mapInArrow(encode_unshared, schema).unionByName(dealt.mapInArrow(join_chunks, schema))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (id, ids) with ``text``: what the tokenizer makes of the ids,
    special tokens included. No ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        config = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(config)
        pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lists = [array("I", ids or b"") for ids in part.column(1).to_pylist()]
                if tokenizer.decoder is None:  # the pieces with a space between them
                    texts = [" ".join(map(pieces.__getitem__, ids)) for ids in lists]
                else:
                    texts = [tokenizer.decode(ids.tolist(), skip_special_tokens=False) for ids in lists]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, f"id {encoded.schema['id'].dataType.simpleString()}, ids binary, text string")
