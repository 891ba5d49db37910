"""Hashes of word n-grams, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WIDTH = 5
#: Bytes that are hashed in one go.
SPAN = 1 << 20
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_random = np.random.default_rng(11)
BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64)
PLACE_FACTORS = _random.integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(SPAN, BASE, np.uint64))
INVERSES = np.cumprod(np.full(SPAN, pow(BASE, -1, 1 << 64), np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of UTF-8 text with A-Z in lower case, and where each word starts."""
    data = np.frombuffer(raw, np.uint8)
    hashes, starts, begin = [], [], 0
    opened, length = np.zeros(1, np.uint64), 0  # sum and bytes so far of a word that goes on in the next span
    while begin < len(data):
        end = min(begin + SPAN, len(data))
        inside = False
        if end < len(data):  # end the span behind white space
            gaps = np.flatnonzero(SPACE[data[begin:end]])
            inside = not len(gaps)
            end = end if inside else begin + gaps[-1] + 1
        part = data[begin:end]
        word = np.concatenate([[False], ~SPACE[part], [False]])
        turns = np.flatnonzero(word[1:] != word[:-1])
        if length and SPACE[part[0]]:  # nothing is left of the opened word
            turns = np.concatenate([[0, 0], turns])
        first, behind = turns[::2], turns[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[LOWER[part]] * POWERS[: len(part)], dtype=np.uint64)])
        values, sizes, places = (sums[behind] - sums[first]) * INVERSES[first], behind - first, first + begin
        if length:
            values[:1] = opened + values[:1] * np.uint64(pow(BASE, length, 1 << 64))
            sizes[0] += length
            places[0] -= length
        if inside:
            opened, length = values, int(sizes[0])
        else:
            hashes.append(mixed(values + sizes.astype(np.uint64)))
            starts.append(places)
            length = 0
        begin = end
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. A text with fewer than
    ``width`` words gives one hash, of them all; one without words gives none."""
    raws = [(t or "").encode() for t in texts]
    hashes, starts = word_hashes(b"\n".join(raws))
    ends = np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raws]))
    size = max(0, len(hashes) - width + 1)
    grams = np.zeros(size, np.uint64)
    for place in range(width):
        grams += hashes[place : place + size] * PLACE_FACTORS[place]
    grams, found, begin = mixed(grams), [], 0
    for end in ends.tolist():
        if 0 < end - begin < width:
            short = hashes[begin:end] * PLACE_FACTORS[: end - begin]
            found.append(mixed(np.array([short.sum(dtype=np.uint64) ^ np.uint64(end - begin)])))
        else:
            found.append(np.unique(grams[begin : max(begin, end - width + 1)]))
        begin = end
    return found
