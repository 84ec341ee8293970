"""Words of whole Arrow text columns as 64-bit hashes, computed in numpy without Python strings.

A word is a run of characters other than space and tab to carriage return (bytes 0x20 and
0x09-0x0D). A-Z are lower-cased; every other byte of the UTF-8 text counts as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE_KEYS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_KEYS[65:91] = _BYTE_KEYS[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: In UTF-8 most accented capitals differ from their small letters by 0x20 in the second byte.
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[0x80:0x9F] = _FOLDED_KEYS[0xA0:0xBF]
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of many texts in a row: text ``i`` owns words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    factors = np.full(max(count, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def split_words(texts: pa.Array, loose: bool = False) -> Words:
    """Hash and position (in the column's joined bytes) of every word of every text.

    ``loose`` also breaks words at ASCII punctuation and ignores the case of most accented letters,
    for texts that are compared by their words alone.
    """
    breaks, keys = (_IS_PUNCTUATION, _FOLDED_KEYS) if loose else (_IS_SPACE, _BYTE_KEYS)
    data, offsets = text_bytes(texts)
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(breaks[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    if len(start) == 0:
        return Words(np.zeros(0, np.uint64), first, start, end)
    length = end - start
    place = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data)))) if start[0] == 0 \
        else np.arange(len(data)) - np.concatenate(
            [np.zeros(start[0], np.int64), np.repeat(start, np.diff(np.append(start, len(data))))])
    scale = powers(_STEP, int(length.max()) + 1)
    terms = keys[data] * scale[np.minimum(place, len(scale) - 1)]
    terms[~inside[1:-1]] = 0
    return Words(mix(np.add.reduceat(terms, start)), first, start, end)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the offsets per text.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = words.counts()
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    size = np.repeat(np.minimum(counts, width), runs)
    total = np.zeros(len(at), np.uint64)
    for step, scale in enumerate(powers(_STEP, width + 1)[1:]):
        total += np.where(step < size, padded[at + step] * scale, np.uint64(0))
    return mix(total + size.astype(np.uint64)), first


def set_digests(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set ``tokens[first[i]:first[i + 1]]``, whatever its order; zeros for empty ones."""
    some = np.flatnonzero(np.diff(first))
    total, parity = np.zeros(len(first) - 1, np.uint64), np.zeros(len(first) - 1, np.uint64)
    if len(some):
        mixed = mix(tokens + np.uint64(1))
        total[some] = np.add.reduceat(mixed, first[some])
        parity[some] = np.bitwise_xor.reduceat(mix(mixed + np.uint64(1)), first[some])
    return total, parity
