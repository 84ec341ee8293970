"""Fast similarity sketches of sets.

Each round throws every element of a set into one of the sketch's bins, and a bin keeps the least
value that falls into it first. Later rounds only fill bins that are still empty; after as many
rounds as bins, one more round for each bin throws all elements into it. So every bin fills, and the
share of equal bins of two sketches is as close to the similarity of the sets as with independent
min-hashes, at a cost of about one hash an element.
"""

from __future__ import annotations

import numpy as np

from ledgerforge.llm.word_hashes import mix

BINS = 192
BANDS = 32
_EMPTY = np.uint64(2**64 - 1)
_ROUND = 0xA0761D6478BD642F
_VALUE_BITS = np.uint64(52)


def sketches(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values for each set ``tokens[first[i]:first[i + 1]]``; an empty set's bins stay empty."""
    found = np.full((len(first) - 1, BINS), _EMPTY)
    open_sets = np.flatnonzero(np.diff(first))
    sizes = np.diff(first)[open_sets]
    for number in range(2 * BINS):
        if len(open_sets) == 0:
            break
        begins = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        hashes = mix(tokens + np.uint64(_ROUND * (number + 1) % 2**64))
        values = (np.uint64(number) << _VALUE_BITS) | (hashes >> np.uint64(12))
        if number < BINS:
            place = np.repeat(open_sets * BINS, sizes) + (hashes % np.uint64(BINS)).astype(np.int64)
            np.minimum.at(found.ravel(), place, values)
        else:
            own = found[open_sets, number - BINS]
            found[open_sets, number - BINS] = np.minimum(own, np.minimum.reduceat(values, begins))
        stays = (found[open_sets] == _EMPTY).any(axis=1)
        tokens = tokens[np.repeat(stays, sizes)]
        open_sets, sizes = open_sets[stays], sizes[stays]
    return found


def band_keys(values: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each sketch, equal where all bins of a band are equal."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(values), axis=0)
    for column in np.moveaxis(values.reshape(len(values), BANDS, -1), 2, 0):
        keys = mix(keys + mix(column))
    return keys


def short_forms(values: np.ndarray) -> np.ndarray:
    """One byte a bin: enough to count equal bins, with one chance agreement in 256."""
    return (mix(values) >> np.uint64(56)).astype(np.uint8)
