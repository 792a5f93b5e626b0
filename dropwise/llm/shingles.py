"""Hashed word n-grams of many texts at once, and fixed-size filters of hashes.

Words are runs of other than ASCII white space, with A-Z in lower case.  All
bytes of a batch are hashed in a few array operations: a word's hash is the
difference of two running sums, shifted to the word's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes hashed at once; bounds the memory of one step.
CHUNK_BYTES = 1 << 21
# Bits of a filter: 1 MB, whatever number of hashes it holds.
FILTER_BITS = 23

_byte_codes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_byte_codes[65:91] = _byte_codes[97:123]
_is_space = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_forward, _backward = _powers(BASE, CHUNK_BYTES + 1), _powers(INVERSE, CHUNK_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    forward, backward = (_forward, _backward) if len(data) <= len(_forward) else \
        (_powers(BASE, len(data)), _powers(INVERSE, len(data)))
    space = _is_space[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum(_byte_codes[data] * forward[:len(data)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * backward[starts])
    upto = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return hashes, np.diff(upto, prepend=0)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; fewer words are one run, no words none."""
    n = min(n, len(words))
    if not n:
        return words
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out = out * np.uint64(BASE) + words[i:len(words) - n + 1 + i]
    return mix(out)


def batches_of_words(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= CHUNK_BYTES - (len(texts[i + 1]) + 2 if i + 1 < len(texts) else 0) or i + 1 == len(texts):
            hashes, counts = word_hashes(texts[start:i + 1])
            yield from np.split(hashes, np.cumsum(counts)[:-1])
            start, size = i + 1, 0


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; never false for one that is."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` over the only column, 64-bit hashes as long."""
    name = hashes.columns[0]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flags = np.zeros(1 << FILTER_BITS, np.uint8)
        for pdf in batches:
            flags[pdf[name].to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = 1
        yield pd.DataFrame({"bits": [np.packbits(flags, bitorder="little").tobytes()]})

    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in hashes.coalesce(8).mapInPandas(mark, "bits binary").toLocalIterator():
        bits |= np.frombuffer(row["bits"], np.uint8)
    return bits
