"""Small array helpers for blocks of rows that tasks exchange."""

from __future__ import annotations

import numpy as np
import zstandard

WORD_BYTES = 8


def firsts(values: np.ndarray) -> np.ndarray:
    """For values in which equal ones are neighbours: whether each is the first of its kind."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def compress(*arrays: np.ndarray) -> bytes:
    """Integer arrays of one length as a zstd frame; like bytes of all values lie together."""
    return zstandard.compress(np.stack(arrays).astype("<i8").view(np.uint8).reshape(-1, WORD_BYTES).T.tobytes(), 1)


def expand(data: bytes, n: int = 1) -> np.ndarray:
    """The ``n`` arrays of a frame."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(WORD_BYTES, -1).T).view("<i8").reshape(n, -1)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers from each start on, ``lengths`` of them each."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
