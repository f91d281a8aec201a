"""Words as 64-bit numbers, for the operations that work on arrays inside tasks.

``word_ids`` cuts a whole Arrow column of texts into words at once, on its UTF-8
bytes and without a Python object for each word.  Only A-Z are put in lower
case.  A word's number is a polynomial in its bytes, modulo 2^64 and then mixed:
prefix sums of the terms give every word's value by one subtraction.
Different words get the same number about once in 2^64 pairs.

The arrays take some 30 bytes for each byte of text, so ``runs`` cuts a column
into runs of bounded size; a longer text is a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: Bytes within words: all but ASCII white space; letters, digits and what lies beyond ASCII.
SPACED = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
PLAIN = np.array([c > 127 or chr(c).isalnum() for c in range(256)])


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2^64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits spread evenly."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_ids(texts: pa.Array, inside: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words of a column, in order, and how many words each row has.  NULL has none.

    Without ``fold``, A-Z stay as they are.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or at[-1] == at[0]:
        return np.array([], np.uint64), np.zeros(len(texts), int)
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    word = inside[body]
    first = np.empty(len(body), bool)
    first[0], first[1:] = True, ~word[:-1]
    first[at[:-1][at[:-1] < len(body)]] = True
    last = np.empty(len(body), bool)
    last[-1], last[:-1] = True, ~word[1:] | first[1:]
    begin, end = np.flatnonzero(word & first), np.flatnonzero(word & last)
    size = 1 << max(RUN_BYTES, len(body)).bit_length()
    up, down = _powers(size)
    total = np.cumsum((_LOWER[body] if fold else body).astype(np.uint64) * up[: len(body)], dtype=np.uint64)
    value = total[end] - np.where(begin > 0, total[begin - 1], 0).astype(np.uint64)
    numbers = mixed(value * down[begin] ^ (end - begin).astype(np.uint64) << np.uint64(56))
    return numbers, np.diff(np.searchsorted(begin, at))


def runs(texts: pa.Array, most: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Slices (start, end) of a column with at most so many bytes, or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, stop
        start = stop
