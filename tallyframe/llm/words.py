"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with ``A`` to ``Z`` lower-cased.  All
operators on words and word shingles share these functions, so they agree on
what a word is.  Null texts have no words.

Two different words share a hash with a chance of about 2**-60; counts and
similarities built on the hashes are exact but for that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Texts are handed out in slices of about this many bytes, to bound memory.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[list(_SPACES)] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False
_powers: dict[str, np.ndarray] = {}


def power_table(name: str, base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept between calls and grown on demand."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[name] = table
    return table


_SIGNS_ARE_GAPS = np.arange(256, dtype=np.uint8)
_SIGNS_ARE_GAPS[[b for b in range(128) if not chr(b).isalnum() and b != 0x0A]] = 0x20


def without_signs(data: np.ndarray) -> np.ndarray:
    """The bytes with every ASCII character but letters, digits and line feeds made a space."""
    return _SIGNS_ARE_GAPS[data]


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, end row, bytes, row offsets in them)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions in ``data`` where a word begins; words end with their text."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data`` and each text's first word (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    values = _VALUES[data]
    values *= power_table("up", _BASE, len(data))[: len(data)]
    hashes = np.add.reduceat(values, starts)
    hashes *= power_table("down", pow(_BASE, -1, 1 << 64), len(data))[starts]
    return mix(hashes), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words and each text's first run (one more at the end).

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        if len(at):
            term = words[np.minimum(at + k, len(words) - 1)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
            out += np.where(k < length, term, np.uint64(0))
    return mix(out + length.astype(np.uint64)), firsts


def distinct_per_text(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text in rising order, their counts, and each text's first one."""
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    hashes = hashes.copy()
    for first, end in pairwise(firsts.tolist()):
        hashes[first:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(hashes)))
    return hashes[at], counts, np.searchsorted(row[at], np.arange(len(firsts)))
