"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return.  The functions work on the bytes of an Arrow string
column, so a document costs no Python objects per word.  Hashes come from
fixed tables and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
_LETTER = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTER[_SPACE] = 0
_FOLDED = _LETTER.copy()
_FOLDED[65:91] = _LETTER[97:123]
_M1, _M2, _M3 = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def _places(n: int) -> np.ndarray:
    """One odd random multiplier for each position in a word."""
    if len(_places.table) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        _places.table = np.random.default_rng(77).integers(0, 2**64, size, dtype=np.uint64) | np.uint64(1)
    return _places.table


_places.table = np.zeros(0, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i``; word
    ``j`` is ``data[start[j]:end[j]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; a
    null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split a column into words; ``fold_case`` hashes A-Z as a-z."""
    if not len(texts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(0, np.uint64), np.zeros(1, np.int64))
    data, offsets = text_bytes(texts)
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(start):
        held = data[start[0] :]
        place = np.arange(len(held)) - np.repeat(start - start[0], np.diff(np.append(start, len(data))))
        hashes = np.add.reduceat((_FOLDED if fold_case else _LETTER)[held] * _places(int(place.max()) + 1)[place], start - start[0])
        hashes = mix(hashes + (end - start).astype(np.uint64) * _M3)
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` consecutive words, by its first word.
    Runs that cross from one text into the next are included; callers that
    hold several texts mask them."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    width, run = 1, hashes
    while width < k:
        step = min(width, k - width)
        run = mix(run[: len(run) - step] * _M3 + run[step:] + np.uint64(width))
        width += step
    return run


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text (one
    longer text stands alone), which bounds the memory of vectorised work."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
