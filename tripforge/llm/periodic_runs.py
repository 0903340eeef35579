"""Passages in which the same words come round again and again.

A run is a stretch of words with a smallest period q: words q apart are equal,
and the stretch can't grow on either side.  A dictionary of basic factors finds
all of them.  Per power of two L every factor of L words gets a name, made from
the names of its halves, and each factor is compared with its next occurrence
in the text.  Where both lie within twice that length, their distance is a
period of the words they span; from one word to the next such occurrences go on
with the same distance for as long as the run does, and so give its first word
and its length.  A run is reported at the one L with L/2 < q <= L.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripforge.llm.repeated_phrases import joined
from tripforge.llm.words import Words, mix, pieces, split_words

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_HALF = np.uint64(0x9E3779B97F4A7C15)


def find_runs(words: Words, repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, lengths and periods of all runs of at least ``shortest``
    words and ``repeats`` periods, by first word and then period.  Words are
    numbered over all texts; a run lies within one text."""
    text = words.owner()
    name = mix(words.hashes ^ mix(text.astype(np.uint64) * _HALF))
    at = np.arange(len(name))
    found, length = [(at[:0], at[:0], at[:0])], 1
    while len(at):
        # Each factor beside the next equal one: sorted by name, then place.
        order = np.argsort(name[at], kind="stable")
        here, after = at[order[:-1]], at[order[1:]]
        again = name[here] == name[after]
        here, after = here[again], after[again]
        near = (after - here <= length) & (2 * (after - here) > length)
        begin = np.sort(here[near])
        period = np.zeros(len(name), np.int64)
        period[here[near]] = (after - here)[near]
        period = period[begin]
        edge = np.ones(len(begin), bool)
        edge[1:] = (np.diff(begin) != 1) | (np.diff(period) != 0)
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(begin))[: len(first)] - 1
        found.append((begin[first], begin[last] - begin[first] + period[first] + length, period[first]))
        # A longer factor recurs only if both of its halves do.
        recurs = np.zeros(len(name), bool)
        recurs[here] = recurs[after] = True
        at = np.flatnonzero(recurs[: max(len(name) - length, 0)] & recurs[length:])
        at = at[text[at] == text[at + length]]
        longer = np.zeros_like(name)
        longer[at] = mix(name[at] * _HALF + name[at + length])
        name, length = longer, 2 * length
    start, size, period = map(np.concatenate, zip(*found, strict=True))
    long = size >= np.maximum(shortest, repeats * period)
    start, size, period = start[long], size[long], period[long]
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the repeats of its periodic passages.

    Runs of at least ``shortest`` words that hold their period ``repeats``
    times or more keep their first period; a word goes if any run repeats it.
    Returns one row per input row: the id, ``n_words``, ``runs`` (start, length
    and period in words, by start and then period) and ``collapsed``, the other
    words joined by single spaces.  Runs are judged on the input, not on what
    is left.  A null or empty text has no words and no runs; null and repeated
    ids are kept and other columns are not read.  Words are compared by 64-bit
    hashes.  Memory grows with the longest text, not with the table.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found reliably")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            words = split_words(b.column("text"))
            start, size, period = find_runs(words, repeats, shortest)
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + size, -1)
            n_words, _, collapsed = joined(words, np.cumsum(cover[:-1]) == 0)
            first = np.searchsorted(start, words.first)
            inside = start - np.repeat(words.first[:-1], np.diff(first))
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (inside, size, period)], fields=list(RUN))
            yield pa.RecordBatch.from_arrays([b.column("id"), n_words, pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs), collapsed], ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id_col)
