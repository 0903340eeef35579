"""Removal of long passages that repeat across documents.

1. Winnowing picks a phrase from every window of a document, by a rule that
   picks the same phrase from equal windows anywhere.  Phrases held by several
   documents are confirmed as recurring.
2. Recurring phrases are compiled into Aho-Corasick automata, one for each
   shard of documents with the phrases that recur there, and every document of
   the shard is streamed through it to locate all occurrences.  Each word is
   one sign of the automaton's alphabet, so matches begin and end with words.
3. Only windows around an occurrence can repeat.  Their hashes are compared
   over the whole corpus, and the words of each window that an earlier
   document also holds are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.llm.sieve import may_hold, sieve
from tripforge.llm.words import Words, grams, pieces, split_words
from tripforge.sources.sinks import materialize


def whole_windows(words: Words, width: int) -> np.ndarray:
    """The first words of all runs of ``width`` words inside one text."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - width
    return np.flatnonzero(np.arange(len(last)) <= last)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    held = 1
    while held < width:
        step = min(held, width - held)
        values = np.minimum(values[: len(values) - step], values[step:])
        held += step
    return values


def picked_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts and hashes of the phrases picked from all their windows: the
    lowest hash of a phrase of half the window's length."""
    starts = whole_windows(words, window)
    phrase = lowest(grams(words.hashes, window // 2), window - window // 2 + 1)[starts]
    text = words.owner()[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (text[1:] != text[:-1])
    return text[new], phrase[new]


def as_signs(hashes: np.ndarray) -> str:
    """One sign for each word, from all of Unicode but the surrogates."""
    sign = (hashes % np.uint64(0x10F7FE)).astype("<u4") + 1
    return (sign + 0x800 * (sign >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")


def occurrences(words: Words, recurring: list[np.ndarray], length: int) -> np.ndarray:
    """The first words of all occurrences of the recurring phrases of any of
    the texts in any of them."""
    phrase = grams(words.hashes, length)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    signs = as_signs(words.hashes)
    for i, known in enumerate(recurring):
        a, b = words.first[i], max(words.first[i], words.first[i + 1] - length + 1)
        for at in (a + np.flatnonzero(np.isin(phrase[a:b], known))).tolist():
            automaton.add_word(signs[at : at + length])
    if not len(automaton):
        return np.zeros(0, np.int64)
    automaton.make_automaton()
    found = [a + end - length + 1 for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True) for end, _ in automaton.iter(signs[a:b])]
    return np.array(found, np.int64)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``id`` and ``starts``: the first words of a document's windows that
    also stand in a document with a smaller id."""
    length = window // 2

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            text, phrase = picked_phrases(split_words(b.column("text")), window)
            yield pa.RecordBatch.from_arrays([b.column("id").take(pa.array(text)), pa.array(phrase.view(np.int64))], ["id", "phrase"])

    picked = materialize(docs.mapInArrow(pick, "id long, phrase long"))
    recurring = picked.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("phrase")
    phrases = materialize(picked.join(recurring, "phrase").groupBy("id").agg(F.collect_set("phrase").alias("phrases")))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            words = split_words(b.column("text"))
            held = [np.array(p, np.int64).view(np.uint64) for p in b.column("phrases").to_pylist()]
            near = np.zeros(len(words.hashes) + 1, np.int64)
            found = occurrences(words, held, length)
            np.add.at(near, np.maximum(found - (window - length), 0), 1)
            np.add.at(near, found + 1, -1)
            starts = whole_windows(words, window)
            starts = starts[np.cumsum(near)[starts] > 0]
            value = grams(words.hashes, window)[starts]
            ids = np.asarray(b.column("id"))[words.owner()[starts]]
            order = np.lexsort((ids, value))
            value, ids, starts = value[order], ids[order], (starts - words.first[words.owner()[starts]])[order]
            # Within the shard all but the smallest id are settled already.
            new = np.ones(len(value), bool)
            new[1:] = value[1:] != value[:-1]
            settled = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(ids) else new
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(value.view(np.int64), mask=settled)], ["id", "start", "value"])

    windows = materialize(may_hold(docs, sieve(phrases)).join(phrases, "id").select("id", "text", "phrases").mapInArrow(locate, "id long, start int, value long"))
    first = F.first("id").over(Window.partitionBy("value").orderBy("id"))
    later = windows.where("value is not null").withColumn("first", first).where("id > first").select("id", "start")
    return windows.where("value is null").select("id", "start").unionByName(later).groupBy("id").agg(F.collect_set("start").alias("starts"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Each document without the words of passages that repeat.

    A passage of ``window`` consecutive words goes if a document with a
    smaller id holds the same words in a row; passages are judged on the
    input.  Returns one row per input row: the id, ``n_words``, ``n_removed``
    and ``kept``, the other words joined by single spaces.  Null texts have no
    words; rows with a null id keep all their words and take none from
    others; rows that share an id are left to each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    repeated = materialize(repeated_windows(rows.where("id is not null and text is not null"), window))
    words_of = sieve(repeated)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            words = split_words(b.column("text"))
            near = np.zeros(len(words.hashes) + 1, np.int64)
            n = np.diff(words.first)
            for i, starts in enumerate(b.column("starts").to_pylist()):
                if starts:
                    at = np.array(starts)
                    at = words.first[i] + at[at + window <= n[i]]
                    np.add.at(near, at, 1)
                    np.add.at(near, at + window, -1)
            kept = np.cumsum(near[:-1]) == 0
            yield pa.RecordBatch.from_arrays([b.column("id"), *joined(words, kept)], ["id", "n_words", "n_removed", "kept"])

    whole = may_hold(rows, words_of, hold=False).withColumn("starts", F.lit(None).cast("array<int>"))
    parts = [r.select("id", "text", "starts").mapInArrow(cut, "id long, n_words long, n_removed long, kept string") for r in (whole, may_hold(rows, words_of).join(repeated, "id", "left"))]
    return parts[0].unionByName(parts[1]).withColumnRenamed("id", id_col)


def joined(words: Words, kept: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text the number of words, of words left out, and the kept words
    joined by single spaces."""
    total = np.diff(words.first)
    owner = words.owner()
    stay = np.flatnonzero(kept)
    count = np.bincount(owner[stay], minlength=len(total))
    last = np.ones(len(stay), bool)
    last[:-1] = owner[stay][1:] != owner[stay][:-1]
    space = words.end[stay[~last]]
    edge = np.zeros(len(words.data) + 1, np.int32)
    edge[words.start[stay]] += 1
    np.add.at(edge, words.end[stay], -1)
    held = np.cumsum(edge[:-1]) > 0
    data = words.data.copy()
    data[space] = 32
    held[space] = True
    size = np.bincount(owner[stay], (words.end - words.start)[stay], minlength=len(total)).astype(np.int64) + np.maximum(count - 1, 0)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    text = pa.StringArray.from_buffers(len(total), pa.py_buffer(offsets), pa.py_buffer(data[held]))
    return pa.array(total, pa.int64()), pa.array(total - count, pa.int64()), text
