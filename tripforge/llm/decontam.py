"""Benchmark passages in documents.

Windows as long as a benchmark item slide over each document where the two
share a word shingle.  A window's SimHash is looked up in multi-index Hamming
blocks: with one block more than the radius, two fingerprints within the
radius agree on at least one block, so none is missed.  What is found is
verified by the exact weighted similarity of the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.words import grams, mix, pieces, split_words

BITS = 64
#: Windows within this many bits of an item are verified; texts with four
#: fifths of their shingles in common differ in about ten bits.
RADIUS = 21


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle."""
    return grams(hashes, min(size, len(hashes))) if len(hashes) else hashes


def simhash(shingle: np.ndarray, weight: np.ndarray) -> np.uint64:
    """The sign of the weighted sum of the shingles' bits, bit by bit."""
    bits = np.unpackbits(mix(shingle).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
    return np.packbits(weight @ (2 * bits - 1) > 0).view(np.uint64)[0]


def similarity(a: np.ndarray, b: np.ndarray, weigh) -> float:
    """Weighted Jaccard similarity of two shingle lists, counting repeats."""
    (x, n), (y, m) = (np.unique(s, return_counts=True) for s in (a, b))
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = float(weigh(both) @ np.minimum(n[i], m[j])) if len(both) else 0.0
    return common / (float(weigh(x) @ n) + float(weigh(y) @ m) - common)


class Index:
    """One slice of the benchmark: its shingles, weights and fingerprints."""

    def __init__(self, items: list[tuple[int, str]], size: int, total: int, common: dict[int, int]):
        words = split_words(pa.array([t for _, t in items], pa.string()), fold_case=True)
        self.ids, self.size, self.total = [i for i, _ in items], size, total
        self.length = np.diff(words.first)
        self.shingles = [shingles(words.hashes[a:b], size) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.known = np.array(sorted(common), np.uint64)
        self.rarity = np.log1p(total / np.array([common[int(k)] for k in self.known], float))
        where = np.repeat(np.arange(len(items)), [len(s) for s in self.shingles])
        every = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        offset = np.concatenate([*(np.arange(len(s)) for s in self.shingles), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(every, kind="stable")
        self.every, self.item, self.offset = every[order], where[order], offset[order]
        self.widths = sorted({min(size, int(n)) for n in self.length if n})
        self.prints = np.array([simhash(s, self.weigh(s)) if len(s) else 0 for s in self.shingles], np.uint64)
        edges = np.linspace(0, BITS, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.tables = [[np.flatnonzero((self.prints >> shift) & mask == v) for v in range(int(mask) + 1)] for shift, mask in self.blocks]

    def weigh(self, shingle: np.ndarray) -> np.ndarray:
        """Rarer shingles weigh more: log(1 + items / items that hold it);
        one that no item holds weighs as much as one that a single item holds."""
        at = np.minimum(np.searchsorted(self.known, shingle), max(len(self.known) - 1, 0))
        return np.where(self.known[at] == shingle, self.rarity[at], np.log1p(self.total))

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """Items within ``RADIUS`` bits, by the blocks they agree on."""
        found = np.unique(np.concatenate([t[int((fingerprint >> s) & m)] for t, (s, m) in zip(self.tables, self.blocks, strict=True)]))
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= RADIUS]

    def search(self, words: np.ndarray, first: np.ndarray, threshold: float) -> dict[tuple[int, int], tuple[float, int]]:
        """The best window of each (document, item) pair at or above the
        threshold, as its similarity and first word."""
        seeds = []
        for width in self.widths:
            s = grams(words, width)
            lo = np.searchsorted(self.every, s)
            hit = np.flatnonzero(self.every[np.minimum(lo, len(self.every) - 1)] == s)
            n = np.searchsorted(self.every, s[hit], "right") - lo[hit]
            at = np.repeat(lo[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place = np.repeat(hit, n)
            same = np.minimum(self.length[self.item[at]], self.size) == width
            doc = np.searchsorted(first, place[same], "right") - 1
            seeds.append(np.column_stack([doc, self.length[self.item[at[same]]], place[same] - self.offset[at[same]]]))
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for doc, length, start in np.unique(np.concatenate(seeds), axis=0).tolist() if seeds else []:
            # A window that would begin before its document begins with it.
            begin, end = max(start, first[doc]), min(start + length, first[doc + 1])
            window = shingles(words[begin:end], self.size)
            if not len(window):
                continue
            for item in self.near(simhash(window, self.weigh(window))).tolist():
                value = similarity(window, self.shingles[item], self.weigh) if self.length[item] == length else 0.0
                best = found.get((doc, item))
                if value >= threshold and (best is None or value > best[0]):
                    found[doc, item] = (value, int(begin - first[doc]))
        return found


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", size: int = 5, threshold: float = 0.8, slice_rows: int = 20_000) -> DataFrame:
    """The benchmark items that documents hold: one row per document and item
    with ``similarity`` and ``first_word``, the best window's first word.

    Letters A-Z count as a-z.  The benchmark is broadcast in slices of at most
    ``slice_rows`` items, each compared with all documents.  Null and empty
    texts hold and match nothing; null ids stay null; repeated rows are found
    each; repeated items count as items of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("text is not null")

    def shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            w = split_words(pa.array(b["text"], pa.string()), fold_case=True)
            held = [np.unique(shingles(w.hashes[i:j], size)) for i, j in zip(w.first[:-1], w.first[1:], strict=True)]
            yield pd.DataFrame({"shingle": np.concatenate([*held, np.zeros(0, np.uint64)]).view(np.int64)})

    total = items.count()
    count = max(1, -(-total // slice_rows))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    counted = items.mapInPandas(shingle_rows, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    out = None
    for k in range(count):
        own = items.where(part == k)
        texts = [(r["item"], r["text"]) for r in own.orderBy("item", "text").collect()]
        held = counted.join(own.mapInPandas(shingle_rows, "shingle long").distinct(), "shingle") if count > 1 else counted
        common = {r["shingle"] % 2**64: r["n"] for r in held.collect()}
        index = spark.sparkContext.broadcast(Index(texts, size, total, common)) if common else None

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for b in pieces(batches) if index else []:
                words = split_words(b.column("text"), fold_case=True)
                found = index.value.search(words.hashes, words.first, threshold)
                ids = b.column("id").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[d] for d, _ in found], pa.int64()),
                        pa.array([index.value.ids[i] for _, i in found], pa.int64()),
                        pa.array([v for v, _ in found.values()], pa.float64()),
                        pa.array([p for _, p in found.values()], pa.int64()),
                    ],
                    ["doc", "item", "similarity", "first_word"],
                )

        found = rows.mapInArrow(run, "doc long, item long, similarity double, first_word long")
        out = found if out is None else out.unionByName(found)
    return out.withColumnsRenamed({"doc": id_col, "item": item_col})
