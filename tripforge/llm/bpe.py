"""Byte-level BPE encoding and decoding of whole documents.

The tokenizer is a public ``tokenizer.json`` with a byte-level split and a
merge list; nothing is trained.  New words of a batch are merged together
through an occurrence index: it holds the rank of every pair at all its
positions, active ranks are applied in ascending order, and each merge
updates only the entries beside it.  Finished words stay in a bounded cache,
so a frequent word is merged once and not once per occurrence.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripforge.llm.words import pieces

# The byte-level split: contractions, letters, numbers and other signs with
# the space before them, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as Unicode defines it; Python's own class has four more signs.
WHITE = r"\p{White_Space}"
_PAIR = 1 << 20
NEVER = np.iinfo(np.int64).max


def byte_signs() -> list[str]:
    """The sign that stands for each byte in the vocabulary: printable bytes
    stand for themselves, the others are numbered from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Codec:
    """Encodes and decodes with the vocabulary of a ``tokenizer.json``."""

    #: Cached words and word groups; the caches are emptied beyond it.
    CACHE = 500_000

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        signs = byte_signs()
        of_sign = {s: b for b, s in enumerate(signs)}
        self.byte_id = np.array([vocab[s] for s in signs], np.int64)
        self.bytes_of = {i: bytes(of_sign[s] for s in token) for token, i in vocab.items() if all(s in of_sign for s in token)}
        made: dict[str, int] = {}
        merges = []
        for r, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            if made.get(a, -1) >= r or made.get(b, -1) >= r or (a + b) in made:
                raise ValueError(f"merge {r} uses a token before its own merge")
            made[a + b] = r
            merges.append((vocab[a] * _PAIR + vocab[b], vocab[a + b]))
        pair, self.merged = np.array(merges, np.int64).reshape(-1, 2).T
        self.pair_rank = np.append(np.argsort(pair), NEVER)
        self.pairs = np.append(np.sort(pair), np.iinfo(np.int64).max)
        self.special = {}
        for t in spec.get("added_tokens") or []:
            if t["lstrip"] or t["rstrip"] or t["single_word"]:
                raise ValueError("added tokens that take white space or whole words are not supported")
            self.special[t["content"]] = t["id"]
            self.bytes_of[t["id"]] = t["content"].encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.split = regex.compile(SPLIT.replace(r"[^\s", f"[^{WHITE}").replace(r"\s", WHITE).replace(r"\S", rf"[^{WHITE}]")).findall
        self.words: dict[str, tuple[int, ...]] = {}
        self.groups: dict[str, tuple[int, ...] | None] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; ``NEVER`` where none merges them."""
        pair = left * _PAIR + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], NEVER)

    def merge_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Encode distinct words together.

        ``rank`` is the occurrence index: the rank of the pair that starts at
        each position of the batch.  Each step applies every word's lowest
        active rank at all positions where it occurs, then looks up only the
        pairs beside a merge.  Words without an active pair leave the batch.
        """
        coded = [w.encode() for w in words]
        size = np.array([len(c) for c in coded], np.int64)
        symbol = self.byte_id[np.frombuffer(b"".join(coded), np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        rank = np.full(len(symbol), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._ranks(symbol[inside], symbol[inside + 1])
        done_word, done_symbol = [], []
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), length)
            if (over := lowest == NEVER).any():
                done_word.append(word[over])
                done_symbol.append(symbol[over])
                symbol, word, rank, lowest = (x[~over] for x in (symbol, word, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            # In a row like "aaa" each sign belongs to one merge, from the left.
            begins = np.diff(at, prepend=-2) != 1
            at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            symbol, word, rank = symbol[stays], word[stays], rank[stays]
            for i in (at, at[at > 0] - 1):
                rank[i] = NEVER
                i = i[i + 1 < len(word)]
                i = i[word[i] == word[i + 1]]
                rank[i] = self._ranks(symbol[i], symbol[i + 1])
        if not done_word:
            return [()] * len(words)
        word, symbol = np.concatenate(done_word), np.concatenate(done_symbol)
        ids = symbol[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [tuple(ids[i:j]) for i, j in zip([0, *ends], ends, strict=False)]

    def _learn(self, groups: set[str]) -> None:
        """Encode groups: what stands between two single spaces, with the
        space before it.  White space at a group's edge could belong to a
        longer run, so such a group has no encoding of its own (None)."""
        split = {}
        for g in groups:
            if g.isalpha():
                split[g] = (" " + g,)
            else:
                split[g] = None if not g or g[0].isspace() or g[-1].isspace() else self.split(" " + g)
        self._learn_words({w for ws in split.values() if ws for w in ws})
        for g, ws in split.items():
            self.groups[g] = None if ws is None else self.words[ws[0]] if len(ws) == 1 else tuple(chain.from_iterable(map(self.words.__getitem__, ws)))

    def _learn_words(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.words]
        self.words.update(zip(new, self.merge_words(new), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; strings of added tokens become their id."""
        if len(self.groups) > self.CACHE or len(self.words) > self.CACHE:
            self.groups.clear()
            self.words.clear()
        # Each text as its added tokens (ids) and the groups between them.
        cut = [[self.special[s] if s in self.special else s.split(" ") for s in (self.special_pattern.split(t) if self.special_pattern else [t])] for t in texts]
        seen: set[str] = set()
        for sections in cut:
            for s in sections:
                if isinstance(s, list):
                    seen.update(s[1:])
        self._learn(seen - self.groups.keys())
        odd: set[str] = set()
        plans = []
        for sections in cut:
            plan = []
            for s in sections:
                if isinstance(s, int):
                    plan.append(((), ((s,),)))
                    continue
                ids = list(map(self.groups.__getitem__, s[1:]))
                if None in ids or s[0][-1:].isspace():
                    words, ids = self.split(" ".join(s)), ()
                else:
                    words = self.split(s[0])
                odd.update(words)
                plan.append((words, ids))
            plans.append(plan)
        self._learn_words(odd)
        out = []
        for plan in plans:
            parts = [p for words, ids in plan for p in (*map(self.words.__getitem__, words), *ids)]
            out.append(np.fromiter(chain.from_iterable(parts), "<u4"))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """One codec per Python worker, so its cache lasts over batches."""
    return Codec(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: one row per input row with the id
    column, ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian);
    ``with_decoded`` adds ``decoded``, the text read back from the ids.

    ``tokenizer_json`` is the content of the tokenizer's file; its size is
    the vocabulary's, so it is broadcast.  A null or empty text has no
    tokens; a null id, repeated rows and other columns change nothing.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        for b in pieces(batches):
            ids = own.encode([t or "" for t in b.column("text").to_pylist()])
            columns = {
                id_col: b.column("id"),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids": pa.array([i.tobytes() for i in ids], pa.binary()),
            }
            if with_decoded:
                columns["decoded"] = pa.array([own.decode(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, f"`{id_col}` long, n_tokens long, ids binary" + ", decoded string" * with_decoded)


def decode_documents(tokens: DataFrame, tokenizer_json: str, id_col: str = "doc_id") -> DataFrame:
    """The text of each row's ``ids`` column; null ids give an empty text."""
    spec = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        for b in batches:
            texts = [own.decode(np.frombuffer(x or b"", "<u4").tolist()) for x in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({id_col: b.column("id"), "text": pa.array(texts, pa.string())})

    return tokens.select(tokens[id_col].cast("long").alias("id"), "ids").mapInArrow(run, f"`{id_col}` long, text string")
