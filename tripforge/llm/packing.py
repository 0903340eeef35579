"""Packing of documents into training sequences of a fixed length.

Harmonic packing: lengths belong to reciprocal classes.  With room for C
tokens, class j takes pieces of C/j tokens (rounded down), and a sequence of
that class is full with a fixed number of them, whatever else arrives.  So
every worker fills its own sequences in one pass over its documents, and
nothing is shuffled.  Documents are cut to fit the classes: the longest class
length that a document still holds is taken first, which cuts what is left
after whole sequences into about three pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripforge.llm.token_ids import byte_tokens
from tripforge.llm.words import pieces

PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("doc_tokens", pa.int64())])
PACKED = "sequence_id long, ids binary, pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"


class Piece(NamedTuple):
    row: int
    start: int
    ids: np.ndarray
    doc_id: int | None
    doc_tokens: int


def class_length(left: int, capacity: int) -> int:
    """The longest ``capacity / j``, rounded down, that is no more than ``left``."""
    return capacity // (capacity // (left + 1) + 1)


class Bins:
    """The open sequences of one worker: one for each class.

    A class holds less than one sequence of tokens, so memory is bounded by
    the number of classes, about twice the root of the capacity.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.open: dict[int, list[Piece]] = defaultdict(list)
        self.full: list[list[Piece]] = []
        self.next_id = first_id
        self.rows = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at, self.rows = 0, self.rows + 1
        while at < len(ids):
            length = class_length(min(len(ids) - at, self.capacity), self.capacity)
            members = self.open[length]
            members.append(Piece(self.rows, at, ids[at : at + length], doc_id, len(ids)))
            if len(members) == self.capacity // length:
                self.full.append(self.open.pop(length))
            at += length

    def close(self) -> None:
        """Cut what the classes still hold anew: into full sequences, then
        into sequences as long as powers of two, which need no padding."""
        rest: list[Piece] = []
        for p in sorted((p for members in self.open.values() for p in members), key=lambda p: (p.row, p.start)):
            last = rest[-1] if rest else None
            if last and last.row == p.row and last.start + len(last.ids) == p.start:
                rest[-1] = last._replace(ids=np.concatenate([last.ids, p.ids]))
            else:
                rest.append(p)
        self.open.clear()
        left = sum(len(p.ids) for p in rest)
        room, members = 0, []
        for p in rest:
            while len(p.ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                taken = p.ids[:room]
                members.append(p._replace(ids=taken))
                room, left = room - len(taken), left - len(taken)
                p = p._replace(start=p.start + len(taken), ids=p.ids[len(taken) :])
                if not room:
                    self.full.append(members)
                    members = []

    def take(self) -> pa.RecordBatch:
        """The sequences filled since the last call, as rows."""
        held = [p for members in self.full for p in members]
        sizes = np.array([len(p.ids) for p in held], np.int64)
        first = np.cumsum([0, *map(len, self.full)])
        before = np.cumsum(sizes) - sizes
        offset = before - np.repeat(before[first[:-1]], np.diff(first)) if held else sizes
        columns = [[p.doc_id for p in held], [p.start for p in held], sizes, offset, [p.doc_tokens for p in held]]
        rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(PIECE))
        ids = [np.concatenate([p.ids for p in members]).tobytes() for members in self.full]
        numbers = np.arange(self.next_id, self.next_id + len(ids))
        self.next_id += len(ids)
        self.full = []
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows)], ["sequence_id", "ids", "pieces"])


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold all documents.

    A document is its text's token ids and then ``end_id``; a null text is
    empty.  One row per sequence: ``sequence_id``, ``ids`` (unsigned 32-bit,
    little-endian) and ``pieces``, the parts of documents in it in order, each
    with its document's id and number of tokens, where it starts in the
    document, its length, and its offset in the sequence.  Every token lies in
    exactly one piece.  Few sequences are shorter than ``capacity`` by more
    than a few tokens, and those are as long as a power of two.

    Rows are packed as they are: null and repeated ids are kept, other columns
    are not read, and an empty table gives no sequences.  Sequence ids name
    the task that filled them, so the input must split into the same tasks if
    one has to run again, as stored tables do.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for one token")
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(spec.value)
        end = np.array([end_id], "<u4")
        bins = Bins(capacity, TaskContext.get().partitionId() << 32)
        for b in pieces(batches):
            for doc_id, text in zip(b.column("id").to_pylist(), b.column("text").to_pylist(), strict=True):
                bins.add(doc_id, np.concatenate([tokens.ids(text or ""), end]))
            yield bins.take()
        bins.close()
        yield bins.take()

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(run, PACKED)
