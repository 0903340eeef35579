"""Which tokens of two tokenizers cover the same text.

1. Documents are shuffled by their full text, so that each distinct text is
   tokenised and aligned once, however many copies it has.
2. Two tokens are linked where their byte ranges overlap.  A worker aligns
   texts in chunks and stores each chunk's links with its list of distinct
   token pairs, whose counts are weighted by the copies of each text.
3. The counts are summed over the corpus by pair and handed back to the chunks
   that hold the pair; a second pass over the stored links measures each text.
4. The measures are joined to the documents by a digest of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripforge.llm.token_ids import ByteTokens, byte_tokens
from tripforge.llm.words import pieces
from tripforge.session import run_dir

CHUNK = "chunk long, keys array<binary>, sizes array<int>, links binary, pairs array<long>, weights array<long>"
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
#: A pair is the first token's id times this, plus the second one's.
_SECOND = 1 << 32


class PieceTokens:
    """Encodes texts with a sentence-piece model; it puts a space before each."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        size = self._model.get_piece_size()
        self.bytes_of = {i: bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, self._model.id_to_piece(i)) for i in range(size))}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), "<u4")


@lru_cache(maxsize=1)
def piece_tokens(model: bytes) -> PieceTokens:
    """One encoder per Python worker."""
    return PieceTokens(model)


def ends(ids: list[np.ndarray], tokens: ByteTokens | PieceTokens) -> np.ndarray:
    """Where each token ends, in bytes from the start of the first text."""
    size = np.zeros(max(tokens.bytes_of) + 1, np.int64)
    size[list(tokens.bytes_of)] = [len(b) for b in tokens.bytes_of.values()]
    return np.cumsum(size[np.concatenate(ids)])


def link_tokens(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links in the order of the text: their pairs, whether the link ends
    its first token (1), its second (2) or both (3), and where it ends.

    Two tokens overlap in one piece of text, and each piece between two
    neighbouring token ends is the overlap of one pair.
    """
    closes = np.zeros(a_ends[-1] + 1, np.uint8)
    closes[a_ends] = 1
    closes[b_ends] |= 2
    at = np.flatnonzero(closes)
    pair = a[np.searchsorted(a_ends, at)].astype(np.int64) * _SECOND + b[np.searchsorted(b_ends, at)]
    return pair, closes[at], at


def align_chunk(texts: list[str], copies: np.ndarray, first: ByteTokens, second: PieceTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Align texts: which of them have tokens, each one's number of links, the
    links (a position in the chunk's list of pairs, times 4, plus what ends
    there), and the list of pairs with its weighted counts."""
    a, b, known, size = [], [], [], []
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        x, y = first.ids(" " + text), second.ids(text)
        if all(b"".join(map(t.bytes_of.__getitem__, ids.tolist())) == whole for t, ids in ((first, x), (second, y))):
            a.append(x)
            b.append(y)
            known.append(i)
            size.append(len(whole))
    if not known:
        return None
    pair, closes, at = link_tokens(np.concatenate(a), ends(a, first), np.concatenate(b), ends(b, second))
    sizes = np.diff(np.searchsorted(at, np.cumsum([0, *size]), "right"))
    pairs, place = np.unique(pair, return_inverse=True)
    weights = np.bincount(place, np.repeat(copies[known], sizes), minlength=len(pairs)).astype(np.int64)
    return np.array(known), sizes, (place * 4 + closes).astype("<u4"), pairs, weights


def written_groups(pair: np.ndarray, closes: np.ndarray) -> str:
    """The groups of one text as ``a1,a2|b1;a3|b2,b3``: ids of both sides
    between neighbouring places where tokens of both end."""
    ends_a, ends_b, both = closes & 1 > 0, closes & 2 > 0, closes == 3
    group = np.cumsum(both) - both
    a_before = np.append(0, np.cumsum(ends_a))
    b_before = np.append(0, np.cumsum(ends_b))
    close = np.flatnonzero(both)
    group_a, group_b = group[ends_a], group[ends_b]
    # In the text a group's first ids stand after all ids of earlier groups,
    # its second ids after its own first ids too.
    slot_a = np.arange(len(group_a)) + np.append(0, b_before[close + 1])[group_a]
    slot_b = np.arange(len(group_b)) + a_before[close + 1][group_b]
    out = np.empty(len(slot_a) + len(slot_b), object)
    out[slot_a] = [f"{i}|" if last else f"{i}," for i, last in zip((pair[ends_a] // _SECOND).tolist(), both[ends_a].tolist(), strict=True)]
    out[slot_b] = [f"{i};" if last else f"{i}," for i, last in zip((pair[ends_b] % _SECOND).tolist(), both[ends_b].tolist(), strict=True)]
    return "".join(out.tolist())[:-1]


def text_key(text_col: str = "text"):
    """The digest that stands for a text once it is aligned."""
    return F.unhex(F.sha2(F.col(text_col), 256))


def _stored_chunks(docs: DataFrame, tokenizer_json: str, piece_model: bytes, text_col: str) -> DataFrame:
    """The aligned chunks, written to the shared folder and read back, so that
    later steps and lost executors never tokenise a text again."""
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    distinct = docs.where(F.length(text_col) > 0).groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("copies")).select("text", "copies", text_key().alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokens(spec.value[0], special=False), piece_tokens(spec.value[1])
        chunk = TaskContext.get().partitionId() << 32
        for b in pieces(batches, size=4 << 20):
            done = align_chunk(b.column("text").to_pylist(), b.column("copies").to_numpy(), first, second)
            if done is None:
                continue
            known, sizes, links, pairs, weights = done
            keys = b.column("key").take(pa.array(known)).to_pylist()
            row = {"chunk": [chunk], "keys": [keys], "sizes": [sizes], "links": [links.tobytes()], "pairs": [pairs], "weights": [weights]}
            types = [pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types, strict=True)], list(row))
            chunk += 1

    path = f"{run_dir(spark, 'token_alignment')}/chunks"
    distinct.mapInArrow(run, CHUNK).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(CHUNK).parquet(path)


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes, text_col: str = "text") -> DataFrame:
    """Align the tokens of every distinct text under two tokenizers: a
    byte-level one (A; a space is put before the text) and a sentence-piece
    one (B), given as the contents of their files.

    One row per distinct text that both tokenizers spell back to the same
    bytes, so not for null or empty texts: ``text_key``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to an A token that
    their B token meets most often in the corpus, ties included),
    ``count_sum`` (each link's pair count in the corpus, summed) and
    ``groups``, the ids between common token ends as ``a1,a2|b1;a3|b2,b3``.
    Strings of special tokens are ordinary text.  Counts take in every copy.
    """
    chunks = _stored_chunks(docs, tokenizer_json, piece_model, text_col)
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "weights")).alias("place", "pair"))
    counts = held.groupBy(F.col("pair.pairs").alias("pair")).agg(F.sum("pair.weights").alias("n"))
    second = F.col("pair") % _SECOND
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    rated = counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    given = held.select("chunk", "place", F.col("pair.pairs").alias("pair")).join(rated, "pair").groupBy("chunk").agg(F.collect_list(F.struct("place", "n", "best")).alias("rated"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = batch.slice(r, 1)
                place, n, best = (row.column("rated").flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
                count, is_best = np.zeros(len(place), np.int64), np.zeros(len(place), bool)
                count[place], is_best[place] = n, best
                pairs = row.column("pairs").flatten().to_numpy()
                link = np.frombuffer(row.column("links")[0].as_buffer(), "<u4")
                pair, closes = link >> 2, link & 3
                first = np.cumsum([0, *row.column("sizes").flatten().to_pylist()])
                tally = [closes & 1, closes >> 1, closes == 3, np.ones(len(link)), is_best[pair], count[pair]]
                sums = [np.add.reduceat(t.astype(np.int64), first[:-1]) for t in tally]
                groups = [written_groups(pairs[pair[i:j]], closes[i:j]) for i, j in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([row.column("keys").flatten(), *map(pa.array, sums), pa.array(groups)], ["text_key", *MEASURES, "groups"])

    whole = chunks.select("chunk", "keys", "sizes", "links", "pairs").join(given, "chunk").drop("chunk")
    return whole.mapInArrow(run, "text_key binary, " + ", ".join(f"{m} long" for m in MEASURES) + ", groups string")


def by_document(docs: DataFrame, aligned: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its text's columns of ``aligned``; documents
    without tokens have zeros and empty strings.  Null and repeated ids are
    kept."""
    keys = docs.select(docs[id_col].cast("long").alias(id_col), text_key(text_col).alias("text_key"))
    return keys.join(aligned, "text_key", "left").drop("text_key").na.fill(0, [c for c in aligned.columns if c in MEASURES]).na.fill("", [c for c in aligned.columns if c not in (*MEASURES, "text_key")])
