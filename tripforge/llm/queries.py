"""The operators applied to whole tables under a data folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm import bpe, chat, decontam, embedding_dedup, packing, pii, quality, repeated_phrases, shingle_join, token_alignment, toxicity
from tripforge.sources.tables import read_table


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a sentence-piece model; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that reveal it."""
    found = pii.find_private(read_table(spark, data_dir, "documents"))
    count = [F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *count, F.sha2(F.expr(pii.joined("base")), 256).alias("base_sha256"), F.expr(pii.joined("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text read back from them."""
    coded = bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_json(), with_decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, each
    read back from its formatted text."""
    done = chat.format_conversations(chat.rows_as_replies(turns))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for tree, text, starts, ends in zip(b["tree"], b["formatted"], b["loss_starts"], b["loss_ends"], strict=True):
                back = chat.read_turns(text)
                learned = "".join(chat.unescape(text[i:j]) for i, j in zip(starts, ends, strict=True))
                rows.append((tree, len(back), digest("".join(f"{r}\n{t}\n" for r, t in back)), len(learned), digest(learned), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return done.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; its source is the host, its language the
    path on it."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, weights, "source", "lang")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return decontam.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def held_out(column: str = "doc_id"):
    """Whether a labelled row is kept for measuring accuracy: a third of them."""
    return F.crc32(F.col(column).cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never sees the labels
    of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_dedup.link_vectors(read_table(spark, data_dir, "embeddings"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their word shingles."""
    return shingle_join.link_documents(read_table(spark, data_dir, "documents"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document holds."""
    found = repeated_phrases.remove_repeated(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    docs = read_table(spark, data_dir, "documents")
    aligned = token_alignment.align_texts(docs, tokenizer_json(), piece_model())
    # Only the digest of the groups is shuffled.
    return token_alignment.by_document(docs, aligned.withColumn("groups_sha256", F.sha2("groups", 256)).drop("groups"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json(), 1024)
    piece = packed.select("sequence_id", "ids", F.inline("pieces"))
    own_ids = F.substring("ids", F.expr("cast(4 * offset + 1 as int)"), F.expr("cast(4 * length as int)"))
    return piece.select("doc_id", "start", "length", F.crc32(own_ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
