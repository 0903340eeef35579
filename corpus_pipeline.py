"""From raw documents to token ids: the stages of corpus preparation.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes it as Parquet and reads it again for the next stage, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm import bpe, decontam, pii, shingle_join, toxicity
from tripforge.llm.queries import tokenizer_json, toxicity_model
from tripforge.session import run_dir
from tripforge.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    toxic = toxicity.score(docs, model).where("score >= 0.7").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id.
    Near duplicates share 0.8 of their five-word shingles."""
    copies = shingle_join.link_documents(docs, size=5, percent=80).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontam.find_passages(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*COLUMNS)


def remove_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each without personal data and the words that reveal it.
    Rows with a null id or the id of another row stay, with their own text; a
    null text becomes an empty one."""
    clean = pii.sanitise(docs, carry=("lang", "source"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("benchmark", drop_benchmark_passages),
    ("private_data", remove_private),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs, out = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
