"""Document quality by hierarchical empirical Bayes.

A logistic regression on plain text statistics gives each document its own
evidence.  Documents of one host, and of one path on it, tend to be alike, so
their mean evidence gives a posterior for the host and for the path.  Each is
shrunk towards the level above it, the more so the fewer documents it has and
the less sites differ.  A document's score combines its own evidence with the
posterior of its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm import logistic
from tripforge.llm.words import grams, pieces, split_words
from tripforge.sources.sinks import materialize

FEATURES = 10
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def text_features(texts: pa.Array) -> np.ndarray:
    """Length, word length, repetition, signs, digits, capitals and lines of
    each text; all 0 for a text without words."""
    words = split_words(texts)
    out = np.zeros((len(texts), FEATURES))
    sizes = words.end - words.start
    triple = grams(words.hashes, 3)
    sums = [np.concatenate([[0], np.cumsum(f[words.data])]) for f in (_LETTER, _UPPER, _DIGIT, np.arange(256) == 10)]
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        if a == b:
            continue
        lo, hi, n = words.start[a], words.end[b - 1], b - a
        letters, capitals, digits, lines = (s[hi] - s[lo] for s in sums)
        signs = sizes[a:b].sum()
        _, count = np.unique(words.hashes[a:b], return_counts=True)
        own = triple[a : b - 2]
        runs = len(np.unique(own)) / len(own) if len(own) else 1.0
        same = (words.hashes[a + 1 : b] == words.hashes[a : b - 1]).mean() if n > 1 else 0.0
        out[i] = [np.log(n), np.log(signs / n), np.log(len(count)) / np.log(n + 1), count.max() / n, runs, same, 1 - (letters + digits) / signs, digits / signs, capitals / max(letters, 1), lines / n]
    return out


def _evidence(rows: DataFrame, weights: np.ndarray | None, keep: list[str]) -> DataFrame:
    """The features of each text, or the probability that they give."""
    kinds = dict(rows.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            x = text_features(b.column("text"))
            value = pa.array(list(x), pa.list_(pa.float64())) if weights is None else pa.array(logistic.predict(x, weights))
            yield pa.RecordBatch.from_arrays([*(b.column(k) for k in keep), value], [*keep, "value"])

    return rows.select(*keep, "text").mapInArrow(run, ", ".join(f"{k} {kinds[k]}" for k in keep) + (", value array<double>" if weights is None else ", value double"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 12_000) -> np.ndarray:
    """The regression's weights, from at most ``max_rows`` labelled documents
    chosen by a hash of the id.  Null labels and ids are left out."""
    chosen = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null")
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    seen = _evidence(rows, None, ["label"]).collect()
    return logistic.fit(np.array([r["value"] for r in seen], float).reshape(-1, FEATURES), np.array([r["label"] for r in seen], float))


def site_posteriors(scored: DataFrame, level: list[str], above: DataFrame, parent: list[str]) -> DataFrame:
    """The posterior mean of each site at one level.

    ``scored`` has ``value``; ``above`` holds the posteriors (``prior``) of the
    level above, by the columns ``parent``.  A site of n documents with mean m
    gets (n m + k prior) / (n + k), where k, the strength of the prior, is the
    spread within sites over the spread between them.
    """
    sites = scored.groupBy(*level).agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("spread"))
    sites = sites.join(above, parent) if parent else sites.crossJoin(F.broadcast(above))
    within = F.sum(F.col("spread") * (F.col("n") - 1)) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    between = F.sum(F.col("n") * (F.col("mean") - F.col("prior")) ** 2) / F.sum("n") - within * F.count("*") / F.sum("n")
    row = sites.agg(within.alias("within"), between.alias("between")).first()
    strength = min(max((row["within"] or 0.0) / max(row["between"] or 0.0, 1e-9), 1.0), 1e6)
    posterior = (F.col("n") * F.col("mean") + strength * F.col("prior")) / (F.col("n") + strength)
    return sites.select(*level, posterior.alias("prior"))


def score(docs: DataFrame, weights: np.ndarray, host: str, path: str, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per input row: the id, ``evidence`` (the document's own
    probability of good quality), ``site`` (its path's posterior), ``score``
    and ``keep``, whether the score reaches ``threshold``.

    ``host`` and ``path`` are SQL expressions over the input's columns; nulls
    count as one host or path of that name.  Null texts are empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.expr(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.expr(path).cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    # Read by every level below; kept so that the texts are read once.
    scored = materialize(_evidence(rows, weights, ["id", "host", "path"]))
    overall = scored.agg(F.coalesce(F.avg("value"), F.lit(0.5)).alias("prior"))
    hosts = site_posteriors(scored, ["host"], overall, [])
    paths = site_posteriors(scored, ["host", "path"], hosts, ["host"])
    base = overall.first()["prior"]

    def odds(p):
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(p / (1 - p))

    total = odds(F.col("value")) + odds(F.col("prior")) - odds(F.lit(base))
    out = scored.join(paths, ["host", "path"]).withColumn("score", 1 / (1 + F.exp(-total)))
    return out.select(F.col("id").alias(id_col), F.col("value").alias("evidence"), F.col("prior").alias("site"), "score", (F.col("score") >= threshold).alias("keep"))
