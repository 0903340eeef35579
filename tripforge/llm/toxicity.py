"""Toxicity of documents by a weighted finite-state pattern grammar.

Four transducers read a clause word by word: one weighs insults and threats,
one raises the weight near a target ("you"), one lowers it after a negation
and one lowers it in reported speech.  They are composed into one automaton,
whose weights add up to a score for each clause.  What counts as an insult is
learned from labelled documents as word beginnings, which also covers
inflected and compound forms.  A logistic regression turns the clause scores
of a document into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm import logistic

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Words of each class in English, German, French and Spanish.
THREATS = "kill hurt destroy smash strangle töten umbringen vernichten tuer détruire frapper matar destruir golpear"
TARGETS = "you your yourself he she they du dich ihr euch tu toi vous elle ils tú usted ustedes ellos"
NEGATIONS = "not never isn't aren't don't nicht kein keine nie pas jamais no nunca jamás"
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
GRAMMAR_WORDS = {w: c for c, ws in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in ws.split()}
THREAT_WEIGHT = 2.0
FEATURES = 4
#: Lengths of the word beginnings that the lexicon may hold; 0 is the whole word.
STEMS = (5, 6, 7, 8, 0)
_TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;:\n]+")

#: A transducer: for each state and word class the next state and the factor
#: for the weight of an insult or threat read there.
Transducer = list[list[tuple[int, float]]]


def within(opener: int, reach: int, factor: float) -> Transducer:
    """Applies ``factor`` to the ``reach`` words after a word of the class."""
    return [[(reach if c == opener else max(s - 1, 0), factor if s else 1.0) for c in range(6)] for s in range(reach + 1)]


def rest_of_clause(opener: int, factor: float) -> Transducer:
    """Applies ``factor`` from a word of the class to the end of the clause."""
    return [[(int(s or c == opener), factor if s else 1.0) for c in range(6)] for s in (0, 1)]


def compose(machines: list[Transducer]) -> Transducer:
    """One automaton that runs all machines at once and multiplies their
    factors."""
    states = list(product(*(range(len(m)) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    out = []
    for s in states:
        row = []
        for c in range(6):
            steps = [m[k][c] for m, k in zip(machines, s, strict=True)]
            row.append((number[tuple(n for n, _ in steps)], float(np.prod([f for _, f in steps]))))
        out.append(row)
    return out


GRAMMAR = compose([within(TARGET, 4, 1.25), within(NEGATION, 2, 0.7), rest_of_clause(REPORT, 0.8)])


class Lexicon(dict):
    """The class and weight of each word, kept once looked up."""

    LIMIT = 500_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights
        self.harmless: set[str] = set()

    def matches(self, words: list[str]) -> bool:
        """Whether any word has a weight; words known to have none are left
        out by one set difference, which spares most texts the parse."""
        if len(self.harmless) > self.LIMIT:
            self.harmless.clear()
        new = set(words) - self.harmless
        weighed = {w for w in new if self[w][1]}
        self.harmless |= new - weighed
        return bool(weighed)

    def __missing__(self, word: str) -> tuple[int, float]:
        found = max((self.weights.get(s, 0.0) for s in stems(word)), default=0.0)
        kind = GRAMMAR_WORDS.get(word, OTHER)
        if word[0] in ".!?;:\n":
            value = (-1, 0.0)
        elif found:
            value = (INSULT, found)
        else:
            value = (kind, THREAT_WEIGHT if kind == THREAT else 0.0)
        if len(self) > self.LIMIT:
            self.clear()
        self[word] = value
        return value


def stems(word: str) -> list[str]:
    """The beginnings of a word that the lexicon may hold; the whole word is
    marked by a closing ``$``."""
    return [word[:n] if n else word + "$" for n in STEMS if n == 0 or len(word) >= n]


def document_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The summed and highest clause score, their density and the share of
    clauses with a match; all 0 for an empty text."""
    words = _TOKEN.findall((text or "").lower())
    if not lexicon.matches(words):
        return [0.0] * FEATURES
    read = [lexicon[w] for w in words]
    state, clause, total, best, matched, clauses = 0, 0.0, 0.0, 0.0, 0, 1
    for kind, weight in read:
        if kind < 0:
            total, best, matched, clauses = total + clause, max(best, clause), matched + (clause > 0), clauses + 1
            state, clause = 0, 0.0
            continue
        state, factor = GRAMMAR[state][kind]
        clause += weight * factor
    total, best, matched = total + clause, max(best, clause), matched + (clause > 0)
    return [log(1 + total), log(1 + best), min(100 * total / len(read), 20.0), matched / clauses]


@dataclass
class Model:
    """Insult weights by word beginning, and the regression's weights."""

    stems: dict[str, float]
    weights: np.ndarray


def _features(rows: DataFrame, weights: dict[str, float], keep: str) -> DataFrame:
    """``id``, the column ``keep`` and the features of each text."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(shared.value)
        for b in batches:
            yield pd.DataFrame({"id": b["id"], keep: b[keep], "x": [document_features(t, lexicon) for t in b["text"]]})

    kind = dict(rows.dtypes)[keep]
    return rows.select("id", keep, "text").mapInPandas(run, f"id long, {keep} {kind}, x array<double>")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 12_000, max_stems: int = 20_000) -> Model:
    """Learn insults and the regression from labelled documents.

    At most ``max_rows`` labelled rows are used, chosen by a hash of the id.
    A word beginning enters the lexicon if at least 4 toxic documents hold it
    and its share among them is over 4 times that among the others; the
    ``max_stems`` of most weight stay.  Null labels and ids are left out.
    Without labels of both classes the score is the share of toxic labels.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null")
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(chosen, "id").select("id", "label", "text")

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for label, part in b.groupby("label"):
                count: dict[str, int] = {}
                for t in part["text"]:
                    words = set(_TOKEN.findall((t or "").lower()))
                    for s in {s for w in words for s in stems(w)}:
                        count[s] = count.get(s, 0) + 1
                yield pd.DataFrame({"stem": list(count), "toxic": [n * (label == 1) for n in count.values()], "all": list(count.values())})

    size = rows.agg(F.count("*"), F.coalesce(F.sum((F.col("label") == 1).cast("long")), F.lit(0))).first()
    toxic, clean = size[1], size[0] - size[1]
    counts = rows.mapInPandas(held, "stem string, toxic long, all long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("all") - F.col("toxic") + 0.5) / (clean + 1))
    lexicon = counts.where("toxic >= 4").select("stem", weight.alias("weight")).where(F.col("weight") >= log(4)).orderBy(F.desc("weight"), "stem").limit(max_stems)
    weights = {r["stem"]: r["weight"] for r in lexicon.collect()} if toxic and clean else {}
    seen = _features(rows, weights, "label").select("x", "label").collect()
    x = np.array([r["x"] for r in seen], float).reshape(-1, FEATURES)
    return Model(weights, logistic.fit(x, np.array([r["label"] for r in seen], float)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score`` from 0 to 1, higher for
    texts that are likelier toxic.  Null and empty texts have no match and
    get the lowest score of the model."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(shared.value.stems)
        for b in batches:
            x = np.array([document_features(t, lexicon) for t in b["text"]], float).reshape(-1, FEATURES)
            yield pd.DataFrame({"id": b["id"], "score": logistic.predict(x, shared.value.weights)})

    return rows.mapInPandas(run, "id long, score double").withColumnRenamed("id", id_col)
