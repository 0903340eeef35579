"""Documents linked by the Jaccard similarity of their word shingles.

The shingles of a set are ordered by their hashes.  Sets that are similar
enough share one of their first shingles, their prefix, and more of them in a
longer prefix.  The shingles of the longer prefixes are counted exactly over
all distinct sets, and a set that shares too few of them with others is left
out.  Of the other sets, rare prefix shingles are indexed one by one.  Sets
with frequent shingles in their prefix, such as those of common passages, get
a still longer prefix, in which similar sets must share two neighbouring
shingles; these combinations are indexed in place of the frequent ones.  Sets
so small that a similar one may share no such run have keys of both sorts.
Sets found under the same key are verified exactly.

Under each key the sets are compared with one of them first.  Those similar to
it need no comparison with each other, and by the triangle inequality of the
Jaccard distance only sets at a like distance from it can still be linked, so
groups of thousands of copies cost comparisons in proportion to their size.
Pairs that are left after that are compared only if the shingles they may have
in common, counted by parts of the hash range, suffice for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.components import components
from tripforge.llm.sieve import may_hold, sieve
from tripforge.llm.words import Words, grams, mix, pieces, split_words
from tripforge.session import run_dir

#: Shingles in the prefixes of more sets than this are frequent.
FREQUENT = 16
#: Neighbouring shingles that make one key.
RUN = 2
#: Rounds of comparisons with one set per key before all pairs that are left
#: are compared.
ROUNDS = 2
#: Parts of the hash range in which common shingles are counted apart.
PARTS = 16
#: From this many shingles on, sets of similarity 0.8 or more share a run.
SMALL = 16


def stored(df: DataFrame) -> DataFrame:
    """Cut lineage by a table in the shared folder: compressed columns take a
    third of the space of checkpointed rows, and their known size lets Spark
    choose the joins."""
    path = run_dir(df.sparkSession, "links")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words is
    one shingle, a text without words has none."""
    out = []
    shingle = grams(words.hashes, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own = shingle[a : b - size + 1] if b - a >= size else grams(words.hashes[a:b], b - a) if b > a else shingle[:0]
        out.append(np.unique(own))
    return out


def set_hash(shingles: np.ndarray) -> int:
    """One number for a set, equal for equal sets."""
    total = mix(shingles).sum(keepdims=True)
    return int(mix(total * np.uint64(3) + np.uint64(len(shingles))).view(np.int64)[0])


def spare(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` a similar set may lack."""
    return (100 - percent) * n // 100


def least_shared(n: int) -> int:
    """How many shingles two similar sets of ``n`` or more share among the
    first ``spare(n) + least_shared(n)`` of each."""
    return 1 + n // 20


def runs_may_miss(union: int, percent: int) -> bool:
    """Whether two similar sets that differ and hold ``union`` shingles together
    may have no run of common shingles: each shingle of only one of them can
    end a run that is one too short."""
    common = -(-percent * union // 100)
    return common < union and common <= (RUN - 1) * (union - common + 1)


def runs_are_not_enough(n: int, percent: int) -> bool:
    """Whether a set of ``n`` shingles may have a similar one without a
    common run."""
    return any(runs_may_miss(u, percent) for u in range(n, min(100 * n // percent, SMALL) + 1))


def run_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Runs of neighbouring shingles, one of which any similar set has too
    unless ``runs_are_not_enough``."""
    n = len(shingles)
    union = 100 * n // percent
    breaks = union - -(-percent * union // 100)
    return np.unique(grams(shingles[: (RUN - 1) * (breaks + 1) + 1 + spare(n, percent)], RUN))


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``common``, the number of common shingles, for pairs (a, b) of sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            common = []
            for x, y in zip(b.column("x"), b.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.searchsorted(x, y)
                common.append(int((x[np.minimum(at, len(x) - 1)] == y).sum()))
            sizes = [pa.array([len(v.as_buffer()) // 8 for v in b.column(c)], pa.int64()) for c in ("x", "y")]
            yield pa.RecordBatch.from_arrays([b.column("a"), b.column("b"), pa.array(common, pa.int64()), *sizes], ["a", "b", "common", "n", "m"])

    used = may_hold(sets, sieve(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node"), "node")
    both = pairs.join(used.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").join(used.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    return both.select("a", "b", "x", "y").mapInArrow(count, "a long, b long, common long, n long, m long")


def shared_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``shared_0``, ``shared_1`` and so on: how many shingles of each node, in
    each part of the hash range, any other of the nodes has too.  In no part can
    two of them have more in common than the lower number."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b for b in batches if b.num_rows):
            held = [np.frombuffer(v.as_buffer(), np.int64) for v in b.column("shingles")]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.asarray(b.column("node")), [len(s) for s in held])), pa.array(np.concatenate(held))], ["node", "shingle"])

    held = may_hold(sets, sieve(nodes, "node"), "node").mapInArrow(shingles, "node long, shingle long")
    common = held.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    part = F.pmod("shingle", F.lit(PARTS))
    return held.join(common, "shingle").groupBy("node").agg(*[F.count_if(part == i).cast("int").alias(f"shared_{i}") for i in range(PARTS)])


def similar_sets(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets such that sets of similarity ``percent`` or
    more are connected; every link is verified.

    ``keys`` has key, node and the set's size ``n``.
    """
    sizes = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    # What copies have in common stands under the most keys with the most
    # sets, so the set they were made from is compared with them first.
    central = keys.join(sizes, "key").groupBy("node").agg(F.sum("sets").alias("central"))
    active = stored(keys.join(central, "node").withColumn("class", F.col("node")))
    links = None
    for turn in range(ROUNDS + 1):
        held = active.groupBy("key").agg(F.max(F.struct("central", "node", "class")).alias("top"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        grouped = stored(active.join(held.select("key", F.col("top.node").alias("first"), F.col("top.class").alias("main")), "key"))
        if turn < ROUNDS:
            pairs = grouped.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
        else:
            # Sets that meet under a key have the same first set there, so they
            # meet once for it instead of once for each of their common keys.
            # Only pairs of different classes are left to compare: one of each
            # pair is outside the first set's class.
            counts = [f"shared_{i}" for i in range(PARTS)]
            met = grouped.select("first", "main", "node", "class", "n").distinct().join(shared_shingles(grouped.select("node"), sets), "node")
            ranked = stored(met.where(f"100 * ({' + '.join(counts)}) >= {percent} * n"))
            other = ranked.select("first", F.col("node").alias("b"), F.col("class").alias("other"), F.col("n").alias("m"), *[F.col(c).alias(f"other_{c}") for c in counts])
            most = "(" + " + ".join(f"least({c}, other_{c})" for c in counts) + ")"
            able = f"100 * {most} >= {percent} * (n + m - {most})"
            outside = ranked.where("class != main").withColumnRenamed("node", "a").join(other, "first")
            unlinked = outside.where(f"class != other and (other = main or a < b) and {able}")
            pairs = unlinked.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        union = F.col("n") + F.col("m") - F.col("common")
        checked = stored(compare(stored(pairs), sets).select("a", "b", (1 - F.col("common") / union).alias("distance"), (100 * F.col("common") >= percent * union).alias("linked")))
        found = checked.where("linked").select("a", "b")
        links = found if links is None else links.unionByName(found)
        if turn == ROUNDS or checked.where("not linked").isEmpty():
            return links
        # Under a key with sets that are not linked to the first one, those
        # sets stay, and the linked ones that are near enough to one of them.
        # Sets that links connect already need no comparison with each other.
        apart = checked.withColumnsRenamed({"a": "first", "b": "node"})
        seen = grouped.drop("class", "main").where("node != first").join(apart, ["first", "node"])
        nearest = seen.where("not linked").groupBy("key").agg(F.min("distance").alias("nearest"))
        stays = ~F.col("linked") | (F.col("distance") >= F.col("nearest") - (100 - percent) / 100 - 1e-9)
        active = seen.join(nearest, "key").where(stays).select("key", "node", "central", "n")
        joined = components(links).withColumnRenamed("component", "class")
        active = active.join(joined, "node", "left").withColumn("class", F.coalesce("class", "node"))
    return links


def set_keys(sets: DataFrame, percent: int, frequent: int) -> tuple[DataFrame, DataFrame]:
    """Keys of single rare shingles (key, node, n), and the nodes that need
    runs as well.  ``sets`` has node, n and ``early``, the first shingles."""
    held = sets.select("node", "n", F.posexplode("early").alias("place", "key"))
    counts = held.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    prefix = f"place <= {100 - percent} * n div 100"
    shared = stored(held.join(counts, "key").select("key", "node", "n", F.expr(prefix).alias("first"), (F.col("sets") > frequent).alias("frequent")))
    # The smallest similar set decides how many shingles must be shared.
    least = f"1 + ({percent} * n + 99) div 100 div 20"
    able = stored(shared.groupBy("node", "n").agg(F.count("*").alias("shared"), F.max(F.expr("first and frequent")).alias("runs")).where(f"shared >= {least}").select("node", "n", "runs"))
    both = [n for n in range(1, SMALL + 1) if runs_are_not_enough(n, percent)]
    single = shared.where(F.col("first") & (~F.col("frequent") | F.col("n").isin(both)))
    return single.join(able.select("node", "n"), ["node", "n"]).select("key", "node", "n"), able


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, percent: int = 85, frequent: int = FREQUENT) -> DataFrame:
    """Classes of near-duplicate documents: one row per input row with the
    id, ``n_shingles`` and ``component_id``, the smallest id that it reaches by
    links.

    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more (80 at least); A-Z count
    as a-z.  A document of fewer words is one shingle.  Null and empty texts
    are linked with nothing.  A row with a null id has a null component and
    links nothing; rows that repeat an id are one document.  ``frequent``
    decides which keys are used and has no effect on the result.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            held = shingle_sets(split_words(b.column("text"), fold_case=True), size)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("id"),
                    pa.array([len(s) for s in held], pa.int64()),
                    pa.array([set_hash(s) if len(s) else None for s in held], pa.int64()),
                    pa.array([s[: spare(len(s), percent) + least_shared(len(s))].view(np.int64) for s in held], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "node", "early"],
            )

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            held = shingle_sets(split_words(b.column("text"), fold_case=True), size)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array([s.tobytes() for s in held], pa.binary())], ["node", "shingles"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b for b in batches if b.num_rows):
            held = [np.frombuffer(v.as_buffer(), np.uint64) for v in b.column("shingles")]
            keys = [run_keys(s, percent).view(np.int64) for s in held]
            each = [len(k) for k in keys]
            columns = [np.concatenate(keys), np.repeat(np.asarray(b.column("node")), each), np.repeat([len(s) for s in held], each)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "node", "n"])

    indexed = stored(rows.mapInArrow(first_shingles, "id long, n_shingles long, node long, early array<long>"))
    documents = indexed.select("id", "n_shingles", "node")
    firsts = documents.where("id is not null and node is not null").groupBy("node").agg(F.min("id").alias("first"))
    # Equal sets are one node from here on, named by their smallest id.
    distinct = indexed.join(firsts.withColumnRenamed("first", "id"), ["node", "id"]).select(F.col("id").alias("node"), F.col("n_shingles").alias("n"), "early")
    single, able = set_keys(distinct, percent, frequent)
    sets = stored(may_hold(rows.where("id is not null"), sieve(able, "node")).mapInArrow(whole_sets, "node long, shingles binary"))
    common = may_hold(sets, sieve(able.where("runs"), "node"), "node").mapInArrow(runs, "key long, node long, n long")
    links = similar_sets(stored(single.unionByName(common)), sets, percent)
    reached = components(links).withColumnRenamed("node", "first")
    classes = firsts.join(reached, "first", "left").select("node", F.coalesce("component", "first").alias("class"))
    return documents.join(classes, "node", "left").select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("component_id"))
