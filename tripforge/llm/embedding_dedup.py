"""Near-duplicate vectors by iterative quantisation.

Rotations are learned that turn centred vectors into balanced binary codes
with little loss.  The codes are cut into 16-bit parts, one Hamming table for
each: two vectors that agree on any part are candidates, which all pairs
within as many bits as there are parts do.  Where the vectors share a common
direction, centring widens the angle of close pairs; how many tables find them
is therefore measured on made-up partners of the fitted vectors.  Candidates
are compared again by the cosine of their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.components import components
from tripforge.sources.sinks import materialize

PART = 16
#: Rows of one bucket that are compared at once; larger buckets are split.
BLOCK = 512
#: The share of pairs exactly at the threshold that the tables must find.
RECALL = 0.95
#: If this many tables do not find them, the parts are made shorter.
MOST_TABLES = 96


def learn_rotations(x: np.ndarray, tables: int, steps: int = 30, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The mean and a projection to ``tables`` * 16 balanced bits.

    Each rotation starts at random and is improved by turns: take the signs
    of the rotated principal components, then the rotation that comes closest
    to these signs.  Several rotations give more bits than there are dimensions.
    """
    mean = x.mean(axis=0)
    _, _, axes = np.linalg.svd(x - mean, full_matrices=False)
    axes = axes[: max(1, min(64, len(axes)))].T
    v, rng, found = (x - mean) @ axes, np.random.default_rng(seed), []
    while sum(f.shape[1] for f in found) < tables * PART:
        r, _ = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))
        for _ in range(steps):
            a, _, b = np.linalg.svd(np.where(v @ r > 0, 1.0, -1.0).T @ v)
            r = (a @ b).T
        found.append(axes @ r)
    return mean, np.concatenate(found, axis=1)[:, : tables * PART]


def partners(x: np.ndarray, threshold: float, seed: int = 12) -> list[np.ndarray]:
    """For each row of ``x`` two vectors at cosine ``threshold``: one in a random
    direction of the space that the rows span, one towards another row."""
    rng = np.random.default_rng(seed)
    _, s, axes = np.linalg.svd(x, full_matrices=False)
    axes = axes[s > 1e-6 * s[0]]
    out = []
    for side in (rng.standard_normal((len(x), len(axes))) @ axes, x[rng.permutation(len(x))]):
        side = side - (side * x).sum(axis=1, keepdims=True) * x
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-9)
        out.append(threshold * x + (1 - threshold**2) ** 0.5 * side)
    return out


def part_codes(x: np.ndarray, mean: np.ndarray, projection: np.ndarray, mask: int) -> np.ndarray:
    return np.packbits((x - mean) @ projection > 0, axis=1).view(np.uint16).astype(np.int32) & mask


def fit_tables(x: np.ndarray, threshold: float, tables: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The mean, the projection and the mask of a part's bits in use, with as
    many tables, ``tables`` or more, as find the share ``RECALL`` of pairs at
    the threshold.  Parts without bits bring all pairs together."""
    least, own = tables, x[:4000]
    near = partners(own, threshold)
    while True:
        mean, projection = learn_rotations(x, tables)
        for bits in range(PART, -1, -1) if tables >= MOST_TABLES else [PART]:
            mask = (1 << bits) - 1
            codes = part_codes(own, mean, projection, mask)
            met = [np.logical_or.accumulate(codes == part_codes(y, mean, projection, mask), axis=1).mean(axis=0) for y in near]
            enough = np.flatnonzero(np.minimum(*met) >= RECALL)
            if len(enough):
                used = max(int(enough[0]) + 1, least) if bits else 1
                return mean, projection[:, : used * PART], mask
        tables = min(2 * tables, MOST_TABLES)


def unit_rows(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of usable vectors (``size`` finite values, not all 0) and
    these vectors at length 1."""
    lists = vectors.to_pylist()
    usable = [i for i, v in enumerate(lists) if v is not None and len(v) == size and None not in v]
    x = np.array([lists[i] for i in usable], np.float64).reshape(-1, size)
    peak = np.abs(x).max(axis=1, initial=0)
    good = np.isfinite(peak) & (peak > 0)
    x = x[good] / peak[good, None]
    return np.array(usable, np.int64)[good], x / np.linalg.norm(x, axis=1, keepdims=True)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it.  Only the group that
    a batch ends in is carried over to the next one."""
    rest: pa.Table | None = None
    for b in batches:
        part = pa.Table.from_batches([b])
        part = part if rest is None else pa.concat_tables([rest, part]).combine_chunks()
        edge = np.zeros(max(part.num_rows - 1, 0), bool)
        for k in key:
            v = part.column(k).to_numpy()
            edge |= v[1:] != v[:-1]
        starts = [0, *(np.flatnonzero(edge) + 1).tolist()]
        for a, z in zip(starts[:-1], starts[1:], strict=True):
            yield part.slice(a, z - a)
        rest = part.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def links_within(ids: np.ndarray, side: np.ndarray, vectors: np.ndarray, codes: np.ndarray, table: int, split: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of rows it is linked with and the smallest id it
    reaches.  A pair counts in the first table that holds it; in a pair of
    blocks (``split``) only rows of different blocks are compared."""
    linked = vectors @ vectors.T >= threshold
    linked &= ids[:, None] != ids[None]
    if split:
        linked &= side[:, None] != side[None]
    a, b = np.nonzero(linked)
    fresh = (codes[a, :table] != codes[b, :table]).all(axis=1)
    a, b = a[fresh], b[fresh]
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        if (new == low).all():
            return np.bincount(a, minlength=len(ids)), low
        low = new


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93, tables: int = 24, fit_rows: int = 20_000) -> DataFrame:
    """Groups of near-duplicate vectors: one row per input row with the id,
    ``n_links`` (vectors linked directly), ``component_id`` (the smallest id
    reached by links) and ``kept``, whether the row stands for its group.

    Vectors of equal label are linked if their cosine is ``threshold`` or more.
    There are ``tables`` Hamming tables, or more if the vectors need them.  The
    rotations are fitted on at most ``fit_rows`` vectors, chosen by a hash
    of the id; every vector is indexed.  Null labels and vectors that are null,
    zero, of another length than most, or hold null or non-finite values are
    linked with nothing; so are null ids, whose component is null.  Rows that
    repeat an id are not linked with each other.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and label is not null and size(vector) > 0")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths["n"] if lengths else 1
    sample = usable.where(F.size("vector") == size).orderBy(F.xxhash64("id"), "id").limit(fit_rows).select("vector").toArrow()
    _, x = unit_rows(sample.column("vector").combine_chunks(), size)
    model = rows.sparkSession.sparkContext.broadcast(fit_tables(x, threshold, tables) if len(x) else (np.zeros(size), np.zeros((size, tables * PART)), 0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection, mask = model.value
        for b in batches:
            at, x = unit_rows(b.column("vector"), size)
            parts = part_codes(x, mean, projection, mask)
            yield pa.RecordBatch.from_arrays(
                [b.column("id").take(pa.array(at)), b.column("label").take(pa.array(at)), pa.array([v.tobytes() for v in x], pa.binary()), pa.array(list(parts), pa.list_(pa.int32()))],
                ["id", "label", "vector", "parts"],
            )

    coded = materialize(usable.mapInArrow(encode, "id long, label string, vector binary, parts array<int>"))
    entries = coded.select("id", "label", F.posexplode("parts").alias("table", "part"))
    bucket = ["label", "table", "part"]
    blocks = entries.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # Every two blocks of a bucket meet in one group, whose size is bounded.
    placed = entries.join(blocks, bucket).withColumn("side", F.pmod(F.xxhash64("id", F.lit(5)), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64(*bucket, F.least("side", "other"), F.greatest("side", "other"))
    placed = placed.select("id", group.alias("bucket"), "table", "side", (F.col("side") != F.col("other")).alias("split"))
    met = placed.join(coded.select("id", "vector", "parts").dropDuplicates(["id"]), "id").repartition("bucket").sortWithinPartitions("bucket", "table")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for g in sorted_groups(batches, ["bucket", "table"]):
            if g.num_rows < 2:
                continue
            x = np.frombuffer(b"".join(g.column("vector").to_pylist()), np.float64).reshape(g.num_rows, size)
            codes = np.array(g.column("parts").to_pylist(), np.int32)
            ids = g.column("id").to_numpy()
            n, low = links_within(ids, g.column("side").to_numpy(), x, codes, g.column("table")[0].as_py(), g.column("split")[0].as_py(), threshold)
            if n.any():
                held.append((ids[n > 0], n[n > 0], low[n > 0]))
            if len(held) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*held, strict=True)], ["id", "n", "low"])
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*held, strict=True)], ["id", "n", "low"])

    found = materialize(met.mapInArrow(verify, "id long, n long, low long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    out = rows.select("id").join(counts, "id", "left").join(reached, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
