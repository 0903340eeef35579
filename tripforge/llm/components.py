"""Connected components of a link table, as a fixed number of joins per round."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.sources.sinks import materialize


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one from every node to the smallest
    one that it reaches there."""
    for batch in batches:
        a, b = (batch.column(c).to_numpy() for c in ("a", "b"))
        node, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b, low = place[: len(a)], place[len(a) :], np.arange(len(node))
        while True:
            before = low.copy()
            for x, y in ((a, b), (b, a)):
                np.minimum.at(low, low[x], low[y])
            low = low[low]
            if (low == before).all():
                break
        moved = np.flatnonzero(low != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[low[moved]])], ["a", "b"])


def _toward_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node: its larger
    neighbours, or (``larger`` false) its smaller ones and the node itself."""
    near = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = near.join(low, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link and leads to a node without any."""
    roles = links.select("a", F.lit(1).alias("n")).unionByName(links.select(F.col("b").alias("a"), F.lit(None).alias("n")))
    seen = roles.groupBy("a").agg(F.sum("n").alias("n"), F.count_if(F.col("n").isNull()).alias("held"))
    return seen.where("n > 1 or (n = 1 and held > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all
    nodes of ``links`` (columns a and b, long) but the smallest ones.

    Links are first contracted within each batch of rows, which leaves few of
    them.  Then two steps alternate until nothing changes; the number of rounds
    grows with the logarithm of a component's size.  Nodes of many links are
    aggregated before they are shuffled, and joins on them are left to skew
    splitting.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = materialize(links.mapInArrow(_contract, "a long, b long").distinct())
    while not _settled(links):
        links = materialize(_toward_minimum(_toward_minimum(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
