"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from tripforge.llm.components import components


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_components(spark, batch):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1080)]
    star = [(5000, 5000 + i) for i in range(60)]
    pairs = chain + star + [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(180)] + [(7, 7), (8, 9), (9, 8)]
    rng.shuffle(pairs)
    low = {x: x for p in pairs for x in p}
    for _ in low:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {x: c for x, c in low.items() if x != c}


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
