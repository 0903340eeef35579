"""Sequential scans over ordered groups, distributed by group.

Some rules are inherently sequential: whether a row survives depends on which
earlier rows survived (the anchored merge, the per-row insert guard).  Such
rules only ever relate rows of one group (an island of overlapping trips),
so the data is hash-partitioned by group, sorted within each partition by
(group, order), and a pandas scan walks each partition once in Arrow
batches, carrying a small state from batch to batch.  Groups are never
collected to the driver or held whole in a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Step = Callable[[pd.DataFrame, np.ndarray, object], tuple[pd.DataFrame, object]]
Finish = Callable[[object], pd.DataFrame | None]


def _group_starts(pdf: pd.DataFrame, group_cols: Sequence[str]) -> np.ndarray:
    starts = np.zeros(len(pdf), dtype=bool)
    if len(pdf) == 0:
        return starts
    starts[0] = True
    for c in group_cols:
        v = pdf[c].to_numpy()
        starts[1:] |= v[1:] != v[:-1]
    return starts


def scan_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    step: Step,
    finish: Finish,
    schema: StructType | str,
) -> DataFrame:
    """Apply a fold whose state is small and carried from row to row.

    ``step(pdf, group_start, state)`` gets each Arrow batch of rows sorted
    by (group, order), with ``group_start`` marking rows that begin a group
    (also across batch edges), and returns the finished output rows and the
    state to carry; ``finish(state)`` returns what is left after the last
    batch.  No group is ever held whole, so a group of any size streams
    through its task in memory of one batch plus the state.
    """
    group_cols = list(group_cols)
    ordered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *order_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: object = None
        last_key: tuple | None = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            starts = _group_starts(pdf, group_cols)
            if last_key is not None:
                starts[0] = tuple(pdf[c].iloc[0] for c in group_cols) != last_key
            last_key = tuple(pdf[c].iloc[-1] for c in group_cols)
            out, state = step(pdf, starts, state)
            if len(out):
                yield out
        rest = finish(state)
        if rest is not None and len(rest):
            yield rest

    return ordered.mapInPandas(run, schema)
