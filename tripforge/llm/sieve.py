"""A filter of fixed size for row ids, used to leave rows out before a shuffle.

Joining a few documents by id would shuffle the texts of all.  The ids that
are wanted set bits in a table of 2 ** 18 words, which is broadcast; rows whose
bit is not set are surely not wanted.  The join still decides on the others,
so the result does not depend on the filter, and its size not on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18


def _bit(column: str):
    return F.pmod(F.xxhash64(column, F.lit(41)), F.lit(WORDS * 64))


def sieve(wanted: DataFrame, column: str = "id") -> DataFrame:
    """The filter's words for the ids in ``wanted``."""
    bit = wanted.select(_bit(column).alias("bit"))
    return bit.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))


def may_hold(rows: DataFrame, words: DataFrame, column: str = "id", hold: bool = True) -> DataFrame:
    """The rows that may be wanted, or with ``hold`` false the others."""
    found = rows.withColumn("bit", F.coalesce(_bit(column), F.lit(0))).withColumn("word", F.expr("bit div 64")).join(F.broadcast(words), "word", "left")
    kept = F.coalesce(F.expr("getbit(bits, cast(bit % 64 as int)) = 1"), F.lit(False))
    return found.where(kept if hold else ~kept).select(*rows.columns)
