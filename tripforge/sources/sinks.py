"""Writing trip tables.

Tables are Parquet folders.  A write that must be all-or-nothing first
materialises its input with a reliable checkpoint (in the shared checkpoint
folder), checks the materialised rows, and writes exactly those rows, so
the rows checked are the rows written even if the source changes or an
executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripforge.operators import constraints
from tripforge.session import ensure_checkpoint_dir, run_dir


class ConstraintError(ValueError):
    """Raised when rows break the final trip table's rules."""


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: a reliable checkpoint under the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame) -> DataFrame:
    """Cut lineage with a Parquet table in a new folder under the shared one:
    for wide rows a small part of what a checkpoint takes, and read by column."""
    path = run_dir(df.sparkSession, "staged")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def check_final_rules(df: DataFrame) -> dict[str, int]:
    """Violations of the not-null, order and key rules (one job)."""
    counts = {r["rule"]: r["violations"] for r in constraints.audit(df, with_overlap=False).collect()}
    return {r: counts.get(r, 0) for r in ("null", "end_before_start", "key")}


def publish(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a final trip table after checking its rules; raise
    ``ConstraintError`` and write nothing if any rule is broken.  Returns the
    written table."""
    fixed = materialize(df)
    broken = {r: n for r, n in check_final_rules(fixed).items() if n}
    if broken:
        raise ConstraintError(f"final table rules broken: {broken}")
    write_table(fixed, path, mode)
    return df.sparkSession.read.parquet(path)


def verify_written(spark, path: str) -> DataFrame:
    """Read back a written final table and raise if it breaks a rule."""
    written = spark.read.parquet(path)
    broken = {r: n for r, n in check_final_rules(written).items() if n}
    if broken:
        raise ConstraintError(f"written table {path} breaks rules: {broken}")
    return written
