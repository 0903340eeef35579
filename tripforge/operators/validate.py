"""Validation and typing of raw export rows.

The raw export has nine text columns.  A row is *valid* for the cleaning job
when its five required fields are present, its three ids are integers, its
start is a real day-first date-time and its duration has the digits-only
shape.  Each invalid row is labelled with the first rule it fails, in the
order of ``EXPORT_RULES``, so rejected rows can be quarantined with a reason
and counted per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions import columns as C

# Raw export columns, in file order.
EXPORT_COLUMNS = (
    "period",
    "user_id",
    "start_text",
    "origin_id",
    "origin_name",
    "dest_id",
    "dest_name",
    "duration_text",
    "created_at",
)

# Fields a trip cannot lack.
REQUIRED_COLUMNS = ("user_id", "start_text", "origin_id", "dest_id", "duration_text")

# Validation rules in the order they are checked; the last label is for rows
# that fail none.
EXPORT_RULES = (
    "missing",
    "bad_user_id",
    "bad_start",
    "bad_origin_id",
    "bad_dest_id",
    "bad_duration",
)
VALID = "valid"


def any_missing(cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | C.is_missing(c)
    return cond


# Columns added by ``with_export_fields``.
_FIELDS = ("_user_id", "_start_parts", "_origin_id", "_dest_id", "_duration_parts")


def with_export_fields(raw: DataFrame) -> DataFrame:
    """Raw rows plus their parsed fields (typed ids, start parts, duration
    parts), each field's text matched once per row.

    The fields come from a one-row ``inline`` generator.  Catalyst pushes a
    filter through a projection by substituting the projected expressions,
    which would repeat every regular-expression match in the filter and
    again in the projection; a filter on generated columns stays above the
    generator, so each match runs once per row, in whole-stage codegen.
    """
    fields = F.struct(
        C.parse_integer("user_id").alias("_user_id"),
        C.day_first_parts("start_text").alias("_start_parts"),
        C.parse_int("origin_id").alias("_origin_id"),
        C.parse_int("dest_id").alias("_dest_id"),
        C.duration_digit_parts("duration_text").alias("_duration_parts"),
    )
    return raw.select("*", F.inline(F.array(fields)))


def rule_of_fields() -> Column:
    """First failing rule of a row carrying ``with_export_fields``, or
    ``valid``."""
    return (
        F.when(any_missing(), F.lit("missing"))
        .when(F.col("_user_id").isNull(), F.lit("bad_user_id"))
        .when(C.timestamp_from_day_first_parts("_start_parts").isNull(), F.lit("bad_start"))
        .when(F.col("_origin_id").isNull(), F.lit("bad_origin_id"))
        .when(F.col("_dest_id").isNull(), F.lit("bad_dest_id"))
        .when(F.col("_duration_parts").isNull(), F.lit("bad_duration"))
        .otherwise(F.lit(VALID))
    )


def export_rule(duration_digits_only: bool = True) -> Column:
    """First failing rule of a raw export row, or ``valid``, as a single
    expression (for one-off use; ``with_export_rule`` parses each field
    once)."""
    duration_ok = (
        C.duration_has_digit_shape("duration_text")
        if duration_digits_only
        else C.duration_has_literal_shape("duration_text")
    )
    return (
        F.when(any_missing(), F.lit("missing"))
        .when(C.parse_integer("user_id").isNull(), F.lit("bad_user_id"))
        .when(C.parse_day_first("start_text").isNull(), F.lit("bad_start"))
        .when(C.parse_int("origin_id").isNull(), F.lit("bad_origin_id"))
        .when(C.parse_int("dest_id").isNull(), F.lit("bad_dest_id"))
        .when(~duration_ok, F.lit("bad_duration"))
        .otherwise(F.lit(VALID))
    )


def with_export_rule(df: DataFrame, rule_col: str = "rule") -> DataFrame:
    """Rows with their first failing rule (or ``valid``) in ``rule_col``."""
    return with_export_fields(df).withColumn(rule_col, rule_of_fields()).drop(*_FIELDS)


def _typed_from_fields() -> list[Column]:
    start = C.timestamp_from_day_first_parts("_start_parts")
    seconds = C.seconds_from_duration_parts("_duration_parts")
    return [
        F.col("period"),
        F.col("_user_id").alias("user_id"),
        start.alias("start_ts"),
        F.col("_origin_id").alias("origin_id"),
        F.col("_dest_id").alias("dest_id"),
        seconds.alias("duration_seconds"),
        C.plus_seconds(start, seconds).alias("end_ts"),
    ]


def valid_export_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid export rows, typed: period, user_id, start_ts, origin_id,
    dest_id, duration_seconds, end_ts, plus the raw columns named in
    ``keep``.  Repeats are kept."""
    extra = [F.col(k).alias(f"raw_{k}" if k in _TYPED_NAMES else k) for k in keep]
    fields = with_export_fields(raw)
    return fields.where(rule_of_fields() == VALID).select(*_typed_from_fields(), *extra)


def parsed_export(raw: DataFrame, keep: Sequence[str] = (), malformed: Column | None = None) -> DataFrame:
    """Each raw row with its ``rule`` and either ``trip``, the typed fields of a
    valid row, or ``text``, the columns of an invalid one as they came, after
    those named in ``keep``.  Rows that are ``malformed`` fail the rule
    ``fields``.

    Stored once, this serves both the quarantine and the cleaning, so that no
    field's text is matched twice.
    """
    rule = rule_of_fields() if malformed is None else F.when(malformed, F.lit("fields")).otherwise(rule_of_fields())
    valid = F.col("rule") == VALID
    return with_export_fields(raw).withColumn("rule", rule).select(
        "rule",
        F.when(valid, F.struct(*_typed_from_fields())).alias("trip"),
        F.when(~valid, F.struct(*keep, *EXPORT_COLUMNS)).alias("text"),
    )


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed trips and the invalid rows, with their rule, of ``parsed_export``."""
    valid = F.col("rule") == VALID
    return parsed.where(valid).select("trip.*"), parsed.where(~valid).select("text.*", "rule")


_TYPED_NAMES = {"user_id", "origin_id", "dest_id", "period"}


def drop_incomplete(raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows whose required fields are all present (neither null nor empty)."""
    return raw.where(~any_missing(required))


def filter_duration_shape(raw: DataFrame, col: str = "duration_text", digits_only: bool = True) -> DataFrame:
    """Rows whose duration text has the digits-only or the literal shape."""
    pred = C.duration_has_digit_shape(col) if digits_only else C.duration_has_literal_shape(col)
    return raw.where(pred)


def type_export_rows(raw: DataFrame) -> DataFrame:
    """Type ids and creation date of every raw row and flag rows whose
    present fields do not type (``bad``)."""
    user = C.parse_integer("user_id")
    origin = C.parse_int("origin_id")
    dest = C.parse_int("dest_id")
    created = C.parse_day_month_year("created_at")
    bad = (
        C.fails_to_type("user_id", user)
        | C.fails_to_type("origin_id", origin)
        | C.fails_to_type("dest_id", dest)
        | C.fails_to_type("created_at", created)
    )
    return raw.select(
        "period",
        user.alias("user_id"),
        "start_text",
        origin.alias("origin_id"),
        "origin_name",
        dest.alias("dest_id"),
        "dest_name",
        "duration_text",
        created.alias("created_at"),
        bad.alias("bad"),
    )


def typing_problem(malformed: Column) -> Column:
    """Why a row does not type: ``fields`` where it has the wrong number of
    them, else the first column whose present value is not of its type."""
    typed = {"user_id": C.parse_integer, "origin_id": C.parse_int, "dest_id": C.parse_int, "created_at": C.parse_day_month_year}
    problem = F.when(malformed, "fields")
    for name, parse in typed.items():
        problem = problem.when(C.fails_to_type(name, parse(name)), name)
    return problem


def rule_counts(ruled: DataFrame, rules: Sequence[str] = (*EXPORT_RULES, VALID), rule_col: str = "rule") -> DataFrame:
    """Row count per rule, with a zero for rules that no row falls under.

    One global aggregate with a conditional count per rule (partial counts
    are combined map-side), then unpivoted to one row per rule.
    """
    counts = ruled.agg(
        *[F.count_if(F.col(rule_col) == F.lit(r)).alias(f"n{i}") for i, r in enumerate(rules)]
    )
    pairs = ", ".join(f"'{r}', n{i}" for i, r in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, row_count)").select(
        "rule", F.col("row_count").cast("long").alias("row_count")
    )


def validation_report(raw: DataFrame) -> DataFrame:
    """How many raw rows fall under each rule, including ``valid``."""
    return rule_counts(with_export_rule(raw).select("rule"))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Invalid raw rows with the first rule they fail."""
    return with_export_rule(raw.select(*EXPORT_COLUMNS)).where(F.col("rule") != VALID)
