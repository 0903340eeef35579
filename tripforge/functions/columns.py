"""Column expressions that type and validate the raw export's text fields.

Every function here takes and returns a ``Column`` built from Spark's
built-in functions, so the parsing runs inside whole-stage codegen on the
executors and never crosses into Python.  Regular expressions are anchored
with ``\\A`` and ``\\z`` because Java's ``$`` also matches before a final
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# An integer written in the export: optional surrounding spaces, optional sign,
# decimal digits.
INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"

# Day-first start time: d/M/yyyy H:mm with optional :ss (surrounding spaces are
# trimmed before matching).
DAY_FIRST_TEXT = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?\z"

# Creation date: dd/MM/yyyy with two-digit day and month.
DAY_MONTH_YEAR_TEXT = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

# Duration with one or two digits per unit, e.g. ``0H 8MIN 34SEG``.
DURATION_DIGITS = r"\A([0-9]{1,2})H ([0-9]{1,2})MIN ([0-9]{1,2})SEG\z"

# The export's literal duration shape: one or two arbitrary code points before
# each unit word, single spaces between, case-sensitive.
DURATION_LITERAL_SHAPE = r"(?s)\A.{1,2}H .{1,2}MIN .{1,2}SEG\z"

# Unit words of a duration, in the order they must appear.
DURATION_UNITS = (("H", 3600), ("MIN", 60), ("SEG", 1))

# Rewrites applied to duration text before an interval cast, in order.
DURATION_UNIT_WORDS = (("SEG", " second"), ("MIN", " min"), ("H", " hours"))


def _duration_grammar() -> str:
    """Regex for one to three signed-integer parts ``<n>H``, ``<n>MIN``,
    ``<n>SEG`` in that order, separated by single spaces."""
    part = {unit: rf"-?[0-9]+{unit}" for unit, _ in DURATION_UNITS}
    units = [unit for unit, _ in DURATION_UNITS]
    choices = []
    for mask in range(1, 1 << len(units)):
        chosen = [part[u] for i, u in enumerate(units) if mask & (1 << i)]
        choices.append(" ".join(chosen))
    return r"\A(?:" + "|".join(choices) + r")\z"


DURATION_GRAMMAR = _duration_grammar()


def is_missing(c: ColumnOrName) -> Column:
    """True for null or empty text (a value of only spaces is present)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def parse_integer(c: ColumnOrName, dtype: DataType = LongType()) -> Column:
    """Integer text to ``dtype``; null when empty, malformed or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(dtype))


def parse_int(c: ColumnOrName) -> Column:
    return parse_integer(c, IntegerType())


def fails_to_type(text: ColumnOrName, typed: Column) -> Column:
    """A present (non-empty) field whose typed value came out null."""
    return ~is_missing(text) & typed.isNull()


def day_first_parts(c: ColumnOrName) -> Column:
    """The numbers of a day-first ``d/M/yyyy H:mm[:ss]`` text as an int
    array (day, month, year, hour, minute and, when written, second); null
    when the trimmed text does not have that shape.  One match and one
    split per value."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DAY_FIRST_TEXT), F.split(t, "[/ :]").cast("array<int>"))


def timestamp_from_day_first_parts(parts: ColumnOrName) -> Column:
    """``timestamp_ntz`` of ``day_first_parts``; null for impossible dates
    (``30/02/2025``), hours of 24 or more and minutes or seconds of 60 or
    more."""
    p = _col(parts)
    second = F.coalesce(F.try_element_at(p, F.lit(6)), F.lit(0))
    in_range = (p[3] < 24) & (p[4] < 60) & (second < 60)
    return F.when(in_range, F.try_make_timestamp_ntz(p[2], p[1], p[0], p[3], p[4], second))


def parse_day_first(c: ColumnOrName) -> Column:
    """Day-first ``d/M/yyyy H:mm[:ss]`` text to ``timestamp_ntz``.

    Surrounding spaces are ignored.  Impossible dates (``30/02/2025``),
    hours of 24 or more and minutes or seconds of 60 or more give null.
    """
    return timestamp_from_day_first_parts(day_first_parts(c))


def parse_day_month_year(c: ColumnOrName) -> Column:
    """Strict ``dd/MM/yyyy`` text to a ``timestamp_ntz`` at midnight."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_MONTH_YEAR_TEXT, i).cast("int")

    zero = F.lit(0)
    return F.when(
        c.rlike(DAY_MONTH_YEAR_TEXT),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), zero, zero, zero),
    )


def duration_has_digit_shape(c: ColumnOrName) -> Column:
    """``hH mMIN sSEG`` with one or two ASCII digits per unit; false for null."""
    return F.coalesce(_col(c).rlike(DURATION_DIGITS), F.lit(False))


def duration_has_literal_shape(c: ColumnOrName) -> Column:
    """The export's literal duration shape; false for null."""
    return F.coalesce(_col(c).rlike(DURATION_LITERAL_SHAPE), F.lit(False))


def duration_digit_parts(c: ColumnOrName) -> Column:
    """Hours, minutes and seconds of a digits-only duration as an int array;
    null when the shape does not hold."""
    c = _col(c)
    return F.when(duration_has_digit_shape(c), F.slice(F.split(c, "[^0-9]+"), 1, 3).cast("array<int>"))


def seconds_from_duration_parts(parts: ColumnOrName) -> Column:
    p = _col(parts)
    return p[0].cast("long") * 3600 + p[1].cast("long") * 60 + p[2].cast("long")


def duration_digit_seconds(c: ColumnOrName) -> Column:
    """Seconds of a digits-only duration, null when the shape does not hold."""
    return seconds_from_duration_parts(duration_digit_parts(c))


def parse_duration_seconds(c: ColumnOrName) -> Column:
    """Seconds of a duration of one to three signed ``H``/``MIN``/``SEG``
    parts; null when the whole text does not follow that grammar or a part
    overflows."""
    c = _col(c)
    total = F.lit(0).cast("long")
    for unit, factor in DURATION_UNITS:
        digits = F.regexp_extract(c, rf"(-?[0-9]+){unit}", 1)
        value = F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))
        total = F.try_add(total, F.try_multiply(value, F.lit(factor).cast("long")))
    return F.when(F.coalesce(c.rlike(DURATION_GRAMMAR), F.lit(False)), total)


# The longest day-time interval holds this many whole days.
MAX_INTERVAL_DAYS = 106_751_990


def seconds_to_interval(seconds: ColumnOrName) -> Column:
    """Whole seconds to a day-time interval; null beyond its range."""
    s = _col(seconds).cast("long")
    rest = s % 86400
    days = ((s - rest) / 86400).cast("long")
    return F.when(F.abs(days) <= MAX_INTERVAL_DAYS, F.make_dt_interval(days=days.try_cast("int"), secs=rest.cast("decimal(18,6)")))


def normalize_duration_units(c: ColumnOrName) -> Column:
    """Rewrite ``SEG``, then ``MIN``, then ``H`` into interval words."""
    out = _col(c)
    for word, replacement in DURATION_UNIT_WORDS:
        out = F.replace(out, F.lit(word), F.lit(replacement))
    return out


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz``, independent of
    the session time zone."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of
    the session time zone."""
    ts = _col(ts)
    below_second = F.extract(F.lit("SECOND"), ts) * 1_000_000 % 1_000_000
    return epoch_seconds(ts) * 1_000_000 + below_second.cast("long")


def plus_seconds(ts: ColumnOrName, seconds: ColumnOrName) -> Column:
    """``ts`` shifted by whole seconds; stays ``timestamp_ntz``."""
    return _col(ts) + F.make_dt_interval(secs=_col(seconds).cast("decimal(18,6)"))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """The ``timestamp_ntz`` that ``epoch_micros`` gives ``micros`` for."""
    return plus_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(micros).cast("decimal(20,0)") / 1_000_000)


def year_month(ts: ColumnOrName) -> Column:
    """``yyyyMM`` text of a timestamp."""
    return F.date_format(_col(ts), "yyyyMM")
