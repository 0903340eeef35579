"""The export's semicolon-separated files.

Two readers:

* ``parse_export_lines`` parses export files held as a table of lines
  (file name, line number, text).  Every line keeps its provenance, blank
  lines are rows (malformed ones), and splitting is a JVM regex, so parsing
  runs in whole-stage codegen with no Python.
* ``read_trips_csv`` reads export files on disk with Spark's CSV reader and
  an explicit all-text nine-column schema (never inferred), flagging lines
  that do not fit it in ``_corrupt_record``.

Splitting rule: fields are separated by ``;``, except inside a field wrapped
in double quotes, which loses its quotes and keeps its inner ``;``.  An
unquoted empty field is null.  One trailing CR and a leading byte-order mark
are dropped from each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripforge.operators.validate import EXPORT_COLUMNS

# The nine text columns of the export, bound by position.
EXPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS])

BYTE_ORDER_MARK = "\ufeff"

# A field with the ``;`` before it.  It is quoted only if a quote opens it and
# another one closes it; any other quote is part of the text.
FIELD = r'(?s);("[^"]*+(?:"(?!;|\z)[^"]*+)*+"(?=;|\z)|[^;]*+)'
QUOTED_FIELD = r'(?s)\A"(.*)"\z'


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, r"\A" + BYTE_ORDER_MARK, "")


def split_fields(line: Column) -> Column:
    """Array of a line's fields: quotes removed from quoted fields, unquoted
    empty fields as null."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.rlike(QUOTED_FIELD), F.regexp_extract(f, QUOTED_FIELD, 1)).when(f != "", f),
    )


def _first_lines(lines: DataFrame, file_col: str, line_no_col: str, text_col: str) -> DataFrame:
    """Per file, the number and text of its first line.  Pre-aggregated per
    file, so a very large file does not concentrate rows in one task."""
    return lines.groupBy(file_col).agg(
        F.min(line_no_col).alias("_first_no"),
        F.min_by(F.col(text_col), F.col(line_no_col)).alias("_first_text"),
        F.count(F.lit(1)).alias("_lines"),
    )


def parse_export_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    text_col: str = "line",
) -> DataFrame:
    """One row per line after each file's header: ``file_name``,
    ``line_no``, the nine export columns (null where a line has fewer
    fields; extra fields are ignored), ``n_fields`` and ``malformed``
    (``n_fields <> 9``)."""
    firsts = _first_lines(lines, file_col, line_no_col, text_col).select(file_col, "_first_no")
    body = lines.join(firsts, file_col).where(F.col(line_no_col) != F.col("_first_no"))
    fields = split_fields(_strip_bom(_strip_cr(F.col(text_col))))
    parsed = body.select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).cast("long").alias("line_no"),
        fields.alias("_fields"),
    )
    n = F.size("_fields")
    return parsed.select(
        "file_name",
        "line_no",
        *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(EXPORT_COLUMNS)],
        n.cast("int").alias("n_fields"),
        (n != len(EXPORT_COLUMNS)).alias("malformed"),
    )


def export_file_report(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    text_col: str = "line",
) -> DataFrame:
    """Per file: all lines, data rows after the header, malformed and blank
    data rows, data rows repeating the header, and whether the header starts
    with a byte-order mark.  Aggregated with partial (map-side) counts."""
    firsts = _first_lines(lines, file_col, line_no_col, text_col)
    header = _strip_bom(_strip_cr(F.col("_first_text")))
    data = lines.join(firsts.select(file_col, "_first_no", header.alias("_header")), file_col).where(
        F.col(line_no_col) != F.col("_first_no")
    )
    text = _strip_cr(F.col(text_col))
    n_fields = F.size(split_fields(_strip_bom(text)))
    per_file = data.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(n_fields != len(EXPORT_COLUMNS)).alias("malformed"),
        F.count_if(text == "").alias("blank"),
        F.count_if(text == F.col("_header")).alias("repeated_headers"),
    )
    return firsts.join(per_file, file_col, "left").select(
        F.col(file_col).alias("file_name"),
        F.col("_lines").cast("long").alias("lines"),
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
        F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
        F.coalesce("blank", F.lit(0)).cast("long").alias("blank"),
        F.coalesce("repeated_headers", F.lit(0)).cast("long").alias("repeated_headers"),
        F.col("_first_text").startswith(BYTE_ORDER_MARK).alias("has_bom"),
    )


def read_trips_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read export files from disk with the explicit nine-column text schema.

    Each file's first line is its header and is skipped.  Rows that do not
    have exactly nine fields keep their raw text in ``_corrupt_record``;
    ``file_name`` names the file a row came from.  Spark's reader skips blank
    lines, which ``parse_export_lines`` reports instead.  ``multi_line`` allows
    line breaks inside quoted fields; each file is then read by one task.
    """
    schema = StructType([*EXPORT_SCHEMA.fields, StructField("_corrupt_record", StringType(), True)])
    df = (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("enforceSchema", "true")
        .option("multiLine", multi_line)
        # What the parser reports for nothing between two separators.  The
        # default, an empty string, would turn quoted empty fields to null too.
        .option("nullValue", "\0")
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    return df.withColumn("file_name", F.input_file_name())
