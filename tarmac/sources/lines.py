"""Typed rows from a table of raw CSV lines (one row per physical line).

A delivery arrives as ``(line_id, file_name, line_no, line)``.  Line 1 of each
file is its header; empty or white-space-only lines carry nothing.  Every other
line is split at commas and its fields are bound by position to a declared
schema.  All of this is per line, with no state, so the same expressions
serve a batch load, a stream in any batch sizes, and a re-run after a failure.

Two policies:

* ``parse_lines``: permissive.  Every data line gives one row; missing,
  empty or invalid fields are NULL and extra fields are ignored.
* ``classify_lines``: strict.  A line with another number of fields is
  rejected as ``field_count``; one with an invalid non-empty field as
  ``bad_value``.  Accepted lines parse as in ``parse_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.dates import utc_year
from tarmac.functions.parse import field_is_valid, parse_date, parse_field

# One row per physical line of a delivered file.
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BOM = "\ufeff"
BLANK_PATTERN = r"^\s*$"
FILE_YEAR_PATTERN = r"ontime_([0-9]{4})"


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_PATTERN)


def is_data_line(line_no: Column | None = None, line: Column | None = None) -> Column:
    """Neither a file's first (header) line nor empty or white space only."""
    line_no = F.col("line_no") if line_no is None else line_no
    line = F.col("line") if line is None else line
    return (line_no != 1) & ~is_blank(line)


def file_year(file_name: Column | None = None) -> Column:
    """The four digits after ``ontime_`` in a file name, as an int."""
    file_name = F.col("file_name") if file_name is None else file_name
    return F.regexp_extract(file_name, FILE_YEAR_PATTERN, 1).try_cast("int")


def fields_of(line: Column) -> Column:
    """The comma-separated fields of a line; trailing empty fields are kept."""
    return F.split(line, ",", -1)


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def typed_columns(parts: Column, schema: T.StructType) -> list[Column]:
    """The schema's columns parsed from the field array by position."""
    return [parse_field(_field(parts, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def with_year(df: DataFrame, date_col: str = "FL_DATE", name: str = "year") -> DataFrame:
    """Append the UTC calendar year of ``date_col`` (NULL for NULL)."""
    return df.withColumn(name, utc_year(date_col))


def parse_lines(lines: DataFrame, schema: T.StructType, date_col: str = "FL_DATE",
                keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per data line, plus the year of ``date_col``."""
    parts = fields_of(F.col("line"))
    typed = lines.where(is_data_line()).select(*keep, *typed_columns(parts, schema))
    return with_year(typed, date_col)


def rejection_reason(parts: Column, schema: T.StructType) -> Column:
    """'field_count', 'bad_value' or NULL for a well-formed line."""
    n = len(schema.fields)
    valid = F.lit(True)
    for i, f in enumerate(schema.fields):
        valid = valid & field_is_valid(_field(parts, i), f.dataType)
    return (F.when(F.size(parts) != F.lit(n), F.lit("field_count"))
            .when(~valid, F.lit("bad_value")))


def classify_lines(lines: DataFrame, schema: T.StructType, date_col: str = "FL_DATE") -> DataFrame:
    """Data lines with ``reason`` (NULL when accepted), the source columns and the typed columns."""
    parts = fields_of(F.col("line"))
    out = lines.where(is_data_line()).select(
        "line_id", "file_name", "line_no", "line",
        rejection_reason(parts, schema).alias("reason"),
        *typed_columns(parts, schema),
    )
    return with_year(out, date_col)


def header_texts(lines: DataFrame) -> DataFrame:
    """Each file's first line, with a leading byte-order mark removed."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(F.col("line"), f"^{BOM}", "").alias("header"))


def first_field_date(line: Column) -> Column:
    """The line's first field as a DATE, NULL unless a real ``yyyy-MM-dd`` day."""
    return parse_date(F.split(line, ",", 2).getItem(0))
