"""Loading and auditing the raw CSV delivery held as a table of lines.

``flight_lines`` holds one row per physical line of the yearly files.  The
jobs here load it into the typed flights table (all lines, or chosen years,
or strictly with a quarantine) and audit it before loading: per-file line
counts, rows delivered in a later year's file, and lines repeated anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.functions.dates import utc_year
from tarmac.functions.parse import parse_timestamp_date
from tarmac.session import work_dir
from tarmac.sources.csv_files import stream_csv_folder
from tarmac.sources.lines import (
    LINE_SCHEMA,
    classify_lines,
    fields_of,
    file_year,
    first_field_date,
    header_texts,
    is_blank,
    is_data_line,
    parse_lines,
    rejection_reason,
)
from tarmac.sources.tables import read_table, stream_table, table_path

LOADED_COLUMNS = FLIGHT_COLUMNS + ["year"]


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The table of raw delivered lines."""
    return read_table(spark, root, "flight_lines")


def year_filter(years: Iterable[int]):
    """Lines of the files of the given years (names starting ``ontime_<year>_``)."""
    cond = F.lit(False)
    for y in years:
        cond = cond | F.col("file_name").startswith(f"ontime_{int(y)}_")
    return cond


def load_lines(spark: SparkSession, source: str, table: str, checkpoint: str,
               years: Iterable[int] | None = None, max_files_per_trigger: int | None = None,
               max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Load the not yet loaded files of a line table into the flights ``table``.

    A streaming query with ``availableNow``: the file source records the
    source files it has read in ``checkpoint`` and the Parquet sink commits
    each batch once, so a run that stops midway resumes where it left off and
    no line is loaded twice.  Output is partitioned by year.
    """
    stream = stream_table(spark, source, max_files_per_trigger, LINE_SCHEMA, max_bytes_per_trigger)
    if years is not None:
        stream = stream.where(year_filter(years))
    typed = parse_lines(stream, FLIGHT_SCHEMA)
    query = (typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .partitionBy("year").trigger(availableNow=True).start(table))
    query.awaitTermination()
    return spark.read.parquet(table).select(*LOADED_COLUMNS)


def yearly_csv_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every data line of the delivery as a typed row with its year, written by year."""
    base = out or work_dir(spark, "yearly_load")
    return load_lines(spark, table_path(root, "flight_lines"), f"{base}/flights", f"{base}/_checkpoint")


def yearly_files_load(spark: SparkSession, root: str, years: Iterable[int] | None = None,
                      out: str | None = None) -> DataFrame:
    """Load a folder of yearly CSV files (2009.csv, 2010.csv and so on) into the typed flights table.

    ``years`` chooses files; the others are not opened.  Started again with the
    same ``out``, the job loads only files that it has not loaded yet.
    """
    base = out or work_dir(spark, "yearly_files_load")
    names = "*" if years is None else "{" + ",".join(str(int(y)) for y in years) + "}"
    stream_csv_folder(spark, f"{root.rstrip('/')}/{names}.csv", FLIGHT_SCHEMA, f"{base}/flights", f"{base}/_checkpoint",
                      line_breaks=True)
    return spark.read.parquet(f"{base}/flights").select(*LOADED_COLUMNS)


def selected_years_load(spark: SparkSession, root: str, years: Iterable[int] = (2012, 2015)) -> DataFrame:
    """Lines of the chosen years' files only, parsed as the full load does.

    The file-name filter reaches the Parquet scan, so row groups of other
    files are skipped.
    """
    return parse_lines(lines(spark, root).where(year_filter(years)), FLIGHT_SCHEMA)


def csv_load_with_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Strict load: accepted lines to the flights table, malformed ones to a quarantine.

    One scan and one write: each data line is classified once and written
    under ``status=accepted`` (typed, by year) or ``status=quarantined``
    (verbatim, with its reason).  Returns the quarantine.
    """
    base = out or work_dir(spark, "strict_load")
    classified = classify_lines(lines(spark, root), FLIGHT_SCHEMA)
    accepted = F.col("reason").isNull()
    staged = classified.select(
        *[F.when(accepted, F.col(c)).alias(c) for c in FLIGHT_COLUMNS],
        "line_id", "file_name", "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
        F.when(accepted, F.col("year")).alias("year"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("status"),
    )
    staged.write.partitionBy("status", "year").mode("errorifexists").parquet(base)
    return quarantine_of(spark, base)


def quarantine_of(spark: SparkSession, base: str) -> DataFrame:
    """The malformed lines of a strict load, none if every line was accepted."""
    columns = "line_id bigint, file_name string, line_no int, line string, reason string"
    loaded = spark.read.schema(f"{columns}, status string, year int").parquet(base)
    return loaded.where("status = 'quarantined'").drop("status", "year")


def accepted_of(spark: SparkSession, base: str) -> DataFrame:
    """The typed flights of a strict load, none if every line was malformed."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_SCHEMA.fields)
    loaded = spark.read.schema(f"{columns}, status string, year int").parquet(base)
    return loaded.where("status = 'accepted'").drop("status", "year")


def delivery_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, blank lines, data lines, header repeats, rejected lines and late rows.

    Lines are counted per file first.  A repeated header is a rejected line, so
    only those few are compared with their file's header.
    """
    src = lines(spark, root)
    parts = fields_of(F.col("line"))
    data = is_data_line()
    reason = rejection_reason(parts, FLIGHT_SCHEMA)
    fl_year = utc_year(parse_timestamp_date(F.try_element_at(parts, F.lit(1))))
    rejected = src.where(data & reason.isNotNull()).select("file_name", "line")
    repeats = (rejected.join(header_texts(src), "file_name").where(F.col("line") == F.col("header"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("header_repeats")))
    counts = src.withColumn("file_year", file_year()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(F.col("line"))).alias("blank_lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & reason.isNotNull()).alias("rejected_lines"),
        F.count_if(data & reason.isNull() & F.coalesce(fl_year < F.col("file_year"), F.lit(False))).alias("late_rows"),
    )
    counts = counts.join(repeats, "file_name", "left").fillna(0, ["header_repeats"])
    return counts.select("file_name", file_year().alias("file_year"), "lines", "blank_lines", "data_lines",
                         "header_repeats", "rejected_lines", "late_rows")


def late_delivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose flight date falls in another year than their file's."""
    src = lines(spark, root).where(is_data_line())
    dated = src.select("line_id", "file_name", file_year().alias("file_year"),
                       first_field_date(F.col("line")).alias("fl_date"))
    dated = dated.withColumn("fl_year", F.year("fl_date"))
    return dated.where(F.col("fl_date").isNotNull() & (F.col("fl_year") != F.col("file_year")))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose exact text occurs two or more times across the delivery.

    One pass: copies within a task are counted before the shuffle.
    """
    return lines(spark, root).where(is_data_line()).groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min("line_id").alias("first_line_id"),
    ).where(F.col("copies") > 1)


_DATA = "line_no <> 1 AND NOT regexp_matches(line, '^\\s*$')"
_FILE_YEAR = "TRY_CAST(regexp_extract(file_name, 'ontime_([0-9]{4})', 1) AS INTEGER)"
_FIRST_DATE = ("CASE WHEN regexp_matches(split_part(line, ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
               "THEN TRY_CAST(split_part(line, ',', 1) AS DATE) END")
LATE_DELIVERED_ROWS_SQL = (
    f"SELECT line_id, file_name, {_FILE_YEAR} AS file_year, {_FIRST_DATE} AS fl_date, "
    f"CAST(year({_FIRST_DATE}) AS INTEGER) AS fl_year FROM flight_lines "
    f"WHERE {_DATA} AND {_FIRST_DATE} IS NOT NULL AND year({_FIRST_DATE}) <> {_FILE_YEAR}")
REPEATED_LINES_SQL = (
    f"SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(line_id) AS first_line_id "
    f"FROM flight_lines WHERE {_DATA} GROUP BY line HAVING count(*) > 1")


def _parse_sql(i: int, name: str, dtype) -> tuple[str, str]:
    """DuckDB text of field ``i`` parsed, and of its validity, per the strict rules."""
    from pyspark.sql import types as T
    from tarmac.functions.parse import DATE_PATTERN, FLOAT_PATTERN, INT_PATTERN
    f = f"string_split(line, ',')[{i + 1}]"
    if isinstance(dtype, T.StringType):
        return f"CASE WHEN {f} <> '' THEN {f} END AS {name}", "true"
    if isinstance(dtype, T.IntegerType):
        parsed = f"CASE WHEN regexp_matches({f}, '{INT_PATTERN}') THEN TRY_CAST({f} AS INTEGER) END"
    elif isinstance(dtype, T.FloatType):
        parsed = f"CASE WHEN regexp_matches({f}, '{FLOAT_PATTERN}') THEN TRY_CAST({f} AS FLOAT) END"
    else:
        parsed = (f"timezone('UTC', CAST(CASE WHEN regexp_matches({f}, '{DATE_PATTERN}') "
                  f"THEN TRY_CAST({f} AS DATE) END AS TIMESTAMP))")
    return f"{parsed} AS {name}", f"({f} = '' OR {parsed} IS NOT NULL)"


_PARSED = [_parse_sql(i, f.name, f.dataType) for i, f in enumerate(FLIGHT_SCHEMA.fields)]
_TYPED = ", ".join(p for p, _ in _PARSED)
_VALID = " AND ".join(v for _, v in _PARSED if v != "true")
_REASON = (f"CASE WHEN len(string_split(line, ',')) <> 27 THEN 'field_count' "
           f"WHEN NOT ({_VALID}) THEN 'bad_value' END")
_LOADED = (f"SELECT *, CAST(year(FL_DATE AT TIME ZONE 'UTC') AS INTEGER) AS year FROM "
           f"(SELECT {_TYPED} FROM flight_lines WHERE {_DATA}")
YEARLY_CSV_LOAD_SQL = _LOADED + ")"
SELECTED_YEARS_LOAD_SQL = _LOADED + " AND (starts_with(file_name, 'ontime_2012_') OR starts_with(file_name, 'ontime_2015_')))"
ACCEPTED_LINES_SQL = f"SELECT {_TYPED} FROM flight_lines WHERE {_DATA} AND {_REASON} IS NULL"
CSV_LOAD_WITH_QUARANTINE_SQL = (f"SELECT line_id, file_name, line_no, line, reason FROM "
                                f"(SELECT *, {_REASON} AS reason FROM flight_lines WHERE {_DATA}) "
                                "WHERE reason IS NOT NULL")
DELIVERY_FILE_SUMMARY_SQL = rf"""
WITH h AS (SELECT file_name, regexp_replace(line, '^' || chr(65279), '') AS header FROM flight_lines WHERE line_no = 1),
l AS (SELECT l.*, h.header, {_FILE_YEAR} AS file_year, {_DATA} AS is_data,
             {_REASON} AS reason,
             year(CASE WHEN regexp_matches(split_part(line, ',', 1), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                  THEN TRY_CAST(split_part(line, ',', 1) AS DATE) END) AS fl_year
      FROM flight_lines l LEFT JOIN h USING (file_name))
SELECT file_name, any_value(file_year) AS file_year, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\s*$')) AS blank_lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_data AND line = header) AS header_repeats,
       count(*) FILTER (WHERE is_data AND reason IS NOT NULL) AS rejected_lines,
       count(*) FILTER (WHERE is_data AND reason IS NULL AND fl_year < file_year) AS late_rows
FROM l GROUP BY file_name
"""
