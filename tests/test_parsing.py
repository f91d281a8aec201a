"""Strict text parsing and the classification of raw delivery lines."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.flights import FLIGHT_SCHEMA
from tarmac.functions.parse import parse_field
from tarmac.sources.lines import classify_lines, parse_lines

HEADER = ",".join(f.name for f in FLIGHT_SCHEMA.fields)
GOOD = "2013-04-05,XA,1,AAA,BBB,1100,1100.0,0.0,10.0,1110.0,1200.0,5.0,1220,1205.0,-15.0,0.0,,0.0,80.0,75.0,60.0,400.0,,,,,"


def parse(spark, texts, dtype):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_field(F.col("t"), dtype)).collect()]


def test_ints_are_plain_signed_digits_within_32_bits(spark):
    got = parse(spark, ["12", "-7", "+5", "1220.0", " 5", "", "2147483648", "NA", None], T.IntegerType())
    assert got == [12, -7, 5, None, None, None, None, None, None]


def test_floats_are_plain_decimals(spark):
    got = parse(spark, ["12.0", "-2.5", "7", ".5", "870.0 mi", "NA", "1e5", "NaN", ""], T.FloatType())
    assert got == [12.0, -2.5, 7.0, 0.5, None, None, None, None, None]


def test_dates_must_be_real_days(spark):
    got = parse(spark, ["2013-02-28", "2013-02-30", "2013-2-3", "FL_DATE", ""], T.TimestampType())
    midnight = datetime.datetime(2013, 2, 28, tzinfo=datetime.timezone.utc)
    assert got[0].astimezone(datetime.timezone.utc) == midnight
    assert got[1:] == [None, None, None, None]


def test_strings_are_verbatim_and_empty_is_null(spark):
    assert parse(spark, ["H6 ", " h6", ""], T.StringType()) == ["H6 ", " h6", None]


def lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_line_classification(spark):
    # Made-up delivery lines: a header with a byte-order mark, good, short, long, junk and blank lines.
    rows = [
        (1, "ontime_2013_000.csv", 1, "﻿" + HEADER),
        (2, "ontime_2013_000.csv", 2, GOOD),
        (3, "ontime_2013_000.csv", 3, "2013-04-05,XA,1"),
        (4, "ontime_2013_000.csv", 4, GOOD + ",extra"),
        (5, "ontime_2013_000.csv", 5, GOOD.replace(",1100,", ",1100.0,", 1)),
        (6, "ontime_2013_000.csv", 6, "   "),
        (7, "ontime_2013_000.csv", 7, HEADER),
        (8, "ontime_2013_000.csv", 8, ""),
        (9, "ontime_2013_000.csv", 9, "\t"),
    ]
    df = lines(spark, rows)
    reasons = {r["line_id"]: r["reason"] for r in classify_lines(df, FLIGHT_SCHEMA).collect()}
    assert reasons == {2: None, 3: "field_count", 4: "field_count", 5: "bad_value", 7: "bad_value"}
    typed = {r["line_id"]: r for r in parse_lines(df, FLIGHT_SCHEMA, keep=["line_id"]).collect()}
    assert sorted(typed) == [2, 3, 4, 5, 7]
    assert typed[3]["OP_CARRIER_FL_NUM"] == 1 and typed[3]["ORIGIN"] is None
    assert typed[4]["LATE_AIRCRAFT_DELAY"] is None and typed[4]["year"] == 2013
    assert typed[5]["CRS_DEP_TIME"] is None and typed[5]["CRS_ARR_TIME"] == 1220
    assert typed[7]["FL_DATE"] is None and typed[7]["OP_CARRIER"] == "OP_CARRIER" and typed[7]["year"] is None
