"""The flight data-quality suite V01 to V23 and the jobs built on it.

The rules describe how far a flight got: no departure time means no later
times, a cancelled flight has no taxi-in, the delay causes are present
together, and so on.  Expected totals (V01, V02, V13 to V16, V18) describe the
full ten-year delivery and are parameters.  V01 and V02 are hard rules: the
report is written first, then the run fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import EXPECTED_ANOMALIES, EXPECTED_COUNTS, FLIGHT_COLUMNS
from tarmac.operators import quality as Q
from tarmac.session import work_dir
from tarmac.sources.tables import read_table


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def anomaly_signature() -> Column:
    """Zeros where NULLs belong: no landing record, yet zero air time, delay and taxi-in."""
    return (
        F.col("ACTUAL_ELAPSED_TIME").isNull() & F.col("WHEELS_ON").isNull() & F.col("ARR_TIME").isNull()
        & (F.col("AIR_TIME") == 0) & (F.col("ARR_DELAY") == 0) & (F.col("TAXI_IN") == 0)
        & (F.col("CANCELLED") == 0)
    )


def count_rules(expected: Mapping[str, int] | None = None) -> list[Q.Rule]:
    e = {**EXPECTED_COUNTS, **(expected or {})}
    flown = F.col("CANCELLED") == 0
    return [
        Q.expect_count("V01", e["V01"], hard=True),
        Q.expect_count("V02", e["V02"], F.col("CANCELLED") == 1, hard=True),
        Q.expect_count("V13", e["V13"], flown & (F.col("DEP_DELAY") > 0)),
        Q.expect_count("V14", e["V14"], flown & (F.col("ARR_DELAY") > 0)),
        Q.expect_count("V15", e["V15"], flown & ((F.col("DEP_DELAY") > 0) | (F.col("ARR_DELAY") > 0))),
        Q.expect_count("V16", e["V16"], F.col("CARRIER_DELAY").isNotNull()),
    ]


def implication_rules() -> list[Q.Rule]:
    cancelled = F.col("CANCELLED") == 1
    return [
        Q.implies("V03", F.col("CANCELLED") == 0, F.col("CANCELLATION_CODE").isNull()),
        Q.implies("V06", F.col("DEP_TIME").isNull(), cancelled),
        Q.implies("V09", F.col("TAXI_OUT").isNull(), cancelled),
        Q.implies("V11", cancelled, F.col("TAXI_IN").isNull()),
        Q.implies("V12", F.col("TAXI_IN").isNull() & (F.col("CANCELLED") == 0), F.col("DIVERTED") == 1),
    ]


def co_missing_rules() -> list[Q.Rule]:
    return [
        Q.null_together("V04", "DEP_TIME", ["DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME"]),
        Q.null_together("V05", "DEP_TIME", ["DEP_DELAY"]),
        Q.null_together("V07", "WHEELS_OFF", ["TAXI_OUT", "WHEELS_ON", "TAXI_IN", "ARR_TIME"]),
        Q.null_together("V08", "WHEELS_OFF", ["TAXI_OUT"]),
        Q.null_together("V10", "TAXI_IN", ["WHEELS_ON", "ARR_TIME"]),
        Q.null_together("V17", "CARRIER_DELAY", ["WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]),
        Q.null_together("V22", "TAXI_OUT", ["WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME"]),
        Q.null_together("V23", "TAXI_OUT", ["WHEELS_OFF"]),
    ]


def elapsed_sum_rule() -> Q.Rule:
    return Q.sums_to("V19", ["AIR_TIME", "TAXI_IN", "TAXI_OUT"], "ACTUAL_ELAPSED_TIME")


def cancel_divert_rule() -> Q.Rule:
    return Q.exclusive("V20", F.col("CANCELLED") == 1, F.col("DIVERTED") == 1)


def whole_minute_rule() -> Q.Rule:
    return Q.integral("V21", ["DEP_TIME", "DEP_DELAY"])


def anomaly_rule(expected: int = EXPECTED_ANOMALIES) -> Q.Rule:
    return Q.anomaly("V18", anomaly_signature(), expected)


def flight_rules(expected: Mapping[str, int] | None = None) -> list[Q.Rule]:
    """All 23 rules, ordered by name."""
    rules = (count_rules(expected) + implication_rules() + co_missing_rules()
             + [elapsed_sum_rule(), cancel_divert_rule(), whole_minute_rule(), anomaly_rule()])
    return sorted(rules, key=lambda r: r.name)


def row_rules() -> list[Q.Rule]:
    return [r for r in flight_rules() if r.row_level]


def expected_count_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rules V01, V02, V13 to V16: filtered row counts against expected totals."""
    return Q.validate(flights(spark, root), count_rules())


def implication_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rules V03, V06, V09, V11, V12: rows meeting a premise meet its conclusion."""
    return Q.validate(flights(spark, root), implication_rules())


def co_missing_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rules V04, V05, V07, V08, V10, V17, V22, V23: where an anchor is NULL, its dependents are too."""
    return Q.validate(flights(spark, root), co_missing_rules())


def elapsed_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule V19: air time plus taxi-out plus taxi-in equals the actual elapsed time."""
    return Q.validate(flights(spark, root), [elapsed_sum_rule()])


def cancel_divert_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule V20: no flight is both cancelled and diverted."""
    return Q.validate(flights(spark, root), [cancel_divert_rule()])


def whole_minute_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule V21: departure time and delay hold whole numbers."""
    return Q.validate(flights(spark, root), [whole_minute_rule()])


def anomaly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flights holding zeros where NULLs belong (no landing record, zero air time, delay and taxi-in)."""
    return Q.find_anomalies(flights(spark, root), anomaly_signature())


def cleaned_flights(df: DataFrame) -> DataFrame:
    return Q.drop_anomalies(df, anomaly_signature())


def drop_anomalies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write flights without the anomalous rows and return the written table."""
    out = out or work_dir(spark, "flights_clean")
    cleaned_flights(flights(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def rule_violation_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rows breaking row-level rules, with the rules they break, to a quarantine table."""
    out = out or work_dir(spark, "rule_quarantine")
    Q.violations(flights(spark, root), row_rules()).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """The report on a partial or sample delivery, whose totals cannot match the full ten years: no rule fails the run."""
    return checked_flights(spark, root, fail_on_hard=False)


def checked_flights(spark: SparkSession, root: str, out: str | None = None,
                    expected: Mapping[str, int] | None = None, fail_on_hard: bool = True) -> DataFrame:
    """Run the suite in one scan, write the report, then fail on a broken hard rule."""
    rules = flight_rules(expected)
    out = out or work_dir(spark, "rule_report")
    Q.validate(flights(spark, root), rules).coalesce(1).write.mode("errorifexists").parquet(out)
    report = spark.read.parquet(out)
    if fail_on_hard:
        Q.enforce(report.collect(), rules)
    return report


def _sql_rows(specs: list[tuple[str, str, str, str, str]]) -> str:
    parts = [
        f"SELECT '{rule}' AS rule, '{kind}' AS kind, count(*) FILTER (WHERE {checked}) AS checked, "
        f"count(*) FILTER (WHERE {observed}) AS observed, CAST({expected} AS BIGINT) AS expected FROM flights"
        for rule, kind, checked, observed, expected in specs
    ]
    return "SELECT *, observed = expected AS passed FROM (" + " UNION ALL ".join(parts) + ")"


def _co(anchor: str, others: list[str]) -> tuple[str, str]:
    return f"{anchor} IS NULL", f"{anchor} IS NULL AND (" + " OR ".join(f"{c} IS NOT NULL" for c in others) + ")"


def _impl(premise: str, conclusion: str) -> tuple[str, str]:
    return f"coalesce({premise}, false)", f"coalesce({premise}, false) AND NOT coalesce({conclusion}, false)"


_E = EXPECTED_COUNTS
_COUNT_SPECS = [
    ("V01", "count", "true", "true", _E["V01"]),
    ("V02", "count", "true", "CANCELLED = 1", _E["V02"]),
    ("V13", "count", "true", "CANCELLED = 0 AND DEP_DELAY > 0", _E["V13"]),
    ("V14", "count", "true", "CANCELLED = 0 AND ARR_DELAY > 0", _E["V14"]),
    ("V15", "count", "true", "CANCELLED = 0 AND (DEP_DELAY > 0 OR ARR_DELAY > 0)", _E["V15"]),
    ("V16", "count", "true", "CARRIER_DELAY IS NOT NULL", _E["V16"]),
]
_IMPL_SPECS = [
    ("V03", "implication", *_impl("CANCELLED = 0", "CANCELLATION_CODE IS NULL"), 0),
    ("V06", "implication", *_impl("DEP_TIME IS NULL", "CANCELLED = 1"), 0),
    ("V09", "implication", *_impl("TAXI_OUT IS NULL", "CANCELLED = 1"), 0),
    ("V11", "implication", *_impl("CANCELLED = 1", "TAXI_IN IS NULL"), 0),
    ("V12", "implication", *_impl("TAXI_IN IS NULL AND CANCELLED = 0", "DIVERTED = 1"), 0),
]
_CO_SPECS = [
    ("V04", "co_missing", *_co("DEP_TIME", ["DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME"]), 0),
    ("V05", "co_missing", *_co("DEP_TIME", ["DEP_DELAY"]), 0),
    ("V07", "co_missing", *_co("WHEELS_OFF", ["TAXI_OUT", "WHEELS_ON", "TAXI_IN", "ARR_TIME"]), 0),
    ("V08", "co_missing", *_co("WHEELS_OFF", ["TAXI_OUT"]), 0),
    ("V10", "co_missing", *_co("TAXI_IN", ["WHEELS_ON", "ARR_TIME"]), 0),
    ("V17", "co_missing", *_co("CARRIER_DELAY", ["WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]), 0),
    ("V22", "co_missing", *_co("TAXI_OUT", ["WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME"]), 0),
    ("V23", "co_missing", *_co("TAXI_OUT", ["WHEELS_OFF"]), 0),
]
_SUM_PRESENT = "AIR_TIME IS NOT NULL AND TAXI_IN IS NOT NULL AND TAXI_OUT IS NOT NULL AND ACTUAL_ELAPSED_TIME IS NOT NULL"
_SUM_SPEC = ("V19", "sum", _SUM_PRESENT, f"{_SUM_PRESENT} AND AIR_TIME + TAXI_IN + TAXI_OUT <> ACTUAL_ELAPSED_TIME", 0)
_EXCL_SPEC = ("V20", "exclusive", "true", "CANCELLED = 1 AND DIVERTED = 1", 0)
_INT_SPEC = ("V21", "integral", "DEP_TIME IS NOT NULL OR DEP_DELAY IS NOT NULL",
             "coalesce(DEP_TIME % 1 <> 0, false) OR coalesce(DEP_DELAY % 1 <> 0, false)", 0)
ANOMALY_WHERE_SQL = ("ACTUAL_ELAPSED_TIME IS NULL AND WHEELS_ON IS NULL AND ARR_TIME IS NULL AND AIR_TIME = 0 "
                  "AND ARR_DELAY = 0 AND TAXI_IN = 0 AND CANCELLED = 0")
_ANOMALY_SPEC = ("V18", "anomaly", "true", ANOMALY_WHERE_SQL, EXPECTED_ANOMALIES)

EXPECTED_COUNT_CHECKS_SQL = _sql_rows(_COUNT_SPECS)
IMPLICATION_CHECKS_SQL = _sql_rows(_IMPL_SPECS)
CO_MISSING_CHECKS_SQL = _sql_rows(_CO_SPECS)
ELAPSED_SUM_CHECK_SQL = _sql_rows([_SUM_SPEC])
CANCEL_DIVERT_CHECK_SQL = _sql_rows([_EXCL_SPEC])
WHOLE_MINUTE_CHECK_SQL = _sql_rows([_INT_SPEC])
QUALITY_RULE_REPORT_SQL = _sql_rows(_COUNT_SPECS + _IMPL_SPECS + _CO_SPECS + [_SUM_SPEC, _EXCL_SPEC, _INT_SPEC, _ANOMALY_SPEC])
ANOMALY_ROWS_SQL = f"SELECT * FROM flights WHERE {ANOMALY_WHERE_SQL}"
DROP_ANOMALIES_SQL = f"SELECT * FROM flights WHERE NOT coalesce({ANOMALY_WHERE_SQL}, false)"
_ROW_SPECS = _IMPL_SPECS + _CO_SPECS + [_SUM_SPEC, _EXCL_SPEC, _INT_SPEC]
RULE_VIOLATION_ROWS_SQL = (
    "SELECT * FROM (SELECT *, list_sort(list_filter([" + ", ".join(
        f"CASE WHEN {observed} THEN '{rule}' END" for rule, _, _, observed, _ in _ROW_SPECS)
    + "], lambda x: x IS NOT NULL)) AS rules FROM flights) WHERE len(rules) > 0")
FLIGHT_COLUMN_LIST = ", ".join(FLIGHT_COLUMNS)
