"""Hand-written flight rows on which each quality rule breaks on known rows only.

The rows are made up for the test; each models one way a flight ends (cancelled
at the gate, diverted, early, late with causes, ...) or one contradiction.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_SCHEMA
from tarmac.operators import quality as Q
from tarmac.operators.explore import group_stats
from tarmac.plans import quality
from tarmac.plans.profile import takeoff_cohort_of
from tarmac.sources.csv_files import read_csv, read_years

EDGE_ROWS = """\
2009-01-01,XA,1,AAA,BBB,1100,1058.0,-2.0,12.0,1110.0,1210.0,5.0,1220,1215.0,-5.0,0.0,,0.0,80.0,77.0,60.0,400.0,,,,,
2009-01-02,XA,2,AAA,CCC,900,930.0,30.0,20.0,950.0,1130.0,10.0,1100,1140.0,40.0,0.0,,0.0,120.0,130.0,100.0,700.0,0.0,0.0,10.0,0.0,30.0
2010-06-30,XB,9,BBB,AAA,2330,2335.0,5.0,15.0,2350.0,50.0,8.0,50,58.0,8.0,0.0,,0.0,80.0,83.0,60.0,400.0,,,,,
2010-07-01,XB,10,BBB,CCC,700,,,,,,,830,,,1.0,A,0.0,90.0,,,500.0,,,,,
2011-02-03,XC,3,CCC,AAA,700,710.0,10.0,,,,,900,,,1.0,B,0.0,120.0,,,700.0,,,,,
2012-03-04,XB,10,BBB,CCC,700,720.0,20.0,10.0,730.0,,,830,,,0.0,,1.0,90.0,,,500.0,,,,,
2013-04-05,XA,1,AAA,BBB,1100,1100.0,0.0,10.0,1110.0,,0.0,1220,,0.0,0.0,,0.0,80.0,,0.0,400.0,,,,,
2018-12-31,XD,4,DDD,AAA,1100,1100.0,0.0,10.0,1110.0,1210.0,10.0,1220.0,1220.0,0.0,0.0,,0.0,80.0,80.0,60.0,400.0,,,,,
2014-05-06,XA,2,AAA,CCC,900,900.0,0.5,20.0,920.0,1100.0,10.0,1100,1110.0,10.0,0.0,,0.0,120.0,999.0,100.0,700.0,,,,,
2015-05-06,XC,3,CCC,AAA,700,710.0,10.0,10.0,720.0,850.0,5.0,900,855.0,,1.0,C,1.0,120.0,,,700.0,,,,,
2016-05-06,XE,5,EEE,AAA,700,,5.0,,715.0,850.0,,900,855.0,,0.0,A,0.0,120.0,,,700.0,,3.0,,,
2017-05-06,XE,5,EEE,AAA,700,700.0,0.0,10.0,,850.0,5.0,900,855.0,-5.0,0.0,,0.0,120.0,115.0,100.0,700.0,,,,,
"""

HEADER = ",".join(f.name for f in FLIGHT_SCHEMA.fields)

# Row number (1-based) -> rules it breaks.
EXPECTED_BREAKS = {
    9: ["V19", "V21"],
    10: ["V11", "V20"],
    11: ["V03", "V04", "V05", "V06", "V09", "V10", "V12", "V17", "V22", "V23"],
    12: ["V07", "V08"],
}


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    path = folder / "edge.csv"
    path.write_text(HEADER + "\n" + EDGE_ROWS)
    df = read_csv(spark, str(path), FLIGHT_SCHEMA)
    numbered = [(i + 1, line) for i, line in enumerate(EDGE_ROWS.strip().splitlines())]
    # One small file is read by one task in file order, so the id numbers the rows from 1.
    return df.withColumn("row", F.monotonically_increasing_id() + 1).cache(), numbered


def test_integer_written_as_float_reads_as_null(edge):
    df, _ = edge
    row8 = df.where(F.col("OP_CARRIER") == "XD").collect()[0]
    assert row8["CRS_ARR_TIME"] is None
    assert row8["CRS_DEP_TIME"] == 1100


def test_each_rule_breaks_on_the_expected_rows(edge):
    df, _ = edge
    broken = {r["row"]: r["rules"] for r in Q.violations(df, quality.row_rules()).select("row", "rules").collect()}
    assert broken == EXPECTED_BREAKS


def test_report_counts_match_the_rows(edge):
    df, _ = edge
    report = {r["rule"]: r for r in Q.validate(df, quality.flight_rules()).collect()}
    assert len(report) == 23
    for rule, row in report.items():
        if row["kind"] in ("count", "anomaly"):
            continue
        assert row["observed"] == sum(rule in v for v in EXPECTED_BREAKS.values()), rule
    assert report["V18"]["observed"] == 1
    assert report["V01"]["observed"] == 12 and report["V02"]["observed"] == 3


def test_cohort_keeps_normal_flights_and_the_anomaly(edge):
    df, _ = edge
    kept = sorted(r["row"] for r in takeoff_cohort_of(df).select("row").collect())
    assert kept == [1, 2, 3, 7, 9, 12]


def test_group_stats_keep_all_null_and_single_value_groups(edge):
    df, _ = edge
    stats = {r["OP_CARRIER"]: r for r in group_stats(df, "OP_CARRIER", "ARR_DELAY").collect()}
    assert stats["XC"]["n"] == 0 and stats["XC"]["mean"] is None and stats["XC"]["stddev"] is None
    for carrier in ("XB", "XD", "XE"):
        assert stats[carrier]["n"] == 1 and stats[carrier]["stddev"] is None
    assert stats["XA"]["n"] == 4


def test_zero_cause_lookup_finds_the_one_row(edge):
    df, _ = edge
    hits = df.where(F.col("CARRIER_DELAY") == 0).select("OP_CARRIER_FL_NUM").collect()
    assert [h[0] for h in hits] == [2]


def test_anomaly_removal_keeps_unknown_signatures(edge):
    df, _ = edge
    assert Q.find_anomalies(df, quality.anomaly_signature()).count() == 1
    assert Q.drop_anomalies(df, quality.anomaly_signature()).count() == 11


def test_hard_rules_fail_the_run_after_reporting(edge):
    df, _ = edge
    rules = quality.flight_rules()
    rows = Q.validate(df, rules).collect()
    with pytest.raises(Q.RuleFailure):
        Q.enforce(rows, rules)
    Q.enforce(Q.validate(df, quality.flight_rules({"V01": 12, "V02": 3})).collect(),
              quality.flight_rules({"V01": 12, "V02": 3}))


def test_yearly_files_round_trip(spark, edge, tmp_path):
    df, _ = edge
    base = df.drop("row")
    lines = EDGE_ROWS.strip().splitlines()
    for year in range(2009, 2019):
        chosen = [ln for ln in lines if ln.startswith(str(year))]
        (tmp_path / f"{year}.csv").write_text(HEADER + "\n" + "\n".join(chosen) + ("\n" if chosen else ""))
    loaded = read_years(spark, str(tmp_path), FLIGHT_SCHEMA)
    assert loaded.columns == base.columns + ["year"]
    assert loaded.drop("year").exceptAll(base).count() == 0 and base.exceptAll(loaded.drop("year")).count() == 0
    two = read_years(spark, str(tmp_path), FLIGHT_SCHEMA, years=[2010, 2012])
    assert sorted(r["year"] for r in two.select("year").collect()) == [2010, 2010, 2012]


def test_report_is_written_before_the_run_fails(spark, small, scratch):
    out = f"{scratch}/report"
    with pytest.raises(Q.RuleFailure):
        quality.checked_flights(spark, small, out=out)
    written = {r["rule"]: r["passed"] for r in spark.read.parquet(out).collect()}
    assert len(written) == 23 and written["V01"] is False
