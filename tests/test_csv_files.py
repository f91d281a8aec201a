"""Yearly CSV files: a folder loaded incrementally, each file exactly once."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_SCHEMA
from tarmac.plans.delivery import yearly_files_load
from tarmac.sources.csv_files import read_csv, stream_csv_folder, union_all

from .test_edge_rows import EDGE_ROWS, HEADER


def test_folder_load_takes_each_file_once(spark, scratch):
    folder, table, ckpt = f"{scratch}/in", f"{scratch}/flights", f"{scratch}/ckpt"
    import os
    os.makedirs(folder)
    lines = EDGE_ROWS.strip().splitlines()
    batches = [lines[:4], lines[4:9], lines[9:]]
    for i, chunk in enumerate(batches):
        with open(f"{folder}/part{i}.csv", "w") as fh:
            fh.write(HEADER + "\n" + "\n".join(chunk) + "\n")
        # Started again after every new file, as after a stop.
        stream_csv_folder(spark, folder, FLIGHT_SCHEMA, table, ckpt)
    loaded = spark.read.parquet(table)
    expected = read_csv(spark, folder, FLIGHT_SCHEMA)
    assert loaded.count() == len(lines)
    cols = expected.columns
    assert loaded.select(*cols).exceptAll(expected).count() == 0
    assert sorted(r["year"] for r in loaded.select("year").collect()) == sorted(
        r["y"] for r in expected.select(F.year("FL_DATE").alias("y")).collect())


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    assert union_all([a, a, a]).count() == 6


def test_yearly_files_are_loaded_once_and_keep_their_text(spark, scratch):
    # Made-up carrier codes with everything that CSV has to quote.
    codes = [" AA ", 'a,"b"', "x\ny", "x\r\ny", "\\", '"', "#1", ""]
    days = [datetime.datetime(2010 + i % 3, 5, 1, tzinfo=datetime.timezone.utc) for i in range(len(codes))]
    rows = spark.createDataFrame(
        [(d, c, *[None] * 25) for d, c in zip(days, codes)], FLIGHT_SCHEMA)
    for year in (2010, 2011, 2012):
        rows.where(F.year("FL_DATE") == year).toPandas().to_csv(
            f"{scratch}/{year}.csv", index=False, date_format="%Y-%m-%d", lineterminator="\n")
    some = yearly_files_load(spark, scratch, years=[2011], out=f"{scratch}/load")
    assert {r.year for r in some.collect()} == {2011}
    for _ in range(2):
        loaded = yearly_files_load(spark, scratch, out=f"{scratch}/load").collect()
        assert sorted((r.year, r.OP_CARRIER or "") for r in loaded) == sorted((d.year, c) for d, c in zip(days, codes))
        assert sum(r.OP_CARRIER is None for r in loaded) == 1
