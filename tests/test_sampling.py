"""Keyed draws: reproducible under any partitioning, disjoint and exhaustive splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.flights import NATURAL_KEY
from tarmac.operators import sampling as S
from tarmac.plans import sampling


def test_keyed_sample_ignores_partitioning(spark, small):
    df = spark.read.parquet(f"{small}/flights.parquet")
    a = S.keyed_sample(df, 0.05, 42, NATURAL_KEY)
    b = S.keyed_sample(df.repartition(7, "ORIGIN"), 0.05, 42, NATURAL_KEY)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_rows_sharing_a_key_stay_together(spark, odd):
    df = sampling.train_test_split(spark, odd)
    per_key = df.groupBy(*NATURAL_KEY).agg(F.countDistinct("split").alias("k"))
    assert per_key.where(F.col("k") > 1).count() == 0


def test_split_is_disjoint_and_exhaustive(spark, small):
    frames = sampling.split_frames(spark, small)
    cohort = sampling.takeoff_cohort_of(spark.read.parquet(f"{small}/flights.parquet"))
    assert frames["train"].count() + frames["test"].count() == cohort.count()
    assert frames["toy"].exceptAll(frames["train"]).count() == 0
    sizes = {r["split"]: r["rows"] for r in sampling.split_sizes(spark, small).collect()}
    assert sizes == {"train": frames["train"].count(), "test": frames["test"].count(),
                     "toy": frames["toy"].count()}


def test_split_sizes_report_zero_for_empty_sets(spark, small):
    empty = spark.read.parquet(f"{small}/flights.parquet").limit(0)
    sizes = {r["split"]: r["rows"] for r in S.split_sizes({"train": empty, "test": empty}).collect()}
    assert sizes == {"train": 0, "test": 0}


def test_bernoulli_sample_size_is_within_bounds(spark, medium):
    df = spark.read.parquet(f"{medium}/flights.parquet")
    n, k = df.count(), sampling.bernoulli_sample(spark, medium).count()
    assert abs(k - 0.05 * n) <= 5 * (0.0475 * n) ** 0.5 + 1


def test_pair_samples_equal_separate_samples(spark, small):
    together = sampling.pair_samples(spark, small)
    df = spark.read.parquet(f"{small}/flights.parquet")
    for seed in (42, 111):
        one = S.keyed_sample(df, 0.05, seed, NATURAL_KEY).select(
            "TAXI_OUT", "DEP_DELAY", "CRS_ELAPSED_TIME", "DISTANCE", "ARR_DELAY")
        mine = together.where(F.col("seed") == seed).drop("seed")
        assert mine.exceptAll(one).count() == 0 and one.exceptAll(mine).count() == 0


def test_random_split_is_disjoint_and_exhaustive(spark, small):
    df = spark.read.parquet(f"{small}/flights.parquet").withColumn("id", F.monotonically_increasing_id()).cache()
    a, b = S.random_split(df, [0.8, 0.2], 42)
    ids_a = {r["id"] for r in a.select("id").collect()}
    ids_b = {r["id"] for r in b.select("id").collect()}
    assert not ids_a & ids_b
    assert ids_a | ids_b == {r["id"] for r in df.select("id").collect()}
    df.unpersist()


def test_pair_density_per_seed_sums_to_the_samples(spark, small):
    from tarmac.flights import DENSITY_WIDTHS
    from tarmac.operators.explore import pair_density
    samples = sampling.pair_samples(spark, small)
    per_seed = pair_density(samples, DENSITY_WIDTHS, "ARR_DELAY", 10.0, by=["seed"])
    got = {(r["seed"], r["feature"]): r["n"] for r in per_seed.groupBy("seed", "feature").agg(F.sum("n").alias("n")).collect()}
    for (seed, feature), n in got.items():
        want = samples.where((F.col("seed") == seed) & F.col(feature).isNotNull() & F.col("ARR_DELAY").isNotNull()).count()
        assert n == want
