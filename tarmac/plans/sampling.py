"""Samples, the train/test split, the small training set and exploration over samples.

Draws are keyed on the flight's natural key (see ``keyed_uniform``): the
split uses purpose 'split', the small training set 'subsample', folds 'fold'
and exploration samples 'sample', so no two draws are correlated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    DENSITY_WIDTHS,
    EXPLORATION_SEEDS,
    FLIGHT_COLUMNS,
    LABEL,
    LABEL_WIDTH,
    NATURAL_KEY,
    NUMERIC_FEATURES,
    SAMPLE_FRACTION,
    SEED,
    TOY_FRACTION,
    TRAIN_FRACTION,
)
from tarmac.operators import explore as X
from tarmac.operators import sampling as S
from tarmac.plans.profile import takeoff_cohort_of
from tarmac.sources.tables import read_table


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def split_of(cohort: DataFrame, seed: int = SEED) -> DataFrame:
    return S.keyed_split(cohort, TRAIN_FRACTION, seed, NATURAL_KEY, purpose="split")


def toy_of(train: DataFrame, seed: int = SEED) -> DataFrame:
    return S.keyed_sample(train, TOY_FRACTION, seed, NATURAL_KEY, purpose="subsample")


def split_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The cohort's train and test splits and the small training set (toy)."""
    split = split_of(takeoff_cohort_of(flights(spark, root)))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return {"train": train, "test": test, "toy": toy_of(train)}


def bernoulli_sample(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 5% Bernoulli sample of flights; which rows depends on the partitioning."""
    return S.bernoulli(flights(spark, root), SAMPLE_FRACTION, SEED)


def keyed_sample(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 5% sample chosen by a hash of each flight's natural key."""
    return S.keyed_sample(flights(spark, root), SAMPLE_FRACTION, SEED, NATURAL_KEY, purpose="sample")


def pair_samples(spark: SparkSession, root: str) -> DataFrame:
    """Six keyed 5% samples of the numeric features and the label, in one scan."""
    return S.multi_sample(flights(spark, root), NUMERIC_FEATURES + [LABEL], EXPLORATION_SEEDS,
                          SAMPLE_FRACTION, NATURAL_KEY, purpose="sample")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The cohort labelled train or test by a keyed 80/20 draw."""
    return split_of(takeoff_cohort_of(flights(spark, root)))


def toy_sample(spark: SparkSession, root: str) -> DataFrame:
    """The small training set: a keyed 10% subsample of the training split."""
    return split_frames(spark, root)["toy"]


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows in train, test and toy from one scan: each row is tagged with its sets."""
    split = train_test_split(spark, root)
    toy = S.draw(split, "subsample", SEED, NATURAL_KEY) < F.lit(TOY_FRACTION)
    tags = F.when(F.col("split") == "train",
                  F.when(toy, F.array(F.lit("train"), F.lit("toy"))).otherwise(F.array(F.lit("train")))
                  ).otherwise(F.array(F.lit("test")))
    counts = split.select(F.explode(tags).alias("split")).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([("train",), ("test",), ("toy",)], "split string")
    return F.broadcast(names).join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def pair_density(spark: SparkSession, root: str) -> DataFrame:
    """2-D histogram of each numeric feature against arrival delay."""
    return X.pair_density(flights(spark, root), DENSITY_WIDTHS, LABEL, LABEL_WIDTH)


def feature_association(spark: SparkSession, root: str) -> DataFrame:
    """Correlation, slope and intercept of each numeric feature against arrival delay."""
    return X.association(flights(spark, root), NUMERIC_FEATURES, LABEL)


def sampled_feature_association(spark: SparkSession, root: str) -> DataFrame:
    """Association per seed and feature over the six keyed samples, one aggregation."""
    return X.association(pair_samples(spark, root), NUMERIC_FEATURES, LABEL, by=["seed"])


def _u(purpose: str, seed: int) -> str:
    text = (f"concat_ws(':', '{purpose}', '{seed}', strftime(FL_DATE AT TIME ZONE 'UTC', '%Y-%m-%d'), OP_CARRIER, "
            "CAST(OP_CARRIER_FL_NUM AS VARCHAR), ORIGIN, DEST, CAST(CRS_DEP_TIME AS VARCHAR))")
    return f"(CAST(concat('0x', substr(md5({text}), 1, 8)) AS BIGINT) / 4294967296.0)"


_COHORT = ("SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, DEP_TIME, DEP_DELAY, "
           "TAXI_OUT, WHEELS_OFF, CRS_ARR_TIME, ARR_DELAY, CANCELLED, CANCELLATION_CODE, DIVERTED, "
           "CRS_ELAPSED_TIME, DISTANCE, CAST(year(FL_DATE AT TIME ZONE 'UTC') AS INTEGER) AS year FROM flights "
           "WHERE CANCELLED = 0 AND DIVERTED = 0 AND CRS_ARR_TIME IS NOT NULL AND ARR_DELAY IS NOT NULL "
           "AND DEP_DELAY IS NOT NULL")

KEYED_SAMPLE_SQL = f"SELECT {', '.join(FLIGHT_COLUMNS)} FROM flights WHERE {_u('sample', SEED)} < {SAMPLE_FRACTION}"
PAIR_SAMPLES_SQL = " UNION ALL ".join(
    f"SELECT CAST({s} AS INTEGER) AS seed, TAXI_OUT, DEP_DELAY, CRS_ELAPSED_TIME, DISTANCE, ARR_DELAY "
    f"FROM flights WHERE {_u('sample', s)} < {SAMPLE_FRACTION}" for s in EXPLORATION_SEEDS)
TRAIN_TEST_SPLIT_SQL = (f"SELECT *, CASE WHEN {_u('split', SEED)} < {TRAIN_FRACTION} THEN 'train' ELSE 'test' END "
                        f"AS split FROM ({_COHORT})")
TOY_SAMPLE_SQL = (f"SELECT * FROM ({_COHORT}) WHERE {_u('split', SEED)} < {TRAIN_FRACTION} "
                  f"AND {_u('subsample', SEED)} < {TOY_FRACTION}")
SPLIT_SIZES_SQL = (
    f"WITH s AS ({TRAIN_TEST_SPLIT_SQL}) "
    "SELECT 'train' AS split, count(*) FILTER (WHERE split = 'train') AS rows FROM s "
    "UNION ALL SELECT 'test', count(*) FILTER (WHERE split = 'test') FROM s "
    f"UNION ALL SELECT 'toy', count(*) FILTER (WHERE split = 'train' AND {_u('subsample', SEED)} < {TOY_FRACTION}) FROM s")
PAIR_DENSITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(floor(CAST({c} AS DOUBLE) / {w}) AS BIGINT) AS x_bin, "
    f"CAST(floor(CAST(ARR_DELAY AS DOUBLE) / {LABEL_WIDTH}) AS BIGINT) AS y_bin, count(*) AS n "
    f"FROM flights WHERE {c} IS NOT NULL AND ARR_DELAY IS NOT NULL GROUP BY 1, 2, 3"
    for c, w in DENSITY_WIDTHS.items())


def _assoc(c: str, source: str, by: str = "") -> str:
    x, y = f"CAST({c} AS DOUBLE)", "CAST(ARR_DELAY AS DOUBLE)"
    sel = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return (f"SELECT {sel}'{c}' AS feature, regr_count({y}, {x}) AS n, "
            f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / "
            f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr, "
            f"CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END AS slope, "
            f"CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_avgy({y}, {x}) - regr_sxy({y}, {x}) / regr_sxx({y}, {x}) "
            f"* regr_avgx({y}, {x}) END AS intercept FROM {source}{group}")


FEATURE_ASSOCIATION_SQL = " UNION ALL ".join(_assoc(c, "flights") for c in NUMERIC_FEATURES)
SAMPLED_FEATURE_ASSOCIATION_SQL = " UNION ALL ".join(
    _assoc(c, f"({PAIR_SAMPLES_SQL})", by="seed") for c in NUMERIC_FEATURES)
