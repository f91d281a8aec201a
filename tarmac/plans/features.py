"""The feature tables of the delay model over the training split.

Each job spells out one stage of the model's features as a table: the
category indexes, the one-hot layout, the numeric vectors, their scaling and
the full sparse vector of every training row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.flights import CATEGORICAL_FEATURES, LABEL, NATURAL_KEY, NUMERIC_FEATURES
from tarmac.operators import features as FT
from tarmac.plans.sampling import split_frames

KEEP = NATURAL_KEY + [LABEL]


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The training split of the cohort."""
    return split_frames(spark, root)["train"]


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Values of each categorical feature indexed by descending frequency in the training rows."""
    return FT.index_categories(FT.category_counts(training_rows(spark, root), CATEGORICAL_FEATURES))


def one_hot_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slot and vector position of every category value; the last value of a column has none."""
    return FT.one_hot_slots(category_index(spark, root), CATEGORICAL_FEATURES)


def numeric_vector(spark: SparkSession, root: str) -> DataFrame:
    """The four numeric features of each training row as an array; rows with a missing value dropped."""
    return FT.numeric_vector(training_rows(spark, root), NUMERIC_FEATURES, KEEP)


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric feature arrays divided by each feature's sample deviation, without centring."""
    vectors = numeric_vector(spark, root)
    return FT.scale_features(vectors, FT.feature_deviations(vectors, len(NUMERIC_FEATURES)))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every training row's full vector: one-hot categories, then scaled numerics."""
    train = training_rows(spark, root)
    slots = FT.one_hot_slots(FT.index_categories(FT.category_counts(train, CATEGORICAL_FEATURES)),
                             CATEGORICAL_FEATURES).persist()
    width = FT.slot_width(slots) + len(NUMERIC_FEATURES)
    vectors = FT.numeric_vector(train, NUMERIC_FEATURES, KEEP + CATEGORICAL_FEATURES[1:])
    scaled = FT.scale_features(vectors, FT.feature_deviations(vectors, len(NUMERIC_FEATURES)))
    return FT.sparse_features(scaled, slots, CATEGORICAL_FEATURES, width, len(NUMERIC_FEATURES), KEEP)


def _train_sql() -> str:
    from tarmac.plans.sampling import TRAIN_TEST_SPLIT_SQL
    return f"SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'"


_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM train "
    f"WHERE {c} IS NOT NULL GROUP BY 2" for c in CATEGORICAL_FEATURES)
_INDEX = (f"WITH train AS ({_train_sql()}), c AS ({_COUNTS}) SELECT col_name, value, n, "
          "CAST(row_number() OVER (PARTITION BY col_name ORDER BY n DESC, value) - 1 AS INTEGER) AS idx FROM c")
CATEGORY_INDEX_SQL = f'SELECT col_name AS "column", value, n, idx FROM ({_INDEX})'
_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL_FEATURES))
ONE_HOT_SLOTS_SQL = (
    f"WITH idx AS ({_INDEX}), k AS (SELECT col_name, count(*) AS k, CASE col_name {_ORDER} END AS o "
    "FROM idx GROUP BY col_name), off AS (SELECT col_name, k, "
    "coalesce(sum(k - 1) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM k) "
    'SELECT col_name AS "column", value, idx, CASE WHEN idx < k - 1 THEN idx END AS slot, '
    "CAST(CASE WHEN idx < k - 1 THEN off + idx END AS INTEGER) AS position FROM idx JOIN off USING (col_name)")
_KEEP = ", ".join(KEEP)
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in NUMERIC_FEATURES)
NUMERIC_VECTOR_SQL = (
    f"WITH train AS ({_train_sql()}) SELECT {_KEEP}, "
    f"[{', '.join(f'CAST({c} AS DOUBLE)' for c in NUMERIC_FEATURES)}] AS features FROM train WHERE {_PRESENT}")
SCALED_FEATURES_SQL = (
    f"WITH train AS ({_train_sql()}), v AS (SELECT * FROM train WHERE {_PRESENT}), s AS (SELECT "
    + ", ".join(f"stddev_samp(CAST({c} AS DOUBLE)) AS s{i}" for i, c in enumerate(NUMERIC_FEATURES))
    + f" FROM v) SELECT {_KEEP}, ["
    + ", ".join(f"CASE WHEN s{i} = 0 OR s{i} IS NULL THEN 0.0 ELSE CAST({c} AS DOUBLE) / s{i} END"
                for i, c in enumerate(NUMERIC_FEATURES))
    + "] AS features_scaled FROM v, s")
