"""Feature tables as DataFrames: category indexes, one-hot layout, numeric vectors.

These spell out, as inspectable tables, what the MLlib feature stages of the
delay model compute:

* ``category_counts`` / ``index_categories``: values of each categorical column
  (as text) numbered by descending frequency, ties by value, like
  ``StringIndexer(stringOrderType="frequencyDesc")``;
* ``one_hot_slots``: k values give k - 1 slots, the last value encodes as all
  zeros, blocks concatenated in column order, like ``OneHotEncoder(dropLast=True)``;
* ``numeric_vector`` / ``scale_features``: present numerics as an array,
  divided by each feature's sample deviation without centring, like
  ``StandardScaler(withMean=False, withStd=True)``;
* ``sparse_features``: the final vector as (width, positions, values).

Counting is one aggregation over one scan for all columns; ranks come from
``rank_rows``.  Only model-sized state (per-feature deviations, per-column
value counts) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import rank_rows


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and value (as text): n, the rows holding it.  NULLs are ignored."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("cell")
    return (df.select(cells).where(F.col("cell.value").isNotNull())
            .groupBy(F.col("cell.column").alias("column"), F.col("cell.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def index_categories(counts: DataFrame) -> DataFrame:
    """idx from 0 per column, by n descending then value ascending."""
    ranked = rank_rows(counts, [F.col("n").desc(), F.col("value").asc()], rank_col="idx", within=["column"])
    return ranked.withColumn("idx", F.col("idx") - 1).select("column", "value", "n", "idx")


def one_hot_slots(index: DataFrame, cols: Sequence[str]) -> DataFrame:
    """slot (NULL for the last value of a column) and its position in the full vector."""
    sizes = {r["column"]: r["k"] for r in index.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    offsets, start = {}, 0
    for c in cols:
        offsets[c] = start
        start += max(sizes.get(c, 0) - 1, 0)
    size_col = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(sizes.get(c, 0)))])
    offset_col = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(offsets[c]))])
    k = size_col[F.col("column")]
    slot = F.when(F.col("idx") < k - 1, F.col("idx"))
    return index.select(
        "column", "value", "idx",
        slot.cast("int").alias("slot"),
        (offset_col[F.col("column")] + slot).cast("int").alias("position"),
    )


def slot_width(slots: DataFrame) -> int:
    """Number of one-hot slots over all columns."""
    return slots.where(F.col("slot").isNotNull()).count()


def numeric_vector(df: DataFrame, cols: Sequence[str], keep: Sequence[str], name: str = "features") -> DataFrame:
    """Rows with every numeric present and not NaN, with the numerics as array<double>."""
    present = F.lit(True)
    for c in cols:
        x = F.col(c).cast("double")
        present = present & x.isNotNull() & ~F.isnan(x)
    return df.where(present).select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias(name))


def feature_deviations(vectors: DataFrame, n_features: int, name: str = "features") -> list[float]:
    """Sample standard deviation of each element, computed in one aggregation."""
    row = vectors.agg(*[F.stddev_samp(F.col(name)[i]).alias(f"s{i}") for i in range(n_features)]).collect()[0]
    return [float(row[f"s{i}"] or 0.0) for i in range(n_features)]


def scale_features(vectors: DataFrame, deviations: Sequence[float], name: str = "features",
                   out: str = "features_scaled") -> DataFrame:
    """Divide element j by deviation j (0 where the deviation is 0); no centring."""
    scaled = F.array(*[
        (F.col(name)[i] / F.lit(s)) if s != 0 else F.lit(0.0) for i, s in enumerate(deviations)
    ])
    return vectors.withColumn(out, scaled).drop(name)


def sparse_features(scaled: DataFrame, slots: DataFrame, cols: Sequence[str], width: int, n_numeric: int,
                    keep: Sequence[str], scaled_col: str = "features_scaled") -> DataFrame:
    """width, positions and values of the non-zero entries of the full vector.

    Category blocks come first in column order, then the ``n_numeric`` scaled
    numerics, so positions are ascending.

    Each categorical column is joined with its slot positions (a table with
    one row per distinct value; adaptive execution broadcasts it when small).
    """
    out = scaled
    for c in cols:
        pos = slots.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"),
                                                        F.col("position").alias(f"_p_{c}"))
        out = out.join(pos, F.col(c).cast("string") == F.col(f"_v_{c}"), "left")
    numeric_pos = [F.lit(width - n_numeric + i) for i in range(n_numeric)]
    entries = F.array(
        *[F.struct(F.col(f"_p_{c}").alias("p"), F.lit(1.0).alias("v")) for c in cols],
        *[F.struct(p.alias("p"), F.col(scaled_col)[i].alias("v")) for i, p in enumerate(numeric_pos)],
    )
    nonzero = F.filter(entries, lambda e: e["p"].isNotNull() & (e["v"] != 0))
    return out.select(
        *keep,
        F.lit(width).cast("int").alias("width"),
        F.transform(nonzero, lambda e: e["p"].cast("int")).alias("positions"),
        F.transform(nonzero, lambda e: e["v"]).alias("values"),
    )
