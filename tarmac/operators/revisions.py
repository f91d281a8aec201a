"""Late corrections of keyed records: pick the latest, merge, expose ties.

A revision carries the full corrected record plus ``revised_at`` (when the
source revised it) and ``revision_id`` (arrival order).  The latest revision
of a key has the greatest ``revised_at``; ``revision_id`` only breaks ties, so
an older revision that arrives late never wins.

``latest`` is a ``max`` over a struct ordered (revised_at, revision_id, ...):
an ordinary aggregate with map-side combining, so a key revised very often
costs no shuffle beyond one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.key_filter import may_match

def latest(revisions: DataFrame, key: Sequence[str], order: Sequence[str] = ("revised_at", "revision_id"),
           cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the revision greatest by ``order``, with ``order`` and ``cols``."""
    key = list(key)
    cols = [c for c in (cols or revisions.columns) if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])).alias("_best")
    picked = revisions.groupBy(*key).agg(best)
    return picked.select(*key, *[F.col(f"_best.{c}").alias(c) for c in [*order, *cols]])


def merge(base: DataFrame, latest_rows: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``base`` rows whose key has no revision, unchanged, plus one row per revised key.

    The anti join shuffles both sides on the key (or broadcasts the revision
    side when adaptive execution finds it small); merging the same revisions
    again gives the same result.
    """
    kept = base.join(latest_rows.select(*key), list(key), "left_anti")
    return kept.select(*cols).unionByName(latest_rows.select(*cols))


def changes(base: DataFrame, latest_rows: DataFrame, key: Sequence[str], cols: Sequence[str],
            no_mean: Sequence[str] = ()) -> DataFrame:
    """What merging ``latest_rows`` would change in ``base``, one row per column of ``cols``.

    Each ``base`` row whose key has a revision is compared with it.  Numbers also
    get the mean of new minus old value, but for the columns in ``no_mean``.
    All columns are counted in one aggregate after one join, which gets only the
    rows of ``base`` that may have a revision.
    """
    base = may_match(base, latest_rows, key, "_may_match").where("_may_match")
    old = base.select(*key, F.struct(*cols).alias("old"))
    pairs = old.join(latest_rows.select(*key, F.struct(*cols).alias("new")), list(key))
    aggs = [F.count(F.lit(1)).alias("compared")]
    for i, c in enumerate(cols):
        before, after = F.col(f"old.{c}"), F.col(f"new.{c}")
        number = base.schema[c].dataType.typeName() != "string" and c not in no_mean
        mean = F.avg(after.cast("double") - before.cast("double")) if number else F.lit(None).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
            F.count_if(before.isNotNull() & after.isNull()).alias("cleared"),
            F.count_if(before != after).alias("changed"),
            mean.alias("mean_change"),
        ).alias(f"c{i}"))
    wide = pairs.agg(*aggs).select("compared", F.explode(F.array(*[f"c{i}" for i in range(len(cols))])).alias("c"))
    return wide.select("c.column_name", "compared", "c.filled", "c.cleared", "c.changed", "c.mean_change")


def conflicts(revisions: DataFrame, key: Sequence[str], cols: Sequence[str],
              at: str = "revised_at") -> DataFrame:
    """Keys whose revisions at their latest ``at`` disagree in content.

    Two aggregations and no join: per (key, time) the number of revisions and
    of distinct contents (NULL equal to NULL), then per key the entry of its
    greatest time.  Exact re-deliveries count as revisions but not as versions.
    """
    key = list(key)
    content = [c for c in cols if c not in key]
    per_time = revisions.groupBy(*key, at).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct(F.struct(*content)).alias("versions"),
    )
    newest = per_time.groupBy(*key).agg(F.max(F.struct(at, "revisions", "versions")).alias("_n"))
    out = newest.select(*key, F.col(f"_n.{at}").alias(at), "_n.revisions", "_n.versions")
    return out.where(F.col("versions") > 1)
