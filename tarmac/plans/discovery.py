"""Quality rules that the data themselves suggest: which missing values and flight states imply one another.

Every row makes a few statements, such as ``ARR_TIME IS NULL`` or ``CANCELLED = 1``.
Rows that make the same ones are counted together in one scan.  There are few such
patterns, however many the rows, and all rules are found from their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS
from tarmac.sources.tables import read_table

#: A premise holds on at least so many of 1000 rows, and its conclusion on so many of 100 of these.
LEAST_ROWS = 1
LEAST_HOLDS = 99


def flight_statements() -> dict[str, Column]:
    """What a flight can state: a missing value in any column, and whether it was cancelled or diverted."""
    missing = {f"{c} IS NULL": F.col(c).isNull() for c in FLIGHT_COLUMNS}
    states = {f"{c} = {v}": F.coalesce(F.col(c) == v, F.lit(False)) for c in ("CANCELLED", "DIVERTED") for v in (0, 1)}
    return dict(sorted((missing | states).items()))


def implications(df: DataFrame, statements: dict[str, Column]) -> DataFrame:
    """Rules (premise, conclusion, premise_rows, holds): where the premise is true, the conclusion nearly always is.

    A premise is one statement or two.  A conclusion that nearly all rows fulfil says
    nothing, and neither do two premises where one is enough.
    """
    names = list(statements)
    made = F.filter(F.array(*[F.when(s, i) for i, s in enumerate(statements.values())]), lambda i: i.isNotNull())
    patterns = df.groupBy(made.alias("made")).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("made", lambda a: F.transform(F.filter("made", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    # The empty premise, true on all rows, gives the totals.
    every = F.array(F.struct(F.lit(-1).alias("a"), F.lit(-1).alias("b")))
    premises = patterns.select(F.explode(F.concat(every, pairs)).alias("if"), "made", "n").groupBy("if").agg(
        F.sum("n").alias("premise_rows"),
        F.array(*[F.sum(F.when(F.array_contains("made", i), F.col("n")).otherwise(0)) for i in range(len(names))]).alias("holds"))
    rules = premises.select("if", "premise_rows", F.posexplode("holds").alias("then", "holds"))
    total = rules.where("if.a = -1").select("then", F.col("premise_rows").alias("rows"), F.col("holds").alias("anyway"))
    found = rules.where("if.a >= 0 AND then != if.a AND then != if.b").join(F.broadcast(total), "then").where(
        (F.col("premise_rows") * 1000 >= F.col("rows") * LEAST_ROWS) & (F.col("holds") * 100 >= F.col("premise_rows") * LEAST_HOLDS)
        & (F.col("anyway") * 100 < F.col("rows") * LEAST_HOLDS))
    single = found.where("if.a = if.b").groupBy("then").agg(F.collect_set("if.a").alias("enough"))
    enough = F.coalesce("enough", F.array().cast("array<int>"))
    found = found.join(F.broadcast(single), "then", "left").where(
        (F.col("if.a") == F.col("if.b")) | ~(F.array_contains(enough, F.col("if.a")) | F.array_contains(enough, F.col("if.b"))))
    name = lambda i: F.get(F.array(*[F.lit(n) for n in names]), i)
    premise = F.when(F.col("if.a") == F.col("if.b"), name(F.col("if.a"))).otherwise(F.concat_ws(" AND ", name(F.col("if.a")), name(F.col("if.b"))))
    return found.select(premise.alias("premise"), name(F.col("then")).alias("conclusion"), "premise_rows", "holds")


def missing_value_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which missing values and flight states imply one another in the flights table."""
    return implications(read_table(spark, root, "flights"), flight_statements())


_STATEMENTS = ", ".join([f"CASE WHEN {c} IS NULL THEN '{c} IS NULL' END" for c in FLIGHT_COLUMNS] + [
    f"CASE WHEN {c} = {v} THEN '{c} = {v}' END" for c in ("CANCELLED", "DIVERTED") for v in (0, 1)])
MISSING_VALUE_RULES_SQL = f"""
WITH made AS (SELECT row_number() OVER () AS id, unnest([{_STATEMENTS}]) AS s FROM flights), true_ AS (SELECT * FROM made WHERE s IS NOT NULL),
premises AS (SELECT id, s AS a, s AS b FROM true_ UNION ALL SELECT x.id, x.s, y.s FROM true_ x JOIN true_ y ON x.id = y.id AND x.s < y.s),
sizes AS (SELECT a, b, count(*) AS premise_rows FROM premises GROUP BY ALL HAVING count(*) >= 0.001 * (SELECT count(*) FROM flights)),
rules AS (
    SELECT a, b, s AS conclusion, premise_rows, count(*) AS holds FROM premises JOIN sizes USING (a, b) JOIN true_ USING (id)
    WHERE s <> a AND s <> b AND s IN (SELECT s FROM true_ GROUP BY s HAVING count(*) < 0.99 * (SELECT count(*) FROM flights))
    GROUP BY ALL HAVING count(*) >= 0.99 * premise_rows
)
SELECT CASE WHEN a = b THEN a ELSE a || ' AND ' || b END AS premise, conclusion, premise_rows, holds FROM rules r
WHERE a = b OR NOT EXISTS (SELECT 1 FROM rules o WHERE o.a = o.b AND o.conclusion = r.conclusion AND o.a IN (r.a, r.b))"""
