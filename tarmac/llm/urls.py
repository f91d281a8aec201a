"""Filtering URLs by rules and by how their characters run.

Rules name a host, with its subdomains, and the beginning of a path.  URLs that
a rule allows or blocks are the examples from which two character models are
learned, one of accepted and one of rejected URLs.  Each predicts a character
from the two before it, and leans on shorter contexts where it has seen few
examples.  URLs that no rule fits are judged by the difference of both models'
log-likelihoods per character, against a limit calibrated on the examples.

Rules say nothing of other sites by their own words.  So what a rule matched, the end
of the host and the beginning of the path, is left out of its examples, and what
remains must tell them apart: where the best limit does not sort at least
``LEAST_GAIN`` more of one kind than of the other to its side, nothing is blocked.

Characters fall into a small alphabet, so both models together are one array of
fixed length, whatever the number of URLs.  A NULL or empty URL has no
characters and scores 0.  If one kind of example is missing, nothing is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import filled, let

#: Digits count as one character; what is not listed counts as another.
LETTERS = "abcdefghijklmnopqrstuvwxyz0-._/:?=&#%"
SYMBOLS = len(LETTERS) + 1
LEAST_GAIN = 0.5


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the beginning of a path, such as ``example.com/en/``."""

    site: str
    allow: bool

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host):]


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (site, allow); NULL if none does."""
    fits = F.lit(None).cast("struct<site:string,allow:boolean>")
    for r in sorted(rules, key=lambda r: len(r.site)):
        here = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        fits = F.when(here, F.struct(F.lit(r.site).alias("site"), F.lit(r.allow).alias("allow"))).otherwise(fits)
    return fits


def telling(url: Column, host: Column, path: Column, fit: Column) -> Column:
    """The URL without its scheme and without what the rule ``fit`` matched, host and path on lines of their own."""
    site = F.coalesce(fit["site"], F.lit(""))
    matched = F.substring_index(site, "/", 1)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*[^?#]*(.*)", 1)
    return F.concat(F.left(host, F.length(host) - F.length(matched)), F.lit("\n"),
                    F.substring(path, F.length(site) - F.length(matched) + 1, F.length(path)), rest)


def grams(url: Column) -> Column:
    """For each character, the number of the triple that it ends; the URL begins after two unlisted characters."""
    plain = F.regexp_replace(F.lower(url), "[0-9]", "0")
    codes = F.filter(F.split(plain, ""), lambda ch: ch != "")
    codes = F.transform(codes, lambda ch: F.instr(F.lit(LETTERS), ch))
    before = lambda x, i: F.coalesce(F.get(x, i), F.lit(0))
    return let(codes, lambda x: F.transform(
        x, lambda c, i: (before(x, i - 2) * SYMBOLS + before(x, i - 1)) * SYMBOLS + c))


def character_model(examples: DataFrame, smoothing: float = 4.0) -> list[float]:
    """For each of the SYMBOLS^3 triples, log p(accepted) - log p(rejected) of its last character.

    ``examples`` has ``grams`` and ``allow``.
    """
    sums = [F.sum(F.when(F.col("allow") == kind, 1).otherwise(0)).alias(name) for kind, name in ((True, "yes"), (False, "no"))]
    seen = examples.select("allow", F.explode("grams").alias("gram")).groupBy("gram").agg(*sums)
    every = examples.sparkSession.range(SYMBOLS**3).withColumnRenamed("id", "gram")
    row = every.join(seen, "gram", "left").fillna(0).select(
        "*", (F.col("gram") % SYMBOLS).alias("c"), (F.col("gram") % SYMBOLS**2).alias("bc"),
        F.expr(f"gram div {SYMBOLS}").alias("ab"), F.expr(f"(gram div {SYMBOLS}) % {SYMBOLS}").alias("b"))
    ratio = F.lit(0.0)
    for kind, sign in (("yes", 1), ("no", -1)):
        count = lambda *by: F.sum(kind).over(Window.partitionBy(*by))
        p = (count("c") + 1) / (count() + SYMBOLS)
        p = (count("bc") + smoothing * p) / (count("b") + smoothing)
        p = (F.col(kind) + smoothing * p) / (count("ab") + smoothing)
        ratio = ratio + sign * F.log(p)
    ordered = F.sort_array(F.collect_list(F.struct("gram", "ratio")))
    return row.withColumn("ratio", ratio).agg(F.transform(ordered, lambda x: x["ratio"])).first()[0]


def scored(rows: DataFrame, ratios: list[float]) -> DataFrame:
    """``rows`` with ``score``, the mean log-likelihood ratio per character; above 0 the accepted URLs are likelier."""
    # One constant text that the optimiser turns into an array once, instead of a literal for each number.
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda acc, g: acc + F.get(table, g))
    return rows.withColumn("score", F.when(F.size("grams") == 0, 0.0).otherwise(total / F.size("grams")))


def calibrated(examples: DataFrame) -> float:
    """The limit that tells examples apart best: the greatest sum of both kinds' shares on their own side.

    Scores are counted in steps of 0.01, so the search works on a few hundred rows.
    """
    steps = examples.groupBy(F.round("score", 2).alias("score")).agg(
        F.sum(F.col("allow").cast("int")).alias("yes"), F.sum((~F.col("allow")).cast("int")).alias("no"))
    upto = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    share = lambda kind: F.try_divide(F.coalesce(F.sum(kind).over(upto), F.lit(0)), F.sum(kind).over(Window.partitionBy()))
    # Halfway to the next lower score, so that a clear gap is split evenly.
    limit = (F.col("score") + F.coalesce(F.lag("score").over(Window.orderBy("score")), F.col("score") - 0.01)) / 2
    best = steps.select(limit.alias("limit"), (share("no") - share("yes")).alias("gain")).where(F.col("gain") >= LEAST_GAIN).agg(
        F.max(F.struct("gain", -F.abs("limit"), "limit"))["limit"]).first()[0]
    return float("-inf") if best is None else best


def judged(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, score and ``verdict``, allow or block."""
    body = filled(url)
    rows = pages.drop("host", "path", "rule", "score", "verdict", "_fit", "grams")
    rows = rows.withColumns({"host": host_of(body), "path": path_of(body)})
    rows = rows.withColumn("_fit", fitting(rules, F.col("host"), F.col("path")))
    rows = rows.withColumn("grams", grams(telling(body, F.col("host"), F.col("path"), F.col("_fit"))))
    examples = rows.where(F.col("_fit").isNotNull()).select(F.col("_fit.allow").alias("allow"), "grams")
    model = character_model(examples)
    limit = calibrated(scored(examples, model))
    rows = scored(rows, model)
    allow = F.coalesce(F.col("_fit.allow"), F.col("score") >= F.lit(limit))
    return rows.withColumns({"rule": F.col("_fit.site"), "verdict": F.when(allow, "allow").otherwise("block")}).drop("_fit", "grams")


def held_out(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> dict[str, float]:
    """For each rule, the share of its URLs that the other rules' examples judge as it does."""
    body = filled(url)
    out = {}
    for rule in rules:
        own = fitting(rules, host_of(body), path_of(body))["site"].eqNullSafe(F.lit(rule.site))
        rows = judged(pages.select(body.alias("url"), own.alias("own")), tuple(r for r in rules if r != rule))
        right = F.col("verdict") == F.lit("allow" if rule.allow else "block")
        share = rows.where("own AND rule IS NULL").agg(F.avg(right.cast("double"))).first()[0]
        if share is not None:
            out[rule.site] = share
    return out
