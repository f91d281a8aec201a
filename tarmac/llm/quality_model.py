"""A quality classifier made of sparse rules.

A small forest is grown on statistics of labelled texts.  Each path from a root
is a rule, a conjunction of limits such as ``symbols > 0.2 AND words <= 300``.
A logistic regression with an L1 penalty weighs the rules and drops most of
them.  The rest is compiled into one column expression, so that scoring a corpus
needs no model in the tasks and no Python.

The fit sees at most ``MOST_EXAMPLES`` labelled rows, drawn by a hash of their
id; every text is scored.  Rows without an id or a label teach nothing, repeated
labels count once.  Without examples of both classes, every text gets the
examples' mean label, or 0.5.  A NULL text scores as an empty one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import rules
from tarmac.llm.common import stored

MOST_EXAMPLES = 20_000

#: Statistics of a text, as SQL over the ledger's measurements.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols": "n_symbols / n_words",
    "exclamations": "n_exclamations / n_words",
    "line_words": "n_words / n_lines",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}

#: A limit (statistic, whether above it, value); a rule is a set of them that all hold.
Limit = tuple[str, bool, float]
Rule = frozenset[Limit]


def holds(rule: Rule) -> Column:
    """Whether a row of statistics meets all limits of a rule."""
    out = F.lit(True)
    for name, above, value in sorted(rule):
        out = out & (F.col(name) > value if above else F.col(name) <= value)
    return out


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``weights`` has the ones that the penalty left."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of label 1 for a row of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its statistics; 0 where there is nothing to divide by."""
    book = rules.ledger(docs, text)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return book.select(*kept, *[F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})" if "/" in e else e).cast("double"),
                                           F.lit(0.0)).alias(name) for name, e in STATISTICS.items()])


def paths(node, above: Rule = frozenset()) -> list[Rule]:
    """The rules of all nodes below ``node``, a node of a fitted tree."""
    if node.subtreeDepth() == 0:
        return []
    split, found = node.split(), []
    name = list(STATISTICS)[split.featureIndex()]
    for child, over in ((node.leftChild(), False), (node.rightChild(), True)):
        rule = above | {(name, over, split.threshold())}
        found += [rule, *paths(child, rule)]
    return found


def fit(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> RuleModel:
    """Learn from rows of statistics with a ``label`` of 0 or 1."""
    rows = stored(examples.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS))
    mean, kinds = rows.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        mean = min(max(0.5 if mean is None else mean, 1e-3), 1 - 1e-3)
        return RuleModel(math.log(mean / (1 - mean)), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt").fit(rows)
    found = sorted({r for tree in forest.trees for r in paths(tree._call_java("rootNode"))}, key=sorted)
    held = stored(rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in found])).alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    weights = tuple((r, w) for r, w in zip(found, lasso.coefficients.toArray().tolist()) if w)
    return RuleModel(lasso.intercept, weights)


def learned(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
            most: int = MOST_EXAMPLES) -> RuleModel:
    """A model from the texts of ``docs`` that ``labels`` marks."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.min(label).cast("double").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    # Drawn by hash, and short enough to send to every task.
    drawn = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
    marked = docs.select(key, text).join(F.broadcast(drawn), key)
    return fit(statistics(marked, text).coalesce(8))


def accepted(docs: DataFrame, model: RuleModel, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with the same columns."""
    names = docs.columns
    # Under other names, so that columns called like a statistic survive.
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    body = f"c{names.index(text)}"
    kept = statistics(rows.withColumn("_text", F.col(body)), "_text").where(model.score() >= least)
    return kept.select(*[f"c{i}" for i in range(len(names))]).toDF(*names)
