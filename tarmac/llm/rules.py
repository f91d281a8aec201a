"""Quality rules as a ledger of failure bits.

``ledger`` measures every text once and evaluates every rule once.  A row gets
the measurements and one integer, ``failed``, with a bit for each rule that the
text breaks.  Policies are named sets of rules, so a new policy version or an
ablation only masks stored bits and never reads a text again.

Everything runs as column expressions in the scan's own tasks, with no shuffle.
A NULL text has no words and fails the rule on length; an empty table gives an
empty ledger; columns named like a measurement are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import WORD, filled, let


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements that holds for texts to reject."""

    name: str
    fails: str


#: Bit k of ``failed`` belongs to rule k: append new rules, never reorder them.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars > 15 * n_words OR word_chars < 2 * n_words"),
    Rule("exclamations", "10 * n_exclamations > 3 * n_words"),
)

#: Rules that each version of the policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "word_length", "exclamations"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds at least twice.

    Where windows repeat at all, their hashes are sorted, so that equal ones are
    neighbours; the words covered by overlapping windows count once.
    """
    hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def twice(ordered: Column) -> Column:
        same = lambda a, k: F.coalesce(F.get(ordered, k)["hash"] == a["hash"], F.lit(False))
        found = F.filter(ordered, lambda a, k: same(a, k - 1) | same(a, k + 1))
        return F.aggregate(
            F.sort_array(F.transform(found, lambda a: a["at"])),
            F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last")),
            lambda acc, at: F.struct(
                (acc["covered"] + F.least(F.lit(3), at - acc["last"])).alias("covered"), at.alias("last")
            ),
            lambda acc: acc["covered"],
        )

    return let(hashes, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0).cast("long")).otherwise(
        let(F.sort_array(F.transform(x, lambda a, i: F.struct(a.alias("hash"), i.alias("at")))), twice)
    ))


def measurements(text: Column) -> Column:
    """A struct of all measurements of one text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("repeats"),
        ),
    )
    removed = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    return F.struct(
        counts.alias("words"),
        removed(r"[#*$%&|<>]+").alias("n_symbols"),
        removed(r"!+").alias("n_exclamations"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("all"), F.size(F.array_distinct(x)).cast("long").alias("distinct")
        )).alias("lines"),
    )


def ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with its measurements and ``failed``, the bits of the rules that each text breaks."""
    keep = [c for c in docs.columns if c not in (*MEASURES, "failed")]
    row = docs.select(*[F.col(f"`{c}`") for c in keep], measurements(filled(text)).alias("_m"))
    row = row.select(
        *[F.col(f"`{c}`") for c in keep],
        F.col("_m.words.n_words").alias("n_words"),
        F.col("_m.words.word_chars").alias("word_chars"),
        F.col("_m.n_symbols").alias("n_symbols"),
        F.col("_m.n_exclamations").alias("n_exclamations"),
        F.col("_m.lines.all").alias("n_lines"),
        (F.col("_m.lines.all") - F.col("_m.lines.distinct")).alias("n_dup_lines"),
        F.col("_m.words.repeats").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(r.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, r in enumerate(rules)]
    return row.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def mask(policy: str | tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy enforces."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    if unknown := set(names) - {r.name for r in rules}:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return sum(1 << k for k, r in enumerate(rules) if r.name in names)


def passes(policy: str | tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of the ledger breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablation(rows: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: texts that break it, and texts that only it rejects.

    The ledger shrinks to a count per combination of bits before any rule is
    looked at, so the work after the scan does not depend on the number of texts.
    """
    m = mask(policy, rules)
    combos = rows.groupBy(F.col("failed").bitwiseAND(F.lit(m)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    enforced = [(k, r.name) for k, r in enumerate(rules) if m >> k & 1]
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, name in enforced
    ]))
    return combos.select("bits", "n", each.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
    )
