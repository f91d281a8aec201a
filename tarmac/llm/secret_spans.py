"""Scanning texts for secrets.

Three patterns find assigned secrets, access keys and long hex strings.  An
entropy scan adds random-looking strings that no pattern names: it slides a
window over every candidate string, keeps the characters' counts up to date as
one enters and one leaves, and reports where the Shannon entropy reaches the
limit of the string's character class.  What the patterns found and what an
allow-list names, such as placeholders and checksums, is blanked out first, so that
a secret beside it is still seen.  Strings that hardly change between letters and
digits, such as words, dates and paths, are passed over.

``find`` returns spans: kind, start and end (exclusive) in code points, ordered
by start and then by kind as in ``KINDS``.  A NULL text has none.  Everything is
a column expression: no shuffle, and each text is looked at on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.common import filled, let

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Strings worth an entropy scan, with the least window entropy in bits for each character class.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = (("^[0-9a-fA-F]+$", 3.0), ("^[A-Za-z0-9+/_=-]+$", 3.8))
WINDOW = 20
#: Random strings change between lower case, upper case and digits every few characters; words, dates and paths do not.
CHANGE = r"[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])|[A-Z](?=[0-9])"
LEAST_CHANGES = 3
#: Parts of the text that are never reported: checksums, placeholders, alphabets and counting.
ALLOWED = (
    r"(?i)\bsha(?:1|256|384|512)[-=:][a-z0-9+/_=-]+",
    r"(?i)example|sample|placeholder|dummy|changeme|your_|xxxx",
    r"(?i)0123456789|abcdefghij",
)
#: Matches whose places are summed together.
BLOCK = 128


def matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches, leftmost first, as structs (start, end, found).

    The text between matches is what ``split`` returns, so the lengths of both
    in turn give the positions.  They are summed in blocks of ``BLOCK`` matches, as
    arrays grow by copying.  A text without a match is searched once.
    """
    kind = "array<struct<start:int,end:int,found:string>>"

    def placed(items: Column) -> Column:
        """Matches of one block, counted from its beginning, and the block's length."""
        start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))
        return F.aggregate(items, start, lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["found"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + m["gap"]).alias("start"),
                (acc["at"] + m["gap"] + F.length(m["found"])).alias("end"),
                m["found"].alias("found"),
            ))).alias("out")))

    def place(found: Column) -> Column:
        items = let(F.split(text, pattern, -1), lambda gaps: F.transform(
            found, lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), m.alias("found"))))
        blocks = let(items, lambda x: F.transform(
            F.sequence(F.lit(0), F.floor((F.size(x) - 1) / BLOCK).cast("int")), lambda b: placed(F.slice(x, b * BLOCK + 1, BLOCK))))
        ends = lambda x: F.aggregate(x, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))
        return let(blocks, lambda x: let(ends(x), lambda before: F.flatten(F.transform(x, lambda b, i: F.transform(
            b["out"], lambda m: F.struct(
                (m["start"] + F.get(before, i)).alias("start"), (m["end"] + F.get(before, i)).alias("end"), m["found"].alias("found")))))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(kind)).otherwise(place(found)))


def blanked(text: Column, pattern: str, least: int = 0) -> Column:
    """The text with blanks over the matches whose first group, if any, has ``least`` characters."""
    def cover(found: Column) -> Column:
        over = F.transform(found, lambda m: F.when(F.length(F.regexp_extract(m, pattern, 1)) >= least, F.repeat(F.lit(" "), F.length(m))).otherwise(m) if least
                           else F.repeat(F.lit(" "), F.length(m)))
        return let(over, lambda x: F.array_join(F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get(x, i), F.lit("")))), ""))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, text).otherwise(cover(found)))


def high_entropy(word: Column, least: Column, window: int = WINDOW) -> Column:
    """(start, end) in ``word`` from the first to the last window with entropy ``least``; NULLs where none has.

    With counts c in a window of w characters the entropy is
    log2(w) - sum(c * log2(c)) / w, so a step only changes two terms of the sum.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    codes = F.transform(F.split(word, ""), lambda ch: F.instr(F.lit(ALPHABET), ch))

    def scan(chars: Column, terms: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            enters, leaves = F.get(chars, i), F.coalesce(F.get(chars, i - window), F.lit(0))
            less = F.when(leaves > 0, F.get(acc["counts"], leaves)).otherwise(F.lit(0))
            more = F.get(acc["counts"], enters) - (enters == leaves).cast("int")
            change = (
                F.when(leaves > 0, F.get(terms, less - 1) - F.get(terms, less)).otherwise(F.lit(0.0))
                + F.get(terms, more + 1) - F.get(terms, more)
            )
            total = acc["total"] + change
            high = (i >= window - 1) & (F.lit(math.log2(window)) - total / window >= least)
            counts = F.transform(acc["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
            return F.struct(
                counts.alias("counts"), total.alias("total"),
                F.when(high, F.coalesce(acc["first"], i - window + 1)).otherwise(acc["first"]).alias("first"),
                F.when(high, i + 1).otherwise(acc["last"]).alias("last"),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"),
            F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step,
                           lambda acc: F.struct(acc["first"].alias("start"), acc["last"].alias("end")))

    return let(codes, lambda chars: let(term, lambda terms: scan(chars, terms)))


def span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("place"),
                    F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def named(text: Column) -> Column:
    """The spans of the three patterns."""
    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 1)) >= 8)
    return F.sort_array(F.concat(
        F.transform(assigned, lambda m: span("assign", m["start"], m["end"])),
        F.transform(matches(text, ACCESS), lambda m: span("access", m["start"], m["end"])),
        F.transform(matches(text, HEX), lambda m: span("hex", m["start"], m["end"])),
    ))


def random_looking(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of high entropy in what the patterns and the allow-list leave of the text."""
    whole, text = text, blanked(text, ASSIGN, 8)
    blank = lambda pattern: lambda t: blanked(t, pattern)
    for pattern in (ACCESS, HEX, *allowed):
        text = let(text, blank(pattern))
    least = lambda word: F.when(word.rlike(CLASSES[0][0]), F.lit(CLASSES[0][1])).otherwise(F.lit(CLASSES[1][1]))
    mixed = lambda m: F.regexp_count(m["found"], F.lit(CHANGE)) >= LEAST_CHANGES
    found = F.transform(F.filter(let(text, lambda t: matches(t, CANDIDATE)), mixed),
                        lambda m: F.struct(m["start"].alias("at"), high_entropy(m["found"], least(m["found"])).alias("in")))
    spans = F.transform(F.filter(found, lambda m: m["in"]["start"].isNotNull()),
                       lambda m: span("entropy", m["at"] + m["in"]["start"], m["at"] + m["in"]["end"]))
    # Most texts have no string of that length at all.
    return F.when(whole.rlike(CANDIDATE), spans).otherwise(F.array().cast(SPANS))


def find(text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> Column:
    """A struct of ``named`` spans and ``all`` spans of a text."""
    body = filled(text)
    return let(named(body), lambda known: F.struct(
        known.alias("named"), F.sort_array(F.concat(known, random_looking(body, allowed))).alias("all")
    ))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
