"""Dropping lines that a site repeats on most of its pages.

For each host, a line's share is the number of the host's pages that hold it
over the number of its pages.  Lines above the limit are boilerplate, such as
menus and footers, and are taken out of every page of that host.  A line must
stand on three pages at least: on fewer, it may be there by chance.

Pages send hashes of their distinct lines into one count by host and line, which
is summed before the shuffle.  A host has few lines above a limit r: at most
1 / r of the lines of an average page.  They form one array per host, so that a page
meets its host's list in one join and is never taken apart.

A NULL page has no lines and comes back as an empty text.  Pages without a host
form a site of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import filled, stored

#: Up to so many boilerplate lines over all hosts, their lists are sent to every task.
BROADCAST_LINES = 500_000


def text_lines(html: Column) -> Column:
    """The non-empty lines of a page's text: one for each block element, without mark-up."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(p|div|li|ul|ol|h[1-6]|br|tr|td|th|table|title|nav|article|section|header|footer|body|head|html)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for name, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(sign))
    lines = F.transform(F.split(text, "[\r\n]+"), lambda x: F.regexp_replace(x, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))
    return F.filter(lines, lambda x: x != "")


def cleaned(pages: DataFrame, host: Column, lines: Column, most: float = 0.3, least: int = 3) -> DataFrame:
    """``pages`` with host, n_lines, n_dropped and ``text``, the lines that its site does not repeat.

    A repeated line stands on ``least`` pages or more and on over ``most`` of the site's pages.
    """
    rows = pages.drop("host", "n_lines", "n_dropped", "text", "_lines", "_host", "_common")
    rows = rows.withColumns({"host": F.coalesce(host, F.lit("")), "_lines": lines})
    hashes = F.array_distinct(F.transform("_lines", lambda x: F.xxhash64(x)))
    # NULL stands for the page itself: its count is the host's number of pages.
    seen = rows.select("host", F.explode(F.concat(hashes, F.array(F.lit(None).cast("long")))).alias("line"))
    counts = seen.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where("n > 1 OR line IS NULL"))
    sites = counts.where("line IS NULL").select("host", F.col("n").alias("pages"))
    common = counts.where("line IS NOT NULL").join(sites, "host").where((F.col("n") >= least) & (F.col("n") > most * F.col("pages")))
    common = stored(common.groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_common")))
    total = common.agg(F.coalesce(F.sum(F.size("_common")), F.lit(0))).first()[0]
    if total <= BROADCAST_LINES:
        common = F.broadcast(common)
    joined = rows.join(common, F.col("host") == F.col("_host"), "left")
    kept = F.when(F.col("_common").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda x: ~F.array_contains(F.col("_common"), F.xxhash64(x))))
    return joined.withColumn("_kept", kept).withColumns({
        "n_lines": F.size("_lines"), "n_dropped": F.size("_lines") - F.size("_kept"), "text": F.array_join("_kept", "\n"),
    }).drop("_lines", "_host", "_common", "_kept")


def page_text(pages: DataFrame, **options) -> DataFrame:
    """``cleaned`` for a table of raw pages with ``url`` and ``html``."""
    host = F.lower(F.regexp_extract(filled("url"), r"(?s)^.*?://([^/?#]*)", 1))
    return cleaned(pages, host, text_lines(filled("html")), **options)
