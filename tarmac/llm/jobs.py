"""The text operations over the stored tables.

Each job is a function of (spark, root), where ``root`` is the folder with
documents.parquet, pages.parquet, benchmark.parquet and labels.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontaminate, lines, mixing, near_dups, ngram, passages, quality_model, ranked_search, rules, secret_spans, shards, urls
from tarmac.llm.common import filled, load

URL_RULES = (
    urls.Rule("com/", True),
    urls.Rule("example.com/en/", False),
    urls.Rule("www.example.com/en/", True),
    urls.Rule("net/es/", False),
    urls.Rule("net/fr/", False),
)


def remainder(column: str, of: int) -> Column:
    """The remainder of an id's CRC-32, which parts documents into folds; NULL counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % of


def site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every page's text without the lines that its site repeats."""
    return lines.page_text(load(spark, root, "pages").select("page_id", "url", "html")).drop("html")


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rows = urls.judged(load(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return rows.select("page_id", "host", "path", "rule", "verdict", "score")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts, spans and a digest of the pattern spans."""
    docs = load(spark, root, "documents").select("doc_id", secret_spans.find().alias("found"))
    count = lambda kind: F.size(F.filter("found.named", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_spans.joined(F.col("found.named")), 256).alias("base_sha256"),
        secret_spans.joined(F.col("found.all")).alias("spans"),
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule ledger of all documents, with the verdict of the current policy."""
    book = rules.ledger(load(spark, root, "documents").select("doc_id", "text"))
    return book.select("doc_id", *rules.MEASURES, "failed",
                       (~rules.passes("base")).alias("base_failed"), (rules.passes("base") & rules.passes("v1")).alias("kept"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = load(spark, root, "documents")
    rows = mixing.copies(docs.select("doc_id", "source", "text"), mixing.word_count())
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "rate", "copies")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 24 shards along a Hilbert curve over source, language and size."""
    text = filled("text")
    docs = load(spark, root, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = shards.sharded(docs, by=("source", "lang", "size"), shards=24, ties=(F.col("text_crc32"), F.col("doc_id")))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"), "place", "source", "lang")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document: the smallest doc_id in it, and its number of documents."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    roots = near_dups.classes(docs)
    rows = docs.select("doc_id", near_dups.text_key().alias("key")).join(roots, "key", "left")
    rows = rows.select("doc_id", F.coalesce("root", "key").alias("class"))
    sizes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(sizes, "class").select("doc_id", "class_id", "class_size")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark passages every document holds, and how many of its words they cover."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    items = load(spark, root, "benchmark").select("item_id", "text")
    rows = decontaminate.matched(docs, items).drop("text")
    rows = rows.withColumns({
        "n_hit": decontaminate.hit_words(F.col("spans")),
        "items": F.sort_array(F.array_distinct(F.filter(F.transform("spans", lambda s: s["item"]), lambda i: i.isNotNull()))),
    })
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under a model of nine tenths of them."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    rows = ngram.scored(docs.withColumn("held_out", remainder("doc_id", 10) == 0), ~F.col("held_out"), ("doc_id", "held_out"))
    return rows.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels outside the held-out fifth."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = quality_model.learned(docs, load(spark, root, "labels").where(remainder("doc_id", 5) != 0))
    rows = quality_model.statistics(docs).withColumn("score", model.score())
    return rows.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                       (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one holds, as counts and a digest."""
    rows = passages.without_repeats(load(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(load(spark, root, "documents"), load(spark, root, "benchmark"))
