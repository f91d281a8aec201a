"""From raw documents to training shards.

Five stages run one after the other: reject poor texts, keep one of each group
of near duplicates, remove documents with benchmark passages, mix the sources to
their target weights and cut the mix into shards.  Every stage is a function of
(spark, docs, sf_dir) and returns a DataFrame with the columns of ``documents``;
the last adds ``place``, ``shard`` and ``slot``.  ``run`` writes each stage's
rows as Parquet in the shared checkpoint folder and reads them for the next, so
that a lost executor or a failed stage never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontaminate, mixing, near_dups, quality_model, shards
from tarmac.llm.common import load
from tarmac.session import work_dir

#: Documents whose probability of good quality is lower go.
LEAST_QUALITY = 0.3
SHARDS = 24


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the rule model does not reject."""
    model = quality_model.learned(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    return quality_model.accepted(docs, model, LEAST_QUALITY)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dups.deduplicated(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return decontaminate.clean(docs, load(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return mixing.mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in equal shards along a Hilbert curve over source, language and length."""
    return shards.sharded(docs, by=("source", "lang", "n_chars"), shards=SHARDS, ties=(F.crc32(F.col("text").cast("binary")), F.col("doc_id")))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
