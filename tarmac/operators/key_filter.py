"""Telling rows whose key is surely not in another table, before any join.

A join of a large table with a few keys shuffles every row of the large table,
though hardly any finds a partner.  Here the keys are hashed into a bitmap of
fixed size that every task receives.  A row whose bit is not set has no partner;
the others may have one, which only a join can tell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB.  Four million keys set 3% of the bits, so 3% of the other rows join in vain.
BITS = 1 << 27


def _bit(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITS))


def may_match(df: DataFrame, keys: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """``df`` with the boolean column ``name``: false if no row of ``keys`` has the row's ``key``."""
    bit = keys.select(_bit(key).alias("_bit"))
    # The bits of one block meet before they become a bitmap, so that each block is shuffled as few numbers.
    blocks = bit.select(F.bitmap_bucket_number("_bit").alias("_block"), F.bitmap_bit_position("_bit").alias("_at"))
    blocks = blocks.repartition("_block").groupBy("_block").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    marked = df.withColumn("_bit", _bit(key))
    marked = marked.withColumn("_at", F.bitmap_bit_position("_bit")).withColumn("_block", F.bitmap_bucket_number("_bit"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("_at") % 8).cast("int")) == 1, F.lit(False))
    return marked.join(F.broadcast(blocks), "_block", "left").select(*df.columns, found.alias(name))
