"""Reproducible per-key random draws.

``keyed_uniform`` maps a purpose, a seed and key columns to a number in [0, 1):
the first eight hex digits of the MD5 of ``purpose:seed:key1:...`` read as an
unsigned 32-bit number over 2^32.  Rows with equal keys draw the same number,
so samples and splits do not depend on partitioning, on row order or on
re-execution after a lost executor, and a SQL engine with MD5 can reproduce
them.  Use a different purpose for each independent draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.dates import utc_date

_TWO_32 = 4294967296.0


def key_text(c: str, dtype: T.DataType | None = None) -> Column:
    """A key column as text: timestamps as their UTC date, numbers in plain decimal."""
    if isinstance(dtype, T.TimestampType):
        return utc_date(c).cast("string")
    return F.col(c).cast("string")


def keyed_uniform(purpose: str, seed: int, keys: Sequence[Column]) -> Column:
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), *keys)
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(_TWO_32)


def key_columns(schema: T.StructType, keys: Sequence[str]) -> list[Column]:
    """Text forms of ``keys`` as used by ``keyed_uniform``."""
    return [key_text(k, schema[k].dataType) for k in keys]
