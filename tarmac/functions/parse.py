"""Strict parsing of text fields into typed values.

A field that is not a valid literal of its type becomes NULL; nothing raises,
so ANSI mode stays on.  The accepted forms are deliberately narrow:

* int:   optional sign and digits, within 32 bits (``1220.0`` is not an int)
* float: plain decimal, ``12``, ``-3.5``, ``.5`` or ``7.``; no exponent, no NaN
* date:  ``yyyy-MM-dd`` naming a real calendar day, read as midnight UTC
* text:  kept verbatim, blanks and case included

An empty field is NULL for every type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.dates import utc_midnight

INT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_float(text: Column) -> Column:
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("float"))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` field as a DATE, NULL unless it is a real calendar day."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_timestamp_date(text: Column) -> Column:
    return utc_midnight(parse_date(text))


def parse_field(text: Column, dtype: T.DataType) -> Column:
    """Parse one text field to ``dtype``; invalid or empty gives NULL."""
    if isinstance(dtype, T.StringType):
        return F.when(text != F.lit(""), text)
    if isinstance(dtype, T.IntegerType):
        return parse_int(text)
    if isinstance(dtype, T.FloatType):
        return parse_float(text)
    if isinstance(dtype, T.DoubleType):
        return parse_double(text)
    if isinstance(dtype, T.TimestampType):
        return parse_timestamp_date(text)
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    raise TypeError(f"no text parser for {dtype.simpleString()}")


def field_is_valid(text: Column, dtype: T.DataType) -> Column:
    """True when a non-empty field is a valid literal of ``dtype`` (empty is valid)."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return (text == F.lit("")) | parse_field(text, dtype).isNotNull()
