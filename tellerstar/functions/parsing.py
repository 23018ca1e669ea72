"""Strict string parsers that return null for malformed values instead of failing the job.

Spark's casts alone are too lenient: they accept ``2024-1-5``, ``1e3`` and digits wrapped in tabs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from tellerstar.schema import AMOUNT, DATE, FEE_TYPE, ID

_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])\z"


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit id, allowing a sign and surrounding spaces: ``007`` is 7, ``7.0`` is null."""
    return _cast_if_matches(text, _INTEGER_PATTERN, ID)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format, from year 1 onwards."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, DATE)


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal as an amount, rounding to cents (half away from zero). Return null on overflow."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, AMOUNT)


def parse_fee(text: Column) -> Column:
    """Parse a fee like :func:`parse_amount`, but within the narrower range of ``FEE_TYPE``."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, FEE_TYPE)


def is_negative_number(text: Column) -> Column:
    """Check whether the text is a strictly negative plain decimal, regardless of magnitude or precision."""
    return text.contains("-") & text.rlike(_DECIMAL_PATTERN) & text.rlike("[1-9]")
