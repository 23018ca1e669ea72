"""Exact arithmetic on money and counts. Nothing here passes through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide

from tellerstar.schema import AMOUNT, AMOUNT_TOTAL_TYPE, STATUS_FAILED, PERCENT_TYPE


def zero_if_null(number: Column | str) -> Column:
    """The number, or 0 in place of null."""
    return coalesce(number, lit(0))


def sum_amount(amount: Column | str) -> Column:
    """The sum of amounts, or of partial sums of amounts; 0.00 if there is none."""
    return zero_if_null(F.sum(amount)).cast(AMOUNT_TOTAL_TYPE)


def mean_amount(total: Column | str, count: Column | str) -> Column:
    """A mean in cents, halves away from zero. ``avg`` would cut to six places first and can be a cent off."""
    return F.round(try_divide(total, count), 2).cast(AMOUNT)


def percentage(part: Column, whole: Column) -> Column:
    """One count as a percentage of another, to two places, halves away from zero."""
    return F.round(try_divide(part.cast("decimal(19,0)") * 100, whole), 2).cast(
        PERCENT_TYPE
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Whole-number division."""
    return call_function("div", dividend, lit(divisor))


def has_failed() -> Column:
    """Whether a transaction's status is exactly the failed one."""
    return col("statut") == STATUS_FAILED
