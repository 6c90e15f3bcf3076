"""Reporting aggregates, whose sums default to zero instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"


def as_money(value: Column | str) -> Column:
    """Cast ``value`` to ``MONEY_TOTAL_TYPE``, replacing null with zero."""
    return F.coalesce(value, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or zero if there are no values."""
    return as_money(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Return the sum of ``count``, or zero if there are no values."""
    return F.coalesce(F.sum(count), F.lit(0))


def percentage(condition: Column) -> Column:
    """Return the percentage of non-null ``condition`` values that are true; null if all are null."""
    return F.try_divide(F.count_if(condition) * 100.0, F.count(condition))
