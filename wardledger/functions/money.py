"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, when

AMOUNT_TYPE = "decimal(19, 4)"
TOTAL_TYPE = "decimal(38, 4)"


def total(amount: str, where: str | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"coalesce(sum(CAST({amount} AS {TOTAL_TYPE})){filter_clause}, 0)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator``, rounded once, half away from zero.

    The numerator and denominator must be integers. The calculation uses units of 0.0001, because
    Spark's decimal division would otherwise round intermediate results.
    """
    units = (F.abs(amount).cast("decimal(28, 4)") * 10_000).cast("decimal(24, 0)")
    scaled = units * numerator.cast("decimal(12, 0)")
    denominator = denominator.cast("decimal(12, 0)")
    remainder = scaled % denominator
    rounded = ((scaled - remainder) / denominator).cast("decimal(24, 0)") + (
        remainder * 2 >= denominator
    ).cast("int")
    return rounded * when(amount < 0, expr("-0.0001")).otherwise(expr("0.0001"))
