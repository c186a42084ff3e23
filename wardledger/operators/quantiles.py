"""Exact quantiles from histograms.

Lengths of stay, waiting times and payments have low cardinality, bounded by the calendar and the
tariff rather than the row count. Rows are therefore counted per value first, so only the histogram
is sorted, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr


def cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], column: str, weight_sql: str = "1"
) -> DataFrame:
    """Return one row per group and value, with ``value_rows``, ``rows_below`` and ``group_rows``.

    Null values sort last and are excluded from ``group_rows``.
    """
    window = Window.partitionBy(*group_by).orderBy(asc_nulls_last(column))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*group_by, column)
        .agg(F.sum(expr(weight_sql)).alias("value_rows"))
        .withColumns(
            {
                "rows_below": F.sum("value_rows").over(running_window)
                - col("value_rows"),
                "group_rows": expr(f"sum(if({column} IS NULL, 0, value_rows))").over(
                    full_window
                ),
            }
        )
    )


def quantile(column: str, percent: int | str) -> Column:
    """Aggregate a group's histogram rows to the value at rank ``ceil(n * percent / 100)``."""
    reaches_rank = f"100 * (rows_below + value_rows) >= {percent} * group_rows"
    return expr(f"min(if({reaches_rank}, {column}, NULL))")
