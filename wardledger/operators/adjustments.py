"""Compare two sets of paid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wardledger.functions.money import total


def compute_payment_adjustments(
    before: DataFrame, after: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return groups whose paid row count or total changed, with both sides and the adjustment.

    The inputs are unioned rather than joined, so duplicate keys can't cause join fan-out.
    """
    combined = before.selectExpr(*group_columns, "final_payment AS old").unionByName(
        after.selectExpr(*group_columns, "final_payment AS new"),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(*group_columns)
        .agg(
            count("old").alias("rows_before"),
            count("new").alias("rows_after"),
            total("old").alias("total_before"),
            total("new").alias("total_after"),
        )
        .withColumn("adjustment", expr("total_after - total_before"))
        .filter("rows_before != rows_after OR adjustment != 0")
    )
