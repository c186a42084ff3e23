"""Merge in-year price revisions into an effective-dated tariff history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, least, struct

from wardledger.functions.calendar import (
    FIRST_DAY,
    LAST_DAY,
    tariff_year,
    tariff_year_start,
)
from wardledger.operators.conform import single_violation_sql
from wardledger.operators.skew import lookup_join
from wardledger.operators.tariffs import validate_tariff_sheet, with_validity_period
from wardledger.schemas import TARIFF_COLUMNS, TARIFF_VALUES
from wardledger.session import materialize

_REVISION_ORDER = ("published_at", "revision_id")


def validate_revisions(
    revisions: DataFrame, min_date: date = FIRST_DAY, max_date: date = LAST_DAY
) -> DataFrame:
    """Validate revisions and add a validity period from the effective date to the tariff year end.

    Each revision is parsed like a tariff sheet row, and its effective date must be between
    ``min_date`` and ``max_date`` inclusive.
    """
    year_end = tariff_year_start(tariff_year("effective_from") + 1)
    date_violation_sql = (
        "CASE WHEN effective_from IS NULL THEN 'missing'"
        f" WHEN effective_from NOT BETWEEN DATE '{min_date}' AND DATE '{max_date}'"
        " THEN 'out_of_range' END"
    )
    all_violations_sql = f"concat({single_violation_sql('effective_from', 'date_fault')}, coalesce(violations, array()))"
    return (
        validate_tariff_sheet(
            with_validity_period(revisions, col("effective_from"), year_end)
        )
        .withColumn("date_fault", expr(date_violation_sql))
        .withColumns(
            {
                "rejected": expr("rejected OR date_fault IS NOT NULL"),
                "violations": expr(
                    f"if(date_fault IS NULL, violations, {all_violations_sql})"
                ),
            }
        )
        .drop("date_fault")
    )


def to_revision_schema(history: DataFrame) -> DataFrame:
    """Convert a tariff history to the schema of the revision merge target."""
    return history.selectExpr(
        *TARIFF_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS published_at",
        "CAST(NULL AS bigint) AS revision_id",
    )


def apply_revisions(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert valid revisions into a tariff history and close the validity periods they supersede.

    The latest revision for each code and effective date is kept, across both new revisions and
    those already in the history. This makes the merge idempotent and order-independent.
    """
    columns = (*TARIFF_COLUMNS, *_REVISION_ORDER)
    all_revisions = history.filter("revision_id IS NOT NULL").unionByName(
        revisions.select(*columns)
    )
    latest_df = materialize(
        all_revisions.groupBy("hrgcode", "dt_effect")
        .agg(F.max(struct(*_REVISION_ORDER, *TARIFF_VALUES)).alias("latest"))
        .select(
            "hrgcode", "dt_effect", "latest.*", tariff_year("dt_effect").alias("year")
        )
    )
    # Window partitions stay small: each code has at most one revision per day of the year.
    year_window = Window.partitionBy("hrgcode", "year").orderBy("dt_effect")
    next_start = lead("dt_effect").over(year_window)
    year_end = tariff_year_start(col("year") + 1)
    revised_df = latest_df.withColumn("dt_expire", coalesce(next_start, year_end))

    cutoffs = latest_df.groupBy("hrgcode", "year").agg(
        F.min("dt_effect").alias("revised_from")
    )
    sheet_rows = history.filter("revision_id IS NULL").withColumn(
        "year", tariff_year("dt_effect")
    )
    closed_df = (
        lookup_join(sheet_rows, cutoffs, ["hrgcode", "year"], "left")
        .withColumn("dt_expire", least("dt_expire", "revised_from"))
        .filter("dt_effect < dt_expire")
    )
    return closed_df.select(*columns).unionByName(revised_df.select(*columns))
