"""Backfill the payments table by monthly partition, so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from wardledger.errors import TableStateError
from wardledger.functions.calendar import FIRST_DAY, LAST_DAY, month_start, month_range
from wardledger.functions.money import total
from wardledger.plans import views
from wardledger.schemas import LIVE_PAYMENT_COLUMNS, STAY_KEY
from wardledger.session import materialize, create_small_dataframe
from wardledger.sources.tables import Warehouse

_MONTH = "discharge_month"


def _build_manifest_rows(payments: DataFrame, months: Collection[date]) -> DataFrame:
    """Build one manifest row for each of ``months``, including those without payments."""
    months_df = create_small_dataframe(
        payments.sparkSession, zip(months), f"{_MONTH} date"
    )
    return (
        payments.filter(col(_MONTH).isin(*months))
        .unionByName(months_df, allowMissingColumns=True)
        .groupBy(_MONTH)
        .agg(
            count("final_payment").alias("paid_rows"),
            count_distinct(*STAY_KEY).alias("stays"),
            total("final_payment").alias("total_payment"),
        )
    )


def backfill_payment_months(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    redo: Collection[date] = (),
    months_per_step: int = 12,
) -> DataFrame:
    """Write payments by discharge month, and return the manifest after reconciling it with them.

    Months already in the manifest are skipped unless listed in ``redo``. A month is added to the
    manifest only after its partition is committed, so an interrupted month is rewritten on rerun.
    Stays are always built from all their episodes before filtering by month.
    """
    store = Warehouse(spark, warehouse)
    payments = store.table("payments_by_month", partition_by=_MONTH)
    manifest = store.table("payments_by_month_manifest")
    months = month_range(FIRST_DAY, LAST_DAY)
    completed = (
        {row[_MONTH] for row in manifest.read().collect()}
        if manifest.exists()
        else set()
    )
    pending = [month for month in months if month in redo or month not in completed]

    if pending:
        paid_rows = views.paid_rows(spark, source).select(
            *LIVE_PAYMENT_COLUMNS, month_start("spelend").alias(_MONTH)
        )
        paid_rows = materialize(paid_rows.filter(col(_MONTH).isin(pending)))
        for start in range(0, len(pending), months_per_step):
            batch_months = pending[start : start + months_per_step]
            payments.replace_partitions(paid_rows, batch_months)
            entries = _build_manifest_rows(paid_rows, batch_months)
            if manifest.exists():
                entries = entries.unionByName(
                    manifest.read().filter(~col(_MONTH).isin(batch_months))
                )
            manifest.replace(entries)

    manifest_df = manifest.read()
    if mismatches := set(_build_manifest_rows(payments.read(), months).collect()) - set(
        manifest_df.collect()
    ):
        mismatched_months = ", ".join(sorted(str(row[_MONTH]) for row in mismatches))
        raise TableStateError(
            f"stored payments disagree with the manifest for {mismatched_months}"
        )
    return manifest_df
