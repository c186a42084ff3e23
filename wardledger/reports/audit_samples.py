"""Deterministic payment samples for reproducible audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, expr, lit, row_number, sha2, substring

from wardledger.functions.money import total
from wardledger.operators.ordered import GroupSum, RunningSum, scan_large_groups
from wardledger.operators.quantiles import cumulative_histogram
from wardledger.operators.skew import lookup_join
from wardledger.plans import views
from wardledger.schemas import SPELL_KEY, STAY_KEY
from wardledger.session import materialize


def stratified_audit_sample(
    spark: SparkSession, source: str, one_in: int = 100
) -> DataFrame:
    """Sample one in ``one_in`` paid spell rows per tariff year and category, by lowest hash.

    The hash is the SHA-256 of ``audit|hesid|spell|hrgcode``. Rows are bucketed by its first four
    hex digits and counted, so only the buckets needed to fill each stratum's quota are sorted.
    """
    stratum_key = ("tariff_year", "category")
    sample_hash = sha2(concat_ws("|", lit("audit"), *SPELL_KEY), 256)
    sampling_units = materialize(
        views.paid_rows(spark, source)
        .groupBy(*stratum_key, *SPELL_KEY)
        .agg(total("final_payment").alias("total_payment"))
        .withColumn("lot", substring(sample_hash, 1, 4))
    )
    selected_buckets = (
        cumulative_histogram(sampling_units, stratum_key, "lot")
        .withColumn("quota", expr(f"(group_rows + {one_in - 1}) DIV {one_in}"))
        .filter("rows_below < quota")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*stratum_key, "lot").orderBy(sample_hash)
    )
    return (
        lookup_join(
            sampling_units, materialize(selected_buckets), (*stratum_key, "lot")
        )
        .withColumn("place", col("rows_below") + rank_in_bucket)
        .filter("place <= quota")
        .selectExpr(
            *stratum_key,
            *SPELL_KEY,
            "total_payment",
            "group_rows AS stratum_size",
            "group_rows / quota AS weight",
        )
    )


def monetary_unit_sample(
    spark: SparkSession, source: str, points: int = 200
) -> DataFrame:
    """Sample stays in proportion to payment, at fixed intervals of each year's running total.

    Selection points are the midpoints of ``points`` equal intervals, computed with exact arithmetic.
    """
    stays = (
        views.paid_rows(spark, source)
        .groupBy("tariff_year", *STAY_KEY)
        .agg(total("final_payment").alias("total_payment"))
        .filter("total_payment > 0")
    )
    running_totals = scan_large_groups(
        stays,
        ["tariff_year"],
        STAY_KEY,
        running_total=RunningSum("total_payment"),
        year_total=GroupSum("total_payment"),
    )

    def count_points_up_to(amount_sql: str) -> str:
        return f"({2 * points} * ({amount_sql}) + year_total) DIV (2 * year_total)"

    hits_sql = f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - total_payment')}"
    return (
        running_totals.withColumn("hits", expr(f"int({hits_sql})"))
        .filter("hits > 0")
        .drop("year_total")
    )
