"""Fast dashboard metrics computed from sketches and histograms to avoid a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    upper,
)

from wardledger.functions.calendar import month_start, period_labels
from wardledger.functions.categories import hrg_chapter
from wardledger.functions.generators import explode_literals
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.plans import views
from wardledger.session import materialize
from wardledger.sources.tables import Warehouse

# 2**14 registers: a sketch of at most about 8 KiB, with a standard error below 1%.
_SKETCH_BITS = 14


def approx_distinct_patients(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct patient counts by HRG chapter and period, with all subtotals.

    One HyperLogLog sketch is stored per chapter and month. Rollups merge the stored sketches
    instead of rescanning the episodes.
    """
    sketch_table = Warehouse(spark, warehouse).table("patient_sketches")
    sketch_table.replace(
        views.load_accepted_episodes(spark, source, ("hesid", "hrgcode", "epiend"))
        .groupBy(hrg_chapter().alias("chapter"), month_start("epiend").alias("month"))
        .agg(
            count("*").alias("episode_rows"),
            hll_sketch_agg("hesid", _SKETCH_BITS).alias("patients"),
        )
    )
    return (
        sketch_table.read()
        .withColumn("chapter", expr("explode(array(chapter, 'all'))"))
        .withColumn("period_label", explode(period_labels("month")))
        .groupBy("chapter", "period_label")
        .agg(
            F.sum("episode_rows").alias("episode_rows"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patients_estimate"),
        )
    )


def approx_payment_quantiles(
    spark: SparkSession, source: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute payment percentiles per tariff year and category.

    A payment is a tariff price plus whole days at a tariff rate, so a histogram of distinct amounts
    does not grow with the row count. It is as cheap as a sketch and gives exact results.
    """
    group_key = ("tariff_year", "category")
    return (
        cumulative_histogram(views.paid_rows(spark, source), group_key, "final_payment")
        .withColumn("pct", explode_literals(percents))
        .groupBy(*group_key, "pct")
        .agg(
            F.max("group_rows").alias("paid_rows"),
            quantile("final_payment", "pct").alias("payment_estimate"),
        )
    )


def approx_frequent_codings(
    spark: SparkSession, source: str, one_in: int = 500
) -> DataFrame:
    """Return (diagnosis, HRG code) pairs found in at least one in ``one_in`` diagnosed episodes.

    Cardinality is bounded by the two code lists and counts are partially aggregated before the
    shuffle, so no sketch is needed and the results are exact.
    """
    pair_counts = materialize(
        views.load_accepted_episodes(spark, source, ("diag_01", "hrgcode"))
        .filter("diag_01 IS NOT NULL")
        .groupBy(upper("diag_01").alias("diagnosis"), "hrgcode")
        .agg(count("*").alias("episodes_estimate"))
    )
    total_episodes = pair_counts.agg(F.sum("episodes_estimate")).first()[0] or 0
    return pair_counts.filter(
        col("episodes_estimate") * one_in >= total_episodes
    ).withColumn("total_episodes", lit(total_episodes).cast("bigint"))
