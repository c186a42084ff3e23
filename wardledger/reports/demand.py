"""Hospital demand reports: bed occupancy, waiting times and frequent attenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, unix_date, when

from wardledger.functions.calendar import FIRST_DAY, LAST_DAY, date_range, month_start
from wardledger.functions.categories import (
    ADMISSION_GROUPS,
    admission_group,
    is_emergency,
)
from wardledger.functions.generators import explode_literals
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.operators.timelines import get_dated_stays, build_stay_events
from wardledger.plans import views

WAITING_TARGET_DAYS = 18 * 7
FREQUENT_ADMISSIONS = 3


def daily_bed_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Return admissions, discharges and overnight bed occupancy for every day and admission group.

    Occupancy is the running sum of admissions minus discharges, so each stay needs only two events
    regardless of its length.
    """
    stays = get_dated_stays(views.load_clean_stays(spark, source))
    events = build_stay_events(stays).select(
        "day", admission_group().alias("admission_group"), "is_admission"
    )
    date_spine = date_range(spark, "day", FIRST_DAY, LAST_DAY)
    cumulative_window = Window.partitionBy("admission_group").orderBy("census_date")
    return (
        events.filter(col("day") <= LAST_DAY)
        .unionByName(
            date_spine.withColumn(
                "admission_group", explode_literals(ADMISSION_GROUPS)
            ),
            allowMissingColumns=True,
        )
        .groupBy(col("day").alias("census_date"), "admission_group")
        .agg(
            expr("count_if(is_admission) AS admissions"),
            expr("count_if(NOT is_admission) AS discharges"),
        )
        .withColumn(
            "occupied", expr("sum(admissions - discharges)").over(cumulative_window)
        )
        .filter(col("census_date") >= FIRST_DAY)
    )


def elective_waiting_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarise waiting times for planned admissions by admission month."""
    # Dates before 1900 are sentinel values meaning "no decision to admit".
    decision_date = expr(
        "min(elecdate) FILTER (WHERE year(elecdate) >= 1900) AS decided"
    )
    wait_days = datediff("spelstart", "decided")
    waits = (
        views.load_clean_stays(spark, source, decision_date, using=["elecdate"])
        .filter(admission_group() == "planned")
        .withColumns(
            {
                "admission_month": month_start("spelstart"),
                "wait": when(wait_days >= 0, wait_days),
            }
        )
    )
    return (
        cumulative_histogram(waits, ["admission_month"], "wait")
        .groupBy("admission_month")
        .agg(
            expr("sum(value_rows) AS planned_stays"),
            expr("max(group_rows) AS known_waits"),
            expr(
                f"sum(if(wait > {WAITING_TARGET_DAYS}, value_rows, 0)) AS over_18_weeks"
            ),
            expr("try_divide(sum(wait * value_rows), max(group_rows)) AS mean_wait"),
            quantile("wait", 50).alias("median_wait"),
            quantile("wait", 90).alias("p90_wait"),
        )
    )


def frequent_emergency_patients(spark: SparkSession, source: str) -> DataFrame:
    """Return patients with three or more emergency admissions in any rolling 365-day window."""
    # Each window partition has one row per day, regardless of how many stays a patient ID has.
    patient_window = Window.partitionBy("hesid").orderBy(unix_date("day"))
    running_count = F.sum("count").over(patient_window)
    running_count_year_ago = F.sum("count").over(
        patient_window.rangeBetween(Window.unboundedPreceding, -365)
    )
    return (
        views.load_clean_stays(spark, source)
        .filter(is_emergency())
        .groupBy("hesid", expr("date(spelstart) AS day"))
        .count()
        .withColumn("load", running_count - coalesce(running_count_year_ago, lit(0)))
        .groupBy("hesid")
        .agg(
            expr("sum(count) AS emergency_stays"),
            expr(f"min(if(load >= {FREQUENT_ADMISSIONS}, day, NULL)) AS first_reached"),
            expr("max(load) AS peak_load"),
            expr("min_by(day, struct(-load, day)) AS peak_date"),
        )
        .filter("first_reached IS NOT NULL")
    )
