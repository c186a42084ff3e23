"""Weekly payment forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    trunc,
    try_divide,
    variance,
    when,
)

from wardledger.functions.calendar import date_range
from wardledger.functions.categories import CATEGORIES
from wardledger.functions.generators import explode_literals
from wardledger.functions.money import total
from wardledger.plans import views

FIRST_MONDAY = date(2017, 4, 3)
_YEAR, _QUARTER = 52, 13

# Prior standard deviation of a quarter's relative change from the mean of the previous three.
_SEASONAL_STDDEV = 0.15


def forecast_weekly_payments(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each category's weekly payments for the last quarter of the second tariff year.

    The baseline is the weekly mean of the year's first three quarters. It is scaled by the previous
    year's fourth-quarter seasonal lift, which is shrunk further towards zero the noisier it is.
    """
    last_monday = FIRST_MONDAY + timedelta(weeks=2 * _YEAR - 1)
    mondays = date_range(spark, "week_start", FIRST_MONDAY, last_monday, "7 days")
    date_spine = mondays.withColumn("category", explode_literals(CATEGORIES))
    weekly_totals = (
        views.paid_rows(spark, source)
        .select(
            "category", trunc("spelend", "week").alias("week_start"), "final_payment"
        )
        .filter(col("week_start").between(FIRST_MONDAY, last_monday))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category", "week_start")
        .agg(total("final_payment").alias("actual_total"))
        .withColumn("week", datediff("week_start", lit(FIRST_MONDAY)) / 7)
    )
    category_window = Window.partitionBy("category")

    def totals_in_range(start_week: int, num_weeks: int) -> Column:
        in_range = col("week").between(start_week, start_week + num_weeks - 1)
        return when(in_range, col("actual_total").cast("double"))

    baseline_weeks = _YEAR - _QUARTER
    previous_baseline = avg(totals_in_range(0, baseline_weeks)).over(category_window)
    lift = (
        try_divide(
            avg(totals_in_range(baseline_weeks, _QUARTER)).over(category_window),
            previous_baseline,
        )
        - 1
    )
    noise_var = variance(totals_in_range(0, _YEAR)).over(category_window) * (
        1 / _QUARTER + 1 / baseline_weeks
    )
    signal_var = (_SEASONAL_STDDEV * previous_baseline) ** 2
    shrunk_lift = coalesce(
        lift * try_divide(signal_var, signal_var + noise_var), lit(0.0)
    )
    forecast = avg(totals_in_range(_YEAR, baseline_weeks)).over(category_window) * (
        1 + shrunk_lift
    )
    return (
        weekly_totals.withColumn("forecast_total", greatest(forecast, lit(0.0)))
        .filter(col("week") >= _YEAR + baseline_weeks)
        .drop("week")
    )
