"""Length-of-stay reports and trim point analysis for the next price sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from wardledger.functions.categories import admission_group
from wardledger.functions.generators import explode_literals
from wardledger.functions.money import safe_divide, total
from wardledger.operators.pricing import add_excess_days
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.plans import views

# Exclude negative durations and placeholder ages, which would distort length-of-stay statistics.
PLAUSIBLE_STAY = "speldur >= 0 AND admiage BETWEEN 0 AND 120"

_AGE_BAND = """
    CASE WHEN admiage <= 18 THEN '0-18' WHEN admiage <= 64 THEN '19-64'
         WHEN admiage <= 84 THEN '65-84' ELSE '85-120' END
"""


def casemix_adjusted_stay(spark: SparkSession, source: str) -> DataFrame:
    """Compare observed bed days with the case-mix expectation, by age band and admission weekday.

    The expected length of a spell row is the mean for its HRG code and admission group.
    """
    grouped_df = (
        views.load_spell_rows(spark, source)
        .filter(PLAUSIBLE_STAY)
        .groupBy(
            "hrgcode",
            admission_group().alias("admission_group"),
            expr(_AGE_BAND).alias("age_band"),
            expr("weekday(spelstart) + 1").alias("admission_weekday"),
        )
        .agg(count("*").alias("spell_rows"), F.sum("speldur").alias("observed_days"))
    )
    measures = ("spell_rows", "observed_days", "expected_days")
    window = Window.partitionBy("hrgcode", "admission_group")
    mean_days = F.sum("observed_days").over(window) / F.sum("spell_rows").over(window)
    return (
        grouped_df.withColumn("expected_days", col("spell_rows") * mean_days)
        .cube("age_band", "admission_weekday")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna({"age_band": "all", "admission_weekday": 0})
        .withColumn(
            "stay_ratio", safe_divide(col("observed_days"), col("expected_days"))
        )
    )


def trim_point_sensitivity(
    spark: SparkSession, source: str, percents: Sequence[int] = (50, 75, 100, 125, 150)
) -> DataFrame:
    """Recalculate long-stay payments with all trim points scaled to each of ``percents``."""
    scenarios_df = (
        views.paid_rows(spark, source)
        .withColumn("trim_percent", explode_literals(percents))
        .withColumn("scaled_trim", expr("floor(int(trim_point) * trim_percent / 100)"))
        .transform(add_excess_days, "scaled_trim")
    )
    # Among paid rows, only flat prices have no trim point; the sum ignores their null excess days.
    long_stay_total = total("int(excess_days) * trim_pay")
    return scenarios_df.groupBy("trim_percent", "tariff_year", "category").agg(
        count("*").alias("paid_rows"),
        expr("count_if(excess_days > 0) AS long_stay_rows"),
        expr("coalesce(sum(excess_days), 0) AS excess_days"),
        long_stay_total.alias("long_stay_total"),
        (total("base_price") + long_stay_total).alias("total_payment"),
    )


def recompute_trim_points(spark: SparkSession, source: str) -> DataFrame:
    """Compute new trim points from overnight stays as Q3 + 1.5 * IQR."""
    group_cols = ("hrgcode", "admission_group")
    overnight_df = views.load_spell_rows(spark, source).filter("speldur >= 1")
    histogram_df = cumulative_histogram(
        overnight_df.withColumn("admission_group", admission_group()),
        group_cols,
        "speldur",
    )
    quartiles = {
        name: quantile("speldur", percent).over(Window.partitionBy(*group_cols))
        for name, percent in {
            "lower_quartile": 25,
            "median_days": 50,
            "upper_quartile": 75,
        }.items()
    }
    upper_fence = "int(upper_quartile + ceil(1.5 * (upper_quartile - lower_quartile)))"
    return (
        histogram_df.withColumns(quartiles)
        .withColumn("new_trim_point", expr(upper_fence))
        .transform(add_excess_days, "new_trim_point")
        .groupBy(
            *group_cols,
            col("group_rows").alias("spell_rows"),
            *quartiles,
            "new_trim_point",
        )
        .agg(
            expr("sum(if(excess_days > 0, value_rows, 0)) AS rows_above"),
            expr("sum(excess_days * value_rows) AS days_above"),
        )
    )


def _exceeds_three_sigma_sql(days: str, stats: str) -> str:
    """Build SQL for ``days > mean + 3 sd`` from ``stats``, using integers so ties compare exactly."""
    deviation = f"({stats}.n * {days} - {stats}.days)"
    return f"({deviation} > 0 AND {deviation} * {deviation} > 9 * {stats}.spread)"


def converged_trimmed_stay(spark: SparkSession, source: str) -> DataFrame:
    """Compute length-of-stay statistics per HRG code with iterative upper three-sigma clipping.

    Each iteration retains all stays up to some cutoff. One pass over the code's length histogram
    therefore gives the cumulative sums for every cutoff, and one descending fold runs all iterations.
    """
    window = Window.partitionBy("hrgcode").orderBy("longest")
    cumulative_sums = {
        name: F.sum(expr(f"CAST(count AS decimal(20, 0)) * {term}")).over(window)
        for name, term in {
            "n": "1",
            "days": "longest",
            "squares": "longest * longest",
        }.items()
    }
    cutoffs_df = (
        views.load_spell_rows(spark, source)
        .filter("speldur >= 1")
        .groupBy("hrgcode", col("speldur").alias("longest"))
        .count()
        .withColumns(cumulative_sums)
        .withColumn(
            "cut", expr("struct(longest, n, days, n * squares - days * days AS spread)")
        )
        .groupBy("hrgcode")
        # One entry per distinct length, so the array is bounded by the date range, not row count.
        .agg(sort_array(collect_list("cut"), asc=False).alias("cuts"))
    )
    # While the retained set has an outlier, advance to the first cutoff within its threshold.
    clip_sql = f"""
        aggregate(cuts, struct(cuts[0] AS kept, 0 AS passes), (state, cut) -> if(
            {_exceeds_three_sigma_sql("state.kept.longest", "state.kept")}
                AND NOT {_exceeds_three_sigma_sql("cut.longest", "state.kept")},
            struct(cut AS kept, state.passes + 1 AS passes),
            state))
    """
    final_df = cutoffs_df.selectExpr(
        "hrgcode", "cuts[0].n AS started", f"inline(array({clip_sql}))"
    )
    return final_df.selectExpr(
        "hrgcode",
        "bigint(started) AS spell_rows",
        "bigint(kept.n) AS kept_rows",
        "passes AS rounds",
        "double(kept.days) / double(kept.n) AS mean_days",
        "sqrt(double(kept.spread)) / double(kept.n) AS sd_days",
        "kept.longest AS max_days",
    )
