"""Financial reports on payments by period, HRG code, category and patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    struct,
)

from wardledger.functions.calendar import (
    BASE_YEAR,
    FIRST_DAY,
    LAST_DAY,
    LATEST_YEAR,
    date_range,
    month_start,
    period_labels,
    tariff_year,
)
from wardledger.functions.categories import CATEGORIES, hrg_chapter
from wardledger.functions.generators import explode_literals
from wardledger.functions.money import TOTAL_TYPE, safe_divide, prorate, total
from wardledger.operators.ordered import ROW_NUMBER, GroupSum, scan_large_groups
from wardledger.operators.pricing import apply_tariffs, filter_paid_rows, payment_totals
from wardledger.operators.spells import build_spells
from wardledger.operators.tariffs import with_tariff_year_validity
from wardledger.plans import views
from wardledger.schemas import PRICING_COLUMNS, SPELL_KEY
from wardledger.session import materialize

_CATEGORY_COLUMNS = {
    "ssem": "ssem_total",
    "non-elective": "nonelective_total",
    "daycase": "daycase_total",
    "outpatient": "outpatient_total",
    "ord-elective": "elective_total",
    "other": "other_total",
}


def _is_first_for_patient(*columns: str) -> Column:
    """Flag each patient's first row for every distinct combination of ``columns``."""
    order_columns = (
        ("category", "month") if "category" in columns else ("month", "category")
    )
    group_key = struct("hesid", *columns)
    return ~group_key.eqNullSafe(
        lag(group_key).over(Window.partitionBy("hesid").orderBy(*order_columns))
    )


def payment_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up activity, exact patient counts and payments by month, year and category.

    Rows are aggregated per patient, month and category, and each patient's first row in every
    subtotal is flagged. The flags are additive, so subtotals are computed from the small
    month-by-category table instead of expanding every row into six grouping sets.
    """
    measures = {
        "excess_days": F.sum("excess_days"),
        "base_total": total("base_price"),
        "long_stay_total": total("long_stay_payment"),
        "total_payment": total("final_payment"),
    }
    rollup_aggs = [F.sum(name).alias(name) for name in ("paid_rows", *measures)]
    period_levels = (["month"], ["tariff_year"], [])
    first_row_flags = [
        _is_first_for_patient(*period, *category)
        for period in period_levels
        for category in (["category"], [])
    ]
    patient_counts = array(
        *(count_if(col("marks")[i]) for i in range(len(first_row_flags)))
    )
    monthly_totals = (
        views.paid_rows(spark, source)
        .groupBy(
            "hesid", "tariff_year", month_start("spelend").alias("month"), "category"
        )
        .agg(
            count("*").alias("paid_rows"),
            *(agg.alias(name) for name, agg in measures.items()),
        )
        .withColumn("marks", array(*first_row_flags))
        .groupBy("month", "category")
        .agg(patient_counts.alias("patients"), *rollup_aggs)
    )
    return (
        monthly_totals.select(
            posexplode(period_labels("month")).alias("period_no", "period_label"),
            posexplode(array("category", lit("all"))).alias("label_no", "label"),
            "*",
        )
        .groupBy("period_label", col("label").alias("category"))
        .agg(expr("sum(patients[2 * period_no + label_no]) AS patients"), *rollup_aggs)
        .select("period_label", "category", "paid_rows", "patients", *measures)
    )


def hrg_payment_statement(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly payments for every HRG code in the tariff, pivoted by category, with rank and share."""
    spells, tariffs = views.load_spells_and_tariffs(spark, source)
    priced_spells = apply_tariffs(spells, tariffs)
    tariff_codes = tariffs.select(F.year("dt_effect").alias("tariff_year"), "hrgcode")
    # Each window partition has one row per HRG code in the tariff.
    year_window = Window.partitionBy("tariff_year")
    return (
        priced_spells.select("tariff_year", "hrgcode", "category", "final_payment")
        .unionByName(tariff_codes, allowMissingColumns=True)
        .groupBy("tariff_year", "hrgcode")
        .agg(
            count("final_payment").alias("paid_rows"),
            *(
                total("final_payment", where=f"category = '{category}'").alias(column)
                for category, column in _CATEGORY_COLUMNS.items()
            ),
            total("final_payment").alias("total_payment"),
        )
        .withColumns(
            {
                "year_rank": rank().over(year_window.orderBy(desc("total_payment"))),
                "year_share": safe_divide(
                    col("total_payment"), F.sum("total_payment").over(year_window)
                ),
            }
        )
    )


def costliest_spells(spark: SparkSession, source: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` spell rows by payment per HRG chapter and tariff year, for review."""
    rank_window = Window.partitionBy("tariff_year", "chapter").orderBy(
        desc("total_payment"), *SPELL_KEY
    )
    amount_columns = ("long_stay_total", "total_payment")
    # Spark applies the rank limit in each task before the shuffle, so large chapters stay cheap.
    return (
        views.paid_rows(spark, source)
        .groupBy(*SPELL_KEY, "tariff_year", "speldur")
        .agg(
            total("long_stay_payment").alias("long_stay_total"),
            total("final_payment").alias("total_payment"),
        )
        .withColumn("chapter", hrg_chapter())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "tariff_year", "chapter", "place", *SPELL_KEY, "speldur", *amount_columns
        )
    )


def price_volume_variance(spark: SparkSession, source: str) -> DataFrame:
    """Split each HRG code's year-over-year payment change into activity and price effects.

    The latest year's activity is also priced at base-year tariffs. These are copied with the
    latest year's validity dates, so a single join produces all three totals.
    """
    spells, tariffs = views.load_spells_and_tariffs(spark, source)
    redated_tariffs = with_tariff_year_validity(
        tariffs.filter(F.year("dt_effect") == BASE_YEAR), lit(LATEST_YEAR)
    )
    combined_tariffs = tariffs.selectExpr("*", "true AS is_actual").union(
        redated_tariffs.selectExpr("*", "false")
    )
    actual_conditions = {
        year: f"is_actual AND tariff_year = {year}" for year in (BASE_YEAR, LATEST_YEAR)
    }
    repriced_column = f"total_at_{BASE_YEAR}_prices"
    return (
        apply_tariffs(spells, combined_tariffs)
        .groupBy("hrgcode")
        .agg(
            *(
                expr(f"count(final_payment) FILTER (WHERE {condition}) AS rows_{year}")
                for year, condition in actual_conditions.items()
            ),
            *(
                total("final_payment", condition).alias(f"total_{year}")
                for year, condition in actual_conditions.items()
            ),
            total("final_payment", where="NOT is_actual").alias(repriced_column),
        )
        .filter(f"rows_{BASE_YEAR} + rows_{LATEST_YEAR} > 0")
        .selectExpr(
            "*",
            f"{repriced_column} - total_{BASE_YEAR} AS activity_effect",
            f"total_{LATEST_YEAR} - {repriced_column} AS price_effect",
        )
    )


def monthly_income_accrual(spark: SparkSession, source: str) -> DataFrame:
    """Prorate each payment evenly over the nights of its stay and accrue it by month of care.

    Same-day stays accrue in full on the discharge date. Stays with the same dates are aggregated
    first, then exploded by month rather than by night.
    """
    interval_totals = (
        views.paid_rows(spark, source)
        .groupBy(
            "category",
            expr("least(date(spelstart), date(spelend)) AS first_day"),
            expr("date(spelend) AS discharge_day"),
        )
        .agg(*payment_totals())
    )
    months_sql = (
        "sequence(trunc(first_day, 'month'), greatest(first_day, discharge_day - 1),"
        " INTERVAL 1 MONTH)"
    )
    nights_sql = "datediff(least(discharge_day, add_months(care_month, 1)), greatest(first_day, care_month))"
    share_sql = "if(nights = 0, 1D, nights / datediff(discharge_day, first_day))"
    return (
        interval_totals.withColumn("care_month", explode(expr(months_sql)))
        .withColumn("nights", expr(nights_sql))
        .groupBy("care_month", "category")
        .agg(
            expr("sum(paid_rows) AS paid_rows"),
            expr("sum(paid_rows * nights) AS nights"),
            expr(f"sum(double(total_payment) * {share_sql}) AS accrued"),
        )
    )


def year_to_date_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return payments for every day and category, with year-to-date and trailing 28-day totals."""
    date_spine = date_range(spark, "discharge_date", FIRST_DAY, LAST_DAY)
    date_category_spine = date_spine.withColumn(
        "category", explode_literals(CATEGORIES)
    )
    daily_totals = (
        views.paid_rows(spark, source)
        .selectExpr("date(spelend) AS discharge_date", "category", "final_payment")
        .unionByName(date_category_spine, allowMissingColumns=True)
        .groupBy("discharge_date", "category")
        .agg(
            count("final_payment").alias("paid_rows"),
            total("final_payment").alias("day_total"),
        )
    )
    # Each window partition has exactly one row per day.
    ytd_window = Window.partitionBy("category", tariff_year("discharge_date")).orderBy(
        "discharge_date"
    )
    trailing_window = (
        Window.partitionBy("category").orderBy("discharge_date").rowsBetween(-27, 0)
    )
    return daily_totals.withColumns(
        {
            "year_to_date": F.sum("day_total").over(ytd_window),
            "trailing_28_days": F.sum("day_total").over(trailing_window),
        }
    )


def patient_cost_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly payments and cumulative share by patient cost percentile, highest cost first."""
    patient_totals = (
        views.paid_rows(spark, source)
        .groupBy("tariff_year", "hesid")
        .agg((-total("final_payment")).alias("negated_total"))
    )
    ranked_patients = scan_large_groups(
        patient_totals,
        ["tariff_year"],
        ["negated_total", "hesid"],
        rank=ROW_NUMBER,
        size=GroupSum("1"),
    )
    year_window = Window.partitionBy("tariff_year")
    cumulative_share = safe_divide(
        F.sum("band_total").over(year_window.orderBy("band")),
        F.sum("band_total").over(year_window),
    )
    return (
        ranked_patients.groupBy(
            "tariff_year", expr("int((100 * rank + size - 1) DIV size) AS band")
        )
        .agg(
            count("*").alias("patients"),
            total("-negated_total").alias("band_total"),
            expr("min(-negated_total) AS lowest_total"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def attribute_episode_payments(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each spell row's payment to the episodes with its HRG code, weighted by days of care.

    Episodes with the same ``epiorder`` are merged, and each counts for at least one day. Rounding
    is applied to the cumulative allocation, so the individual amounts sum exactly to the payment.
    """
    episodes = materialize(
        views.episodes(spark, source, (*PRICING_COLUMNS, "epistart"))
    )
    spell_totals = (
        filter_paid_rows(
            apply_tariffs(
                build_spells(episodes), views.load_tariff_history(spark, source)
            )
        )
        .groupBy(*SPELL_KEY)
        .agg(total("final_payment").alias("spell_total"))
    )
    episode_days = episodes.groupBy(*SPELL_KEY, "epiorder").agg(
        expr("greatest(datediff(max(epiend), min(epistart)), 1) AS care_days")
    )
    # epiorder is a 16-bit integer, which bounds the size of each window partition.
    spell_window = Window.partitionBy(*SPELL_KEY)
    ordered_window = spell_window.orderBy("epiorder")
    cumulative_days, total_days = (
        F.sum("care_days").over(window) for window in (ordered_window, spell_window)
    )
    previously_allocated = coalesce(lag("due").over(ordered_window), lit(0))
    return (
        episode_days.join(spell_totals, list(SPELL_KEY))
        .withColumn("due", prorate(col("spell_total"), cumulative_days, total_days))
        .withColumn(
            "episode_payment", (col("due") - previously_allocated).cast(TOTAL_TYPE)
        )
        .drop("due")
    )
