"""Payment assurance reports that identify and explain unpaid, duplicate and excess payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    sort_array,
    struct,
    year,
)

from wardledger.functions.calendar import tariff_year
from wardledger.functions.money import total
from wardledger.models.identity import get_patient_ids
from wardledger.operators import pricing
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.operators.skew import lookup_join, with_group_aggregates
from wardledger.operators.spells import build_spells, aggregate_stays
from wardledger.plans import views
from wardledger.rules import AS_WRITTEN, CORRECTED
from wardledger.schemas import SPELL_KEY, STAY_KEY, TARIFF_VALUES
from wardledger.session import materialize, run_concurrently
from wardledger.sources.staging import PRICE_SHEETS

# Tariff columns required to price most stays.
_REQUIRED_TARIFF_COLUMNS = (
    "trf_dayc",
    "trf_oelec",
    "trf_nelec",
    "trim_oelec",
    "trim_nelec",
    "trim_pay",
)


def payment_sense_check(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row run summary: stay counts, length of stay, and total and long-stay payments."""
    stays = aggregate_stays(
        views.episodes(spark, source), count("*").alias("episode_rows")
    )
    stays = stays.selectExpr(
        *STAY_KEY,
        "episode_rows",
        "withheld",
        "if(withheld, NULL, hrgcodes) AS hrgcodes",
        "if(withheld, 0, size(hrgcodes)) AS spell_rows",
        "if(withheld, NULL, speldur) AS speldur",
        "spelend",
        "admimeth",
        "admiage",
        "classpat",
    )
    costed_stays = pricing.cost_stays(
        stays,
        views.load_tariff_history(spark, source),
        total("long_stay_payment", where="final_payment IS NOT NULL").alias(
            "long_stay_total"
        ),
        F.max("final_payment").alias("max_payment"),
    )
    return costed_stays.agg(
        expr("coalesce(sum(episode_rows), 0) AS staged_rows"),
        expr("count_if(NOT withheld) AS clean_stays"),
        expr(
            "count_if(withheld AND hesid IS NOT NULL AND spell IS NOT NULL) AS withheld_stays"
        ),
        expr("coalesce(sum(spell_rows), 0) AS spell_rows"),
        expr("avg(int(speldur = 0)) AS same_day_share"),
        expr("max(speldur) AS max_speldur"),
        expr("coalesce(sum(paid_rows), 0) AS paid_rows"),
        expr("count_if(paid_rows > 0) AS paid_stays"),
        total("total_payment").alias("total_payment"),
        total("long_stay_total").alias("long_stay_total"),
        expr("max(max_payment) AS max_payment"),
    )


def unpaid_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return the spell rows excluded by the payment job, with the reason for each."""
    spells, tariffs = views.load_spells_and_tariffs(spark, source)
    unpaid = pricing.with_payment_outcome(spells, tariffs).filter("outcome != 'paid'")
    return unpaid.selectExpr(*SPELL_KEY, "spelend", "speldur", "outcome AS reason")


def episode_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile staged rows by outcome: each is either paid or excluded for exactly one reason."""
    episodes = materialize(views.episodes(spark, source))
    spell_outcomes = pricing.with_payment_outcome(
        build_spells(episodes), views.load_tariff_history(spark, source)
    )
    outcome_sql = (
        "CASE WHEN hesid IS NULL OR spell IS NULL THEN 'no_stay' WHEN rejected THEN 'rejected'"
        " ELSE coalesce(max(outcome), 'withheld') END AS outcome"
    )
    # Union instead of joining so that a skewed stay is partially aggregated before the shuffle.
    return (
        spell_outcomes.selectExpr(
            *SPELL_KEY, "false AS rejected", "outcome", "total_payment"
        )
        .unionByName(episodes.select(*SPELL_KEY, "rejected"), allowMissingColumns=True)
        .groupBy(*SPELL_KEY, "rejected")
        .agg(
            expr("count_if(outcome IS NULL) AS episode_rows"),
            expr(outcome_sql),
            F.max("total_payment").alias("total_payment"),
        )
        .groupBy("outcome")
        .agg(
            F.sum("episode_rows").alias("episode_rows"),
            count_distinct(*STAY_KEY).alias("stays"),
            total("total_payment").alias("total_payment"),
        )
    )


def duplicate_stays(spark: SparkSession, source: str) -> DataFrame:
    """Return stays duplicated under a higher spell number, with each duplicate's payment.

    Duplicates match on patient, admission time, discharge time and HRG codes. Most stays are
    same-day, so an overnight overlap check misses them. For a catch-all ID shared by untraced
    patients, the first episode's birth date and sex must also match.
    """
    stays = views.load_clean_stays(
        spark,
        source,
        expr(
            "min(struct(epiorder, struct(date(dob), sex) AS person)).person AS person"
        ),
        expr("collect_set(date(dob)) AS birth_dates"),
        using=["dob", "sex"],
    ).withColumn("codes", sort_array("hrgcodes"))
    duplicate_key = ("hesid", "spelstart", "spelend", "codes", "person")
    costed_stays = pricing.cost_stays(stays, views.load_tariff_history(spark, source))
    costed_stays = materialize(
        costed_stays.select(*duplicate_key, "birth_dates", "spell", "total_payment")
    )
    patient_ids = get_patient_ids(
        costed_stays.selectExpr("hesid", "explode(birth_dates) AS born")
    )
    costed_stays = lookup_join(
        costed_stays, materialize(patient_ids.filter("is_catch_all")), ["hesid"], "left"
    )
    costed_stays = costed_stays.withColumn(
        "person", expr("if(is_catch_all, string(person), '')")
    )
    return (
        with_group_aggregates(
            costed_stays, duplicate_key, {"duplicate_of": F.min("spell")}
        )
        .filter("spell > duplicate_of")
        .select(*STAY_KEY, "duplicate_of", "spelstart", "spelend", "total_payment")
    )


def tariff_hazards(spark: SparkSession, source: str) -> DataFrame:
    """Find tariffs that could cause duplicate, missing or zero payments, and count affected spell rows."""
    spells, tariffs = views.load_spells_and_tariffs(spark, source)
    join_key = ["hrgcode", "tariff_year"]
    tariff_values = struct(*TARIFF_VALUES)
    required_values_sql = f"array({', '.join(_REQUIRED_TARIFF_COLUMNS)})"
    tariff_stats = (
        tariffs.groupBy("hrgcode", year("dt_effect").alias("tariff_year"))
        .agg(
            count("*").alias("tariff_rows"),
            (F.min(tariff_values) == F.max(tariff_values)).alias("all_equal"),
            expr(
                f"bool_or(exists({required_values_sql}, value -> value IS NULL)) AS has_null"
            ),
            expr(f"bool_or(array_contains({required_values_sql}, 0)) AS has_zero"),
        )
        .withColumn("years", count("*").over(Window.partitionBy("hrgcode")))
    )
    hazard_conditions = {
        "repeated": "tariff_rows > 1 AND all_equal",
        "conflicting": "NOT all_equal",
        "null_value": "has_null",
        "zero_value": "has_zero",
        "one_year_only": f"years < {len(PRICE_SHEETS)}",
    }
    spell_counts = spells.groupBy(
        "hrgcode", tariff_year("spelend").alias("tariff_year")
    ).count()
    hazards_sql = ", ".join(
        f"if({condition}, '{hazard}', NULL)"
        for hazard, condition in hazard_conditions.items()
    )
    return tariff_stats.join(spell_counts, join_key, "left").selectExpr(
        *join_key,
        f"explode(array_compact(array({hazards_sql}))) AS hazard",
        "tariff_rows",
        "coalesce(count, 0) AS spell_rows",
    )


def stays_paid_twice(spark: SparkSession, source: str) -> DataFrame:
    """Return stays paid more than once because of multiple HRG codes or duplicate tariff rows."""
    return (
        views.paid_rows(spark, source)
        .groupBy(*STAY_KEY)
        .agg(
            *pricing.payment_totals(),
            sort_array(collect_set("hrgcode")).alias("hrgcodes"),
            F.max("final_payment").alias("highest_payment"),
        )
        .filter("paid_rows > 1")
        .selectExpr(
            *STAY_KEY,
            "paid_rows",
            "hrgcodes",
            "CASE size(hrgcodes) WHEN paid_rows THEN 'several_codes' WHEN 1 THEN 'repeated_tariff'"
            " ELSE 'both' END AS cause",
            "total_payment",
            "highest_payment",
            "total_payment - highest_payment AS surplus",
        )
    )


def rule_set_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare as-written and corrected payments to quantify the two suspected pricing bugs."""
    spells, as_written_tariffs, corrected_tariffs = run_concurrently(
        spark,
        lambda: views.load_spell_rows(spark, source),
        lambda: views.load_tariff_history(spark, source, AS_WRITTEN),
        lambda: views.load_tariff_history(spark, source, CORRECTED),
    )
    # Union both tariff histories, tagged by rule set, so spells are built and joined only once.
    combined_tariffs = as_written_tariffs.selectExpr("*", "true AS is_written").union(
        corrected_tariffs.selectExpr("*", "false")
    )
    priced_spells = (
        pricing.apply_tariffs(spells, combined_tariffs, AS_WRITTEN)
        .withColumn("written", expr("if(is_written, final_payment, NULL)"))
        .transform(pricing.price_spells, CORRECTED)
        .withColumn("corrected", expr("if(is_written, NULL, final_payment)"))
    )
    spell_totals = priced_spells.groupBy(*SPELL_KEY, "tariff_year", "category").agg(
        count("written").alias("rows_written"),
        count("corrected").alias("rows_corrected"),
        total("written").alias("total_written"),
        total("corrected").alias("total_corrected"),
    )
    is_changed = expr(
        "rows_written != rows_corrected OR total_written != total_corrected"
    )
    return (
        spell_totals.filter("rows_written + rows_corrected > 0")
        .groupBy("tariff_year", "category")
        .agg(
            F.sum("rows_written").alias("rows_written"),
            F.sum("rows_corrected").alias("rows_corrected"),
            total("total_written").alias("total_written"),
            total("total_corrected").alias("total_corrected"),
            total("total_corrected - total_written").alias("difference"),
            count_if(is_changed).alias("spells_changed"),
        )
    )


def payment_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return payments above twice the median for the same tariff year, HRG code and category."""
    peer_key = ("tariff_year", "hrgcode", "category")
    output_columns = (
        "tariff_year",
        "category",
        "speldur",
        "long_stay_payment",
        "final_payment",
    )
    paid_rows = materialize(
        views.paid_rows(spark, source).select(*SPELL_KEY, *output_columns)
    )
    median = quantile("final_payment", 50).over(Window.partitionBy(*peer_key))
    outlier_amounts = (
        cumulative_histogram(paid_rows, peer_key, "final_payment")
        .withColumn("peer_median", median)
        .filter("peer_median > 0 AND final_payment > 2 * peer_median")
        .selectExpr(
            *peer_key,
            "final_payment",
            "group_rows AS peer_rows",
            "peer_median",
            "rows_below / group_rows AS share_below",
        )
    )
    return lookup_join(
        paid_rows, materialize(outlier_amounts), (*peer_key, "final_payment")
    )
