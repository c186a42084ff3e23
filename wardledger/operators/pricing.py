"""Join spells to their effective tariffs, then classify and price them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, explode_outer, expr

from wardledger.functions.categories import admission_flags, category_sql, stay_flags
from wardledger.functions.generators import evaluate_once_sql
from wardledger.functions.money import AMOUNT_TYPE, total
from wardledger.functions.parsing import normalise_code_sql, quoted
from wardledger.operators.skew import lookup_join
from wardledger.rules import AS_WRITTEN, PricingRules


def match_tariff(
    spells: DataFrame, tariffs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each spell row to every tariff row for its HRG code that is effective at discharge.

    Expired tariffs are never carried forward, and a code listed twice produces two rows. With
    ``how="left"`` unmatched spells are kept with null prices.
    """
    is_effective = "dt_effect <= spelend AND spelend < dt_expire"
    return lookup_join(spells, tariffs, ["hrgcode"], how, where=is_effective)


def _with_flags(rows: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    return rows.withColumns({name: expr(sql) for name, sql in flags.items()})


def flag_admission_method(
    rows: DataFrame, rules: PricingRules = AS_WRITTEN
) -> DataFrame:
    """Flag emergency and planned admissions."""
    return _with_flags(rows, admission_flags(rules))


def flag_stay_conditions(
    matched_df: DataFrame, rules: PricingRules = AS_WRITTEN
) -> DataFrame:
    """Flag children, short-stay codes, short and same-day stays and day cases; null is false."""
    return _with_flags(matched_df, stay_flags(rules))


def classify_spells(
    matched_df: DataFrame, rules: PricingRules = AS_WRITTEN
) -> DataFrame:
    """Add the seven flags and the ``category`` derived from them."""
    flagged_df = flag_stay_conditions(flag_admission_method(matched_df, rules), rules)
    return flagged_df.selectExpr("*", evaluate_once_sql(category=category_sql()))


def register_sql_functions(
    spark: SparkSession, rules: PricingRules = AS_WRITTEN
) -> None:
    """Register ``spell_category(admimeth, admiage, classpat, speldur, ssem_valid)`` for SQL users.

    It is a SQL function, so Spark inlines it into generated code.
    """
    flags = admission_flags(rules, normalise_code_sql("admimeth"))
    flags |= stay_flags(rules, normalise_code_sql("ssem_valid"))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION spell_category("
        "admimeth STRING, admiage INT, classpat INT, speldur INT, ssem_valid STRING)"
        f" RETURNS STRING RETURN {category_sql(flags)}"
    )


def add_excess_days(rows: DataFrame, trim_column: str = "trim_point") -> DataFrame:
    """Add the days beyond the trim point, floored at 0, or null if the trim point is null."""
    excess_sql = f"if(speldur <= {trim_column}, 0, speldur - {trim_column})"
    return rows.withColumn("excess_days", expr(excess_sql))


def add_long_stay_payment(rows: DataFrame) -> DataFrame:
    """Add excess days multiplied by the daily rate; null if either is null or on overflow."""
    amount_sql = f"try_cast(excess_days * trim_pay AS {AMOUNT_TYPE})"
    return rows.withColumn("long_stay_payment", expr(amount_sql))


def _by_category(columns: Mapping[str, str], otherwise: str = "NULL") -> Column:
    branches = [
        f"WHEN {quoted(category)} THEN {column}" for category, column in columns.items()
    ]
    case_sql = f"CASE category {' '.join(branches)} ELSE {otherwise} END"
    return expr(case_sql if branches else otherwise)


def price_spells(classified: DataFrame, rules: PricingRules = AS_WRITTEN) -> DataFrame:
    """Add the category's base price, the long-stay payment and their sum, ``final_payment``.

    Categories that use a trim point require both it and the daily rate to be non-null, regardless
    of length of stay. Flat-rate categories require neither.
    """
    basis = rules.price_basis
    prices = {category: price for category, (price, _) in basis.items()}
    trim_points = {category: trim for category, (_, trim) in basis.items() if trim}
    flat_rate_overrides = {
        category: "0" for category in basis if category not in trim_points
    }
    return (
        classified.withColumns(
            {
                "tariff_year": expr("year(add_months(dt_effect, -3))"),
                "base_price": _by_category(prices),
                "trim_point": _by_category(trim_points),
            }
        )
        .transform(add_excess_days)
        .transform(add_long_stay_payment)
        .withColumns(
            {
                name: _by_category(flat_rate_overrides, otherwise=name)
                for name in ("excess_days", "long_stay_payment")
            }
        )
        .withColumn(
            "final_payment",
            expr("base_price + long_stay_payment").try_cast(AMOUNT_TYPE),
        )
    )


def apply_tariffs(
    spells: DataFrame,
    tariffs: DataFrame,
    rules: PricingRules = AS_WRITTEN,
    how: str = "inner",
) -> DataFrame:
    """Match, classify and price spell rows."""
    return price_spells(
        classify_spells(match_tariff(spells, tariffs, how), rules), rules
    )


def filter_paid_rows(priced_df: DataFrame) -> DataFrame:
    """Return the priced rows with a non-null ``final_payment``."""
    return priced_df.filter("final_payment IS NOT NULL")


def cost_stays(stays: DataFrame, tariffs: DataFrame, *aggs: Column) -> DataFrame:
    """Replace each stay's HRG codes with ``paid_rows`` and ``total_payment`` (0 if unpaid).

    ``aggs`` are additional aggregates over the stay's priced rows. The aggregation reuses the
    partitioning of ``stays``, so it needs no shuffle when the tariffs are broadcast.
    """
    keys = [name for name in stays.columns if name != "hrgcodes"]
    spells = stays.select(*keys, explode_outer("hrgcodes").alias("hrgcode"))
    return (
        apply_tariffs(spells, tariffs, how="left")
        .groupBy(*keys)
        .agg(*payment_totals(), *aggs)
    )


def with_payment_outcome(spells: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add each spell row's ``total_payment`` and ``outcome`` (``paid`` or a non-payment reason)."""
    spell_totals = (
        apply_tariffs(spells, tariffs, how="left")
        .groupBy(*spells.columns)
        .agg(count("dt_effect").alias("matches"), *payment_totals())
    )
    tariff_codes = tariffs.selectExpr("hrgcode", "true AS is_listed").distinct()
    return lookup_join(spell_totals, tariff_codes, ["hrgcode"], "left").selectExpr(
        *spells.columns,
        "total_payment",
        "CASE WHEN paid_rows > 0 THEN 'paid' WHEN matches > 0 THEN 'null_payment'"
        " WHEN is_listed THEN 'no_tariff_in_force' ELSE 'unknown_hrg' END AS outcome",
    )


def payment_totals() -> list[Column]:
    """Return the ``paid_rows`` and ``total_payment`` aggregates for a group of priced rows."""
    return [
        count("final_payment").alias("paid_rows"),
        total("final_payment").alias("total_payment"),
    ]
