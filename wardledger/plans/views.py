"""Lazy views of each pricing stage over a staging folder, used as inputs by jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wardledger.operators import pricing, spells
from wardledger.operators.conform import accepted, conform_episodes
from wardledger.operators.tariffs import build_tariff_history
from wardledger.rules import AS_WRITTEN, PricingRules
from wardledger.schemas import PRICING_COLUMNS
from wardledger.session import run_concurrently
from wardledger.sources.staging import Staging


def episodes(
    spark: SparkSession, source: str, columns: Sequence[str] = PRICING_COLUMNS
) -> DataFrame:
    """Return every staged episode with the typed ``columns`` and a ``rejected`` flag."""
    return conform_episodes(Staging(spark, source).episodes(), columns)


def load_accepted_episodes(
    spark: SparkSession, source: str, columns: Sequence[str]
) -> DataFrame:
    """Return the typed ``columns`` of accepted episodes, including those in withheld stays."""
    return accepted(episodes(spark, source, columns))


def load_clean_stays(
    spark: SparkSession, source: str, *extra_aggs: Column, using: Sequence[str] = ()
) -> DataFrame:
    """Return one row per clean stay. ``using`` adds episode columns needed by ``extra_aggs``."""
    typed_episodes = episodes(spark, source, (*PRICING_COLUMNS, *using))
    return spells.filter_clean_stays(
        spells.aggregate_stays(typed_episodes, *extra_aggs)
    )


def load_spell_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per clean stay and HRG code."""
    return spells.build_spells(episodes(spark, source))


def load_tariff_history(
    spark: SparkSession, source: str, rules: PricingRules = AS_WRITTEN
) -> DataFrame:
    """Build the tariff history from the accepted rows of the staged price sheets."""
    return build_tariff_history(Staging(spark, source).price_sheets(), rules)


def load_spells_and_tariffs(spark: SparkSession, source: str) -> list[DataFrame]:
    """Run ``load_spell_rows`` and ``load_tariff_history``, opening their sources concurrently."""
    return run_concurrently(
        spark,
        lambda: load_spell_rows(spark, source),
        lambda: load_tariff_history(spark, source),
    )


def load_priced_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per spell row and effective tariff row, with its category and payment."""
    return pricing.apply_tariffs(*load_spells_and_tariffs(spark, source))


def paid_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the priced rows with a non-null payment."""
    return pricing.filter_paid_rows(load_priced_rows(spark, source))


def load_costed_stays(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per clean stay, with ``paid_rows`` and ``total_payment`` columns."""
    return pricing.cost_stays(
        load_clean_stays(spark, source), load_tariff_history(spark, source)
    )
