"""Run individual steps of the payment job against a staging folder to inspect their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from wardledger.functions.categories import admission_flags, stay_flags
from wardledger.operators import conform, keys, pricing, spells, tariffs
from wardledger.plans import loading, views
from wardledger.rules import AS_WRITTEN
from wardledger.schemas import (
    EPISODE_COLUMNS,
    EPISODE_FIELDS,
    EPISODE_KEY,
    PRICING_COLUMNS,
    SHEET_HEADERS,
    SPELL_COLUMNS,
    SPELL_KEY,
    TARIFF_COLUMNS,
    YEARLY_PAYMENT_COLUMNS,
)
from wardledger.session import materialize
from wardledger.sources import results
from wardledger.sources.staging import Staging
from wardledger.sources.tables import Warehouse

_SPELL_ID = ("spell", "hesid", "hrgcode")
_ADMISSION_ATTRIBUTES = ("admiage", "spelstart", "admimeth", "classpat")
_MONEY_COLUMNS = (
    "outpatient",
    "combined",
    "daycase",
    "elective",
    "nonelective",
    "per_day",
    "ssem_price",
)


def scan_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw staged episodes, with columns named by position."""
    return Staging(spark, source).episodes()


def normalise_codes(spark: SparkSession, source: str) -> DataFrame:
    """Normalise each staged episode's HRG code and admission method for comparison."""
    codes = ["hrgcode", "admimeth"]
    return conform.normalise_codes(
        scan_episodes(spark, source).select(*EPISODE_KEY, *codes), codes
    )


def conform_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return the accepted episodes cast to their declared types."""
    return views.load_accepted_episodes(spark, source, EPISODE_COLUMNS)


def enforce_contract(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw episodes that violate the data contract, each with all its violations."""
    raw_episodes = scan_episodes(spark, source)
    return conform.enforce_contract(
        raw_episodes, EPISODE_FIELDS, "quarantine"
    ).invalid.selectExpr(
        "raw.spell",
        "raw.hesid",
        "raw.epiorder",
        "transform(violations, v -> concat(v.column_name, ' ', v.violation)) AS faults",
    )


def stamp_validity(spark: SparkSession, source: str) -> DataFrame:
    """Union the raw rows of all price sheets, each with its validity period."""
    return tariffs.union_sheets(Staging(spark, source).price_sheets())


def _select_with_sheet_year(sheets: DataFrame, *columns: str) -> DataFrame:
    return sheets.select(year("dt_effect").alias("sheet_year"), *columns)


def scan_tariff_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Read the twelve raw columns of every price sheet."""
    return _select_with_sheet_year(stamp_validity(spark, source), *SHEET_HEADERS)


def null_sentinel(spark: SparkSession, source: str) -> DataFrame:
    """Return the outpatient prices, with dashes ("no price") replaced by null."""
    sheets = tariffs.null_sentinel(stamp_validity(spark, source), ["outpatient"])
    return _select_with_sheet_year(sheets, "hrg", "outpatient")


def resolve_elective_prices(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw values used for each sheet row's day-case and elective prices."""
    overrides = AS_WRITTEN.daycase_overrides
    sheets = tariffs.resolve_elective_prices(stamp_validity(spark, source), overrides)
    return _select_with_sheet_year(sheets, "hrg", "daycase", "elective")


def mask_short_stay_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the short-stay rates, masked where the flag marks them as not applicable."""
    sheets = tariffs.mask_short_stay_rates(stamp_validity(spark, source))
    return _select_with_sheet_year(sheets, "hrg", "ssem_flag", "ssem_pct", "ssem_price")


def parse_money_columns(spark: SparkSession, source: str) -> DataFrame:
    """Parse every money column in the sheets as an amount, whether or not pricing uses it."""
    sheets = conform.parse_money_columns(stamp_validity(spark, source), _MONEY_COLUMNS)
    return _select_with_sheet_year(sheets, "hrg", *_MONEY_COLUMNS)


def parse_percent_columns(spark: SparkSession, source: str) -> DataFrame:
    """Parse every short-stay percentage in the sheets as a fraction."""
    sheets = conform.parse_percent_columns(stamp_validity(spark, source), ["ssem_pct"])
    return _select_with_sheet_year(sheets, "hrg", "ssem_pct")


def normalise_tariff_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Return the typed sheet prices before any rule set overrides are applied."""
    typed_tariffs = tariffs.normalise_tariff_sheet(stamp_validity(spark, source))
    return typed_tariffs.select(*TARIFF_COLUMNS)


def build_tariff_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the tariff history used by the payment job, without writing it."""
    return views.load_tariff_history(spark, source)


def preprocess(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the episode and tariff tables for pricing, and return the episodes' pricing columns."""
    staging = Staging(spark, source)
    store = Warehouse(spark, warehouse)
    episodes, _ = loading.preprocess(
        staging.episodes(),
        staging.price_sheets(),
        store.area("pricing"),
        columns=PRICING_COLUMNS,
    )
    return episodes.accepted().select(*PRICING_COLUMNS)


def first_episode_values(spark: SparkSession, source: str) -> DataFrame:
    """Return each episode of a clean stay with the first episode's admission attributes."""
    episodes = spells.with_first_episode_values(views.episodes(spark, source))
    return episodes.select(*EPISODE_KEY, *_ADMISSION_ATTRIBUTES)


def last_episode_end(spark: SparkSession, source: str) -> DataFrame:
    """Return each episode of a clean stay with the last episode's end time."""
    episodes = spells.with_last_episode_end(views.episodes(spark, source))
    return episodes.select(*EPISODE_KEY, "epiend", "spelend")


def episode_spell_values(spark: SparkSession, source: str) -> DataFrame:
    """Return each episode of a clean stay with its admission attributes and discharge time."""
    return spells.with_spell_values(views.episodes(spark, source)).select(
        *EPISODE_KEY,
        "hrgcode",
        "epiend",
        "admiage",
        "spelstart",
        "spelend",
        "admimeth",
        "classpat",
    )


def distinct_spells(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the episode-level values into spell rows."""
    return spells.deduplicate_spells(
        spells.add_stay_days(episode_spell_values(spark, source))
    )


def add_stay_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the length of each clean stay, counted as midnights crossed."""
    stays = views.load_clean_stays(spark, source)
    return stays.select("hesid", "spell", "spelstart", "spelend", "speldur")


def add_surrogate_key(spark: SparkSession, source: str) -> DataFrame:
    """Give spell rows consecutive surrogate keys from 1, ordered by patient, stay and HRG code."""
    return keys.add_surrogate_key(
        views.load_spell_rows(spark, source), "spid", order_by=SPELL_KEY
    )


def match_tariff(spark: SparkSession, source: str) -> DataFrame:
    """Join each spell row to the tariff in effect for its HRG code at discharge."""
    return pricing.match_tariff(*views.load_spells_and_tariffs(spark, source))


def flag_admission_method(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each spell row was an emergency or an elective admission."""
    admission_methods = views.load_spell_rows(spark, source).select(
        *_SPELL_ID, "admimeth"
    )
    return pricing.flag_admission_method(admission_methods)


def flag_stay_conditions(spark: SparkSession, source: str) -> DataFrame:
    """Return each matched spell row's age, HRG code, length-of-stay and patient class flags."""
    flagged = pricing.flag_stay_conditions(match_tariff(spark, source))
    return flagged.select(*_SPELL_ID, *stay_flags(AS_WRITTEN))


def classify_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each matched spell row's category and the flags that determine it.

    Also registers the same rule as the SQL function ``spell_category`` in this session.
    """
    pricing.register_sql_functions(spark)
    return pricing.classify_spells(match_tariff(spark, source)).select(
        *_SPELL_ID, *admission_flags(AS_WRITTEN), *stay_flags(AS_WRITTEN), "category"
    )


def register_sql_functions(spark: SparkSession, source: str) -> DataFrame:
    """Register the SQL functions and classify each matched spell row with ``spell_category``."""
    pricing.register_sql_functions(spark)
    return match_tariff(spark, source).selectExpr(
        *_SPELL_ID,
        "spell_category(admimeth, admiage, classpat, speldur, ssem_valid) AS category",
    )


def add_excess_days(spark: SparkSession, source: str) -> DataFrame:
    """Return each matched spell row's excess days beyond the trim point of its category."""
    priced = views.load_priced_rows(spark, source)
    return priced.select(*_SPELL_ID, "speldur", "trim_point", "excess_days")


def add_long_stay_payment(spark: SparkSession, source: str) -> DataFrame:
    """Return each matched spell row's long-stay payment for its excess days."""
    priced = views.load_priced_rows(spark, source)
    return priced.select(*_SPELL_ID, "excess_days", "trim_pay", "long_stay_payment")


def price_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each payment's breakdown: category, base price, excess days and long-stay payment."""
    return views.load_priced_rows(spark, source).select(
        *SPELL_COLUMNS,
        "tariff_year",
        "category",
        "base_price",
        "trim_point",
        "excess_days",
        "long_stay_payment",
        "final_payment",
    )


def replace_table(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Run a full refresh of the paid rows table and read it back.

    If ``name`` is given, the table is also registered in the catalog for SQL queries.
    """
    df = views.paid_rows(spark, source).select(*YEARLY_PAYMENT_COLUMNS)
    return results.replace_table(
        df, f"{Warehouse(spark, warehouse).path}/paid_rows", name
    ).read()


def read_payments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write only the payment amounts, with no quarantine, and read them as an analyst would."""
    target_path = f"{Warehouse(spark, warehouse).path}/bare_payments"
    amounts = views.paid_rows(spark, source).select("spell", "hesid", "final_payment")
    results.replace_table(keys.add_surrogate_key(amounts, "rid"), target_path)
    return results.read_payments(spark, target_path)


def write_clustered(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write and read back accepted episodes, clustered by HRG code and end time for lookups."""
    target_path = f"{Warehouse(spark, warehouse).path}/episodes_by_code"
    # Computing range boundaries takes an extra pass; materialize to avoid reparsing the raw rows.
    episodes = materialize(views.load_accepted_episodes(spark, source, PRICING_COLUMNS))
    return results.write_clustered(episodes, target_path, ["hrgcode", "epiend"]).read()
