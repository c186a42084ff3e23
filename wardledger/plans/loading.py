"""Load the staged tables into typed episode, tariff and spell tables.

Like every job that writes output, these take a staging folder, ``source``, and an output folder,
``warehouse``. If no warehouse is given, they write to a new folder.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from wardledger.operators import spells
from wardledger.operators.conform import accepted, validate_episodes
from wardledger.operators.keys import add_surrogate_key
from wardledger.operators.tariffs import (
    build_tariff_history,
    validate_tariff_sheet,
    union_sheets,
)
from wardledger.operators.uploads import detect_sheet_layouts, parse_uploaded_sheets
from wardledger.plans import views
from wardledger.rules import AS_WRITTEN, PricingRules
from wardledger.schemas import EPISODE_COLUMNS, SPELL_COLUMNS, STAY_KEY, TARIFF_COLUMNS
from wardledger.session import materialize, run_concurrently
from wardledger.sources.results import ResultTable, write_clustered
from wardledger.sources.staging import PRICE_SHEETS, Staging
from wardledger.sources.tables import ValidatedTable, Warehouse

log = logging.getLogger(__name__)


class StoredTariffs(NamedTuple):
    """The tariff history table and the quarantine table of rejected sheet rows."""

    history: ResultTable
    quarantine: ResultTable


def store_episodes(
    raw_episodes: DataFrame,
    store: Warehouse,
    columns: Sequence[str] = EPISODE_COLUMNS,
    date_format: str | None = None,
) -> ValidatedTable:
    """Validate all raw episode columns and overwrite the table with the typed ``columns``."""
    table = store.screened_table("episodes")
    table.replace(
        add_surrogate_key(validate_episodes(raw_episodes, columns, date_format), "hid")
    )
    return table


def get_rejected_sheet_rows(
    sheets: Mapping[int, DataFrame], rules: PricingRules
) -> DataFrame:
    """Return the raw sheet rows that fail validation, with their year and violations."""
    validated = validate_tariff_sheet(union_sheets(sheets), rules.daycase_overrides)
    return validated.filter("rejected").selectExpr(
        "year(dt_effect) AS sheet_year", "violations", "raw"
    )


def store_tariffs(
    sheets: Mapping[int, DataFrame], store: Warehouse, rules: PricingRules = AS_WRITTEN
) -> StoredTariffs:
    """Validate raw sheets, keyed by tariff year, and overwrite the tariff history."""
    quarantine = store.result("quarantined_sheet_rows")
    history, _ = run_concurrently(
        store.spark,
        lambda: write_clustered(
            build_tariff_history(sheets, rules),
            f"{store.path}/tariffs",
            ["hrgcode", "dt_effect", "dt_expire"],
            surrogate_key="tid",
        ),
        lambda: quarantine.replace(get_rejected_sheet_rows(sheets, rules)),
    )
    return StoredTariffs(history, quarantine)


def preprocess(
    raw_episodes: DataFrame,
    sheets: Mapping[int, DataFrame],
    store: Warehouse,
    rules: PricingRules = AS_WRITTEN,
    columns: Sequence[str] = EPISODE_COLUMNS,
    date_format: str | None = None,
) -> tuple[ValidatedTable, StoredTariffs]:
    """Overwrite the episode and tariff tables. If only one is written, a rerun completes both."""
    episodes, tariffs = run_concurrently(
        store.spark,
        lambda: store_episodes(raw_episodes, store, columns, date_format),
        lambda: store_tariffs(sheets, store, rules),
    )
    return episodes, tariffs


def load_episodes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the staged episodes in their declared types and quarantine invalid rows."""
    return store_episodes(
        Staging(spark, source).episodes(), Warehouse(spark, warehouse)
    ).accepted()


def load_tariff_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Clean the yearly price sheets and store them as one effective-dated history."""
    sheets = Staging(spark, source).price_sheets()
    return store_tariffs(sheets, Warehouse(spark, warehouse)).history.read()


def preprocess_stage(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load episodes and tariffs in one run and return a row count reconciliation per input.

    Stored and rejected counts are read back from the output tables, so they verify the load.
    """
    staging = Staging(spark, source)
    raw_episodes = staging.episodes()
    sheets = staging.price_sheets()
    episodes, tariffs = preprocess(raw_episodes, sheets, Warehouse(spark, warehouse))

    history = tariffs.history.read()
    quarantine = tariffs.quarantine.read()
    inputs = {
        "staged_episodes": (raw_episodes, episodes.accepted(), episodes.quarantine())
    }
    for year, sheet in sheets.items():
        inputs[PRICE_SHEETS[year]] = (
            sheet,
            history.filter(F.year("dt_effect") == year),
            quarantine.filter(col("sheet_year") == year),
        )
    metrics = ("rows_read", "rows_stored", "rows_rejected")
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS source_table", f"'{metric}' AS counted_as")
        for name, dfs in inputs.items()
        for metric, df in (
            *zip(metrics, dfs),
            ("even_if_empty", spark.range(0, 1, 1, 1)),
        )
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("source_table")
        .agg(
            *(count_if(col("counted_as") == metric).alias(metric) for metric in metrics)
        )
    )


def build_spells(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write spell rows clustered by HRG code and discharge time, and quarantine withheld stays."""
    store = Warehouse(spark, warehouse)
    rejected_count = count_if("rejected").alias("rejected_rows")
    stays = materialize(
        spells.aggregate_stays(views.episodes(spark, source), rejected_count)
    )
    spell_rows = spells.explode_to_spells(spells.filter_clean_stays(stays)).select(
        *SPELL_COLUMNS
    )
    withheld = (
        stays.filter("withheld")
        .dropna(subset=STAY_KEY)
        .select(*STAY_KEY, "rejected_rows")
    )
    table, _ = run_concurrently(
        spark,
        lambda: write_clustered(
            spell_rows,
            f"{store.path}/spells",
            ["hrgcode", "spelend"],
            surrogate_key="spid",
        ),
        lambda: store.result("spells_withheld").replace(withheld),
    )
    return table.read()


def import_price_sheets(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Parse spreadsheet exports for any year into tariff rows, matching columns by header.

    Only the partitions of the imported years are overwritten. A sheet with a missing column is
    rejected in full and reported, and the existing data for its year is preserved.
    """
    store = Warehouse(spark, warehouse)
    uploads = Staging(spark, source).sheet_uploads()
    layouts = materialize(detect_sheet_layouts(uploads))
    # Valid years have four digits, so the result is small enough to collect to the driver.
    years = [row.sheet_year for row in layouts.filter("refusal IS NULL").collect()]
    validated = materialize(
        validate_tariff_sheet(parse_uploaded_sheets(uploads, layouts))
    )

    lineage_columns = ("sheet_year", "row_no")
    tariffs = store.table("uploaded_tariffs", partition_by="sheet_year")
    quarantine = store.table("quarantined_upload_rows", partition_by="sheet_year")
    sheet_errors = store.table("refused_sheets")
    rejected_rows = validated.filter("rejected").select(
        *lineage_columns, "violations", "raw"
    )
    rejected_sheets = layouts.filter("refusal IS NOT NULL")
    run_concurrently(
        spark,
        lambda: tariffs.replace_partitions(
            accepted(validated).select(*lineage_columns, *TARIFF_COLUMNS), years
        ),
        lambda: quarantine.replace_partitions(rejected_rows, years),
        lambda: sheet_errors.replace(
            rejected_sheets.select("sheet_year", "refusal", "missing_headers")
        ),
    )
    log.info(
        "imported the sheets of %s; any refused ones are in %s",
        sorted(years),
        sheet_errors.path,
    )
    return tariffs.read().filter(col("sheet_year").isin(years))
