"""Ingest delivered episode files and export payment files.

Each job reads the staged ``extract_lines`` table, or the text files in ``folder`` if one is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators import extracts
from wardledger.operators.conform import conform_episodes
from wardledger.operators.pricing import apply_tariffs, filter_paid_rows
from wardledger.operators.skew import lookup_join
from wardledger.operators.spells import build_spells
from wardledger.plans import views
from wardledger.schemas import EPISODE_COLUMNS, YEARLY_PAYMENT_COLUMNS
from wardledger.session import materialize
from wardledger.sources.results import ResultTable
from wardledger.sources.staging import Staging
from wardledger.sources.tables import Table, Warehouse
from wardledger.sources.text_files import scan_extract_folder

log = logging.getLogger(__name__)

# These options let any code round-trip through CSV, including empty strings and codes with
# whitespace, quotes or line breaks. The null marker is longer than any code, so it can't collide.
_LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "(missing)",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _read_delivered_lines(
    spark: SparkSession, source: str, folder: str | None
) -> DataFrame:
    return (
        scan_extract_folder(spark, folder)
        if folder
        else Staging(spark, source).extract_lines()
    )


def import_extract_files(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Store the valid lines of delivered files as typed episodes, and quarantine invalid lines.

    Reimporting a file replaces its rows.
    """
    lines = _read_delivered_lines(spark, source, folder)
    table = Warehouse(spark, warehouse).screened_table("imported_episodes")
    table.replace_keys(
        extracts.validate_lines(lines), lines.select("file_id").distinct()
    )
    return table.accepted()


def register_new_files(lines: DataFrame, store: Warehouse) -> tuple[Table, Table]:
    """Validate and register new files, and return the file registry and the episode table.

    A new file that duplicates a registered file but has a lower id replaces it as the original.
    Episodes are committed before the registry, overwriting any rows from the same files.
    If the job fails between the two writes, a rerun reprocesses those files without duplicates.
    """
    registry = store.table("file_register")
    episodes = store.table("admitted_episodes")
    registered, new_lines = None, lines
    if registry.exists():
        registered = registry.read()
        new_lines = lookup_join(
            lines, registered.select("file_id"), ["file_id"], "anti"
        )
    summaries = materialize(extracts.summarise_files(new_lines))
    files = materialize(extracts.classify_files(summaries, registered))
    extracts.verify_duplicate_files(files, lines)

    ids_to_load = files.filter("is_new AND status = 'loaded'").select("file_id")
    ids_to_replace = files.filter("is_new OR status != 'loaded'").select("file_id")
    typed = conform_episodes(
        extracts.split_fields(lookup_join(lines, ids_to_load, ["file_id"], "semi"))
    )
    episodes.replace_keys(
        typed.select("file_id", "line_no", *EPISODE_COLUMNS), ids_to_replace
    )
    registry.replace_keys(files.drop("is_new"), files.select("file_id"))
    return registry, episodes


def admit_extract_files(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load each delivered file in full or not at all, and detect duplicate files."""
    registry, _ = register_new_files(
        _read_delivered_lines(spark, source, folder), Warehouse(spark, warehouse)
    )
    return registry.read().select(*extracts.REGISTER_COLUMNS)


def price_delivered_files(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Price all loaded files together and export the payments as CSV, partitioned by tariff year.

    The export contains no patient details except ``hesid``. Returns the data read back from it.
    """
    store = Warehouse(spark, warehouse)
    tariffs = views.load_tariff_history(spark, source)
    _, episodes = register_new_files(
        _read_delivered_lines(spark, source, folder), store
    )
    payments = filter_paid_rows(apply_tariffs(build_spells(episodes.read()), tariffs))
    export = ResultTable(spark, f"{store.path}/payment_export", "csv", _LOSSLESS_CSV)
    export.replace(payments.select(*YEARLY_PAYMENT_COLUMNS), partition_by="tariff_year")
    log.info("exported payments to %s", export.path)
    return export.read().select(*YEARLY_PAYMENT_COLUMNS)
