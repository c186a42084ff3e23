"""The payment job, which builds the payments table from staged episodes and price sheets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardledger.errors import InvalidRowsError
from wardledger.operators.conform import (
    OnInvalid,
    accepted,
    check_policy,
    explain_rejections,
    validate_episodes,
)
from wardledger.operators.keys import add_surrogate_key
from wardledger.operators.pricing import apply_tariffs
from wardledger.operators.spells import build_spells, summarise_stay_rejections
from wardledger.operators.tariffs import build_tariff_history
from wardledger.plans.loading import get_rejected_sheet_rows
from wardledger.rules import AS_WRITTEN, CORRECTED, PricingRules
from wardledger.schemas import PAYMENT_COLUMNS, PRICING_COLUMNS, STAY_KEY
from wardledger.session import create_small_dataframe, run_concurrently
from wardledger.sources.files import Folder
from wardledger.sources.results import ResultTable, register_catalog_view
from wardledger.sources.staging import Staging
from wardledger.sources.tables import Warehouse

log = logging.getLogger(__name__)

_PAID_COLUMNS = ("spell", "hesid", "hrgcode", "category", "final_payment")

_PAYMENT_OUTCOME = """
    CASE
        WHEN final_payment IS NOT NULL THEN 'paid'
        WHEN base_price IS NULL THEN 'no_base_price'
        WHEN excess_days IS NULL THEN 'no_trim_point'
        WHEN trim_pay IS NULL THEN 'no_daily_rate'
        ELSE 'amount_too_large'
    END
"""


class CheckResult(NamedTuple):
    """Checked and failed row counts for one pre-publication validation check."""

    check_name: str
    rows_checked: int
    rows_failed: int


class PaymentValidationError(InvalidRowsError):
    """Raised when a strict run finds invalid rows. The payments table is left unchanged."""

    def __init__(self, checks: Sequence[CheckResult]) -> None:
        self.checks = checks
        counts = ", ".join(
            f"{failed} of {checked} {name}" for name, checked, failed in checks
        )
        super().__init__(f"payments were not published; failed rows: {counts}")


class PaymentRun(NamedTuple):
    """The published table and, for a strict run, the validation checks that passed."""

    table: ResultTable
    checks: Sequence[CheckResult]


class _ValidationSplit(NamedTuple):
    """A dataset split into rows that passed validation and rows that failed, with reasons."""

    passed: DataFrame
    failed: DataFrame


def _write_draft_payments(
    episodes: DataFrame,
    sheets: Mapping[int, DataFrame],
    rules: PricingRules,
    date_format: str | None,
    draft: Folder,
) -> dict[str, _ValidationSplit]:
    """Price validated episodes and write to ``draft``, with paid rows in their own partition."""
    history = build_tariff_history(sheets, rules)
    priced = apply_tariffs(build_spells(episodes), history, rules)
    priced = add_surrogate_key(priced, "rid").selectExpr(
        "rid", *_PAID_COLUMNS, f"{_PAYMENT_OUTCOME} AS reason"
    )
    rejected = episodes.filter("rejected").select(*STAY_KEY, "raw")
    _, rejected_episodes, rejected_sheet_rows = run_concurrently(
        episodes.sparkSession,
        lambda: priced.write.parquet(draft.path, partitionBy="reason"),
        lambda: explain_rejections(rejected, date_format),
        lambda: get_rejected_sheet_rows(sheets, rules),
    )
    draft_payments = episodes.sparkSession.read.schema(priced.schema).parquet(
        draft.path
    )
    is_paid = col("reason") == "paid"
    return {
        "episodes": _ValidationSplit(accepted(episodes), rejected_episodes),
        "sheets": _ValidationSplit(history, rejected_sheet_rows),
        "payments": _ValidationSplit(
            draft_payments.filter(is_paid).drop("reason"),
            draft_payments.filter(~is_paid).drop("rid"),
        ),
    }


def _summarise_check(name: str, outcome: _ValidationSplit) -> CheckResult:
    failed_count = outcome.failed.count()
    return CheckResult(name, outcome.passed.count() + failed_count, failed_count)


def _write_quarantine(
    outcomes: Mapping[str, _ValidationSplit], store: Warehouse
) -> None:
    failed_rows = {name: outcome.failed for name, outcome in outcomes.items()}
    failed_rows["stays"] = summarise_stay_rejections(failed_rows["episodes"]).drop(
        "accepted_rows"
    )
    writes = [
        partial(store.result(name).replace, df) for name, df in failed_rows.items()
    ]
    run_concurrently(store.spark, *writes)


def publish_payments(
    raw_episodes: DataFrame,
    sheets: Mapping[int, DataFrame],
    store: Warehouse,
    rules: PricingRules = AS_WRITTEN,
    on_invalid: OnInvalid = "quarantine",
    date_format: str | None = None,
) -> PaymentRun:
    """Price raw episodes using sheets for any tariff years, and overwrite the payments table.

    Each rule set has its own table, ``payments_<rules>``. Rejected ``episodes`` and rows of
    ``sheets``, withheld ``stays`` and null ``payments`` are written to tables of those names under
    ``payments_<rules>_quarantine``. In strict mode (``on_invalid="raise"``), any such row raises
    ``PaymentValidationError``, and the rows are written under ``payments_<rules>_refusal`` instead.

    Raw episodes are parsed once and payments are written once. The parsed columns are cached on
    the executors, so no intermediate tables are left behind even if the run is killed.
    """
    check_policy(on_invalid)
    spark = store.spark
    name = f"payments_{rules.name}"
    table = store.result(name)
    with ExitStack() as cleanup:
        draft = cleanup.enter_context(table.draft())
        episodes = validate_episodes(
            raw_episodes, PRICING_COLUMNS, date_format, explain=False
        )
        cleanup.callback(episodes.persist(StorageLevel.DISK_ONLY).unpersist)
        outcomes = _write_draft_payments(episodes, sheets, rules, date_format, draft)
        checks = []
        if on_invalid == "raise":
            checks = run_concurrently(
                spark, *(partial(_summarise_check, *item) for item in outcomes.items())
            )
        if any(check.rows_failed for check in checks):
            _write_quarantine(outcomes, store.area(f"{name}_refusal"))
            raise PaymentValidationError(checks)
        _write_quarantine(outcomes, store.area(f"{name}_quarantine"))
        payments = outcomes["payments"].passed
        paid_partition = Folder(spark, f"{draft.path}/reason=paid")
        if paid_partition.exists():
            table.publish(paid_partition, payments.schema)
        else:
            table.replace(payments)
    return PaymentRun(table, checks)


def run_payment_job(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    rules: PricingRules = AS_WRITTEN,
    on_invalid: OnInvalid = "quarantine",
    name: str | None = None,
) -> PaymentRun:
    """Run ``publish_payments`` on staged tables. Register a catalog view if ``name`` is given."""
    staging = Staging(spark, source)
    raw_episodes, sheets = run_concurrently(
        spark, staging.episodes, staging.price_sheets
    )
    run = publish_payments(
        raw_episodes, sheets, Warehouse(spark, warehouse), rules, on_invalid
    )
    if name:
        register_catalog_view(spark, run.table.path, name, PAYMENT_COLUMNS)
    return run


def calculate_payments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Price every spell, overwrite the payments table and read it back."""
    return (
        run_payment_job(spark, source, warehouse).table.read().select(*PAYMENT_COLUMNS)
    )


def calculate_payments_corrected(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run the payment job with the corrected short-stay and 2018 day-case prices."""
    return (
        run_payment_job(spark, source, warehouse, CORRECTED)
        .table.read()
        .select(*_PAID_COLUMNS)
    )


def calculate_payments_strict(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run the payment job in strict mode and return the validation results instead of raising."""
    try:
        checks = run_payment_job(spark, source, warehouse, on_invalid="raise").checks
        published = True
    except PaymentValidationError as error:
        log.error("%s", error)
        checks, published = error.checks, False
    schema = "check_name string, rows_checked bigint, rows_failed bigint"
    return create_small_dataframe(spark, checks, schema).withColumn(
        "published", lit(published)
    )
