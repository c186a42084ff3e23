"""Update tariffs and payments for price revisions and additional tariff years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardledger.functions.calendar import FIRST_DAY, LAST_DAY, month_start
from wardledger.operators.adjustments import compute_payment_adjustments
from wardledger.operators.conform import accepted
from wardledger.operators.pricing import apply_tariffs, filter_paid_rows
from wardledger.operators.revisions import (
    apply_revisions,
    to_revision_schema,
    validate_revisions,
)
from wardledger.operators.skew import lookup_join
from wardledger.operators.tariffs import normalise_tariff_sheet
from wardledger.operators.uploads import detect_sheet_layouts, parse_uploaded_sheets
from wardledger.plans import views
from wardledger.schemas import SPELL_KEY, TARIFF_COLUMNS, YEARLY_PAYMENT_COLUMNS
from wardledger.session import materialize, run_concurrently
from wardledger.sources.staging import EPISODES, PRICING_INPUTS, Staging
from wardledger.sources.tables import Warehouse

_MONTH = "discharge_month"


def merge_price_revisions(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge in-year price revisions, including backdated ones, into the stored tariff history.

    The history is rebuilt from the currently staged sheets and all revisions merged so far.
    """
    store = Warehouse(spark, warehouse)
    table = store.table("revised_tariffs")
    revisions, history = run_concurrently(
        spark,
        lambda: materialize(
            validate_revisions(Staging(spark, source).price_revisions())
        ),
        lambda: to_revision_schema(views.load_tariff_history(spark, source)),
    )
    if table.exists():
        history = history.unionByName(table.read().filter("revision_id IS NOT NULL"))
    rejected = revisions.filter("rejected").select(
        "revision_id", "published_at", "effective_from", "violations", "raw"
    )
    quarantine = store.table("quarantined_revisions")
    run_concurrently(
        spark,
        lambda: table.replace(apply_revisions(history, accepted(revisions))),
        lambda: quarantine.replace_keys(rejected, revisions.select("revision_id")),
    )
    return table.read().select(*TARIFF_COLUMNS, "revision_id")


def reprice_revised_tariffs(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the back payments and refunds caused by revisions, and update stored payments.

    Spell rows and payments are partitioned by discharge month and rebuilt if the staging folder has
    changed. Only the months spanned by revisions are read, and only affected rows are rewritten.
    The unrevised payments are retained, so a rerun returns the same adjustments.
    """
    store = Warehouse(spark, warehouse)
    spells = store.table("revisable_spells", partition_by=_MONTH)
    payments = store.table("revised_payments", partition_by=_MONTH)
    columns = (*YEARLY_PAYMENT_COLUMNS, _MONTH)

    def rebuild_stale_tables() -> None:
        fingerprint = Staging(spark, source).fingerprint(*PRICING_INPUTS)
        if not spells.is_built_from(fingerprint):
            spell_rows = views.load_spell_rows(spark, source).withColumn(
                _MONTH, month_start("spelend")
            )
            payable = spell_rows.filter(col(_MONTH).between(FIRST_DAY, LAST_DAY))
            spells.rebuild(payable.hint("rebalance", _MONTH), fingerprint)
        if not payments.is_built_from(fingerprint):
            priced = apply_tariffs(
                spells.read(), views.load_tariff_history(spark, source)
            )
            payments.rebuild(filter_paid_rows(priced).select(*columns), fingerprint)

    _, history = run_concurrently(
        spark,
        rebuild_stale_tables,
        lambda: merge_price_revisions(spark, source, store.path),
    )
    revised = history.filter("revision_id IS NOT NULL")
    date_range = revised.agg(
        F.min(month_start("dt_effect")), expr("max(date(dt_expire) - 1)")
    ).first()
    in_revision_range = col(_MONTH).between(*date_range)
    # Revisions of the same HRG code never overlap, so the join yields one row per affected spell row.
    repriced = apply_tariffs(spells.read().filter(in_revision_range), revised)
    after = materialize(repriced.select(*columns, "revision_id"))
    unrevised = payments.read(as_built=True).filter(in_revision_range)
    before = lookup_join(unrevised, after.select(*SPELL_KEY, "revision_id"), SPELL_KEY)
    payments.replace_keys(
        filter_paid_rows(after).drop("revision_id"), after.select(*SPELL_KEY)
    )
    return compute_payment_adjustments(before, after, (*SPELL_KEY, "revision_id"))


def _collect_tariff_years(tariffs: DataFrame) -> list[int]:
    return [
        year for (year,) in tariffs.select(F.year("dt_effect")).distinct().collect()
    ]


def extend_tariff_years(
    spark: SparkSession, source: str, warehouse: str | None = None, redo: bool = False
) -> DataFrame:
    """Add the uploaded years to the tariff history and return the payments for all years.

    An upload replaces the staged sheet for its year. Only years whose tariffs are new or changed
    since the last run are priced and written. If ``redo`` is set or the episodes have changed, all
    years are reprocessed.
    """
    store = Warehouse(spark, warehouse)
    payments = store.table("payments_by_year", partition_by="tariff_year")
    applied_tariffs = store.table("applied_tariffs")

    def load_uploaded_tariffs() -> DataFrame:
        uploads = Staging(spark, source).sheet_uploads()
        sheets = parse_uploaded_sheets(
            uploads, materialize(detect_sheet_layouts(uploads))
        )
        return materialize(normalise_tariff_sheet(sheets).select(*TARIFF_COLUMNS))

    uploaded, staged, spells, fingerprint = run_concurrently(
        spark,
        load_uploaded_tariffs,
        lambda: materialize(views.load_tariff_history(spark, source)),
        lambda: views.load_spell_rows(spark, source),
        lambda: Staging(spark, source).fingerprint(EPISODES),
    )
    year = F.year("dt_effect")
    history = uploaded.unionByName(
        staged.filter(~year.isin(_collect_tariff_years(uploaded)))
    )

    changed = history
    if applied_tariffs.exists():
        previous_history = applied_tariffs.read()
        changed = history.exceptAll(previous_history).union(
            previous_history.exceptAll(history)
        )
    if redo or not applied_tariffs.is_built_from(fingerprint):
        changed = changed.union(history)
    years = _collect_tariff_years(changed)
    if years or not payments.exists():
        priced = apply_tariffs(spells, history.filter(year.isin(years)))
        payments.replace_partitions(
            filter_paid_rows(priced).select(*YEARLY_PAYMENT_COLUMNS), years
        )
        applied_tariffs.rebuild(history, fingerprint)
    return payments.read()
