"""Update episodes and payments from the change feed of corrections and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from wardledger.functions.calendar import month_start
from wardledger.functions.generators import explode_literals
from wardledger.operators import feed
from wardledger.operators.adjustments import compute_payment_adjustments
from wardledger.operators.pricing import apply_tariffs, filter_paid_rows, payment_totals
from wardledger.operators.skew import lookup_join
from wardledger.operators.spells import (
    build_spells,
    filter_clean_stays,
    aggregate_stays,
    explode_to_spells,
)
from wardledger.plans import views
from wardledger.schemas import (
    EPISODE_COLUMNS,
    EPISODE_KEY,
    LIVE_PAYMENT_COLUMNS,
    PRICING_COLUMNS,
    SPELL_COLUMNS,
    STAY_KEY,
)
from wardledger.session import materialize, run_concurrently
from wardledger.sources.staging import EPISODES, PRICING_INPUTS, Staging
from wardledger.sources.tables import Table, Warehouse

REPORTING_CUTOFFS = (
    date(2017, 10, 1),
    date(2018, 4, 1),
    date(2018, 10, 1),
    date(2019, 4, 1),
)


def prepare_upserts(messages: DataFrame) -> DataFrame:
    """Deduplicate valid messages to the latest per key, and materialize them for merging."""
    return materialize(feed.get_latest_messages(messages).select(*messages.columns))


def _read_stored_messages(episodes: Table, keys: DataFrame | None = None) -> DataFrame:
    return episodes.read(matching=keys).filter("msg_id IS NOT NULL")


def merge_messages(episodes: Table, upserts: DataFrame) -> None:
    """Merge the output of ``prepare_upserts`` into an episode table.

    The table keeps the latest message per key, including deletes as tombstones. An older message
    that arrives late is therefore ignored, and can't restore a deleted episode.
    """
    keys = upserts.select(*EPISODE_KEY)
    latest_messages = upserts
    if episodes.exists():
        stored_messages = _read_stored_messages(episodes, keys).select(*upserts.columns)
        latest_messages = feed.get_latest_messages(upserts.union(stored_messages))
    episodes.replace_keys(
        latest_messages.selectExpr(*upserts.columns, "false AS rejected"), keys
    )


def get_affected_stay_keys(messages: DataFrame) -> DataFrame:
    """Return the distinct stay keys in ``messages``."""
    return materialize(messages.select(*STAY_KEY).distinct())


class Amendment(NamedTuple):
    """The keys of the stays affected by a batch of messages, and their repriced payments."""

    stays: DataFrame
    after: DataFrame


class AmendableLedger:
    """Episode and payment tables, repriced incrementally for the stays that messages affect.

    The tables are built from the staging folder on first use and rebuilt whenever it changes.
    Previously merged messages are preserved across rebuilds.
    """

    def __init__(self, store: Warehouse, source: str) -> None:
        spark = store.spark
        self.episodes = store.bucketed_table("episodes", STAY_KEY)
        self.payments = store.bucketed_table("payments", STAY_KEY)
        is_initial_load = not self.episodes.exists()
        self._tariffs, self.basis, _ = run_concurrently(
            spark,
            lambda: materialize(views.load_tariff_history(spark, source)),
            lambda: Staging(spark, source).fingerprint(*PRICING_INPUTS),
            lambda: _sync_staged_episodes(
                self.episodes, spark, source, PRICING_COLUMNS
            ),
        )
        if is_initial_load:
            self.payments.rebuild(self._price(self.episodes.read()), self.basis)
        elif not self.payments.is_built_from(self.basis):
            self.payments.rebuild(self._price(views.episodes(spark, source)))
            self.settle(
                self._reprice(
                    get_affected_stay_keys(_read_stored_messages(self.episodes))
                )
            )
            self.payments.record_basis(self.basis)

    def _price(self, episodes: DataFrame) -> DataFrame:
        priced = apply_tariffs(build_spells(episodes), self._tariffs)
        return filter_paid_rows(priced).select(*LIVE_PAYMENT_COLUMNS)

    def _reprice(self, stay_keys: DataFrame) -> Amendment:
        repriced = materialize(
            self._price(self.episodes.read(matching=stay_keys).filter("NOT deleted"))
        )
        return Amendment(stay_keys, repriced)

    def amend(self, messages: DataFrame) -> Amendment:
        """Merge valid messages into the episode table, and compute the resulting payments."""
        upserts = prepare_upserts(messages)
        merge_messages(self.episodes, upserts)
        return self._reprice(get_affected_stay_keys(upserts))

    def settle(self, amendment: Amendment) -> None:
        """Upsert or delete the stored payments of the affected stays."""
        self.payments.replace_keys(amendment.after, amendment.stays)


def _sync_staged_episodes(
    table: Table, spark: SparkSession, source: str, columns: Sequence[str]
) -> None:
    """Rebuild an episode table if the staged episodes changed. Merged messages take precedence."""
    fingerprint = Staging(spark, source).fingerprint(EPISODES)
    if table.is_built_from(fingerprint):
        return
    episodes = feed.to_merge_schema(views.episodes(spark, source, columns))
    if table.exists():
        messages = materialize(_read_stored_messages(table))
        unamended = lookup_join(
            episodes, messages.select(*EPISODE_KEY), EPISODE_KEY, "anti"
        )
        episodes = unamended.unionByName(messages)
    table.rebuild(episodes, fingerprint)


def merge_episode_feed(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge late-arriving, corrected and deleted episodes into the episode table.

    The table is synced with the staged episodes. Rejected episodes are kept and flagged, because
    their stays are withheld until a message replaces them. Returns the accepted episodes.
    """
    store = Warehouse(spark, warehouse)
    raw_messages = Staging(spark, source).feed()
    episodes = store.bucketed_table("merged_episodes", STAY_KEY)

    def quarantine_invalid_messages() -> None:
        rejected = feed.validate_messages(raw_messages).filter("rejected")
        quarantined = materialize(
            rejected.drop("rejected", *EPISODE_COLUMNS).distinct()
        )
        store.table("quarantined_messages").replace_keys(
            quarantined, quarantined.select("msg_id")
        )

    _, upserts, _ = run_concurrently(
        spark,
        lambda: _sync_staged_episodes(episodes, spark, source, EPISODE_COLUMNS),
        lambda: prepare_upserts(feed.get_usable_messages(raw_messages)),
        quarantine_invalid_messages,
    )
    merge_messages(episodes, upserts)
    return (
        episodes.read()
        .filter("NOT rejected AND NOT deleted")
        .select(*PRICING_COLUMNS, "msg_id")
    )


def reprice_amended_stays(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Update the stored payments of the stays affected by the feed, and return the adjustments.

    The baseline payments from before any message are kept, so a rerun returns the same adjustments.
    """
    messages = feed.get_usable_messages(Staging(spark, source).feed(), PRICING_COLUMNS)
    ledger = AmendableLedger(Warehouse(spark, warehouse).area("amended"), source)
    amendment = ledger.amend(messages)
    ledger.settle(amendment)
    baseline = ledger.payments.read(matching=amendment.stays, as_built=True)
    return compute_payment_adjustments(baseline, amendment.after, STAY_KEY).selectExpr(
        *STAY_KEY,
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed'"
        " ELSE 'changed' END AS change_kind",
        "rows_before",
        "rows_after",
        "total_before",
        "total_after",
        "adjustment",
    )


def episode_version_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store every episode version from the feed with its validity period."""
    table = Warehouse(spark, warehouse).result("episode_versions")
    table.replace(
        feed.build_version_history(
            feed.get_usable_messages(Staging(spark, source).feed())
        )
    )
    return table.read().select(
        *EPISODE_KEY,
        "version_no",
        "msg_id",
        "hrgcode",
        "epiend",
        "valid_from",
        "valid_to",
    )


def _build_spells_as_of(
    staged: DataFrame, latest_messages: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build spell rows with the ``cutoffs`` they are valid at, from each cut-off's latest messages.

    Most stays are never amended and are built once. Only amended stays are rebuilt per cut-off.
    """
    join_keys = ("cutoff_date", *EPISODE_KEY)
    amended_keys = latest_messages.select(*STAY_KEY).distinct()
    message_count = latest_messages.count()
    unaffected = lookup_join(
        staged, amended_keys, STAY_KEY, "anti", lookup_rows=message_count
    )
    affected = lookup_join(
        staged, amended_keys, STAY_KEY, "semi", lookup_rows=message_count
    )

    exploded = affected.withColumn("cutoff_date", explode_literals(cutoffs))
    unamended = lookup_join(
        exploded,
        latest_messages.select(*join_keys),
        join_keys,
        "anti",
        lookup_rows=message_count,
    )
    upserts = (
        latest_messages.filter("NOT deleted")
        .withColumn("rejected", lit(False))
        .select(*unamended.columns)
    )
    rebuilt = explode_to_spells(
        filter_clean_stays(
            aggregate_stays(unamended.union(upserts), by=("cutoff_date", *STAY_KEY))
        )
    )
    return (
        build_spells(unaffected)
        .withColumn("cutoffs", lit(list(cutoffs)))
        .union(rebuilt.select(*SPELL_COLUMNS, array("cutoff_date")))
    )


def payments_as_known(
    spark: SparkSession, source: str, cutoffs: Sequence[date] = REPORTING_CUTOFFS
) -> DataFrame:
    """Compute monthly payments as of each cut-off, using only the messages sent before it."""
    messages = (
        feed.get_usable_messages(Staging(spark, source).feed(), PRICING_COLUMNS)
        .withColumn("cutoff_date", explode_literals(cutoffs))
        .filter("date(sent_at) < cutoff_date")
    )
    staged, latest_messages, tariffs = run_concurrently(
        spark,
        lambda: materialize(views.episodes(spark, source)),
        lambda: materialize(
            feed.get_latest_messages(messages, by=("cutoff_date", *EPISODE_KEY))
        ),
        lambda: views.load_tariff_history(spark, source),
    )
    return (
        filter_paid_rows(
            apply_tariffs(
                _build_spells_as_of(staged, latest_messages, cutoffs), tariffs
            )
        )
        .withColumn("cutoff_date", explode("cutoffs"))
        .filter("date(spelend) < cutoff_date")
        .groupBy("cutoff_date", month_start("spelend").alias("discharge_month"))
        .agg(*payment_totals())
    )
