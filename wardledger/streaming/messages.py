"""Message feed streaming jobs. Results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window

from wardledger.functions.calendar import month_start
from wardledger.functions.money import total
from wardledger.operators import feed
from wardledger.plans.amendments import (
    AmendableLedger,
    merge_messages,
    prepare_upserts,
    get_affected_stay_keys,
)
from wardledger.schemas import EPISODE_KEY, PRICING_COLUMNS, STAY_KEY
from wardledger.sources.staging import Staging
from wardledger.sources.tables import Warehouse
from wardledger.streaming.runner import (
    TriggerConfig,
    Sink,
    deduplicate_stream,
    run_streams,
)

LATE_AFTER_DAYS = 30


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest each message exactly once: append usable ones to a typed log, quarantine the rest."""
    store = Warehouse(spark, warehouse).area("feed_ingest")
    message_log = store.screened_table("messages")
    deliveries = Staging(spark, source).feed_stream(pace.max_batch_bytes)

    def append_messages(batch_df: DataFrame, batch_id: int) -> None:
        message_log.append(feed.validate_messages(batch_df), batch_id)

    run_streams(
        store,
        pace,
        Sink("messages", deduplicate_stream(deliveries, ["msg_id"]), append_messages),
    )
    return message_log.read().select("msg_id", "sent_at", "outcome", *EPISODE_KEY)


def _to_postings(payments: DataFrame, sign: int) -> DataFrame:
    return payments.select(
        month_start("spelend").alias("discharge_month"),
        "category",
        lit(sign).alias("paid_rows"),
        (col("final_payment") * sign).alias("total_payment"),
    )


def _aggregate_balances(postings: DataFrame) -> DataFrame:
    return (
        postings.groupBy("discharge_month", "category")
        .agg(
            F.sum("paid_rows").alias("paid_rows"),
            total("total_payment").alias("total_payment"),
        )
        .filter("paid_rows > 0")
    )


def stream_amended_totals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update monthly payment totals as corrections and deletes arrive.

    Each micro-batch subtracts the stored payments of the affected stays and adds their new ones.
    The totals are committed with the batch ID before the payments are, so replays are idempotent:
    either the old payments are still stored or the totals already include the batch.
    """
    store = Warehouse(spark, warehouse).area("amended_totals")
    ledger = AmendableLedger(store, source)
    totals = store.table("totals")
    if not totals.is_built_from(ledger.basis):
        totals.rebuild(
            _aggregate_balances(_to_postings(ledger.payments.read(), +1)), ledger.basis
        )

    def apply_amendments(batch_df: DataFrame, batch_id: int) -> None:
        amendment = ledger.amend(batch_df)
        previous_payments = ledger.payments.read(matching=amendment.stays)
        deltas = _to_postings(previous_payments, -1).union(
            _to_postings(amendment.after, +1)
        )
        totals.replace(_aggregate_balances(totals.read().union(deltas)), batch_id)
        ledger.settle(amendment)

    deliveries = Staging(spark, source).feed_stream(pace.max_batch_bytes)
    messages = feed.get_usable_messages(deliveries, PRICING_COLUMNS)
    run_streams(store, pace, Sink("messages", messages, apply_amendments))
    return totals.read()


def stream_stay_completion(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track whether each stay on the feed has all its episodes and is ready for billing."""
    store = Warehouse(spark, warehouse).area("stay_completion")
    episodes, status = (
        store.bucketed_table(name, STAY_KEY) for name in ("episodes", "status")
    )
    is_complete = "min(epiorder) = 1 AND max(epiorder) = count(*) AND max(numepisodesinspell) = count(*)"

    def update_stay_status(batch_df: DataFrame, batch_id: int) -> None:
        merge_messages(episodes, prepare_upserts(batch_df))
        stay_keys = get_affected_stay_keys(batch_df)
        active_episodes = episodes.read(matching=stay_keys).filter("NOT deleted")
        status_updates = active_episodes.groupBy(*STAY_KEY).agg(
            expr("int(count(*)) AS episodes_held"),
            expr("int(max(numepisodesinspell)) AS episodes_expected"),
            expr(is_complete).alias("is_complete"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        status.replace_keys(status_updates, stay_keys, batch_id)

    deliveries = Staging(spark, source).feed_stream(pace.max_batch_bytes)
    messages = feed.get_usable_messages(
        deliveries, (*EPISODE_KEY, "numepisodesinspell")
    )
    run_streams(store, pace, Sink("messages", messages, update_stay_status))
    return status.read()


def stream_feed_health(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count redeliveries, unusable messages and late submissions over sliding seven-day windows."""
    store = Warehouse(spark, warehouse).area("feed_health")
    table = store.table("windows")
    deliveries = Staging(spark, source).feed_stream(pace.max_batch_bytes)
    messages = feed.conform_messages(deliveries, (*EPISODE_KEY, "epiend")).selectExpr(
        "msg_id",
        "sent_at",
        "outcome",
        f"datediff(sent_at, epiend) > {LATE_AFTER_DAYS} AS is_late",
    )
    windowed_counts = (
        deduplicate_stream(messages, ["msg_id"])
        .unionByName(deliveries.select("sent_at"), allowMissingColumns=True)
        .groupBy(window("sent_at", "7 days", "1 day"))
        .agg(
            expr("count_if(msg_id IS NULL) AS deliveries"),
            expr("count(msg_id) AS messages"),
            expr(f"count_if(NOT {feed.IS_USABLE}) AS unusable"),
            expr("count_if(outcome = 'delete') AS deletes"),
            expr("count_if(outcome = 'put' AND is_late) AS late_puts"),
        )
        .selectExpr("date(window.start) AS window_start", "*")
        .drop("window")
    )
    run_streams(
        store, pace, Sink("windows", windowed_counts, table.replace, "complete")
    )
    return table.read()
