"""Streaming jobs over incoming episodes. Late-arriving episodes are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from wardledger.functions.categories import admission_group
from wardledger.operators.conform import (
    accepted,
    conform_episodes,
    explain_rejections,
    validate_episodes,
)
from wardledger.operators.pricing import apply_tariffs, filter_paid_rows
from wardledger.operators.spells import (
    filter_clean_stays,
    aggregate_stays,
    explode_to_spells,
)
from wardledger.plans import views
from wardledger.rules import AS_WRITTEN
from wardledger.schemas import (
    EPISODE_KEY,
    LIVE_PAYMENT_COLUMNS,
    PRICING_COLUMNS,
    STAY_KEY,
)
from wardledger.session import materialize, run_concurrently
from wardledger.sources.staging import Staging
from wardledger.sources.tables import Warehouse
from wardledger.streaming.runner import (
    TriggerConfig,
    Sink,
    deduplicate_stream,
    run_streams,
)


def stream_spell_payments(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the payments table, repricing a stay when a new episode arrives for it.

    The streaming state is the same aggregate the batch job uses: one small row per stay. Each
    micro-batch therefore reads and writes only the affected stays, without rescanning episodes.

    Each file is parsed once. A rejected episode is aggregated both into its stay and into a
    separate group, which is written to the quarantine table with its ``arrivals`` count.
    """
    store = Warehouse(spark, warehouse).area("live_payments")
    payments = store.bucketed_table("payments", STAY_KEY)
    quarantine = store.table("quarantined_episodes")
    tariffs, raw = run_concurrently(
        spark,
        lambda: materialize(views.load_tariff_history(spark, source)),
        lambda: Staging(spark, source).episode_stream(pace.max_batch_bytes),
    )

    def reprice_stays(batch_df: DataFrame, batch_id: int) -> None:
        stays = batch_df.filter("raw IS NULL")
        paid_rows = filter_paid_rows(
            apply_tariffs(explode_to_spells(filter_clean_stays(stays)), tariffs)
        )
        payments.replace_keys(
            paid_rows.select(*LIVE_PAYMENT_COLUMNS), stays.select(*STAY_KEY), batch_id
        )

    def quarantine_rejected(batch_df: DataFrame, batch_id: int) -> None:
        rejected = batch_df.filter("raw IS NOT NULL").selectExpr(
            "sha2(to_json(raw), 256) AS fault_id", *STAY_KEY, "arrivals", "raw"
        )
        quarantine.replace_keys(
            explain_rejections(rejected), rejected.select("fault_id"), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: reprice_stays(batch_df, batch_id),
            lambda: quarantine_rejected(batch_df, batch_id),
        )

    duplicate_if_rejected = expr("explode(if(rejected, array(NULL, raw), array(NULL)))")
    episodes = validate_episodes(raw, PRICING_COLUMNS, explain=False)
    episodes = episodes.withColumn("raw", duplicate_if_rejected)
    aggregates = aggregate_stays(
        episodes, count("*").alias("arrivals"), by=(*STAY_KEY, "raw")
    )
    run_streams(store, pace, Sink("stays", aggregates, process_batch, "update"))
    return payments.read()


def stream_daily_admissions(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily admission counts from first episodes, as an early indicator of demand."""
    store = Warehouse(spark, warehouse).area("daily_admissions")
    table = store.table("counts")
    raw = Staging(spark, source).episode_stream(pace.max_batch_bytes)
    is_child = f"admiage < {AS_WRITTEN.adult_age}"
    # Emit one row per metric for a child's stay, since an episode with an adult age may come first.
    admissions = (
        accepted(
            conform_episodes(raw, (*EPISODE_KEY, "admidate", "admimeth", "admiage"))
        )
        .filter("epiorder = 1")
        .select(
            *STAY_KEY,
            expr("date(admidate) AS admission_date"),
            admission_group().alias("admission_group"),
            expr(
                f"explode(if({is_child}, array(false, true), array(false))) AS as_child"
            ),
        )
    )
    counts = (
        deduplicate_stream(admissions)
        .groupBy("admission_date", "admission_group")
        .agg(
            expr("count_if(NOT as_child) AS admissions"),
            expr("count_if(as_child) AS child_admissions"),
        )
    )
    run_streams(store, pace, Sink("counts", counts, table.replace, "complete"))
    return table.read()
