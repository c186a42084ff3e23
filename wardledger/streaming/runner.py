"""Shared utilities for running streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardledger.session import materialize
from wardledger.sources.tables import Warehouse

# Late data is never dropped, so there is no watermark to evict state. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval``, the query processes available data and stops."""

    interval: str | None = None
    max_batch_bytes: int = 2**38


class Sink(NamedTuple):
    """A stream and its micro-batch handler. ``name`` identifies the checkpoint directory."""

    name: str
    stream: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    If rows with the same key are identical, pass ``key_columns`` to store only the key in state.

    ``dropDuplicates`` shuffles all copies of a row to one task, so each Arrow batch is
    deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns or stream.columns)
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    sink: Sink, store: Warehouse, trigger_config: TriggerConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        sink.stream.writeStream.outputMode(sink.output_mode)
        .option("checkpointLocation", f"{store.path}/checkpoints/{sink.name}")
        # Materialize each batch so state is updated exactly once, however often the sink reads it.
        .foreachBatch(
            lambda batch_df, batch_id: sink.store_batch(materialize(batch_df), batch_id)
        )
        .trigger(**trigger)
        .start()
    )


def run_streams(store: Warehouse, trigger_config: TriggerConfig, *sinks: Sink) -> None:
    """Run streaming queries concurrently until all terminate or one fails.

    Checkpoints are stored in the warehouse, so a later run against it resumes from them.
    """
    with ExitStack() as cleanup:
        active_queries = []
        with _state_settings(store.spark):
            for sink in sinks:
                active_queries.append(_start_query(sink, store, trigger_config))
                cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
