"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import stage_edge_case_tables
from tests.builders import (
    TABLE_SCHEMAS,
    make_arrow_table,
    append_staged_file,
    make_episode,
    make_message,
    write_staging_tables,
)
from tests.comparing import DuckDBReference, values
from wardledger.session import create_small_dataframe
from wardledger.sources.tables import Table
from wardledger.streaming.episodes import stream_spell_payments
from wardledger.streaming.messages import stream_amended_totals
from wardledger.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(max_batch_bytes=1)

# Maps each stream to its source table and the last table it publishes in a micro-batch.
STREAMS = {
    "stream_spell_payments": ("staged_episodes", "payments"),
    "stream_daily_admissions": ("staged_episodes", "counts"),
    "stream_feed_ingest": ("episode_feed", "messages"),
    "stream_amended_totals": ("episode_feed", "payments"),
    "stream_stay_completion": ("episode_feed", "status"),
    "stream_feed_health": ("episode_feed", "windows"),
}


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    folder = stage_edge_case_tables(tmp_path_factory.mktemp("whole"), seed=3)
    tables = {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in TABLE_SCHEMAS
    }
    return tables, DuckDBReference(folder)


def test_late_episodes_update_and_retract_payments(spark, tmp_path, warehouse):
    source = write_staging_tables(
        tmp_path, staged_episodes=[make_episode(hesid) for hesid in (1, 2, 3, 4)]
    )
    assert stream_spell_payments(spark, source, warehouse).count() == 4
    stay_extension = make_episode(1, epiorder=2, epiend="2017-06-08")
    outside_tariff_years = make_episode(2, epiorder=2, epiend="2019-04-01")
    append_staged_file(
        source,
        "staged_episodes",
        [stay_extension, outside_tariff_years, make_episode(3, sex="n/a")],
    )
    payments = stream_spell_payments(spark, source, warehouse)
    assert values(payments, "hesid", "final_payment") == [(1, 900), (4, 500)]
    quarantine = Table(spark, f"{warehouse}/live_payments/quarantined_episodes").read()
    assert values(quarantine, "hesid", "violations.column_name") == [(3, ["sex"])]


def stage_with_modified_schema(folder, table_name, transform):
    """Stage one episode and one message, applying ``transform`` to the table ``table_name``."""
    rows = {
        "staged_episodes": [make_episode(1)],
        "episode_feed": [make_message(1, "2018-01-01", hesid=2)],
    }
    source = write_staging_tables(folder, **rows)
    table = transform(make_arrow_table(table_name, rows[table_name]))
    pq.write_table(table, folder / f"{table_name}.parquet/000.parquet")
    return source


def test_single_message_reads_one_bucket_without_shuffling_stored_tables(
    spark, tmp_path, warehouse
):
    source = write_staging_tables(
        tmp_path, staged_episodes=[make_episode(hesid) for hesid in range(40)]
    )
    stream_amended_totals(spark, source, warehouse)
    episodes = Table(spark, f"{warehouse}/amended_totals/episodes")
    stay_keys = create_small_dataframe(spark, [(7, 1)], "hesid long, spell long")
    (target_bucket,) = {
        Path(file).parent.name for file in episodes.read(stay_keys).inputFiles()
    }
    other_bucket_files = [
        f
        for f in Path(warehouse).rglob("bucket=*/*.parquet")
        if f.parent.name != target_bucket
    ]
    assert other_bucket_files
    # Corrupt the other buckets' files so that the stream fails if it reads any of them.
    for file in other_bucket_files:
        file.write_bytes(b"unreadable")

    append_staged_file(
        source, "episode_feed", [make_message(1, "2018-01-01", "delete", hesid=7)]
    )
    assert values(stream_amended_totals(spark, source, warehouse), "paid_rows") == [
        (39,)
    ]
    plan = episodes.read(stay_keys)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
