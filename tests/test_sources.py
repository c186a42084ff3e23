"""Tests for source readers and table storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.builders import make_episode, make_dataframe, make_sheet_row
from tests.comparing import values
from tests.faults import stopped_before_publishing
from wardledger.errors import SourceSchemaError, TableStateError, WardledgerError
from wardledger.operators.conform import enforce_contract
from wardledger.schemas import EPISODE_FIELDS, SHEET_HEADERS
from wardledger.session import (
    CHECKPOINT_DIR,
    get_checkpoint_dir,
    create_small_dataframe,
)
from wardledger.sources import tables
from wardledger.sources.results import ResultTable, replace_table, write_clustered
from wardledger.sources.staging import scan_episodes, scan_tariff_sheet
from wardledger.sources.tables import Layout, Table
from wardledger.sources.text_files import scan_extract_folder


def write_csv(path, *rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key int, value string")


def test_episode_columns_are_resolved_by_position(spark, tmp_path):
    rows = [make_episode(8).values(), make_episode(9, sex="?").values()]
    path = write_csv(
        tmp_path / "episodes.csv", [f"field {n}" for n in range(34)], *rows
    )
    raw_df = scan_episodes(spark, path, "csv")
    valid_df, invalid_df = enforce_contract(raw_df, EPISODE_FIELDS, "quarantine")
    assert values(valid_df, "hesid", "hrgcode") == [(8, "AA01A")]
    assert values(invalid_df, "raw.hesid") == [("9",)]


def test_missing_episode_column_raises_schema_error(spark):
    make_dataframe(spark, "staged_episodes", []).drop("sex").createOrReplaceTempView(
        "too_narrow"
    )
    with pytest.raises(SourceSchemaError, match="33 columns"):
        scan_episodes(spark, "too_narrow", "table")


def test_sheet_columns_are_resolved_by_header(spark, tmp_path):
    headers = [
        header.upper().replace(" ", "  ") + " " for header in SHEET_HEADERS.values()
    ]
    cells = list(make_sheet_row().values())
    full_sheet_path = write_csv(
        tmp_path / "whole.csv", ["No.", *headers[::-1]], ["1", *cells[::-1]]
    )
    assert (
        scan_tariff_sheet(spark, full_sheet_path, "csv").first().asDict()
        == make_sheet_row()
    )
    with pytest.raises(SourceSchemaError, match="HRG code"):
        scan_tariff_sheet(spark, write_csv(tmp_path / "part.csv", headers[1:]), "csv")


def test_line_order_is_preserved_across_file_splits(either_spark, tmp_path):
    lines = ["header", "", *(f"line {n} é" for n in range(300)), "a\rb"]
    (tmp_path / "12.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "other name.txt").write_text("only\n")
    either_spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines_df = scan_extract_folder(either_spark, str(tmp_path))
    finally:
        either_spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert values(lines_df.filter("file_id = 12"), "line_no", "line_text") == list(
        enumerate(lines, 1)
    )
    assert values(lines_df.filter("file_id != 12"), "line_no", "line_text") == [
        (1, "only")
    ]


def test_failed_or_interrupted_replace_preserves_existing_rows(spark, warehouse):
    table = Table(spark, warehouse)
    table.replace(make_key_value_df(spark, (1, "old")))
    with pytest.raises(Exception, match="bad row"):
        table.replace(spark.range(1).selectExpr("int(raise_error('bad row')) AS key"))
    with stopped_before_publishing("warehouse"):
        table.replace(make_key_value_df(spark, (2, "half done")))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, (3, "new")))
    assert values(snapshot_df) == [(1, "old")]
    assert values(table.read()) == [(3, "new")]


def test_parquet_and_sql_readers_see_only_last_successful_write(spark, warehouse):
    for value in ("old", "new"):
        replace_table(
            make_key_value_df(spark, (1, value)), warehouse, name="analysts.pairs"
        )
    with pytest.raises(Exception, match="bad row"):
        replace_table(
            spark.range(1).selectExpr("int(raise_error('bad row')) AS key"), warehouse
        )
    with stopped_before_publishing("warehouse"):
        replace_table(make_key_value_df(spark, (2, "half done")), warehouse)
    assert values(spark.read.parquet(warehouse)) == [(1, "new")]
    assert values(spark.sql("SELECT * FROM analysts.pairs")) == [(1, "new")]
    (previous_version_dir,) = Path(f"{warehouse}.history").iterdir()
    assert values(spark.read.parquet(str(previous_version_dir))) == [(1, "old")]


def test_result_table_recovers_from_crash_during_swap(spark, warehouse):
    make_key_value_df(spark, (1, "old")).write.parquet(f"{warehouse}.history/outgoing")
    assert values(ResultTable(spark, warehouse).read()) == [(1, "old")]
    assert values(
        replace_table(make_key_value_df(spark, (1, "new")), warehouse).read()
    ) == [(1, "new")]


@pytest.mark.parametrize("kind", [Table, ResultTable])
def test_reading_unpublished_table_raises(spark, warehouse, kind):
    with pytest.raises(TableStateError):
        kind(spark, warehouse).read()


def test_only_buckets_with_many_changes_are_compacted(spark, warehouse):
    table = Table(spark, warehouse, Layout(bucket_by=["key"], buckets=4))
    table.replace(make_key_value_df(spark, *((key, "old") for key in range(40))))
    initial_dirs = set(table.folders())
    table.replace_keys(
        make_key_value_df(spark, (7, "new")),
        make_key_value_df(spark, (7, "")).select("key"),
    )
    table.compact()
    assert (
        len(initial_dirs) == len(table.folders()) == 4
        and len(initial_dirs & set(table.folders())) == 3
    )
    assert values(table.read()) == [
        (key, "new" if key == 7 else "old") for key in range(40)
    ]


def test_replace_keys_updates_deletes_and_reinserts_rows(either_spark, warehouse):
    spark = either_spark
    table = Table(spark, warehouse)
    table.replace(make_key_value_df(spark, (1, "a"), (1, "a"), (2, "b"), (None, "c")))
    (initial_dir,) = table.folders()
    keys = make_key_value_df(spark, (1, ""), (2, "")).select("key")
    table.replace_keys(make_key_value_df(spark, (1, "d")), keys)
    table.replace_keys(
        make_key_value_df(spark, (2, "e"), (2, "e")), keys.filter("key = 2")
    )
    assert values(table.read()) == [(None, "c"), (1, "d"), (2, "e"), (2, "e")]
    assert values(table.read(matching=keys.filter("key = 1"))) == [(1, "d")]
    assert initial_dir in table.folders()


def test_replayed_batch_is_skipped_even_after_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_BEFORE_COMPACTION", 2)
    table = Table(spark, warehouse)
    for batch_id in (0, 0, 1, 2, 2):
        table.append(make_key_value_df(spark, (batch_id, "x")), batch_id)
    assert values(table.read(), "key") == [(0,), (1,), (2,)]
    assert len(table.folders()) == 1


def test_only_specified_partitions_are_overwritten(spark, warehouse):
    Table(spark, warehouse, Layout("key")).replace(
        make_key_value_df(spark, (1, "a"), (2, "b"), (11, "c"))
    )
    table = Table(spark, warehouse)
    table.compact()
    table.replace_partitions(
        make_key_value_df(spark, (2, "new"), (11, "not asked for")), [1, 2]
    )
    assert values(table.read()) == [(2, "new"), (11, "c")]


def test_clustered_files_hold_consecutive_sorted_ranges(crowded_spark, warehouse):
    df = crowded_spark.range(400).selectExpr("id * 7919 % 400 AS key")
    output_dir = write_clustered(df, warehouse, ["key"], surrogate_key="id").path
    files = sorted(Path(output_dir).glob("*.parquet"))
    assert len(files) > 1
    stored_keys = [
        key for file in files for key in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    assert stored_keys == list(range(400))


def test_cluster_requires_explicit_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get(CHECKPOINT_DIR)
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WardledgerError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
