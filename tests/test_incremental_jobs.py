"""Tests for jobs that update stored tables: reruns, incremental loads and failure recovery."""

import pytest

from tests.builders import (
    append_staged_file,
    make_delivered_file,
    make_episode,
    make_dataframe,
    format_episode_line,
    make_message,
    make_sheet_row,
    write_staging_tables,
    make_upload,
)
from tests.comparing import DuckDBReference, assert_same_rows, collect_rows, values
from tests.faults import stopped_before_publishing
from wardledger.errors import TableStateError
from wardledger.operators import extracts
from wardledger.plans import amendments, deliveries, tariff_changes
from wardledger.plans.backfill import backfill_payment_months
from wardledger.plans.loading import import_price_sheets
from wardledger.schemas import SHEET_HEADERS
from wardledger.sources.tables import Warehouse


@pytest.fixture
def store(spark, warehouse):
    return Warehouse(spark, warehouse)


def make_episode_in_year(hesid, year, month=6):
    return make_episode(
        hesid, admidate=f"{year}-{month:02d}-01", epiend=f"{year}-{month:02d}-03"
    )


def test_reimporting_file_replaces_its_rows(spark, tmp_path, store):
    lines = make_delivered_file(
        1, format_episode_line(make_episode(1)), "cut|short"
    ) + make_delivered_file(2, format_episode_line(make_episode(2)))
    source = write_staging_tables(tmp_path / "staging", extract_lines=lines)
    deliveries.import_extract_files(spark, source, store.path)
    (tmp_path / "files").mkdir()
    (tmp_path / "files/2.txt").write_text(
        f"header\n\n{format_episode_line(make_episode(22))}\n"
    )
    imported_df = deliveries.import_extract_files(
        spark, source, store.path, str(tmp_path / "files")
    )
    assert values(imported_df, "file_id", "line_no", "hesid") == [(1, 2, 1), (2, 3, 22)]
    quarantine = store.screened_table("imported_episodes").quarantine()
    bad_lines = values(quarantine, "file_id", "line_no", "raw", "violations.violation")
    assert bad_lines == [(1, 3, "cut|short", ["wrong_field_count"])]


def test_deduplicates_files_regardless_of_arrival_order(spark, tmp_path, store):
    content = format_episode_line(make_episode(1))
    source = write_staging_tables(
        tmp_path, extract_lines=make_delivered_file(9, content)
    )
    with stopped_before_publishing("file_register"):
        deliveries.admit_extract_files(spark, source, store.path)
    for file_id in (5, 2, 7):
        append_staged_file(
            source, "extract_lines", make_delivered_file(file_id, content)
        )
        file_register = deliveries.admit_extract_files(spark, source, store.path)
    assert values(file_register, "file_id", "copy_of") == [
        (2, None),
        (5, 2),
        (7, 2),
        (9, 2),
    ]
    assert_same_rows(
        collect_rows(file_register), DuckDBReference(source).rows("admit_extract_files")
    )
    assert values(store.table("admitted_episodes").read(), "file_id") == [(2,)]


def test_long_files_are_duplicates_only_if_all_lines_match(spark, monkeypatch):
    monkeypatch.setattr(extracts, "_DIGESTS_PER_NODE", 2)
    contents = {1: "abcde", 2: "abcde", 3: "abced", 4: "ab"}
    rows = [
        row
        for file_id, texts in contents.items()
        for row in make_delivered_file(file_id, *texts)
    ]
    lines = make_dataframe(spark, "extract_lines", rows)
    files = extracts.classify_files(extracts.summarise_files(lines))
    assert values(files, "file_id", "copy_of") == [
        (1, None),
        (2, 1),
        (3, None),
        (4, None),
    ]
    extracts.verify_duplicate_files(files, lines)
    # Simulate a fingerprint collision.
    with pytest.raises(TableStateError, match="other lines"):
        extracts.verify_duplicate_files(files.replace(2, 3, "file_id"), lines)


def test_merge_ignores_late_arriving_stale_messages(spark, tmp_path, store):
    staged = [
        make_episode(1),
        make_episode(2, sex="n/a"),
        make_episode(3),
        make_episode(3),
    ]
    newer = [
        make_message(1, "2018-02-01", "delete", hesid=1),
        make_message(2, "2018-02-01", hesid=2),
    ]
    older = [
        make_message(3, "2018-01-01", hesid=1),
        make_message(4, "2018-01-01", "delete", hesid=2),
    ]
    invalid = [
        make_message(5, "2018-03-01", "PUT"),
        make_message(6, "2018-03-01", "delete", epiorder="?"),
    ]
    for name, feed in {"first": newer, "second": older}.items():
        source = write_staging_tables(
            tmp_path / name, staged_episodes=staged, episode_feed=feed + invalid * 2
        )
        merged_df = amendments.merge_episode_feed(spark, source, store.path)
        assert values(merged_df, "hesid", "msg_id") == [(2, 2), (3, None), (3, None)]
    quarantine = store.table("quarantined_messages").read()
    assert values(quarantine, "msg_id", "violations.raw_value") == [
        (5, ["PUT"]),
        (6, ["?"]),
    ]


def test_amended_payments_match_full_recalculation(spark, tmp_path, store):
    staged = [
        make_episode(1),
        make_episode(2),
        make_episode(3),
        make_episode(4),
        make_episode(4, epiorder=2, dob=None),
    ]
    feed = [
        make_message(1, "2018-01-01", hesid=1, epiend="2017-06-08"),
        make_message(2, "2018-01-01", "delete", hesid=2),
        make_message(3, "2018-01-01", "delete", hesid=4, epiorder=2),
    ]
    source = write_staging_tables(tmp_path, staged_episodes=staged, episode_feed=feed)
    expected = [(1, "changed", 400), (2, "removed", -500), (4, "added", 500)]
    for _ in range(2):
        adjustments = amendments.reprice_amended_stays(spark, source, store.path)
        assert values(adjustments, "hesid", "change_kind", "adjustment") == expected
        stored_payments = store.area("amended").table("payments").read()
        assert values(stored_payments, "hesid", "final_payment") == [
            (1, 900),
            (3, 500),
            (4, 500),
        ]


def test_importing_a_year_replaces_only_that_year(spark, tmp_path, store):
    first_batch = [
        row
        for year in (2015, 2016, 2019)
        for row in make_upload(year, make_sheet_row())
    ]
    import_price_sheets(
        spark,
        write_staging_tables(tmp_path / "first", sheet_uploads=first_batch),
        store.path,
    )
    incomplete_headers = {
        name: header for name, header in SHEET_HEADERS.items() if name != "hrg"
    }
    second_batch = make_upload(
        2016, make_sheet_row("NEW"), make_sheet_row(None)
    ) + make_upload(2019, headers=incomplete_headers)
    import_price_sheets(
        spark,
        write_staging_tables(tmp_path / "second", sheet_uploads=second_batch),
        store.path,
    )
    stored_tariffs = values(
        store.table("uploaded_tariffs").read(), "sheet_year", "hrgcode"
    )
    assert stored_tariffs == [(2015, "AA01A"), (2016, "NEW"), (2019, "AA01A")]
    assert values(store.table("refused_sheets").read()) == [
        (2019, "missing_headers", ["HRG code"])
    ]
    assert values(store.table("quarantined_upload_rows").read(), "row_no") == [(3,)]


def test_adding_a_year_does_not_rewrite_existing_partitions(spark, tmp_path, store):
    source = write_staging_tables(
        tmp_path,
        staged_episodes=[
            make_episode_in_year(year, year) for year in (2016, 2017, 2019)
        ],
    )
    tariff_changes.extend_tariff_years(spark, source, store.path)
    existing_dirs = store.table("payments_by_year").folders()
    append_staged_file(
        source, "sheet_uploads", make_upload(2019, make_sheet_row(combined="600"))
    )
    payments = tariff_changes.extend_tariff_years(spark, source, store.path)
    assert values(payments, "tariff_year", "final_payment") == [
        (2017, 500),
        (2019, 600),
    ]
    assert set(existing_dirs) < set(store.table("payments_by_year").folders())
