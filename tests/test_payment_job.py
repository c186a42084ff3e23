"""Integration tests for the payment job: quarantine, reruns, failures and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    append_staged_file,
    make_episode,
    make_dataframe,
    make_sheet_row,
    write_staging_tables,
)
from tests.comparing import values
from tests.faults import stopped_before_publishing
from wardledger.catalog import JOBS
from wardledger.cli import main
from wardledger.errors import SourceSchemaError
from wardledger.plans.loading import preprocess_stage
from wardledger.plans.payments import calculate_payments
from wardledger.plans.publishing import refresh_catalog_tables
from wardledger.reports.data_quality import withheld_stays
from wardledger.session import get_checkpoint_dir
from wardledger.sources.results import read_payments
from wardledger.sources.tables import Table

EPISODES_WITH_ERRORS = [
    make_episode(1),
    make_episode(2),
    make_episode(2, sex="n/a"),
    make_episode(3, hrgcode="NORATE"),
    make_episode(4) | {"hesid": None},
]
SHEET = [
    make_sheet_row(),
    make_sheet_row("NORATE", per_day=None),
    make_sheet_row("JUNK", nonelective="tbc"),
]


def list_intermediate_results(spark):
    cached_rdd_ids = spark.sparkContext._jsc.getPersistentRDDs().keySet()
    return {*Path(get_checkpoint_dir(spark)).glob("*/*"), *cached_rdd_ids}


def test_rows_unpaid_due_to_errors_are_quarantined_with_reasons(
    spark, tmp_path, warehouse
):
    source = write_staging_tables(
        tmp_path, staged_episodes=EPISODES_WITH_ERRORS, price_sheet_1718=SHEET
    )
    payments = calculate_payments(spark, source, warehouse)
    assert values(payments, "hesid", "final_payment") == [(1, 500)]

    def read_quarantine(dataset, *columns):
        df = spark.read.parquet(f"{warehouse}/payments_written_quarantine/{dataset}")
        return values(df, *columns)

    invalid_episodes = read_quarantine(
        "episodes", "hesid", "violations.column_name", "raw.sex"
    )
    assert invalid_episodes == [(None, ["hesid"], "1"), (2, ["sex"], "n/a")]
    assert read_quarantine("stays") == [(2, 1, 1, ["sex"])]
    assert read_quarantine("sheets", "raw.hrg", "violations.raw_value") == [
        ("JUNK", ["tbc"])
    ]
    assert read_quarantine("payments", "hesid", "reason") == [(3, "no_daily_rate")]


def test_interrupted_run_preserves_table_and_rerun_replaces_it(
    spark, tmp_path, warehouse
):
    source = write_staging_tables(tmp_path, staged_episodes=[make_episode(1)])
    initial_intermediates = list_intermediate_results(spark)
    calculate_payments(spark, source, warehouse)
    append_staged_file(source, "staged_episodes", [make_episode(2)])
    with stopped_before_publishing("payments_written"):
        calculate_payments(spark, source, warehouse)
    assert values(read_payments(spark, f"{warehouse}/payments_written"), "hesid") == [
        (1,)
    ]
    assert values(calculate_payments(spark, source, warehouse), "hesid") == [(1,), (2,)]
    assert values(spark.read.parquet(f"{warehouse}/payments_written"), "hesid") == [
        (1,),
        (2,),
    ]
    assert list_intermediate_results(spark) <= initial_intermediates
    assert not list(Path(warehouse).rglob("draft-*"))


def test_strict_mode_publishes_only_if_all_input_is_valid(
    spark, tmp_path, warehouse, capsys
):
    # Neither a spell with no matching tariff nor a null in an unused price is an error.
    valid_episodes = [make_episode(1), make_episode(2, hrgcode="ZZ99Z")]
    source = write_staging_tables(
        tmp_path,
        staged_episodes=valid_episodes,
        price_sheet_1819=[make_sheet_row(combined=None)],
    )
    assert main(["pay", source, warehouse, "--strict"]) == 0
    append_staged_file(
        source, "staged_episodes", [make_episode(3), make_episode(4, dob=None)]
    )
    assert main(["pay", source, warehouse, "--strict"]) == 1
    assert "1 of 4 episodes" in capsys.readouterr().err
    assert values(read_payments(spark, f"{warehouse}/payments_written"), "hesid") == [
        (1,)
    ]
    rejected_df = spark.read.parquet(f"{warehouse}/payments_written_refusal/episodes")
    assert values(rejected_df, "hesid") == [(4,)]


def test_preprocessing_recovers_from_interruption_without_duplicates(
    spark, tmp_path, warehouse
):
    source = write_staging_tables(
        tmp_path,
        staged_episodes=EPISODES_WITH_ERRORS,
        price_sheet_1718=SHEET,
        price_sheet_1819=[],
    )
    with stopped_before_publishing("tariffs"):
        preprocess_stage(spark, source, warehouse)
    assert values(preprocess_stage(spark, source, warehouse)) == [
        ("price_sheet_1718", 3, 2, 1),
        ("price_sheet_1819", 0, 0, 0),
        ("staged_episodes", 5, 3, 2),
    ]


def test_nothing_is_written_on_input_schema_mismatch(spark, tmp_path, warehouse):
    source = write_staging_tables(tmp_path, staged_episodes=EPISODES_WITH_ERRORS)
    sheet = make_arrow_table("price_sheet_1819", []).drop_columns("per_day")
    pq.write_table(sheet, tmp_path / "price_sheet_1819.parquet/000.parquet")
    with pytest.raises(SourceSchemaError):
        preprocess_stage(spark, source, warehouse)
    assert not Path(warehouse).exists()


def test_all_raw_rows_of_withheld_stay_are_quarantined(spark, tmp_path, warehouse):
    withheld_stays(
        spark,
        write_staging_tables(tmp_path, staged_episodes=EPISODES_WITH_ERRORS),
        warehouse,
    )
    quarantine_df = Table(spark, f"{warehouse}/withheld_episodes").read()
    assert values(quarantine_df, "raw.hesid", "raw.sex") == [
        (None, "1"),
        (2, "1"),
        (2, "n/a"),
    ]


def test_cli_runs_and_lists_jobs_by_name(spark, tmp_path, warehouse, capsys):
    source = write_staging_tables(tmp_path, staged_episodes=EPISODES_WITH_ERRORS)
    assert main(["run", "episode_violations", source, "--output", warehouse]) == 0
    assert spark.read.parquet(warehouse).count() == 2
    assert main(["run", "episode_violations", source, "--every", "1 minute"]) == 1
    assert main(["list"]) == 0
    assert "calculate_payments " in capsys.readouterr().out


def test_catalog_refresh_publishes_payments_queryable_by_sql(spark, warehouse):
    def refresh():
        summary_df = refresh_catalog_tables(
            spark, "catalog:inbox", warehouse, result_schema="outbox"
        )
        return values(
            summary_df.filter("total_payment IS NOT NULL"),
            "table_rows",
            "total_payment",
        )

    spark.sql("CREATE SCHEMA inbox")
    make_dataframe(spark, "staged_episodes", [make_episode(1)]).write.saveAsTable(
        "inbox.staged_episodes"
    )
    for sheet in ("price_sheet_1718", "price_sheet_1819"):
        make_dataframe(spark, sheet, [make_sheet_row()]).write.saveAsTable(
            f"inbox.{sheet}"
        )
    assert refresh() == [(1, 500)]
    make_dataframe(spark, "staged_episodes", [make_episode(2)]).write.insertInto(
        "inbox.staged_episodes"
    )
    assert refresh() == [(2, 1000)]
    spark.sql("ALTER TABLE inbox.staged_episodes ADD COLUMN surplus string")
    with pytest.raises(SourceSchemaError):
        refresh()
    assert values(spark.sql("SELECT hesid FROM outbox.calculated_tariff")) == [
        (1,),
        (2,),
    ]


def test_price_sheet_jobs_do_not_require_episodes(spark, tmp_path):
    for sheet in ("price_sheet_1718", "price_sheet_1819"):
        append_staged_file(tmp_path, sheet, [make_sheet_row()])
    job_names = """stamp_validity scan_tariff_sheet null_sentinel resolve_elective_prices
        mask_short_stay_rates parse_money_columns parse_percent_columns normalise_tariff_sheet
        build_tariff_history"""
    assert {JOBS[name](spark, str(tmp_path)).count() for name in job_names.split()} == {
        2
    }
