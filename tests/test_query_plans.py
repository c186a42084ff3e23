"""Tests for query plan properties that determine performance at scale."""

import re

import pytest

from wardledger.catalog import JOBS
from wardledger.operators.conform import conform
from wardledger.operators.spells import build_spells
from wardledger.plans import views
from wardledger.schemas import EPISODE_FIELDS, PRICING_COLUMNS
from wardledger.sources.staging import Staging

# HotSpot interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def planner(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name", ["price_spells", "stays_paid_twice", "payment_sense_check"]
)
def test_pricing_scans_and_shuffles_episodes_once(planner, source, explain, name):
    plan = explain(JOBS[name](planner, source))
    assert plan.count("FileScan parquet [spell") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min(struct(epiorder" in plan
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Window|NestedLoop|Cartesian", plan)


def test_large_tariff_uses_salted_join_instead_of_broadcast(
    crowded_spark, source, explain
):
    plan = explain(views.load_priced_rows(crowded_spark, source))
    assert re.search(r"SortMergeJoin \[hrgcode#\d+, _salt", plan)
    assert "Broadcast" not in plan


def test_validating_only_pricing_columns_prunes_other_columns(planner, source, explain):
    fields = [field for field in EPISODE_FIELDS if field.name in PRICING_COLUMNS]
    plan = explain(
        build_spells(conform(Staging(planner, source).episodes(), fields)), "formatted"
    )
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == set(PRICING_COLUMNS)


def test_top_n_limit_is_applied_before_shuffle(planner, source, explain):
    plan = explain(JOBS["costliest_spells"](planner, source))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "payment_rollup",
        "conform_episodes",
        "derived_field_audit",
        "episode_sequence_audit",
    ],
)
def test_episode_codegen_stays_below_jit_method_limit(planner, source, explain, name):
    stages = explain(JOBS[name](planner, source), "codegen").split("== Subtree")[1:]
    episode_stages = [stage for stage in stages if "FileScan parquet [spell" in stage]
    assert episode_stages
    for stage in episode_stages:
        assert (
            int(re.search(r"maxMethodCodeSize:(\d+)", stage)[1]) < MAX_JIT_METHOD_BYTES
        )
