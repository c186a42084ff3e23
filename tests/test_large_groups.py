"""Tests that skew-aware operators match plain Python and spread hot keys across partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.comparing import values
from wardledger.operators.graphs import connected_components, solve_discounted_values
from wardledger.operators.keys import add_surrogate_key, cluster_by
from wardledger.operators.ordered import (
    NextValue,
    GroupSum,
    PreviousValue,
    RunningSum,
    scan_groups,
)
from wardledger.operators.skew import (
    BROADCAST_BYTES,
    HotKeys,
    lookup_join,
    with_group_aggregates,
)
from wardledger.session import create_small_dataframe

RNG = random.Random(5)
# Key 0 is the hot key. Its non-null marks are sparse, so they must propagate across several slices.
ROWS = [(0, pos, pos if pos in (3, 390) else None) for pos in range(400)]
ROWS += [(RNG.randrange(1, 40), pos, RNG.choice([None, pos])) for pos in range(100)]
RNG.shuffle(ROWS)


def skewed(spark):
    return create_small_dataframe(spark, ROWS, "key int, at int, mark int").repartition(
        8
    )


def max_partition_rows(df):
    return max(Counter(values(df, spark_partition_id())).values())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(either_spark, how):
    df = skewed(either_spark).withColumn("key", expr("nullif(key, 5)"))
    lookup_rows = [(0, 100), (0, 200), (None, 0), *((key, 50) for key in range(1, 20))]
    lookup_df = create_small_dataframe(either_spark, lookup_rows, "key int, since int")
    expected_df = df.join(
        lookup_df.toDF("other", "since"), expr("key = other AND at >= since"), how
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, "at >= since")
    assert values(joined_df) == values(expected_df.drop("other"))


@pytest.mark.parametrize(
    "wide", ["note", "binary(note)", "array(struct(note))", "map(1, note)"]
)
def test_lookup_with_few_wide_rows_is_not_broadcast(spark, wide):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "1000")
    for length, is_broadcast in ((100, True), (600, False)):
        notes = create_small_dataframe(
            session, [(0, "é" * length), (-1, None)], "key int, note string"
        )
        joined_df = lookup_join(
            skewed(session), notes.selectExpr("key", f"{wide} AS `a.b`"), ["key"]
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == is_broadcast
        assert joined_df.count() == 400


def test_group_aggregates_are_added_to_every_row(either_spark):
    sizes = Counter(key for key, _, _ in ROWS)
    result = with_group_aggregates(skewed(either_spark), ["key"], {"size": count("*")})
    assert values(result, "key", "at", "size") == sorted(
        (k, pos, sizes[k]) for k, pos, _ in ROWS
    )


def test_scan_groups_matches_brute_force(either_spark):
    result = scan_groups(
        skewed(either_spark),
        ["key"],
        ["at"],
        so_far=RunningSum("at"),
        in_all=GroupSum("at"),
        before=PreviousValue("mark"),
        after=NextValue("mark"),
    ).collect()
    assert len(result) == len(ROWS)
    for row in result:
        positions = [pos for key, pos, _ in ROWS if key == row.key]
        marks = [mark for key, _, mark in ROWS if key == row.key and mark is not None]
        assert row.so_far == sum(pos for pos in positions if pos <= row.at)
        assert row.in_all == sum(positions)
        assert row.before == max(
            (mark for mark in marks if mark < row.at), default=None
        )
        assert row.after == min((mark for mark in marks if mark > row.at), default=None)


def test_hot_key_is_split_across_partitions(crowded_spark):
    df = skewed(crowded_spark)
    for result in (
        lookup_join(df, df.select("key").distinct(), ["key"]),
        with_group_aggregates(df, ["key"], {"size": count("*")}),
        scan_groups(df, ["key"], ["at"], so_far=RunningSum("at")),
        cluster_by(df, ["key"]),
    ):
        assert max_partition_rows(result) < 350


def test_detects_all_hot_keys_regardless_of_count(crowded_spark):
    df = crowded_spark.range(15_100).selectExpr("if(id < 15000, id % 3000, id) AS key")
    regular_df, hot_df = HotKeys.find(df, ["key"]).split(df)
    assert (regular_df.count(), hot_df.count()) == (100, 15_000)


def test_cluster_by_splits_duplicate_rows_across_partitions(crowded_spark):
    duplicates = crowded_spark.range(0, 400, 1, 8).selectExpr("int(id div 1000) AS key")
    assert max_partition_rows(cluster_by(duplicates, ["key"])) <= 200


def test_surrogate_keys_are_consecutive_with_duplicate_rows(either_spark):
    keyed_df = add_surrogate_key(
        skewed(either_spark).select("key"), "id", order_by=["key"]
    )
    assert values(keyed_df) == list(
        enumerate(sorted(key for key, _, _ in ROWS), start=1)
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 700, 3))]
    edges += [(900, 901), (901, 902), (902, 900), (902, 900)]
    graph = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    components = [chain, [500, *range(400, 700, 3)], [900, 901, 902]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert values(connected_components(graph)) == sorted(expected)


def test_discounted_values_match_exact_solution(either_spark):
    transition_matrix = np.array([[0.5, 0.5, 0], [0.25, 0, 0.5], [0, 0, 0]])
    rewards = create_small_dataframe(
        either_spark, zip("abc", [10.0, -4.0, 7.0]), "node string, reward double"
    )
    transitions = [
        ("abc"[i], "abc"[j], prob)
        for (i, j), prob in np.ndenumerate(transition_matrix)
        if prob
    ]
    transitions = create_small_dataframe(
        either_spark, transitions, "node string, target string, share double"
    )
    actual = values(
        solve_discounted_values(rewards, transitions, discount=0.2, tolerance=1e-5)
    )
    expected = np.linalg.solve(np.eye(3) - 0.2 * transition_matrix, [10, -4, 7])
    assert [value for _, value in actual] == pytest.approx(expected, rel=1e-5)


def test_discounted_values_converge_on_ring_longer_than_one_solver_cycle(spark):
    rewards = [(str(node), float(node == 0)) for node in range(20)]
    transitions = [(str(node), str((node - 1) % 20), 1.0) for node in range(20)]
    result = solve_discounted_values(
        create_small_dataframe(spark, rewards, "node string, reward double"),
        create_small_dataframe(
            spark, transitions, "node string, target string, share double"
        ),
        discount=0.5,
        tolerance=1e-8,
    )
    expected = {str(node): 0.5**node / (1 - 0.5**20) for node in range(20)}
    assert dict(values(result)) == pytest.approx(expected, abs=1e-8)
