from collections import Counter, defaultdict

import pytest

from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    declared,
    make_documents_df,
    random_text,
)
from wardledger.llm.corpus import read_table
from wardledger.llm.mixing import MixConfig, mix_sources, plan_mix, source_mix

SOURCES = ["Z", "a", "b", "web", "～", "\U0001f600", None]
ROWS = [(n, random_text(n, 5 + n % 40), SOURCES[n * n % 11 % 7]) for n in range(300)]
ROWS += [(300 + n, random_text(n), source) for n, source in enumerate(SOURCES)]


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    budget, targets = 1.5 * sizes.total(), {}
    while True:
        quotas = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source, quota in quotas.items() if quota > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | quotas
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    sizes, targets = reference_targets(rows)
    source_lookup = {(doc_id, sizes[source]): source for doc_id, _, source in rows}
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[source_lookup[row.doc_id, row.source_size]].append(row)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for source, source_rows in rows_by_source.items():
        epochs = targets[source] // max(sizes[source], 1)
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert all(
            row.taken == row.size * row.copies <= 2 * row.size for row in source_rows
        )
        assert all(
            row.copies in (epochs, epochs + 1) for row in source_rows if row.size
        )
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert (
            abs_error
            <= max(row.size * source_rows.count(row) for row in source_rows) / 2
        )


def test_sample_sources_meet_targets_within_tolerance(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    plan = source_mix(spark, sample_dir)
    assert declared(plan).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = values(
        read_table(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    assert_meets_targets(plan.collect(), rows)


@pytest.mark.parametrize(
    "rows", [ROWS + EDGE_CASE_DOCUMENTS, [(1, None, None)], []], ids=len
)
def test_edge_case_sources_meet_targets_within_tolerance(crowded_spark, rows):
    assert_meets_targets(
        plan_mix(make_documents_df(crowded_spark, rows)).collect(), rows
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, ROWS)
    plan = plan_mix(docs).collect()
    assert_meets_targets(plan, ROWS)
    mixed_df = mix_sources(docs.coalesce(1))
    assert mixed_df.columns == [*docs.drop("epoch").columns, "epoch"]
    expected = [(row.doc_id, epoch + 1) for row in plan for epoch in range(row.copies)]
    assert values(mixed_df, "doc_id", "epoch") == sorted(expected)


def test_sampling_is_proportional_to_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 18000, 'wanted', 'other') AS source"
    )
    quality_expr = "CASE doc_id % 3 WHEN 0 THEN 1 WHEN 1 THEN 4 END"
    mixed_df = mix_sources(
        docs, MixConfig({"wanted": 1}, volume=0.04, quality=quality_expr)
    )
    counts = Counter(
        (source, doc_id % 3) for source, doc_id in values(mixed_df, "source", "doc_id")
    )
    assert counts.total() == 800 and set(counts) == {("wanted", 0), ("wanted", 1)}
    assert counts["wanted", 1] / counts["wanted", 0] == pytest.approx(4, rel=0.2)
