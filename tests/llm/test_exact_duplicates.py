import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    declared,
    make_documents_df,
    run_reference_sql,
    write_tables,
)
from wardledger.llm.corpus import DigestCollisionError, check_digest_collisions
from wardledger.llm.exact_duplicates import (
    COPY_GROUPS_SQL,
    copy_groups,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from wardledger.session import create_small_dataframe

ROWS = [
    *((doc_id, "common") for doc_id in range(100, 160)),
    (1, "Common"),
    (2, "common "),
    (3, LONG_TEXT),
    (4, LONG_TEXT + "."),
    *EDGE_CASE_DOCUMENTS,
]


def test_sample_documents_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    result = copy_groups(spark, folder)
    assert declared(result) == (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    )
    assert_same_rows(
        collect_rows(result), run_reference_sql(folder, COPY_GROUPS_SQL, "documents")
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_edge_case_documents_match_reference_sql(crowded_spark, tmp_path, rows):
    folder = write_tables(tmp_path, documents=make_documents_df(crowded_spark, rows))
    expected = run_reference_sql(folder, COPY_GROUPS_SQL, "documents")
    assert_same_rows(collect_rows(copy_groups(crowded_spark, folder)), expected)


def test_multilevel_merge_keeps_smallest_id(spark):
    docs = spark.range(0, 330, 1, 11).selectExpr(
        "id AS doc_id", "string(id % 7) AS text"
    )
    result = find_exact_duplicates(docs, fan_in=2)
    assert values(result, "doc_id", "keep_id", "group_size") == [
        (doc_id, doc_id % 7, len(range(doc_id % 7, 330, 7))) for doc_id in range(330)
    ]


def test_two_way_merge_of_eleven_runs_uses_four_sort_aggregate_rounds(spark):
    digests = spark.range(11).selectExpr(
        "id AS doc_id",
        "id AS run",
        "unhex(id % 3) AS digest",
        "1 AS text_bytes",
        "1 AS text_hash",
    )
    plan = (
        merge_runs(digests, "smallest", 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 4
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_digest_collision_raises(spark):
    # Simulate a collision, since no real SHA-256 collision is known.
    rows = [(1, 0, b"same", 5, 77), (2, 1, b"same", 5, 78)]
    digests = create_small_dataframe(
        spark,
        rows,
        "doc_id long, run int, digest binary, text_bytes int, text_hash long",
    )
    with pytest.raises(SparkRuntimeException, match="different texts"):
        merge_runs(digests, "smallest", 2).collect()
    with pytest.raises(DigestCollisionError):
        check_digest_collisions(digests.select("digest"))


def test_deduplicates_by_text_and_preserves_schema(either_spark):
    docs = make_documents_df(either_spark, [*ROWS, (159, "common", "tie")])
    deduplicated_df = drop_exact_duplicates(docs, "largest")
    assert deduplicated_df.dtypes == docs.dtypes
    id_by_text = {
        text or "": doc_id for doc_id, text in values(deduplicated_df, "doc_id", "text")
    }
    assert (
        deduplicated_df.count()
        == len(id_by_text)
        == len({row[1] or "" for row in ROWS})
    )
    assert (id_by_text["common"], id_by_text[""], id_by_text[LONG_TEXT]) == (
        159,
        9002,
        9004,
    )
