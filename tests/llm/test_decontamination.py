import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    declared,
    make_documents_df,
    random_text,
    run_reference_sql,
    write_tables,
    table,
)
from wardledger.llm.decontamination import (
    CONTAMINATION_SQL,
    contamination,
    drop_contaminated,
    find_contamination,
    winnow,
)
from wardledger.llm.words import TokenizedTexts

QUESTION_WORDS = random_text("question", 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:20])),
    (10, " ".join(QUESTION_WORDS[5:20])),
    (11, "A short item!"),
    (12, "Highest"),
    (13, "la " * 12),
    (14, None),
    (15, "?!"),
    (16, random_text("two texts")),
    (None, random_text("no id")),
]
ROWS = [
    (1, "before " + ", ".join(QUESTION_WORDS[3:13]).upper() + " after"),
    (2, " ".join(QUESTION_WORDS[:9] + ["break"] + QUESTION_WORDS[9:18])),
    (
        3,
        " ".join(QUESTION_WORDS[:16] + ["gap"] + QUESTION_WORDS[20:]) + " a-short_item",
    ),
    (4, "la " * 40),
    (5, "a short items"),
    (6, f"{LONG_TEXT} {' '.join(QUESTION_WORDS)}"),
    *EDGE_CASE_DOCUMENTS,
]


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


def test_sample_documents_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    result = contamination(spark, folder)
    assert declared(result) == (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    )
    assert_same_rows(
        collect_rows(result),
        run_reference_sql(folder, CONTAMINATION_SQL, "documents", "benchmark"),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [(ROWS, BENCHMARK_ITEMS), ([], BENCHMARK_ITEMS), (ROWS, [])],
    ids=["odd", "no rows", "no items"],
)
def test_edge_case_tables_match_reference_sql(crowded_spark, tmp_path, rows, items):
    docs = make_documents_df(crowded_spark, rows)
    folder = write_tables(
        tmp_path, documents=docs, benchmark=make_benchmark_df(crowded_spark, items)
    )
    expected = run_reference_sql(folder, CONTAMINATION_SQL, "documents", "benchmark")
    assert_same_rows(collect_rows(contamination(crowded_spark, folder)), expected)


def test_finds_expected_spans_and_item_ids(spark):
    result = find_contamination(
        make_documents_df(spark, ROWS[:5]), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert values(result, "doc_id", "spans", "item_ids") == [
        (1, [(1, 11)], ["9"]),
        (2, [], []),
        (3, [(0, 16), (17, 30)], ["10", "11", "9"]),
        (4, [(0, 40)], ["13"]),
        (5, [], []),
    ]


def test_filters_rows_independently_by_text(spark):
    docs = make_documents_df(spark, ROWS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs.dtypes
    expected_ids = [
        None,
        -(2**63),
        2,
        5,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9007,
        9007,
        9008,
    ]
    assert values(clean_df, "doc_id") == [(doc_id,) for doc_id in expected_ids]


@given(
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=14),
        min_size=5,
        max_size=5,
    )
)
def test_shared_window_always_produces_shared_fingerprint(segments):
    shared_words = segments[0]
    texts = [
        " ".join(prefix + shared_words + suffix)
        for prefix, suffix in (segments[1:3], segments[3:])
    ]
    fingerprints = [
        set(winnow(TokenizedTexts.of(pa.array([text])), len(shared_words))[0])
        for text in texts
    ]
    assert fingerprints[0] & fingerprints[1]


def test_winnowing_keeps_about_a_third_of_the_windows():
    words = TokenizedTexts.of(pa.array([LONG_TEXT]))
    assert len(winnow(words, 10)[0]) == pytest.approx(words.counts[0] / 3, rel=0.05)
