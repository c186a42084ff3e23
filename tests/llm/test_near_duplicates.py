from collections import defaultdict
from itertools import combinations

import numpy as np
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
    apply_random_edits,
    random_text,
)
from wardledger.llm.corpus import read_table
from wardledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_copy_groups,
)
from wardledger.llm.signatures import HammingIndex


def make_shingles(text, size):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(size)))) or (
        {tuple(words)} if words else set()
    )


def brute_force_near_duplicates(rows, shingle_size, threshold_pct):
    doc_shingles = [(row[0], make_shingles(row[1], shingle_size)) for row in rows]
    components = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        overlap = len(left & right)
        if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    min_ids = {doc_id: min(component) for doc_id, component in components.items()}
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles),
            "component_id": min_ids[i],
            "kept": i == min_ids[i],
        }
        for i, shingles in doc_shingles
    ]


def sequential_text(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


# Variants of one text with different edit counts, so many fall just above or below the threshold.
DENSE_CLUSTER_DOCS = [
    (100 + seed, apply_random_edits(random_text("crowd", 150), seed, seed % 9))
    for seed in range(120)
]
CHAINED_DOCS = [
    (400 - step, sequential_text(5 * step, 5 * step + 100)) for step in range(25)
]
EDGE_CASES = [
    (1, sequential_text(1000, 1102)),
    (2, sequential_text(1000, 1087)),
    (3, sequential_text(2000, 2102)),
    (4, sequential_text(2000, 2086)),
    (5, "two WORDS"),
    (6, "Two\twords\n"),
    (7, "two words two"),
    (8, "ab ab ab ab ab ab"),
    (9, "ab ab ab"),
    (10, apply_random_edits(LONG_TEXT, 1, 500)),
    (11, LONG_TEXT[: len(LONG_TEXT) // 2]),
    (12, random_text("no id")),
    (13, random_text("one id")),
    (14, random_text("two texts") + " more"),
    *EDGE_CASE_DOCUMENTS,
]


def test_sample_near_duplicates_match_brute_force(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    result = near_copy_groups(spark, sample_dir)
    assert (
        declared(result)
        == "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    )
    rows = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert_same_rows(collect_rows(result), brute_force_near_duplicates(rows, 3, 85))


@pytest.mark.parametrize(
    "session, size, percent", [("spark", 3, 85), ("crowded_spark", 5, 80)]
)
def test_dense_cluster_split_across_blocks_matches_brute_force(
    request, session, size, percent
):
    rows = DENSE_CLUSTER_DOCS + CHAINED_DOCS + EDGE_CASES
    docs = make_documents_df(request.getfixturevalue(session), rows)
    result = find_near_duplicates(docs, size, percent, block_texts=20).drop("text_hash")
    assert_same_rows(
        collect_rows(result), brute_force_near_duplicates(rows, size, percent)
    )


def test_similarity_threshold_is_inclusive():
    components = {
        row["doc_id"]: row["component_id"]
        for row in brute_force_near_duplicates(EDGE_CASES[:4], 3, 85)
    }
    assert components == {1: 1, 2: 1, 3: 3, 4: 4}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_deduplication_keeps_min_id_and_preserves_schema(spark):
    docs = make_documents_df(
        spark, [*CHAINED_DOCS, (7, random_text(7)), (8, None), (None, random_text(7))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [(None,), (7,), (8,), (376,)]


@given(st.integers(1, 6), st.integers(3, 7), st.integers(0, 2), st.randoms())
def test_signatures_within_max_distance_share_a_key(chunks, width, errors, rng):
    index = HammingIndex(chunks, width, errors)
    pair = np.array(
        [[rng.randrange(1 << 16) for _ in range(index.length)]] * 2, np.uint16
    )
    pair[1, rng.sample(range(index.length), index.max_distance)] ^= 1
    keys = index.keys(pair)
    assert index.are_close(pair[:1], pair[1:]).all()
    assert (keys[0] == keys[1]).any()


def test_hamming_distances_match_binomial_miss_rate_model():
    index = HammingIndex.for_similarity(85)
    distances = defaultdict(list)
    for seed in range(400):
        texts = pa.array(
            [
                sequential_text(200 * seed, 200 * seed + length)
                for length in (102, 87, 52)
            ]
        )
        signatures = index.sketch(texts, 3)[1]
        distances[0.85].append((signatures[0] != signatures[1]).sum())
        distances[0.5].append((signatures[0] != signatures[2]).sum())
    for similarity, observed in distances.items():
        expected_mean = index.length * (1 - similarity)
        assert np.mean(observed) == pytest.approx(expected_mean, rel=0.05)
        assert np.var(observed) == pytest.approx(expected_mean * similarity, rel=0.25)
    assert index.miss_rate(0.85) <= 1e-5
