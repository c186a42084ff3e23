import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    declared,
    make_documents_df,
    random_text,
    run_reference_sql,
    write_tables,
)
from wardledger.llm.language_model import (
    UNIGRAM_SCORES_SQL,
    fit_language_model,
    held_out_scores,
    score_texts,
)
from wardledger.llm.maxent import OUTPUT_SLOTS, WIDTH, MaxEnt, get_context_words


def make_skip_gram_text(seed):
    """Generate trigrams whose first word determines the third, regardless of the middle word."""
    rng = random.Random(seed)
    return " ".join(
        f"a{n} w{rng.randrange(3000)} b{n}" for n in rng.choices(range(20), k=50)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark, [(seed, make_skip_gram_text(seed)) for seed in range(600)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, head_words=8000)


def test_sample_counts_match_reference_sql_and_context_improves_held_out_scores(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    result = held_out_scores(spark, folder)
    assert declared(result).startswith(
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    expected = run_reference_sql(folder, UNIGRAM_SCORES_SQL, "documents")
    assert_same_rows(collect_rows(result.drop("score", "perplexity")), expected)
    gain = (
        result.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.05


@pytest.mark.parametrize(
    "rows",
    [[(n, random_text(n)) for n in range(40)] + EDGE_CASE_DOCUMENTS, []],
    ids=len,
)
def test_edge_case_documents_match_reference_sql(crowded_spark, tmp_path, rows):
    folder = write_tables(tmp_path, documents=make_documents_df(crowded_spark, rows))
    result = collect_rows(held_out_scores(crowded_spark, folder).drop("perplexity"))
    assert all(-np.inf < row.pop("score") < 0 for row in result)
    assert_same_rows(result, run_reference_sql(folder, UNIGRAM_SCORES_SQL, "documents"))


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    result = score_texts(
        make_documents_df(spark, [(1, "a b")]),
        fit_language_model(make_documents_df(spark, [])),
    )
    assert values(result) == [pytest.approx((1, 3, 0, 0, 0, 1), abs=1e-6)]


def test_broadcast_and_joined_word_counts_match(spark, corpus, model):
    assert 0 < len(model.head.words) < model.head.distinct
    docs = make_documents_df(
        spark,
        [(seed, make_skip_gram_text(seed) + " unseen") for seed in range(590, 610)],
    )
    columns = ["doc_id", "n_tokens", "n_known", "base_score"]
    assert_same_rows(
        collect_rows(score_texts(docs, model).select(columns)),
        collect_rows(
            score_texts(docs, fit_language_model(corpus, rounds=1)).select(columns)
        ),
    )


def test_frequent_long_word_is_counted_but_not_broadcast(spark):
    docs = make_documents_df(spark, [(n, "short " + "x" * 100_000) for n in range(5)])
    fitted_model = fit_language_model(docs, weight_rows=128, rounds=1)
    assert fitted_model.head.words.to_pylist() == [b"", b"short"]
    expected = pytest.approx((3, 3 * np.log10(5.1 / 15.4)))
    assert (
        values(score_texts(docs, fitted_model), "n_known", "base_score")
        == [expected] * 5
    )


def test_skip_gram_features_learn_nonadjacent_dependency(spark, model):
    docs = make_documents_df(
        spark,
        [(0, "a1 unseen b1"), (1, "a1 unseen b2"), (2, make_skip_gram_text("new"))],
    )
    matched, mismatched, held_out = sorted(score_texts(docs, model).collect())
    assert matched.score > mismatched.score + 1
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.6


def test_model_learns_with_updates_averaged_across_tasks(spark, corpus):
    small_model = fit_language_model(corpus, weight_rows=128, head_words=100)
    held_out = score_texts(
        make_documents_df(spark, [(0, make_skip_gram_text("new"))]), small_model
    ).first()
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.4


def test_word_probabilities_sum_to_one(model):
    slot_probs = model.head.place_shares()
    assert slot_probs.sum() == pytest.approx(1)
    slots = np.arange(OUTPUT_SLOTS)[slot_probs > 0]
    for context in get_context_words(np.array([3, 700, 25, 1]), np.array([4])).T:
        gains = model.context.log10_gains(
            np.repeat(context[:, None], len(slots), 1), slots
        )
        assert slot_probs[slots] @ 10**gains == pytest.approx(1, abs=1e-5)


def test_updates_to_same_weight_row_accumulate():
    rng = np.random.default_rng(2)
    weights, updates = (
        rng.normal(size=(num_rows, WIDTH)).astype(np.float32) for num_rows in (50, 200)
    )
    row_indices = rng.integers(40, size=200)
    expected = weights.copy()
    np.add.at(expected, row_indices, updates)
    MaxEnt(weights, np.zeros(50), np.ones(OUTPUT_SLOTS))._add(row_indices, updates)
    assert weights == pytest.approx(expected, abs=1e-5)


def test_update_follows_log_probability_gradient():
    weights = np.random.default_rng(4).normal(0, 0.3, (4096, WIDTH)).astype(np.float32)
    initial = MaxEnt(
        weights,
        np.zeros(len(weights), np.int64),
        np.full(OUTPUT_SLOTS, 1 / OUTPUT_SLOTS),
    )
    example = np.array([[3], [8], [5]], np.uint32), np.array([70])
    updated = initial.copy()
    updated.learn(*example)
    changed_indices = np.argwhere(updated.weights != weights)
    assert len(changed_indices) == 8 * WIDTH and not initial.visits.any()
    for index in map(tuple, changed_indices):
        perturbed = initial.copy()
        perturbed.weights[index] += 0.01
        gradient = (
            np.log(10)
            * (perturbed.log10_gains(*example) - initial.log10_gains(*example))[0]
            / 0.01
        )
        assert updated.weights[index] - weights[index] == pytest.approx(
            gradient / 101**0.5, abs=2e-4
        )
