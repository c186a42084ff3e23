import pytest

import corpus_pipeline
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from wardledger.llm.corpus import read_table
from wardledger.llm.decontamination import contamination
from wardledger.llm.near_duplicates import find_near_duplicates
from wardledger.llm.toxicity import toxicity_scores

# Three rows have null or empty text and two are identical; no others are duplicated or contaminated.
ROWS_LOST = {"toxicity": 0, "exact_dedup": 3, "near_dedup": 0, "decontamination": 0}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    folder = str(data_dir / "sf0.01")
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result = stage(spark, docs, folder)
    assert set(values(result, "doc_id", "text", "source")) <= set(EDGE_CASE_DOCUMENTS)
    if name in ROWS_LOST:
        assert result.dtypes == docs.dtypes
        assert result.count() == len(EDGE_CASE_DOCUMENTS) - ROWS_LOST[name]
    else:
        assert values(result.select("epoch").distinct()) == [(1,), (2,)]
    assert stage(spark, make_documents_df(spark, []), folder).count() == 0


def test_training_mix_contains_only_documents_passing_all_filters(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = read_table(spark, folder, "documents")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    first_epoch_df = mixed_df.filter("epoch = 1").drop("epoch")
    assert set(values(first_epoch_df)) < set(values(docs))
    assert docs.count() / 2 < first_epoch_df.count() < mixed_df.count()
    assert first_epoch_df.join(
        toxicity_scores(spark, folder).filter("toxic"), "doc_id"
    ).isEmpty()
    assert first_epoch_df.join(
        contamination(spark, folder).filter("contaminated"), "doc_id"
    ).isEmpty()
    assert find_near_duplicates(first_epoch_df).filter("NOT kept").isEmpty()
