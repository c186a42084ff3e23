"""Document toxicity scoring by ordinal regression of severity grades on sparse text features.

The features are markers: words and stems associated with toxic examples, selected in Spark. Their
weights are fitted on a bounded sample, and every document is then scored without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    xxhash64,
)

from wardledger.llm.corpus import (
    map_texts,
    set_default_arrow_batch_size,
    read_table,
    iter_text_slices,
)
from wardledger.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from wardledger.llm.words import (
    SPLIT_AT_PUNCTUATION,
    TokenizedTexts,
    combine,
    to_list_array,
    factorize,
)
from wardledger.operators.skew import lookup_join
from wardledger.session import spool

_STEM_BYTES = (4, 5)
# Minimum log-likelihood ratio for a marker. About 1 in 30,000 terms reaches it by chance.
_MIN_EVIDENCE = 8
_MARKER_COUNTS_SCHEMA = "n_words long, markers array<int>, counts array<int>"


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, with the text index of each."""
    terms = [words.hashes, *(combine(words.stems(size), size) for size in _STEM_BYTES)]
    return np.concatenate(terms).view(np.int64), np.tile(words.owners, len(terms))


@dataclass(frozen=True)
class ToxicityMarkers:
    """Terms associated with toxic texts, and the log odds that each contributes."""

    terms: pa.Array
    strengths: np.ndarray

    def find(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return the word count, marker indices and marker frequencies of each text."""
        words = TokenizedTexts.of(texts, SPLIT_AT_PUNCTUATION)
        terms, text_indices = _hash_terms(words)
        markers = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        base = len(self.terms) + 1
        pair_keys, counts = np.unique(
            (text_indices * base + markers)[markers >= 0], return_counts=True
        )
        text_indices, markers = np.divmod(pair_keys, base)
        sizes = np.bincount(text_indices, minlength=len(texts))
        return (
            pa.array(words.counts),
            to_list_array(markers, sizes),
            to_list_array(counts, sizes),
        )

    def features(
        self, n_words: pa.Array, markers: pa.Array, counts: pa.Array
    ) -> SparseRows:
        """Build the sparse feature matrix: one column per marker, then three aggregate columns.

        The aggregates are log length, log total evidence and total normalised evidence. Evidence is
        length-normalised because long texts contain some markers by chance. The totals provide a
        shared weight for markers that are too rare to get their own.
        """
        lengths = n_words.to_numpy() + 1
        rows = markers.value_parent_indices().to_numpy()
        columns = markers.flatten().to_numpy()
        evidence = counts.flatten().to_numpy() * self.strengths[columns]
        normalised = evidence / lengths[rows] ** 0.25
        totals, normalised_totals = (
            np.bincount(rows, x, len(lengths)) for x in (evidence, normalised)
        )
        aggregates = np.stack(
            (np.log(lengths), 3 * np.log1p(totals), 4 * normalised_totals)
        )
        extra_columns, extra_rows = np.indices(aggregates.shape)
        return SparseRows(
            np.append(rows, extra_rows),
            np.append(columns, extra_columns + len(self.terms)),
            np.append(normalised, aggregates),
            (len(lengths), len(self.terms) + len(aggregates)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is bounded by the number of markers."""

    markers: ToxicityMarkers
    regression: OrdinalModel

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > 0), P(grade > 1), and so on for each text."""
        marker_counts = self.markers.find(texts)
        has_words = marker_counts[0].to_numpy() > 0
        return (
            self.regression.exceedance(self.markers.features(*marker_counts))
            * has_words[:, None]
        )


def _sample_training_examples(
    docs: DataFrame, grades: DataFrame, sample_rows: int
) -> DataFrame:
    non_null_grades = grades.selectExpr(
        "bigint(doc_id) AS doc_id", "int(grade) AS grade"
    ).dropna()
    max_grades = (
        non_null_grades.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_grades = max_grades.orderBy(xxhash64("doc_id")).limit(sample_rows)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    examples = lookup_join(texts, sampled_grades, ["doc_id"], lookup_rows=sample_rows)
    return examples.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))


def _select_markers(examples: DataFrame, max_markers: int) -> ToxicityMarkers:
    """Select the terms most significantly overrepresented in toxic examples, using the G-test."""

    def extract_distinct_terms(texts):
        terms, text_indices = _hash_terms(
            TokenizedTexts.of(texts, SPLIT_AT_PUNCTUATION)
        )
        first_indices = np.unique(
            text_indices * (len(terms) + 1) + factorize(terms), return_index=True
        )[1]
        return [
            to_list_array(
                terms[first_indices],
                np.bincount(text_indices[first_indices], minlength=len(texts)),
            )
        ]

    toxic_rate = examples.selectExpr(
        "(count_if(grade > 0) + 1) / (count(*) + 2)"
    ).first()[0]
    n_toxic, n_clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        observed
        * log(greatest(observed, lit(1)) / ((n_toxic + n_clean) * expected_rate))
        for observed, expected_rate in (
            (n_toxic, toxic_rate),
            (n_clean, 1 - toxic_rate),
        )
    )
    strength = log((n_toxic / toxic_rate + 1) / (n_clean / (1 - toxic_rate) + 1))
    top_terms = (
        map_texts(
            examples.select("grade", "text"),
            extract_distinct_terms,
            "terms array<long>",
        )
        .select("grade", explode("terms").alias("term"))
        .groupBy("term")
        .agg(expr("count_if(grade > 0) AS toxic"), expr("count_if(grade = 0) AS clean"))
        .filter((strength > 0) & (log_likelihood_ratio >= _MIN_EVIDENCE))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_markers)
        .select("term", strength.alias("strength"))
        .toArrow()
    )
    return ToxicityMarkers(
        top_terms["term"].combine_chunks(), top_terms["strength"].to_numpy()
    )


def _grade_by_evidence(
    is_toxic: np.ndarray, features: SparseRows, n_grades: int
) -> np.ndarray:
    """Bin the toxic examples into equal-frequency grades by their length-normalised evidence."""
    evidence = features.values[features.columns == features.shape[1] - 1]
    ranks = np.searchsorted(np.sort(evidence[is_toxic]), evidence)
    return np.where(is_toxic, 1 + ranks * n_grades // max(is_toxic.sum(), 1), 0)


def fit_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    sample_rows: int = 20_000,
    max_markers: int = 4096,
    penalty: float = 3.0,
    split_toxic_into: int | None = None,
) -> ToxicityModel:
    """Fit a model to ``docs`` and their ``grades`` (``doc_id``, ``grade``, where 0 is clean).

    Trains on at most ``sample_rows`` graded documents, sampled by a hash of their id. For binary
    labels, ``split_toxic_into`` bins the toxic examples into that many grades.

    Examples with a null id, grade or text are dropped. Ids are deduplicated, keeping the highest
    grade. If there are no toxic examples, the model classifies every text as clean.
    """
    examples = spool(_sample_training_examples(docs, grades, sample_rows), "examples")
    markers = _select_markers(examples, max_markers)
    table = (
        map_texts(examples, markers.find, _MARKER_COUNTS_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    marker_counts = table.drop_columns(["doc_id", "grade"]).columns
    features = markers.features(*(column.combine_chunks() for column in marker_counts))
    targets = table["grade"].to_numpy()
    if not targets.any():
        return ToxicityModel(
            markers, OrdinalModel(np.zeros(features.shape[1]), np.array([np.inf]))
        )
    if split_toxic_into:
        targets = _grade_by_evidence(targets > 0, features, split_toxic_into)
    return ToxicityModel(markers, fit_ordinal(features, targets, penalty))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score the toxicity of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``expected_severity`` (the mean grade), ``toxic_probability`` (of a grade
    above 0) and ``toxic``, which is true if that probability is strictly above ``threshold``.

    Text that is null or has no words scores 0, and long text is never truncated. Rows are scored
    independently, even with null or duplicate ids. Other columns are ignored, and empty input gives
    empty output.
    """

    def score_batch(texts):
        probabilities = model.exceedance(texts)
        return probabilities.sum(axis=1), probabilities[:, 0]

    schema = "expected_severity double, toxic_probability double"
    scores = map_texts(docs.select("doc_id", "text"), score_batch, schema)
    return scores.withColumn("toxic", col("toxic_probability") > threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, keeping all columns."""

    @arrow_udf("double")
    def toxic_probability(texts: pa.Array) -> pa.Array:
        probabilities = [
            model.exceedance(texts[rows])[:, 0] for rows in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(probabilities))

    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(toxic_probability(col("text").cast("string")) <= threshold)


def labelled_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Fit a model with four grades, from clean to severe, to the documents' binary labels."""
    grades = read_table(spark, source, "labels").selectExpr("doc_id", "toxic AS grade")
    return fit_toxicity(
        read_table(spark, source, "documents"), grades, split_toxic_into=3
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the expected severity, toxic probability and toxic flag of each document."""
    return score_toxicity(
        read_table(spark, source, "documents"), labelled_model(spark, source)
    )
