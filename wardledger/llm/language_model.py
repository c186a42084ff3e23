"""Score documents with a maximum-entropy language model trained on the corpus.

Spark counts all training tokens. The frequent ones form a bounded head vocabulary that is
broadcast; the long tail stays in a DataFrame and is joined. Training runs in rounds, each on its
own shard of the documents: every task takes gradient steps on its partition, and Spark averages the
updates per weight row (iterative parameter mixing; McDonald, Hall and Mann, 2010).

Words mapped to the same output slot split its probability in proportion to their smoothed counts.
A text's score is therefore its unigram score plus the gain from context, and the probabilities are
normalised over the full vocabulary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, length, lit, pmod, xxhash64

from wardledger.llm.corpus import (
    map_texts,
    set_default_arrow_batch_size,
    read_table,
    iter_text_slices,
)
from wardledger.llm.maxent import OUTPUT_SLOTS, WIDTH, MaxEnt, get_context_words
from wardledger.llm.words import TokenizedTexts, counts_to_offsets, to_list_array
from wardledger.operators.skew import skew_join
from wardledger.session import materialize, spool

SMOOTHING = 0.1
# Vocabulary lookup builds a hash table per slice, so use larger slices than the default.
_SLICE_BYTES = 1 << 22
# Each task trains on about this many words per weight row that it returns.
_TASK_WORDS_PER_ROW = 64
# Longer words go to the tail regardless of frequency, which bounds the head's size in bytes.
_HEAD_WORD_BYTES = 32

UNIGRAM_SCORES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_id,
        coalesce(xor(4294967295, list_reduce(
            [4294967295] || flatten(list_transform(
                string_split(doc_id::VARCHAR, ''), lambda c: [ascii(c), 0, 0, 0, 0, 0, 0, 0])),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
        )) % 10 = 0 AND doc_id IS NOT NULL, false) AS held_out,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') || [''] AS words
    FROM documents
), tokens AS (
    SELECT doc_id, row_id, held_out, unnest(words) AS token FROM split
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_id, doc_id, held_out, n
"""


@dataclass(frozen=True)
class HeadVocabulary:
    """Frequent ``words`` and their ``counts`` in descending order of count, plus corpus totals.

    A word's token id is its index in ``words``. All other words share the id ``len(words)``.
    """

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int

    def encode(self, texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
        """Return the tokens of ``texts``, their token ids, and the token count of each text."""
        tokens, counts = _tokenise(texts)
        return (
            tokens,
            pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy(),
            counts,
        )

    def places(self) -> np.ndarray:
        """Map token ids to output slots. Top words get their own slot; the tail shares the last."""
        token_ids = np.arange(len(self.words), dtype=np.int32)
        half = OUTPUT_SLOTS // 2
        slots = np.where(token_ids < half, token_ids, half + token_ids % (half - 1))
        return np.append(slots, OUTPUT_SLOTS - 1).astype(np.int16)

    def chance(self, count: np.ndarray, n_words: int = 1) -> np.ndarray:
        """Return the smoothed unigram probability of ``n_words`` words with a total ``count``."""
        return (count + SMOOTHING * n_words) / (
            self.tokens + SMOOTHING * (self.distinct + 1)
        )

    def place_shares(self) -> np.ndarray:
        """Return each output slot's unigram probability. The tail includes the unknown token."""
        tail_prob = self.chance(
            self.tokens - self.counts.sum(), self.distinct + 1 - len(self.words)
        )
        probs = np.append(self.chance(self.counts), tail_prob)
        return np.bincount(self.places(), probs, OUTPUT_SLOTS)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``tail`` has the ``token`` and ``count`` of all words outside the head."""

    head: HeadVocabulary
    tail: DataFrame
    context: MaxEnt


def _tokenise(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return all tokens, with an end token after each text, and the token count of each text."""
    tokens, counts = [], []
    for text_slice in iter_text_slices(texts):
        words = TokenizedTexts.of(texts[text_slice])
        # Represent the end token as an empty word at the offset of the next word.
        eos_offsets = np.append(words.starts, len(words.data))[words.bounds[1:]]
        starts, ends = (
            np.insert(x, words.bounds[1:], eos_offsets)
            for x in (words.starts, words.ends)
        )
        tokens.append(replace(words, starts=starts, ends=ends).spelled())
        counts.append(words.counts + 1)
    return pa.chunked_array(tokens), np.concatenate(counts)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches):
        for batch in filter(len, batches):
            batch_counts = _tokenise(batch["text"])[0].value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["token", "n"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token binary, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("count"))


def _train_round(texts: DataFrame, head: HeadVocabulary, model: MaxEnt) -> MaxEnt:
    """Train on each partition and return the model with the averaged updates applied."""
    model_bc = texts.sparkSession.sparkContext.broadcast((vars(head), vars(model)))

    def train_partition(batches):
        vocab = HeadVocabulary(**model_bc.value[0])
        base_model = MaxEnt(**model_bc.value[1])
        local_model = base_model.copy()
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                _, token_ids, counts = vocab.encode(batch["text"][text_slice])
                local_model.learn(
                    get_context_words(token_ids, counts), vocab.places()[token_ids]
                )
        visits = local_model.visits - base_model.visits
        rows = np.flatnonzero(visits)
        deltas = to_list_array(
            (local_model.weights - base_model.weights)[rows].ravel(),
            np.full(len(rows), WIDTH),
        )
        yield pa.record_batch([rows, visits[rows], deltas], ["row", "visits", "change"])

    weighted_means = (
        expr(f"float(sum(change[{i}] * visits) / sum(visits))") for i in range(WIDTH)
    )
    updates = (
        texts.mapInArrow(train_partition, "row long, visits long, change array<float>")
        # Each task emits a row only once, so map-side aggregation would just double its width.
        .repartition("row")
        .groupBy("row")
        .agg(array(*weighted_means).alias("change"), F.sum("visits").alias("visits"))
        .toArrow()
    )
    model_bc.destroy()
    weights = model.weights.copy()
    visits = model.visits.copy()
    rows = updates["row"].to_numpy()
    weights[rows] += (
        updates["change"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
    )
    visits[rows] += updates["visits"].to_numpy()
    return MaxEnt(weights, visits, model.shares)


def fit_language_model(
    docs: DataFrame,
    weight_rows: int = 1 << 17,
    rounds: int = 3,
    head_words: int = 1 << 22,
) -> LanguageModel:
    """Fit a language model on the texts in ``docs`` for a single epoch.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A word is
    in the head vocabulary if it is at most 32 bytes long and makes up at least ``1 / head_words``
    of all tokens, which bounds the broadcast size.

    Null texts are treated as empty, and duplicate rows are each counted. Empty input returns a
    model with an empty vocabulary.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    token_counts = spool(_count_tokens(docs), "vocabulary")
    n_tokens, vocab_size = token_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    in_head = (col("count") >= n_tokens / head_words) & (
        length("token") <= _HEAD_WORD_BYTES
    )
    head_counts = token_counts.filter(in_head).toArrow()
    head_counts = head_counts.sort_by([("count", "descending"), ("token", "ascending")])
    head = HeadVocabulary(
        head_counts["token"].combine_chunks(),
        head_counts["count"].to_numpy(),
        n_tokens,
        vocab_size,
    )

    weights = np.zeros((weight_rows, WIDTH), np.float32)
    visits = np.zeros(weight_rows, np.int64)
    model = MaxEnt(weights, visits, head.place_shares())
    n_partitions = max(
        math.ceil(n_tokens / rounds / (weight_rows * _TASK_WORDS_PER_ROW)), 1
    )
    for round_index in range(rounds):
        shard = docs.select("text").filter(
            pmod(xxhash64("text"), lit(rounds)) == round_index
        )
        model = _train_round(shard.coalesce(n_partitions), head, model)
    return LanguageModel(head, token_counts.filter(~in_head), model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the
    unigram-only score), ``score`` and ``perplexity``.

    Null or empty texts contain only the end token, and long texts are never truncated. Rows are
    scored independently, even with null or duplicate ids. Other columns are ignored, and empty
    input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (vars(model.head), vars(model.context))
    )

    def score_batch(texts):
        head = HeadVocabulary(**model_bc.value[0])
        context_model = MaxEnt(**model_bc.value[1]).copy()
        tokens, token_ids, counts = head.encode(texts)
        in_tail = token_ids == len(head.words)
        # Score tail words as unknown here. The join below corrects for their actual counts.
        base_scores = np.log10(head.chance(np.append(head.counts, 0)))[token_ids]
        gains = context_model.log10_gains(
            get_context_words(token_ids, counts), head.places()[token_ids]
        )
        starts = counts_to_offsets(counts)[:-1]
        base_scores, gains, tail_counts = (
            np.add.reduceat(values, starts) for values in (base_scores, gains, in_tail)
        )
        tail_tokens = to_list_array(
            tokens.filter(in_tail).combine_chunks(), tail_counts
        )
        return counts, counts - tail_counts, base_scores, gains, tail_tokens

    texts = docs.selectExpr("doc_id", "monotonically_increasing_id() AS row_id", "text")
    schema = (
        "n_tokens long, n_head long, head_score double, gain double, tail array<binary>"
    )
    partial_scores = spool(
        map_texts(texts, score_batch, schema, _SLICE_BYTES), "scores"
    )
    tail_corrections = (
        skew_join(
            partial_scores.selectExpr("row_id", "explode(tail) AS token"),
            model.tail,
            ["token"],
        )
        .groupBy("row_id")
        .agg(
            expr("count(*) AS n_tail"),
            expr(f"sum(log10(1 + count / {SMOOTHING}D)) AS added"),
        )
    )
    return partial_scores.join(
        materialize(tail_corrections), "row_id", "left"
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_head + coalesce(n_tail, 0) AS n_known",
        "head_score + coalesce(added, 0) AS base_score",
        "base_score + gain AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def held_out_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on about 90% of the documents, then score all of them and flag the held-out ones."""
    docs = read_table(spark, source, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 10 <=> 0")
    model = fit_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.head.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
