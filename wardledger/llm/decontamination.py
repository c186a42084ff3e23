"""Detect benchmark passages in training documents using winnowing (Schleimer et al., 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share
a fingerprint, so a text has far fewer fingerprints than windows, yet a window that appears in two
texts always produces the same fingerprint in both. Document fingerprints are joined to benchmark
fingerprints. Each hit is expanded into its windows, which are compared word for word and merged
into spans.

The corpus is scanned once and never shuffled: each task prefilters its fingerprints with a
size-bounded Bloom filter. The filter has no false negatives, so benchmark size only affects speed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, sort_array

from wardledger.llm.corpus import (
    TEXT_HASH_SQL,
    map_texts,
    read_table,
    exclude_documents,
)
from wardledger.llm.words import (
    SPLIT_AT_PUNCTUATION,
    TokenizedTexts,
    combine,
    rolling_hashes,
)
from wardledger.operators.skew import lookup_join, skew_join
from wardledger.session import materialize, spool

# K-gram length as a fraction of the window: long enough to be rare, and short enough that about
# three adjacent windows share a fingerprint.
_NGRAM_WINDOW_RATIO = 0.6
# The Bloom filter is capped at 16 MiB of 64-bit slots. Each fingerprint sets four bits in one slot.
_MAX_BLOOM_SLOTS = 1 << 21
_BLOOM_SHIFTS = (32, 38, 44, 50)
_SEEDS_SCHEMA = (
    "seeds array<struct<fingerprint: long, length: int, start: long, context: binary>>"
)

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT side, id, row_id, len(words) AS n_words, unnest(words) AS word,
        unnest(range(len(words))) AS start
    FROM split
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM places
), hit_words AS (
    SELECT d.row_id, i.id::VARCHAR AS item, d.start + unnest(range(len(i.phrase))) AS place
    FROM ahead d JOIN ahead i ON d.word = i.word AND d.phrase[:len(i.phrase)] = i.phrase
    WHERE d.side = 'document' AND i.side = 'item' AND len(i.phrase) = least(i.n_words, 10)
), sizes AS MATERIALIZED (
    SELECT row_id, id AS doc_id, len(words) AS n_words FROM split WHERE side = 'document'
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM sizes LEFT JOIN hit_words USING (row_id) GROUP BY row_id, doc_id, n_words
"""


def winnow(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of ``length``-word windows, and the first and last window of each."""
    ngram_hashes = rolling_hashes(words.hashes, math.ceil(_NGRAM_WINDOW_RATIO * length))
    n_windows = max(len(words.hashes) - length + 1, 0)
    min_hashes = ngram_hashes[:n_windows]
    for offset in range(1, len(ngram_hashes) - n_windows + 1):
        min_hashes = np.minimum(min_hashes, ngram_hashes[offset : offset + n_windows])
    window_starts = np.flatnonzero(
        words.owners[:n_windows] == words.owners[length - 1 :]
    )
    min_hashes = min_hashes[window_starts]
    text_ids = words.owners[window_starts]
    is_first = np.ones(len(window_starts), bool)
    is_first[1:] = (min_hashes[1:] != min_hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    fingerprints = combine(min_hashes[is_first], length).view(np.int64)
    return fingerprints, window_starts[is_first], window_starts[np.roll(is_first, -1)]


def _extract_seeds(
    words: TokenizedTexts, lengths: Iterable[int], predicate: Callable[..., np.ndarray]
) -> list:
    """Return each text's fingerprints that pass ``predicate``, with the words in their windows."""
    seeds = [[] for _ in words.counts]
    for length in lengths:
        fingerprints, first_windows, last_windows = winnow(words, length)
        text_ids = words.owners[first_windows]
        mask = predicate(fingerprints, text_ids, length)
        columns = (
            column[mask].tolist()
            for column in (fingerprints, first_windows, last_windows, text_ids)
        )
        for fingerprint, first, last, text_id in zip(*columns):
            context = words.phrase(first, last + length - 1)
            seeds[text_id].append(
                (fingerprint, length, first - words.bounds[text_id], context)
            )
    return seeds


def _extract_benchmark_seeds(benchmark: DataFrame, window_words: int) -> DataFrame:
    def process_batch(texts):
        words = TokenizedTexts.of(texts, SPLIT_AT_PUNCTUATION)
        window_sizes = np.minimum(words.counts, window_words)
        lengths = np.unique(window_sizes[window_sizes > 0]).tolist()
        return [
            _extract_seeds(
                words,
                lengths,
                lambda _, text_ids, length: window_sizes[text_ids] == length,
            )
        ]

    items = map_texts(
        benchmark.selectExpr("string(item_id) AS item_id", "text"),
        process_batch,
        _SEEDS_SCHEMA,
    )
    return items.selectExpr("item_id", "inline(seeds)")


def _build_bloom_filter(fingerprints: DataFrame, capacity: int) -> np.ndarray:
    slots = np.zeros(min(1 << (8 * capacity).bit_length(), _MAX_BLOOM_SLOTS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    slot = expr(f"fingerprint & {len(slots) - 1}").alias("slot")
    slot_masks = (
        fingerprints.groupBy(slot).agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    )
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def _extract_document_seeds(
    docs: DataFrame, lengths: list[int], bloom_filter: np.ndarray
) -> DataFrame:
    bloom_bc = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def might_contain(fingerprints, *_):
        bitmasks = np.bitwise_or.reduce(
            [1 << (fingerprints >> shift & 63) for shift in _BLOOM_SHIFTS]
        )
        return (
            bloom_bc.value[fingerprints & len(bloom_bc.value) - 1] & bitmasks
            == bitmasks
        )

    def process_batch(texts):
        words = TokenizedTexts.of(texts, SPLIT_AT_PUNCTUATION)
        return words.counts, _extract_seeds(words, lengths, might_contain)

    indexed_docs = docs.selectExpr(
        "doc_id", TEXT_HASH_SQL, "monotonically_increasing_id() AS row_id", "text"
    )
    return map_texts(indexed_docs, process_batch, f"n_words long, {_SEEDS_SCHEMA}")


def _extend_seeds(seeds: DataFrame, id_col: str) -> DataFrame:
    """Explode each seed into one row per window covered by its fingerprint."""
    return (
        seeds.withColumn("words", expr("split(string(context), ' ')"))
        .withColumn("shift", expr("explode(sequence(0, size(words) - length))"))
        .selectExpr(
            id_col,
            "fingerprint",
            "array_join(slice(words, shift + 1, length), ' ') AS phrase",
            "start + shift AS start",
            "start + shift + length AS stop",
        )
    )


def _merge_matched_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matched windows into word spans."""
    window_spec = Window.partitionBy("row_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("row_id", "start", "stop")
        .withColumn("is_new", col("start") > prev_max_stop)
        .withColumn("span", count_if("is_new").over(window_spec))
        .groupBy("row_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("row_id")
        .agg(
            expr("sum(stop - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, stop))) AS spans"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find the overlap between each row of ``docs`` (``doc_id``, ``text``) and ``benchmark``.

    Texts are split on non-alphanumeric ASCII characters, and A-Z is lowercased. A window is any
    ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole
    item if it is shorter. Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered
    by a matched window), ``spans`` (those words as zero-based ranges, ``stop`` exclusive),
    ``item_ids`` (sorted as strings) and ``text_hash``.

    Null or empty texts have no words, and long texts are never truncated. Rows are checked
    independently, even with null or duplicate ids. Duplicate items count once. Items with a null id
    still match but are omitted from ``item_ids``. Other columns are ignored. Empty ``docs`` returns
    no rows, and an empty benchmark produces no matches.
    """
    item_seeds = materialize(_extract_benchmark_seeds(benchmark, window_words))
    fingerprints = item_seeds.select("fingerprint").distinct()
    n_seeds, lengths = item_seeds.agg(count("*"), collect_set("length")).first()
    scanned_docs = spool(
        _extract_document_seeds(
            docs, lengths, _build_bloom_filter(fingerprints, n_seeds)
        ),
        "seeds",
    )

    doc_seeds = scanned_docs.selectExpr("row_id", "inline(seeds)")
    hits = lookup_join(
        doc_seeds, fingerprints, ["fingerprint"], "semi", lookup_rows=n_seeds
    )
    join_keys = ["fingerprint", "phrase"]
    item_windows = (
        _extend_seeds(item_seeds, "item_id").select(*join_keys, "item_id").distinct()
    )
    distinct_windows = item_windows.select(*join_keys).distinct()
    matches = spool(
        lookup_join(_extend_seeds(hits, "row_id"), distinct_windows, join_keys, "semi"),
        "matches",
    )
    matched_items = (
        skew_join(
            matches.select("row_id", *join_keys).distinct(), item_windows, join_keys
        )
        .groupBy("row_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    overlaps = materialize(_merge_matched_spans(matches).join(matched_items, "row_id"))
    return scanned_docs.join(overlaps, "row_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    )


def contamination(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count and matched items."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
