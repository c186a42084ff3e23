"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit in its target. To sample the remainder,
each document gets an exponential random key divided by its quality, so better documents tend to
sort first. The source's cutoff is the key at which the cumulative size is closest to the target.
Only sizes and keys are shuffled; the mix itself is a filter on the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit

from wardledger.llm.corpus import TEXT_SQL, read_table
from wardledger.operators.ordered import (
    ROW_NUMBER,
    GroupSum,
    RunningSum,
    scan_large_groups,
)
from wardledger.operators.skew import lookup_join
from wardledger.session import materialize, create_small_dataframe

# Fraction of characters that are letters or whitespace. Tables, code and junk text score low.
PROSE_RATIO_SQL = r"1 - try_divide(regexp_count(text, r'[^\p{L}\s]'), length(text))"

_WORD_COUNT_SQL = rf"bigint(regexp_count({TEXT_SQL}, r'[^\x20\x09-\x0D]+')) AS size"
_MIN_QUALITY = 1e-9
_REPEAT_COUNT_SQL = "epochs + if(draw <= cutoff, 1, 0)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    instead assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``volume`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others. ``quality`` is a SQL expression over document columns.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_epochs: int = 2
    quality: str = PROSE_RATIO_SQL
    seed: int = 0


def _with_sampling_keys(docs: DataFrame, config: MixConfig, *columns: str) -> DataFrame:
    """Select ``columns``, a ``source_key`` that sorts nulls last, and the sampling key ``draw``."""
    hash_bits_sql = (
        f"shiftrightunsigned(xxhash64({config.seed}L, bigint(doc_id), {TEXT_SQL}), 12)"
    )
    quality_sql = f"greatest(nanvl(double({config.quality}), 0), {_MIN_QUALITY})"
    return docs.selectExpr(
        *columns,
        "struct(source IS NULL AS is_null, string(source) AS name) AS source_key",
        f"-ln(({hash_bits_sql} + 0.5D) / pow(2, 52)) / {quality_sql} AS draw",
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        configured = create_small_dataframe(
            sources.sparkSession, config.weights.items(), "name string, w double"
        )
        weights = configured.selectExpr(
            "struct(name IS NULL AS is_null, name) AS source_key", "w"
        )
        joined = lookup_join(sources, weights, ["source_key"], "left")
        return joined.selectExpr(
            "source_key", "source_size", "coalesce(w, 0) AS weight"
        )
    weight_array = lit([float(weight) for weight in config.weights])
    ranked = scan_large_groups(sources, [], ["source_key"], rank=ROW_NUMBER)
    weight = weight_array[((col("rank") - 1) % len(config.weights)).cast("int")]
    return ranked.select("source_key", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by water-filling, adding ``target`` and full ``epochs`` columns.

    Sources reach capacity in order of size per unit weight. Assuming the first k are at capacity
    never over-allocates to the rest, so the fill level (words per unit weight) is the maximum over k.
    """
    budget = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = col("source_size") * float(config.max_epochs)
    running_totals = scan_large_groups(
        sources.filter("weight > 0").withColumn("full_at", capacity / col("weight")),
        [],
        ["full_at", "source_key"],
        size_so_far=RunningSum("source_size"),
        weight_so_far=RunningSum("weight"),
        all_weight=GroupSum("weight"),
    )
    remaining_budget = (
        budget - (col("size_so_far") - col("source_size")) * config.max_epochs
    )
    fill_level = running_totals.agg(
        F.max(remaining_budget / expr("all_weight - weight_so_far + weight"))
    ).first()[0]
    targets = sources.withColumn(
        "target", least(capacity, col("weight") * (fill_level or 0.0))
    )
    return targets.withColumn(
        "epochs", expr("floor(target / greatest(source_size, 1))")
    )


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and ``cutoff`` for each source."""
    sources = materialize(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_targets(materialize(_with_weights(sources, config)), config)
    key_sizes = (
        doc_sizes.groupBy("source_key", "draw")
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )
    running_totals = scan_large_groups(
        key_sizes, ["source_key"], ["draw"], so_far=RunningSum("size")
    )
    closer_to_target_sql = "so_far - size / 2 <= target - epochs * source_size"
    cutoffs = (
        lookup_join(
            running_totals, sources, ["source_key"], "semi", closer_to_target_sql
        )
        .groupBy("source_key")
        .agg(F.max("draw").alias("cutoff"))
    )
    return materialize(sources.join(cutoffs, "source_key", "left"))


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how much each row of ``docs`` (``doc_id``, ``text``, ``source``) adds to the mix.

    Sizes are word counts, split on ASCII whitespace. Returns ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` and ``copies``. Documents are never truncated, so a source can miss its
    target by up to half a document. Sampling is deterministic for the given rows and seed.

    A null source is treated as a separate source. Texts with no words are never sampled, and
    documents with null or non-positive quality sort last. Rows with the same ID (including null)
    and text tie on the sampling key and count as one large document. Other columns are ignored, and
    empty input produces empty output.
    """
    doc_sizes = materialize(
        _with_sampling_keys(docs, config, "doc_id", _WORD_COUNT_SQL)
    )
    planned = lookup_join(doc_sizes, _plan_sources(doc_sizes, config), ["source_key"])
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({_REPEAT_COUNT_SQL}) AS taken",
        f"if(size > 0, {_REPEAT_COUNT_SQL}, 0) AS copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per sampled copy and all input columns.

    Copies are numbered from 1 in ``epoch``, which replaces any existing column of that name.
    """
    docs = docs.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    sources = _plan_sources(
        materialize(_with_sampling_keys(docs, config, _WORD_COUNT_SQL)), config
    )
    planned = lookup_join(
        _with_sampling_keys(docs, config, "struct(*) AS row"), sources, ["source_key"]
    )
    epochs = expr(
        f"slice(sequence(1, {config.max_epochs}), 1, int({_REPEAT_COUNT_SQL}))"
    )
    row = col("row").dropFields("epoch").alias("row")
    return planned.select(row, explode(epochs).alias("epoch")).select("row.*", "epoch")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the sampled word count per document, using round-robin source weights 5, 2 and 1."""
    return plan_mix(read_table(spark, source, "documents"))
