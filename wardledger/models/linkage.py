"""Probabilistic record linkage of patient ids.

Enumerating all pairs of ids that share an identifier (a national or local number) is infeasible,
since one placeholder value could cause a quadratic blow-up. Instead, ids are grouped into *blocks*
whose members agree on the same keys. Pair counts are derived from block sizes, and each block's
lowest id is the representative that the others are matched against.

A record belongs to up to a hundred blocks, but all members of a block share one identifier. If it
has few records, they are collected into an array once and their blocks are computed within the row.
Only the blocks of a *hot key* (flagged ``*_is_crowded``) are exploded into rows and distributed
across all tasks. Both paths are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import compress, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from wardledger.models.identity import (
    IDENTITY_COLUMNS,
    get_patient_ids,
    load_identities,
    exclude_catch_all_ids,
)
from wardledger.models.match_weights import (
    Comparison,
    learn_match_weights,
    count_pairs_by_pattern,
)
from wardledger.operators.skew import (
    HOT_KEY_ROWS,
    lookup_join,
    get_threshold,
    with_group_aggregates,
)
from wardledger.session import spool

_DEMOGRAPHIC_COLUMNS = ("sex", "ethnos")
_BASE_LEVEL = {"different": ["''"]}
_PARTIAL_BIRTH_DATE_KEYS = [
    "year(born) * 100 + month(born)",
    "year(born) * 100 + day(born)",
    "month(born) * 100 + day(born)",
]
_COMPARISONS = (
    Comparison(
        "national_number",
        {
            **_BASE_LEVEL,
            "same": ["natno"],
            "verified": ["if(is_verified, natno, NULL)"],
        },
    ),
    Comparison("local_number", {**_BASE_LEVEL, "same": ["lopatid"]}),
    Comparison(
        "birth_date",
        {**_BASE_LEVEL, "one_part_differs": _PARTIAL_BIRTH_DATE_KEYS, "same": ["born"]},
    ),
    Comparison("sex_code", {**_BASE_LEVEL, "same": ["sex"]}),
    Comparison("ethnic_group", {**_BASE_LEVEL, "same": ["upper(ethnos)"]}),
)
_PATTERN_SHAPE = tuple(len(comparison.levels) for comparison in _COMPARISONS)

_IDENTIFIER_COLUMNS = ("natno", "lopatid")
# Identifiers with more records than this are hot keys. Affects the execution path, not the result.
_MAX_PEERS = 128

# The keys on which records can differ. A set of keys is encoded as a bitmask.
_COMPARISON_KEYS = [
    key
    for comparison in _COMPARISONS
    for keys in list(comparison.levels.values())[1:]
    for key in keys
]
_KEY_BITS = {key: 1 << i for i, key in enumerate(_COMPARISON_KEYS)}
_LEVELS_AND_BITS = [
    [
        (level, _KEY_BITS.get(key, 0))
        for level, keys in enumerate(comparison.levels.values())
        for key in keys
    ]
    for comparison in _COMPARISONS
]


def _get_block_patterns(identifier: str) -> dict[int, tuple[int, ...]]:
    """Map each of an identifier's blocking key bitmasks to its agreement pattern.

    Blocks that agree on both identifiers are assigned to the national number.
    """
    patterns_by_mask = {}
    for combination in product(*_LEVELS_AND_BITS):
        pattern, bits = zip(*combination)
        if next(compress(_IDENTIFIER_COLUMNS, pattern), None) == identifier:
            patterns_by_mask[sum(bits)] = pattern
    return patterns_by_mask


def _load_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Load the identities that share an identifier with another id, each with a unique ``record``.

    ``natno_is_crowded`` and ``lopatid_is_crowded`` are null if no other id has that identifier.
    """
    identities = load_identities(spark, source, *_DEMOGRAPHIC_COLUMNS)
    records = exclude_catch_all_ids(identities, get_patient_ids(identities)).drop(
        "count"
    )
    hot_key_threshold = min(_MAX_PEERS, get_threshold(records, HOT_KEY_ROWS))
    aggregates = {"low": F.min("hesid"), "high": F.max("hesid"), "size": count("*")}
    is_hot_key = expr(f"if(low < high, size > {hot_key_threshold}, NULL)")
    for identifier in _IDENTIFIER_COLUMNS:
        records = with_group_aggregates(
            spool(records, "identities"), [identifier], aggregates
        )
        records = records.withColumn(f"{identifier}_is_crowded", is_hot_key).drop(
            *aggregates
        )
    candidates = records.filter(
        "natno_is_crowded IS NOT NULL OR lopatid_is_crowded IS NOT NULL"
    )
    return spool(
        candidates.withColumn("record", monotonically_increasing_id()), "candidates"
    )


def _collect_peers(candidates: DataFrame, identifier: str) -> DataFrame:
    """Return each record (``own``) of a shared, non-hot identifier with its preceding peers.

    ``earlier`` lists the peers sorted by id and record, each with its ``name`` and a bitmask of
    ``equal`` keys. Only the records are persisted; comparisons are computed on read.
    """
    keys_sql = ", ".join(f"{key} AS key_{bit}" for key, bit in _KEY_BITS.items())
    member = expr(f"struct(struct(hesid, record) AS name, {keys_sql})")
    groups = (
        candidates.filter(f"NOT {identifier}_is_crowded")
        .groupBy(identifier)
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    equal_mask_sql = " + ".join(
        f"if(one.key_{bit} = peer.key_{bit}, {bit}, 0)" for bit in _KEY_BITS.values()
    )
    compare_sql = f"peer -> struct(peer.name AS name, {equal_mask_sql} AS equal)"
    return (
        spool(groups.select("members"), "peers")
        .selectExpr("members", "posexplode(members) AS (at, one)")
        .selectExpr(
            "one.name AS own",
            f"transform(slice(members, 1, at), {compare_sql}) AS earlier",
        )
    )


def _pair_within_blocks(peers: DataFrame, block_masks: Sequence[int]) -> DataFrame:
    """Pair each id's first record in a block with the block's ``lowest``, for the given masks.

    ``pattern`` holds the highest level at which the pair shares a key in each comparison.
    """
    blocks_sql = (
        "transform(kinds, kind -> filter(earlier, peer -> (peer.equal & kind) = kind))"
    )
    # A record is the first of its id in a block if the preceding record has a lower id.
    first_record_blocks_sql = f"filter({blocks_sql}, block -> try_element_at(block, -1).name.hesid < own.hesid)"
    matched_levels = (
        ", ".join(f"if((equal & {bit}) = {bit}, {level}, 0)" for level, bit in keys)
        for keys in _LEVELS_AND_BITS
    )
    pattern = array(*(expr(f"greatest({levels})") for levels in matched_levels))
    return (
        peers.withColumn("kinds", lit(list(block_masks)).cast("array<int>"))
        .selectExpr(
            "own",
            f"inline(array_distinct(transform({first_record_blocks_sql}, block -> block[0])))",
        )
        .select("own", col("name").alias("lowest"), pattern.alias("pattern"))
    )


def _build_hot_key_links(candidates: DataFrame) -> DataFrame:
    """Return one row per id and block, for hot-key blocks that contain multiple ids.

    ``records`` is the id's record count in the block, and ``size`` is the block's total. ``own``
    references one record of the id, and ``lowest`` one record of the block's lowest id.
    """
    members = candidates
    for comparison in _COMPARISONS:
        members = members.withColumn(comparison.name, explode(comparison.keys()))
    members = members.filter(
        "national_number.key IS NOT NULL AND if(national_number.level > 0,"
        " natno_is_crowded, local_number.level > 0 AND lopatid_is_crowded)"
    ).select(
        "hesid",
        "record",
        array(*(f"{comparison.name}.level" for comparison in _COMPARISONS)).alias(
            "pattern"
        ),
        xxhash64(*(comparison.name for comparison in _COMPARISONS)).alias("block"),
    )
    id_counts = members.groupBy("block", "pattern", "hesid").agg(
        count("*").alias("records"), expr("struct(hesid, min(record) AS record) AS own")
    )
    block_aggregates = {"size": F.sum("records"), "lowest": F.min("own")}
    blocks = with_group_aggregates(
        spool(id_counts, "blocks"), ["block"], block_aggregates
    )
    return spool(blocks.filter("size > records"), "ties")


def _fit_linkage_model(
    hot_key_links: DataFrame, peers: Mapping[str, DataFrame], max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the match weight and match probability of each pattern."""
    agreement_counts = np.zeros(_PATTERN_SHAPE)
    # Halve the sum because each record pair is counted twice. This collects one row per pattern.
    pair_count_expr = expr("sum(records * (size - records) / 2)")
    for pattern, pair_count in (
        hot_key_links.groupBy("pattern").agg(pair_count_expr).collect()
    ):
        agreement_counts[tuple(pattern)] = pair_count
    for identifier, records in peers.items():
        cross_id_pairs = records.selectExpr(
            "inline(filter(earlier, peer -> peer.name.hesid < own.hesid))"
        )
        # This collects one row per bitmask of equal keys.
        mask_counts = cross_id_pairs.groupBy("equal").count().collect()
        for mask, pattern in _get_block_patterns(identifier).items():
            agreement_counts[pattern] += sum(
                pair_count
                for equal_mask, pair_count in mask_counts
                if equal_mask & mask == mask
            )
    counts = count_pairs_by_pattern(agreement_counts, _COMPARISONS)
    # Every pair shares at least one identifier, so the two aren't independent. Merge their axes.
    weights, probabilities = learn_match_weights(
        counts.reshape(-1, *_PATTERN_SHAPE[2:]), max_steps
    )
    return weights.reshape(_PATTERN_SHAPE), probabilities.reshape(_PATTERN_SHAPE)


def _lookup_by_pattern(values: np.ndarray) -> Column:
    """Look up the element of ``values`` indexed by the ``pattern`` column."""
    flat_index = lit(0)
    for axis, num_levels in enumerate(_PATTERN_SHAPE):
        flat_index = flat_index * num_levels + col("pattern")[axis]
    return lit(values.ravel())[flat_index]


def _with_patterns(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``pattern``: the highest agreement level of ``own`` and ``lowest`` per comparison."""
    keys = array(*(comparison.keys() for comparison in _COMPARISONS))
    attribute_columns = (*IDENTITY_COLUMNS, *_DEMOGRAPHIC_COLUMNS)
    for side in ("own", "lowest"):
        records = candidates.selectExpr(
            f"struct(hesid, record) AS {side}", *attribute_columns
        )
        pairs = (
            lookup_join(pairs, records, [side])
            .withColumn(f"{side}_keys", keys)
            .drop(*attribute_columns)
        )
    pattern_sql = (
        "zip_with(own_keys, lowest_keys, (a, b) ->"
        " array_max(filter(array_intersect(a, b), shared -> shared.key IS NOT NULL).level))"
    )
    return pairs.selectExpr("own", "lowest", f"{pattern_sql} AS pattern")


def probable_patient_matches(
    spark: SparkSession, source: str, threshold: float = 0.5, max_steps: int = 10_000
) -> DataFrame:
    """Find probable duplicate patient ids, allowing for birth date typos and unverified numbers.

    An unsupervised Fellegi-Sunter model learns match weights from all pairs that share a national
    or local number. Each id is then matched to the lowest id in each block whose match probability
    reaches ``threshold``, using any identity recorded for either id. The result holds the pair's
    best agreement pattern, its match weight in bits, and its match probability.
    A model that hasn't converged in ``max_steps`` is used with a ``ConvergenceWarning``.
    """
    candidates = _load_candidates(spark, source)
    hot_key_candidates = candidates.filter("natno_is_crowded OR lopatid_is_crowded")
    hot_key_links = _build_hot_key_links(hot_key_candidates)
    peers = {
        identifier: _collect_peers(candidates, identifier)
        for identifier in _IDENTIFIER_COLUMNS
    }
    weights, probabilities = _fit_linkage_model(hot_key_links, peers, max_steps)
    weight = _lookup_by_pattern(weights)
    probability = _lookup_by_pattern(probabilities)
    accepted_links = hot_key_links.filter(probability >= threshold).filter(
        "hesid > lowest.hesid"
    )
    pairs = _with_patterns(
        accepted_links.select("own", "lowest").distinct(), hot_key_candidates
    )
    for identifier, records in peers.items():
        patterns = _get_block_patterns(identifier)
        block_masks = [
            mask
            for mask, pattern in patterns.items()
            if probabilities[pattern] >= threshold
        ]
        pairs = pairs.unionByName(_pair_within_blocks(records, block_masks))
    level_columns = [
        lit(list(comparison.levels))[col("pattern")[i]].alias(comparison.name)
        for i, comparison in enumerate(_COMPARISONS)
    ]
    return (
        pairs.selectExpr(
            "own.hesid AS hesid", "lowest.hesid AS matched_hesid", "pattern"
        )
        .groupBy("hesid", "matched_hesid")
        .agg(max_by("pattern", struct(weight, "pattern")).alias("pattern"))
        .filter(probability >= threshold)
        .select(
            "hesid",
            "matched_hesid",
            *level_columns,
            weight.alias("match_weight"),
            probability.alias("match_probability"),
        )
    )
