"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Collapse exact duplicates and assign each distinct text to one bucket per signature key.
2. Treat texts that share a bucket as candidates. Partition them into blocks of bounded size, so
   that texts from the same bucket are mostly co-located.
3. Form a tile from each pair of blocks that share a bucket, and from each block with itself. A task
   compares the signatures in one tile, fetches only the texts with close signatures, and verifies
   matches on the full shingle sets. It returns a spanning forest rather than all matching pairs.
4. Merge the edges into connected components.

A near-duplicate cluster spanning many blocks would need a tile for every block pair. To avoid this,
it is first linked within individual blocks, and block pairs within the resulting component are
skipped. The cost is still quadratic in the number of texts that share buckets without matching, but
that work is evenly distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
)

from wardledger.llm.corpus import (
    TEXT_HASH_SQL,
    map_texts,
    read_table,
    exclude_documents,
)
from wardledger.llm.signatures import HammingIndex, ShingleSets
from wardledger.operators.graphs import connected_components
from wardledger.operators.skew import lookup_join, skew_join, with_group_aggregates
from wardledger.session import materialize, spool

# Longer texts occupy multiple slots, which bounds a block's size in bytes as well as rows.
_BYTES_PER_BLOCK_SLOT = 4096
_TILE_KEYS = ["first_block", "second_block"]
_MEMBER_COLUMNS = ["block", "text_id", "component", "signature"]


@dataclass(frozen=True)
class _Matcher:
    """Sketching, bucketing and matching steps that run on the executors."""

    shingle_words: int
    percent: int
    index: HammingIndex

    def sketch(self, docs: DataFrame) -> DataFrame:
        def compute_signatures(texts):
            shingle_counts, signatures = self.index.sketch(texts, self.shingle_words)
            return shingle_counts, [signature.tobytes() for signature in signatures]

        slots_sql = (
            f"greatest(octet_length(text) / {_BYTES_PER_BLOCK_SLOT}, 1) AS places"
        )
        hashed_docs = docs.selectExpr(
            "doc_id",
            TEXT_HASH_SQL,
            "unhex(sha2(text, 256)) AS digest",
            slots_sql,
            "text",
        )
        return map_texts(
            hashed_docs, compute_signatures, "n_shingles long, signature binary"
        )

    def bucket_entries(self, texts: DataFrame) -> DataFrame:
        def assign_buckets(batches):
            for batch in batches:
                keys = self.index.keys(self.index.unpack(batch["signature"]))
                text_ids = np.repeat(batch["text_id"].to_numpy(), keys.shape[1])
                yield pa.record_batch({"bucket": keys.ravel(), "text_id": text_ids})

        return texts.select("text_id", "signature").mapInArrow(
            assign_buckets, "bucket long, text_id long"
        )

    def close_members(self, tiles: DataFrame) -> DataFrame:
        """Filter each tile to members whose signature is close to one in another component."""

        def filter_tile(tile):
            left, right, pair_mask = self._open_pairs(tile)
            return tile.take(
                np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
            )

        return tiles.groupBy(*_TILE_KEYS).applyInArrow(filter_tile, tiles.schema)

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return edges (``high > low``) connecting components with a verified match in a tile."""

        def find_tile_edges(tile):
            left, right, pair_mask = self._open_pairs(tile)
            shingle_sets = ShingleSets(tile["text"], self.shingle_words)
            initial_labels = tile["component"].to_numpy().astype(np.int64)
            labels = initial_labels.copy()
            for row, is_candidate in zip(left, pair_mask):
                candidates = right[is_candidate & (labels[right] != labels[row])]
                matches = candidates[
                    shingle_sets.are_similar(row, candidates, self.percent)
                ]
                if len(matches):
                    merged_labels = labels[np.append(matches, row)]
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
            return pa.table({"high": initial_labels, "low": labels}).filter(
                initial_labels != labels
            )

        return tiles.groupBy(*_TILE_KEYS).applyInArrow(
            find_tile_edges, "high long, low long"
        )

    def _open_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each side's row indices and a mask of pairs that are close but not yet connected."""
        first_block, second_block = (tile[key][0].as_py() for key in _TILE_KEYS)
        blocks = tile["block"].to_numpy()
        components = tile["component"].to_numpy()
        left = np.flatnonzero(blocks == first_block)
        right = np.flatnonzero(blocks == second_block)
        signatures = self.index.unpack(tile["signature"])
        pair_mask = self.index.are_close(signatures[left], signatures[right])
        pair_mask &= components[left, None] != components[right]
        return (
            left,
            right,
            np.triu(pair_mask) if first_block == second_block else pair_mask,
        )


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct texts with their lowest ``doc_id``, and edges from duplicates to that ID."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    deduplicated = valid_sketches.groupBy(
        "digest", "text_hash", "places", "signature"
    ).agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    texts = spool(
        deduplicated.withColumn("text_id", monotonically_increasing_id()), "texts"
    )
    doc_digests = valid_sketches.selectExpr("digest", "bigint(doc_id) AS high")
    canonical_ids = texts.filter("copies > 1").selectExpr(
        "digest", "bigint(doc_id) AS low"
    )
    return texts, lookup_join(
        doc_digests, canonical_ids, ["digest"], where="high > low"
    ).drop("digest")


def _find_candidates(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return texts that share a bucket, with two anchor keys that similar texts tend to share."""
    anchors = entries.groupBy("text_id").agg(
        expr("max_by(lowest, struct(size, -lowest)) AS anchor"),
        F.min("lowest").alias("other_anchor"),
    )
    return (
        texts.drop("digest")
        .join(anchors, "text_id")
        .withColumn("component", col("doc_id"))
    )


def _assign_random_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Hash-partition each group (``pile``) into as many ``blocks`` as its size requires."""
    block_count = ceil(F.sum("places") / block_texts).alias("blocks")
    large_groups = materialize(
        members.groupBy("pile").agg(block_count).filter("blocks > 1")
    )
    block_sql = "xxhash64(pile, pmod(xxhash64(pile, text_id), coalesce(blocks, 1)))"
    return lookup_join(members, large_groups, ["pile"], "left").withColumn(
        "block", expr(block_sql)
    )


def _build_large_group_tiles(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Build one tile per block of each large group.

    Candidates are partitioned twice, once per anchor, so that blocks overlap and can be connected.
    """
    group_keys = expr("explode(array(xxhash64(anchor, 1), xxhash64(other_anchor, 2)))")
    members = _assign_random_blocks(
        candidates.withColumn("pile", group_keys), block_texts
    ).filter("blocks > 1")
    return members.select(
        *(col("block").alias(key) for key in _TILE_KEYS), *_MEMBER_COLUMNS
    )


def _assign_final_blocks(
    candidates: DataFrame, components: DataFrame, block_texts: int
) -> DataFrame:
    """Assign candidates to blocks, giving each large component (``crowd``) dedicated blocks."""
    roots = components.selectExpr("node AS doc_id", "component AS root")
    members = lookup_join(candidates, roots, ["doc_id"], "left")
    members = members.withColumn("component", coalesce("root", "doc_id"))
    large_counts = (
        components.groupBy("component").count().filter(col("count") >= block_texts / 10)
    )
    large_components = materialize(
        large_counts.selectExpr("component", "struct(count, component) AS crowd")
    )
    members = lookup_join(members, large_components, ["component"], "left")
    group_key = expr("xxhash64(coalesce(crowd.component, anchor), crowd IS NULL)")
    return _assign_random_blocks(
        members.withColumn("pile", group_key), block_texts
    ).select(*_MEMBER_COLUMNS, "crowd")


def _build_all_tiles(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Build a tile per pair of blocks sharing buckets, from members that may be in those buckets.

    Block pairs within a bucket's largest component (``crowd``) are already connected and are never
    generated. Each member hashes to one bit of a 64-bit mask and is included only if that bit is
    set for a shared bucket. This avoids comparing a small block against the whole of a large one.
    """
    members = members.withColumn(
        "bit", expr("shiftleft(1L, int(xxhash64(text_id) & 63))")
    )
    bucket_blocks = entries.join(members, "text_id").groupBy("bucket", "block", "crowd")
    bucket_blocks = materialize(bucket_blocks.agg(bit_or("bit").alias("bits")))
    largest_components = (
        bucket_blocks.dropna().groupBy("bucket").agg(F.max("crowd").alias("crowd"))
    )
    other_blocks = lookup_join(
        bucket_blocks, largest_components, ["bucket", "crowd"], "anti"
    )
    other_blocks = other_blocks.selectExpr(
        "bucket", "block AS other", "bits AS other_bits"
    )
    tile_blocks = (
        skew_join(bucket_blocks, other_blocks, ["bucket"])
        .selectExpr(
            "least(block, other) AS first_block",
            "greatest(block, other) AS second_block",
            "if(block <= other, bits, other_bits) AS first_bits",
            "if(block <= other, other_bits, bits) AS second_bits",
        )
        .groupBy(*_TILE_KEYS)
        .agg(
            *(bit_or(column).alias(column) for column in ("first_bits", "second_bits"))
        )
        .withColumn("block", explode(array_distinct(array(*_TILE_KEYS))))
    )
    in_mask_sql = "bit & if(block = first_block, first_bits, second_bits) != 0"
    return (
        tile_blocks.join(members, "block")
        .filter(in_mask_sql)
        .select(*_TILE_KEYS, *_MEMBER_COLUMNS)
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    index: HammingIndex | None = None,
    block_texts: int = 1000,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate cluster.

    Text is split on ASCII whitespace, with A-Z lowercased. Two texts match if the Jaccard
    similarity of their ``shingle_words``-word shingle sets is at least ``percent`` percent. Every
    pair within the signature distance of ``index`` is checked; ``block_texts`` only affects task
    size. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the connected
    component), ``kept`` and ``text_hash``.

    Texts are never truncated, and a text with too few words forms a single shingle. Rows with no
    words or a null ID match nothing and are kept. Rows that share an ID are treated as one document
    with the matches of all its texts. Other columns are ignored, and empty input produces empty
    output.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    matcher = _Matcher(
        shingle_words, percent, index or HammingIndex.for_similarity(percent)
    )
    sketches = spool(matcher.sketch(docs), "sketches")
    texts, exact_edges = _collapse_exact_duplicates(sketches)

    bucket_aggregates = {"size": count("*"), "lowest": F.min("text_id")}
    entries = with_group_aggregates(
        matcher.bucket_entries(texts), ["bucket"], bucket_aggregates
    )
    entries = spool(entries.filter("size > 1"), "buckets")
    candidates = materialize(_find_candidates(texts, entries))
    join_keys = ["doc_id", "text_hash"]
    candidate_texts = lookup_join(
        docs.selectExpr("*", TEXT_HASH_SQL),
        candidates.select(*join_keys, "text_id"),
        join_keys,
    )
    candidate_texts = spool(
        candidate_texts.select("text_id", "text").distinct(), "candidates"
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return matcher.links(
            matcher.close_members(tiles).join(candidate_texts, "text_id")
        )

    initial_components = connected_components(
        find_edges(_build_large_group_tiles(candidates, block_texts))
    )
    members = materialize(
        _assign_final_blocks(candidates, initial_components, block_texts)
    )
    edges = (
        find_edges(_build_all_tiles(members, entries))
        .union(initial_components)
        .union(exact_edges)
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return lookup_join(sketches, components, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, shingle_words, percent).filter("NOT kept")
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over 3-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents"), 3, 85).drop(
        "text_hash"
    )
