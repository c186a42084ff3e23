"""Exact deduplication using a tree merge of sorted digest runs. Runs entirely in the JVM.

Each input partition becomes a run of SHA-256 digests. Each round sorts and merges ``fan_in``
adjacent runs into one, as in a binomial tree, and reduces equal digests to a single entry holding
the id to keep. Runs are partitioned by digest, so the root of the tree has the same parallelism as
its leaves, and no task receives more than ``fan_in`` entries for even the most frequent text.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, raise_error, to_json, when

from wardledger.llm.corpus import (
    DOC_KEY_SQL,
    TEXT_SQL,
    TEXT_HASH_SQL,
    pack_documents,
    read_table,
    check_digest_collisions,
    exclude_documents,
)
from wardledger.operators.skew import lookup_join
from wardledger.session import materialize

KeepStrategy = Literal["smallest", "largest"]

_DIGEST_SQL = f"unhex(sha2({TEXT_SQL}, 256)) AS digest"
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}

COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _merge_round(runs: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Merge adjacent runs, failing if entries with the same digest differ in ``witness``."""
    no_collision = F.min("witness") == F.max("witness")
    collision_error = raise_error(
        expr("'different texts have the digest ' || hex(digest)")
    )
    return runs.groupBy(expr(f"run div {fan_in}").alias("run"), "digest").agg(
        when(no_collision, _KEEP_AGGREGATES[keep]("keep_id"))
        .otherwise(collision_error)
        .alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("witness").alias("witness"),
    )


def merge_runs(digests: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Merge all runs into one entry per ``digest``, with its ``keep_id`` and ``group_size``.

    Digest collisions are detected with ``witness``: the text length and a second, independent hash.
    """
    if fan_in < 2:
        raise ValueError("a round must merge at least two runs")
    entries = digests.selectExpr(
        "run",
        "digest",
        "doc_id AS keep_id",
        "1L AS group_size",
        "struct(text_bytes, text_hash) AS witness",
    )
    last_run = digests.agg(F.max("run")).first()[0] or 0
    runs = _merge_round(entries, keep, fan_in)
    while last_run := last_run // fan_in:
        runs = _merge_round(runs, keep, fan_in)
    return runs.select("digest", "keep_id", "group_size")


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 16,
    compare_texts: bool = True,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to its group of identical texts.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.
    If ``compare_texts`` is set, each group is also verified byte for byte, which requires a second
    scan of the corpus; otherwise no text is shuffled.

    Null texts are treated as empty, and long texts are hashed in full. A null id is kept only if
    its group has no non-null id. Duplicate rows are each counted and get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    text_bytes_sql = f"octet_length({TEXT_SQL}) AS text_bytes"
    digests = materialize(
        docs.selectExpr(
            "doc_id",
            _DIGEST_SQL,
            TEXT_HASH_SQL,
            text_bytes_sql,
            "spark_partition_id() AS run",
        )
    )
    duplicate_groups = materialize(
        merge_runs(digests, keep, fan_in).filter("group_size > 1")
    )
    if compare_texts:
        texts = docs.selectExpr(_DIGEST_SQL, f"{TEXT_SQL} AS text")
        check_digest_collisions(
            lookup_join(texts, duplicate_groups, ["digest"], "semi")
            .distinct()
            .select("digest")
        )
    keep_id_sql = "if(group_size IS NULL, doc_id, keep_id)"
    return lookup_join(digests, duplicate_groups, ["digest"], "left").selectExpr(
        "doc_id",
        f"{keep_id_sql} AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        f"doc_id <=> {keep_id_sql} AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate to one row per text, preserving all columns; see ``find_exact_duplicates``.

    Ties on id are broken by keeping the row whose JSON representation sorts first.
    """
    duplicates = find_exact_duplicates(docs, keep).filter("group_size > 1")
    canonical_keys = duplicates.filter("kept").selectExpr(DOC_KEY_SQL).distinct()
    canonical_docs = (
        lookup_join(pack_documents(docs), canonical_keys, ["doc_key"], "semi")
        .groupBy("doc_key")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return exclude_documents(docs, duplicates).union(canonical_docs.select("row.*"))


def copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, source, "documents"), "largest"
    ).drop("text_hash")
