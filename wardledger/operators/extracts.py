"""Parse delimited episode extracts and determine which files to load.

The input has one row per line: ``file_id``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size, split

from wardledger.errors import TableStateError
from wardledger.operators.conform import (
    conform_episodes,
    validate_episodes,
    single_violation_sql,
)
from wardledger.operators.ordered import ROW_NUMBER, scan_groups
from wardledger.operators.skew import lookup_join, with_group_aggregates
from wardledger.schemas import EPISODE_COLUMNS, STAY_KEY
from wardledger.session import materialize

REGISTER_COLUMNS = ("file_id", "data_lines", "bad_lines", "copy_of", "status")

_IS_DATA = "line_no != 1 AND line_text != ''"
_DIGESTS_PER_NODE = 4096


def split_fields(lines: DataFrame) -> DataFrame:
    """Split data lines into raw fields, skipping headers and empty lines.

    Quoting is not supported, and empty fields become null. A line with the wrong field count is
    never padded or truncated: all its fields are set to null, so it fails validation.
    """
    fields_sql = (
        "if(is_whole, transform(parts, part -> if(part = '', NULL, part)), NULL)"
    )
    field_exprs = [
        f"fields[{index}] AS {name}" for index, name in enumerate(EPISODE_COLUMNS)
    ]
    return (
        lines.filter(_IS_DATA)
        .withColumn("parts", split("line_text", r"\|"))
        .withColumn("is_whole", size("parts") == len(EPISODE_COLUMNS))
        .withColumn("fields", expr(fields_sql))
        .selectExpr(*lines.columns, "is_whole", *field_exprs)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with typed values or violations. ``raw`` holds a rejected line's text."""
    field_count_violation = single_violation_sql("line_text", "'wrong_field_count'")
    return (
        validate_episodes(split_fields(lines))
        .withColumns(
            {
                "violations": expr(
                    f"if(is_whole, violations, {field_count_violation})"
                ),
                "raw": expr("if(rejected, line_text, NULL)"),
            }
        )
        .drop("line_text", "is_whole")
    )


def _with_line_positions(data_lines: DataFrame) -> DataFrame:
    return scan_groups(data_lines, ["file_id"], ["line_no"], place=ROW_NUMBER)


def _hash_tree_level(nodes: DataFrame) -> DataFrame:
    child_digests = (
        "array_join(sort_array(collect_list(struct(place, digest))).digest, '')"
    )
    parent_position = expr(f"(place - 1) div {_DIGESTS_PER_NODE} + 1").alias("place")
    return nodes.groupBy("file_id", parent_position).agg(
        expr(f"sha2({child_digests}, 256) AS digest"),
        F.sum("data_lines").alias("data_lines"),
        F.sum("bad_lines").alias("bad_lines"),
    )


def summarise_files(lines: DataFrame) -> DataFrame:
    """Compute ``data_lines``, ``bad_lines`` and a ``fingerprint`` for each file.

    The fingerprint is the root of a SHA-256 hash tree over the ordered data lines, so no file has
    to fit into a single task.
    """
    leaves = conform_episodes(split_fields(lines), STAY_KEY).selectExpr(
        "file_id",
        "line_no",
        "sha2(line_text, 256) AS digest",
        "1L AS data_lines",
        "bigint(rejected) AS bad_lines",
    )
    nodes = materialize(_hash_tree_level(_with_line_positions(leaves)))
    while not nodes.filter("place > 1").isEmpty():
        nodes = materialize(_hash_tree_level(nodes))
    non_data_lines = lines.filter(f"NOT ({_IS_DATA})").select("file_id")
    return (
        nodes.unionByName(non_data_lines, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            expr("coalesce(sum(data_lines), 0) AS data_lines"),
            expr("coalesce(sum(bad_lines), 0) AS bad_lines"),
            expr(
                "coalesce(max(data_lines || ':' || digest), string(file_id)) AS fingerprint"
            ),
        )
    )


def classify_files(files: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """Add ``copy_of`` and ``status`` to summarised files and their ``registered`` duplicates.

    Among files with the same fingerprint, the lowest ID is the original, regardless of arrival
    order. ``is_new`` flags the rows from ``files``.
    """
    all_files = files.withColumn("is_new", lit(True))
    if registered is not None:
        dupes = lookup_join(
            registered, files[["fingerprint"]].distinct(), ["fingerprint"], "semi"
        )
        all_files = all_files.union(dupes.select(*files.columns, lit(False)))
    status_sql = (
        "CASE WHEN data_lines = 0 THEN 'empty' WHEN copy_of IS NOT NULL THEN 'copy'"
        " WHEN bad_lines > 0 THEN 'refused' ELSE 'loaded' END"
    )
    return (
        with_group_aggregates(
            all_files, ["fingerprint"], {"original": F.min("file_id")}
        )
        .withColumn("copy_of", expr("nullif(original, file_id)"))
        .selectExpr(*all_files.columns, "copy_of", f"{status_sql} AS status")
    )


def verify_duplicate_files(files: DataFrame, lines: DataFrame) -> None:
    """Check that duplicates match their originals line by line, for files present in ``lines``."""
    duplicate_groups = files.filter("copy_of IS NOT NULL").selectExpr(
        "explode(array(file_id, copy_of)) AS file_id", "copy_of AS original"
    )
    data_lines = lookup_join(
        lines.filter(_IS_DATA), duplicate_groups.distinct(), ["file_id"]
    )
    variants = (
        _with_line_positions(data_lines)
        .select("original", "place", "line_text")
        .distinct()
    )
    if (
        mismatch := variants.groupBy("original", "place")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise TableStateError(
            f"a supposed copy of file {mismatch.original} has other lines"
        )
