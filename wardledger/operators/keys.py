"""Surrogate keys and sorted layout for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from wardledger.operators.ordered import ROW_NUMBER, scan_large_groups


def add_surrogate_key(
    df: DataFrame, key_column: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a unique bigint key as the first column.

    Without ``order_by`` the keys have gaps and need no shuffle; write the rows out to make the keys
    stable. With it they are consecutive from 1 in that order, nulls first.
    """
    if not order_by:
        return df.select(monotonically_increasing_id().alias(key_column), "*")
    # Break ties by source partition ID so that a long run of equal rows can also be sliced.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    keyed_df = scan_large_groups(
        tagged_df, [], [*order_by, "_origin"], **{key_column: ROW_NUMBER}
    )
    return keyed_df.select(key_column, *df.columns)


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by ``keys`` to enable data skipping on file statistics.

    The partitioning also uses the row hash and source partition ID, so a hot key can span several
    files even if its rows are exact duplicates.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *keys, xxhash64(*df.columns), "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*keys)
