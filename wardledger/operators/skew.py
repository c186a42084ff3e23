"""Skew-aware joins and group aggregates for tables where one key has a large share of the rows.

Hospital data has such hot keys: a common treatment code, or the placeholder id for all untraced
patients. Session settings control the broadcast and hot key thresholds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wardledger.session import materialize

BROADCAST_ROWS = "spark.wardledger.broadcastRows"
BROADCAST_BYTES = "spark.wardledger.broadcastBytes"
HOT_KEY_ROWS = "spark.wardledger.hotKeyRows"
_DEFAULTS = {BROADCAST_ROWS: 500_000, BROADCAST_BYTES: 1 << 26, HOT_KEY_ROWS: 200_000}
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_SAMPLED_ROWS_PER_HOT_KEY = 100
_IS_HOT = "_is_hot"


def get_threshold(df: DataFrame, config_key: str) -> int:
    """Return a threshold from the session config, falling back to its default."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))


def _measure_size(lookup: DataFrame) -> tuple[int, int]:
    """Return the row count and the total bytes in variable-length columns."""
    string_columns = (
        col(f"`{field.name.replace('`', '``')}`").cast("string")
        for field in lookup.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    count, size = lookup.agg(
        F.count("*"), F.sum(octet_length(concat_ws("", *string_columns)))
    ).first()
    return count, size or 0


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str,
    strategy: str,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    lookup = lookup.withColumnsRenamed(key_aliases).hint(strategy)
    return df.join(lookup, F.expr(f"{key_condition} AND ({where})"), how).drop(
        *key_aliases.values()
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str,
    is_hot: Column,
) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by source partition id distributes even exact duplicates, and is stable on retries.
    df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return _join(df, lookup, [*keys, "_salt"], how, where, "merge").drop("_salt")


def _join_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_rows: int
) -> DataFrame:
    """Left join to a lookup of only hot keys, broadcasting it if small and salting otherwise."""
    if lookup_rows <= get_threshold(df, BROADCAST_ROWS):
        return _join(df, lookup, keys, "left", "true", "broadcast")
    return _salted_join(df, lookup, keys, "left", "true", lit(True))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, kept in a DataFrame rather than on the driver."""

    keys: Sequence[str]
    hashes: DataFrame
    count: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Return the hot keys of ``df``, or None if there are none.

        Row counts are estimated from a sample. This affects the execution path, never the result.
        """
        threshold = get_threshold(df, HOT_KEY_ROWS)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        hashes = (
            df.select(*keys)
            .sample(fraction, seed=1)
            .groupBy(xxhash64(*keys).alias("_key_hash"))
            .count()
            .filter(col("count") >= threshold * fraction)
            .select("_key_hash", lit(True).alias(_IS_HOT))
        )
        if hashes.isEmpty():
            return None
        hashes = materialize(hashes)
        return cls(keys, hashes, hashes.count())

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a flag column that is true for rows with a hot key and null otherwise."""
        hashed = df.withColumn("_key_hash", xxhash64(*self.keys))
        return _join_hot_keys(hashed, self.hashes, ["_key_hash"], self.count).drop(
            "_key_hash"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        flagged, is_hot = self.mark(df), col(_IS_HOT)
        return flagged.filter(is_hot.isNull()).drop(_IS_HOT), flagged.filter(
            is_hot
        ).drop(_IS_HOT)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` of any size with few rows per key.

    Both sides are shuffled. Rows with hot keys are salted across the shuffle partitions, and their
    lookup rows are replicated for each salt value.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``, and ``where`` is an additional SQL join
    condition. The join keys must have the same types on both sides.
    """
    hot_keys = HotKeys.find(df, keys)
    if hot_keys is None:
        return _join(df, lookup, keys, how, where, "merge")
    joined = _salted_join(
        hot_keys.mark(df), hot_keys.mark(lookup), keys, how, where, col(_IS_HOT)
    )
    return joined.drop(_IS_HOT)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, and fall back to ``skew_join`` otherwise.

    The lookup's row count and byte size are measured unless ``lookup_rows`` gives an upper bound on
    the count. Pass it only if the rows are known to be narrow.
    """
    count, size = _measure_size(lookup) if lookup_rows is None else (lookup_rows, 0)
    if count <= get_threshold(df, BROADCAST_ROWS) and size <= get_threshold(
        df, BROADCAST_BYTES
    ):
        return _join(df, lookup, keys, how, where, "broadcast")
    return skew_join(df, lookup, keys, how, where)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row. The keys must not be null.

    Regular groups use a single window. Hot groups are never shuffled into one partition: they use
    partial aggregation, and each group's result row is joined back. ``df`` is read more than once,
    so it should be materialized or cheap to compute.
    """
    window = Window.partitionBy(*keys)
    window_columns = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hot_keys = HotKeys.find(df, keys)
    if hot_keys is None:
        return df.withColumns(window_columns)
    regular_df, hot_df = hot_keys.split(df)
    aggregated_df = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    hot_df = _join_hot_keys(hot_df, aggregated_df, keys, hot_keys.count)
    return regular_df.withColumns(window_columns).unionByName(hot_df)
