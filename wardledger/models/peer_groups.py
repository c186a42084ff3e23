"""Predict from the most specific peer group of historical stays that has enough data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from wardledger.operators.skew import lookup_join
from wardledger.session import materialize

_GLOBAL_LEVEL = 0


@dataclass(frozen=True)
class PeerGroups:
    """Grouping levels from most to least specific, with a final fallback to the global group.

    Null is treated as a regular grouping value.
    """

    levels: Sequence[Sequence[str]]

    def _ids(self) -> list[Column]:
        return [xxhash64(lit(i), *level) for i, level in enumerate(self.levels)]

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per group it belongs to, identified by ``peer_group``."""
        return df.withColumn(
            "peer_group", explode(array(*self._ids(), lit(_GLOBAL_LEVEL)))
        )

    def spread_by(self, df: DataFrame, feature: str) -> DataFrame:
        """Explode like ``spread``, but only over the levels that include ``feature``."""
        group_ids = [
            group_id
            for group_id, level in zip(self._ids(), self.levels)
            if feature in level
        ]
        return df.withColumn("peer_group", explode(array(*group_ids)))

    def attach(self, df: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Add ``peers``: the ``group_stats`` row of the most specific matching group, or null."""
        value_columns = [name for name in group_stats.columns if name != "peer_group"]
        group_stats = materialize(
            group_stats.select("peer_group", struct(*value_columns).alias("found"))
        )
        group_count = group_stats.count()
        global_stats = group_stats.filter(col("peer_group") == _GLOBAL_LEVEL).select(
            "found"
        )
        df = df.withColumn("peers", global_stats.scalar())
        for group_id in reversed(self._ids()):
            keyed = df.withColumn("peer_group", group_id)
            df = (
                lookup_join(
                    keyed, group_stats, ["peer_group"], "left", lookup_rows=group_count
                )
                .withColumn("peers", coalesce("found", "peers"))
                .drop("peer_group", "found")
            )
        return df
