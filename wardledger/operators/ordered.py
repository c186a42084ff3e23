"""Ordered window functions over groups of any size.

A standard window sorts each group in a single task. Here a large group is range-partitioned into
consecutive slices. The window is evaluated per slice, then adjusted by a value carried over from
the other slices, which is computed from one summary row per slice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from wardledger.operators.skew import HotKeys, lookup_join
from wardledger.session import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Measure(ABC):
    """A window calculation on the SQL expression ``value`` over an ordered group."""

    value: str

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a single window."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate that summarises a whole slice."""

    def inherited(self, window: WindowSpec) -> Column:
        """Return the carry-over from other slices, when ``value`` holds the slice summaries."""
        return self.over(window)

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        """Combine the slice-local value and the carry-over into the result for the whole group."""
        return coalesce(local_value, carry_over)


class RunningSum(Measure):
    """The cumulative sum up to and including the current row. The value must not be null."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(expr(self.value)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(expr(self.value))

    def inherited(self, window: WindowSpec) -> Column:
        return self.over(window) - expr(self.value)

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        return local_value + carry_over


class GroupSum(Measure):
    """The sum over the whole group."""

    def over(self, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(expr(self.value)).over(full_window)

    def summary(self, sort_key: Column) -> Column:
        return F.sum(expr(self.value))

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        return carry_over


class PreviousValue(Measure):
    """The last non-null value before the current row."""

    def over(self, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(expr(self.value), ignorenulls=True).over(preceding_window)

    def summary(self, sort_key: Column) -> Column:
        value = expr(self.value)
        return max_by(value, when(value.isNotNull(), sort_key))


class NextValue(Measure):
    """The first non-null value after the current row."""

    def over(self, window: WindowSpec) -> Column:
        return expr(f"lead({self.value}) IGNORE NULLS").over(window)

    def summary(self, sort_key: Column) -> Column:
        value = expr(self.value)
        return min_by(value, when(value.isNotNull(), sort_key))


ROW_NUMBER = RunningSum("1")


def _with_window_measures(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def scan_large_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add ``measures`` over groups sorted ascending by ``order_by``, treating every group as large.

    An empty ``group_by`` treats the whole table as one group. The group columns must not be null.
    """
    # Range bounds are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    slice_key = [*group_by, _SLICE]
    summaries = sliced_df.groupBy(*slice_key).agg(
        *(
            measure.summary(struct(*order_by)).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    carry_over = struct(
        *(
            replace(measure, value=name).inherited(summary_window).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_over_df = materialize(
        summaries.select(*slice_key, carry_over.alias("_inherited"))
    )
    # Hash partitioning on the slice ID would give some tasks several slices and others none.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windowed_df = _with_window_measures(
        sliced_df.repartitionById(num_partitions, _SLICE), slice_key, order_by, measures
    )
    return (
        lookup_join(windowed_df, carry_over_df, slice_key)
        .withColumns(
            {
                name: measure.combine(col(name), col(f"_inherited.{name}"))
                for name, measure in measures.items()
            }
        )
        .drop(_SLICE, "_inherited")
    )


def scan_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like ``scan_large_groups``, but for mostly small groups: only hot keys are sliced."""
    df = materialize(df)
    hot_keys = HotKeys.find(df, group_by)
    if hot_keys is None:
        return _with_window_measures(df, group_by, order_by, measures)
    regular_df, skewed_df = hot_keys.split(df)
    return _with_window_measures(regular_df, group_by, order_by, measures).unionByName(
        scan_large_groups(skewed_df, group_by, order_by, **measures)
    )
