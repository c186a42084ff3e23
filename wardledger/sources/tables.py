"""Versioned tables with incremental updates and atomic commits.

Each change is written to a new directory, then committed by adding a small version file that
lists the active directories. A failed or interrupted run commits nothing::

    <table>/rows/table_version=3/attempt=<id>/...    rows added in version 3
    <table>/keys/table_version=3/attempt=<id>/...    keys whose earlier rows it superseded
    <table>/versions/0000000003.json

Concurrent writers are not supported. Files are never deleted here; ``folders`` lists those still in
use for a retention job. Prefer ``ResultTable`` for data that is always overwritten in full.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod
from pyspark.sql.types import StructType

from wardledger.errors import TableStateError
from wardledger.operators.conform import accepted
from wardledger.operators.skew import lookup_join
from wardledger.session import new_scratch_path, run_concurrently
from wardledger.sources.files import Folder
from wardledger.sources.results import ResultTable

TABLE_BUCKETS = "spark.wardledger.tableBuckets"
# Streams commit on every micro-batch, so compact periodically to limit the directories to scan.
CHANGES_BEFORE_COMPACTION = 100

_BUCKET = "bucket"


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioned by a column, or hash-bucketed by key columns."""

    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    def bucket(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(F.hash(*self.bucket_by), lit(self.buckets))


def _parse_bucket_id(folder: str) -> int:
    """Parse the bucket ID from a data directory path. Unbucketed tables use bucket 0."""
    return int(folder.partition(f"/{_BUCKET}=")[2] or 0)


@dataclass(frozen=True)
class _VersionMetadata:
    """Metadata stored in a version file.

    ``batch_id`` is the last applied micro-batch. ``basis`` is the fingerprint of the input to the
    last rebuild, and ``built_folders`` lists the directories that rebuild wrote.
    """

    number: int = 0
    layout: Layout = Layout()
    schema: dict | None = None
    row_folders: list[str] = field(default_factory=list)
    key_folders: list[str] = field(default_factory=list)
    key_columns: list[str] = field(default_factory=list)
    batch_id: int = -1
    basis: str | None = None
    built_folders: list[str] = field(default_factory=list)

    def has_applied(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.batch_id

    def within(self, buckets: set[int]) -> _VersionMetadata:
        row_folders, key_folders = (
            [folder for folder in folders if _parse_bucket_id(folder) in buckets]
            for folders in (self.row_folders, self.key_folders)
        )
        return replace(self, row_folders=row_folders, key_folders=key_folders)


class Table:
    """A versioned Parquet table. ``layout`` applies to new tables; existing ones keep their own.

    A write with a streaming ``batch_id`` is skipped if that batch is already committed, so
    replaying a batch after a restart is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = Layout()
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = layout
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def is_built_from(self, basis: str) -> bool:
        """Return whether ``basis`` is the input fingerprint recorded for the last ``rebuild``."""
        return self._current().basis == basis

    def folders(self) -> list[str]:
        """List the data directories referenced by the current version."""
        version = self._current()
        names = dict.fromkeys(
            version.row_folders + version.key_folders + version.built_folders
        )
        return [f"{self.path}/{name}" for name in names]

    def read(
        self, matching: DataFrame | None = None, as_built: bool = False
    ) -> DataFrame:
        """Read a snapshot of the current version, or of the last ``rebuild`` if ``as_built``.

        ``matching`` filters the rows by key. It must contain distinct key values and include all
        of the table's bucketing columns. Only the matching buckets are scanned.
        """
        version = self._current()
        if version.schema is None:
            raise TableStateError(f"no table has been published at {self.path}")
        if as_built:
            version = replace(
                version, row_folders=version.built_folders, key_folders=[]
            )
        return self._read(version, matching)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        version = self._current()
        if not version.has_applied(batch_id):
            folders = self._write("rows", df, version)
            self._publish(version, df, batch_id, row_folders=folders, key_folders=[])

    def rebuild(self, df: DataFrame, basis: str | None = None) -> None:
        """Overwrite the table, recording this snapshot and its input fingerprint ``basis``."""
        version = self._current()
        folders = self._write("rows", df, version)
        self._publish(
            version,
            df,
            None,
            row_folders=folders,
            key_folders=[],
            basis=basis,
            built_folders=folders,
        )

    def record_basis(self, basis: str) -> None:
        """Record the input fingerprint of the last ``rebuild`` once its follow-up steps finish."""
        self._commit(replace(self._current(), basis=basis))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        version = self._current()
        if not version.has_applied(batch_id):
            folders = self._write("rows", df, version)
            self._publish(
                version, df, batch_id, row_folders=version.row_folders + folders
            )
            self.compact(CHANGES_BEFORE_COMPACTION)

    def replace_partitions(self, df: DataFrame, values: Iterable[object]) -> None:
        """Overwrite only the partitions with the given numeric or date ``values``."""
        version, values = self._current(), list(values)
        column = version.layout.partition_by
        if column is None:
            raise TableStateError(f"{self.path} has no partitions")
        suffixes = tuple(f"/{column}={value}" for value in values)
        unchanged = [
            folder for folder in version.row_folders if not folder.endswith(suffixes)
        ]
        # Rebalance so small partitions produce few files and large ones are split across tasks.
        rebalanced_df = df.filter(col(column).isin(values)).hint("rebalance", column)
        folders = self._write("rows", rebalanced_df, version)
        self._publish(version, df, None, row_folders=unchanged + folders)

    def replace_keys(
        self, df: DataFrame, keys_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Upsert by deleting the existing rows that match ``keys_df`` and inserting ``df``.

        Uses merge-on-read: only the delta is written, regardless of table size. All upserts to a
        table must use the same key columns.
        """
        version = self._current()
        if not version.row_folders:
            self.replace(df, batch_id)
        elif not version.has_applied(batch_id):
            if version.key_folders and version.key_columns != keys_df.columns:
                raise TableStateError(f"{self.path} is keyed by {version.key_columns}")
            row_folders, key_folders = run_concurrently(
                self._spark,
                lambda: self._write("rows", df, version),
                lambda: self._write("keys", keys_df, version),
            )
            self._publish(
                version,
                df,
                batch_id,
                row_folders=version.row_folders + row_folders,
                key_folders=version.key_folders + key_folders,
                key_columns=keys_df.columns,
            )
            self.compact(CHANGES_BEFORE_COMPACTION)

    def compact(self, threshold: int = 1) -> None:
        """Compact only the buckets whose data spans more than ``threshold`` commits.

        The threshold is staggered per bucket, up to double, to spread compaction across batches.
        """
        version = self._current()
        commits = {
            (_parse_bucket_id(f), f.split("/")[1])
            for f in version.row_folders + version.key_folders
        }
        counts = Counter(bucket for bucket, _ in commits)
        eligible = {
            bucket for bucket, n in counts.items() if n > threshold + bucket % threshold
        }
        if eligible:
            df = self._read(version.within(eligible))
            skipped = version.within(counts.keys() - eligible)
            folders = skipped.row_folders + self._write("rows", df, version)
            self._publish(
                version, df, None, row_folders=folders, key_folders=skipped.key_folders
            )

    def _current(self) -> _VersionMetadata:
        latest_file = self._folder.last_name("versions/[0-9]*.json")
        if latest_file is None:
            return _VersionMetadata(layout=self._layout)
        metadata = json.loads(self._folder.read_text(f"versions/{latest_file}"))
        return _VersionMetadata(layout=Layout(**metadata.pop("layout")), **metadata)

    def _read(
        self, version: _VersionMetadata, matching: DataFrame | None = None
    ) -> DataFrame:
        if matching is not None:
            key_col = matching.columns[0]
            bucket = version.layout.bucket() if version.layout.bucket_by else lit(0)
            stats_df = matching.agg(
                count("*"), F.min(key_col), F.max(key_col), collect_set(bucket)
            )
            key_count, min_key, max_key, buckets = stats_df.first()
            version = version.within(set(buckets))
        schema = StructType.fromJson(version.schema)
        if not version.row_folders:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self._spark.range(0).select(*null_cols)

        def load_folders(
            kind: str, folders: Sequence[str], columns: Sequence[str]
        ) -> DataFrame:
            stored_df = self._spark.read.load(
                [f"{self.path}/{name}" for name in folders],
                "parquet",
                StructType([schema[name] for name in columns]),
                basePath=f"{self.path}/{kind}",
            )
            if matching is None:
                return stored_df
            # Buckets are sorted by key, so the range filter lets the scan skip most row groups.
            pruned_df = stored_df.filter(col(key_col).between(min_key, max_key))
            return lookup_join(
                pruned_df, matching, matching.columns, "semi", lookup_rows=key_count
            )

        df = load_folders("rows", version.row_folders, schema.names)
        if version.key_folders:
            keys = version.key_columns
            deletes_df = load_folders("keys", version.key_folders, keys)
            latest_df = deletes_df.groupBy(*keys).agg(
                F.max("table_version").alias("replaced_in")
            )
            is_stale = "table_version < replaced_in"
            df = lookup_join(
                df, latest_df, keys, "anti", is_stale, lookup_rows=deletes_df.count()
            )
        return df.select(*(f"`{name}`" for name in schema.names))

    def _write(self, kind: str, df: DataFrame, version: _VersionMetadata) -> list[str]:
        subdir = (
            f"{kind}/table_version={version.number + 1}/attempt=a{uuid.uuid4().hex}"
        )
        partition_by = version.layout.partition_by if kind == "rows" else None
        if keys := version.layout.bucket_by:
            # The shuffle uses the same hash as bucketing, but can still split a skewed bucket.
            rebalanced_df = df.hint("rebalance", version.layout.buckets, *keys)
            df = rebalanced_df.withColumn(_BUCKET, version.layout.bucket())
            df, partition_by = df.sortWithinPartitions(_BUCKET, *keys), _BUCKET
        df.write.parquet(f"{self.path}/{subdir}", partitionBy=partition_by)
        if partition_by is None:
            return [subdir]
        return [
            f"{subdir}/{part}"
            for part in self._folder.names(f"{subdir}/{partition_by}=*")
        ]

    def _publish(
        self,
        version: _VersionMetadata,
        df: DataFrame,
        batch_id: int | None,
        **updates: Any,
    ) -> None:
        last_batch = version.batch_id if batch_id is None else batch_id
        self._commit(
            replace(
                version, schema=df.schema.jsonValue(), batch_id=last_batch, **updates
            )
        )

    def _commit(self, metadata: _VersionMetadata) -> None:
        new = replace(metadata, number=metadata.number + 1)
        self._folder.create_text(
            f"versions/{new.number:010d}.json", json.dumps(asdict(new))
        )


class ValidatedTable(Table):
    """A table that stores valid and quarantined rows in two partitions.

    Both are written in one pass and committed in one version, so their counts always reconcile.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, Layout(partition_by="rejected"))

    def accepted(self) -> DataFrame:
        """Return the typed rows that passed validation."""
        return accepted(self.read())

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their ``raw`` values and ``violations``."""
        return self.read().filter("rejected").drop("rejected")


class Warehouse:
    """Root directory for job tables. Defaults to a new path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "warehouse")

    def area(self, name: str) -> Warehouse:
        """Return a warehouse rooted at a subdirectory, for grouping related tables."""
        return Warehouse(self.spark, f"{self.path}/{name}")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named Parquet table, which need not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", Layout(partition_by))

    def screened_table(self, name: str) -> ValidatedTable:
        """Return the named table, partitioned into valid and quarantined rows."""
        return ValidatedTable(self.spark, f"{self.path}/{name}")

    def bucketed_table(self, name: str, keys: Sequence[str]) -> Table:
        """Return the named table, bucketed by ``keys`` so that small updates touch few files."""
        conf = self.spark.conf
        buckets = conf.get(TABLE_BUCKETS, conf.get("spark.sql.shuffle.partitions"))
        return Table(
            self.spark, f"{self.path}/{name}", Layout(None, keys, int(buckets))
        )

    def result(self, name: str) -> ResultTable:
        """Return the named result table, a plain Parquet directory that is overwritten in full."""
        return ResultTable(self.spark, f"{self.path}/{name}")
