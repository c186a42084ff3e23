"""Result tables stored as plain directories of files, readable without this library.

A new result is written to a temporary directory and then renamed into place, so the target holds
only the current rows and a failed run leaves the previous result intact::

    <result>/...                         current files
    <result>.history/<time>/...          archived previous results

The library never deletes data from earlier runs. History retention is up to the table's owner.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardledger.errors import TableStateError
from wardledger.operators.keys import add_surrogate_key, cluster_by
from wardledger.schemas import PAYMENT_COLUMNS
from wardledger.sources.files import Folder


def sql_name(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier from one or more parts."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def register_catalog_view(
    spark: SparkSession, path: str, name: str, columns: Sequence[str] = ()
) -> None:
    """Register ``[schema.]name`` as a view that always reads the current files at a Parquet path.

    Replaces an existing view with the same name, but never a table.
    """
    *schema, view = name.split(".")
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {sql_name(*schema)}")
    select_list = ", ".join(map(sql_name, columns)) or "*"
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql_name(*schema, view)}"
        f" AS SELECT {select_list} FROM {sql_name('parquet', path)}"
    )


class ResultTable:
    """A result table stored at ``path``. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._format = file_format
        self._options = options or {}
        self._current = Folder(spark, path)
        self.path = self._current.path
        self._history = f"{self.path}.history"
        self._outgoing = Folder(spark, f"{self._history}/outgoing")
        self._schema: StructType | None = None

    def read(self) -> DataFrame:
        """Read the current rows. After ``replace``, the written DataFrame's schema is reused."""
        for folder in (self._current, self._outgoing):
            if folder.exists():
                reader = self._spark.read.options(**self._options)
                return reader.load(folder.path, self._format, self._schema)
        raise TableStateError(f"no result has been published at {self.path}")

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the result with ``df``."""
        with self.draft() as temp_dir:
            df.write.save(
                temp_dir.path, self._format, partitionBy=partition_by, **self._options
            )
            self.publish(temp_dir, df.schema)

    def draft(self) -> AbstractContextManager[Folder]:
        """Return a context manager for a temporary directory. Unpublished files are cleaned up."""
        return Folder.temporary(self._spark, f"{self._history}/draft")

    def publish(self, source_dir: Folder, schema: StructType) -> None:
        """Replace the current result with a directory of fully written files."""
        self._finish_swap()
        try:
            if self._current.exists():
                self._current.move_to(self._outgoing.path)
            source_dir.move_to(self.path)
        finally:
            self._finish_swap()
        self._schema = schema

    def _finish_swap(self) -> None:
        """Archive the previous result, or restore it if no replacement was published."""
        if self._outgoing.exists():
            archive_path = f"{self._history}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            self._outgoing.move_to(
                archive_path if self._current.exists() else self.path
            )


def replace_table(df: DataFrame, target: str, name: str | None = None) -> ResultTable:
    """Overwrite the Parquet directory ``target`` and optionally register it as the view ``name``."""
    result = ResultTable(df.sparkSession, target)
    result.replace(df)
    if name:
        register_catalog_view(df.sparkSession, result.path, name)
    return result


def write_clustered(
    df: DataFrame, target: str, keys: Sequence[str], surrogate_key: str | None = None
) -> ResultTable:
    """Overwrite a table, range-partitioned and sorted by ``keys`` to enable data skipping."""
    clustered_df = cluster_by(df, keys)
    if surrogate_key:
        clustered_df = add_surrogate_key(clustered_df, surrogate_key)
    return replace_table(clustered_df, target)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read the published payments. Analysts only need access to that directory."""
    return ResultTable(spark, path).read().select(*PAYMENT_COLUMNS)
