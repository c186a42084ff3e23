"""Readers for raw inputs. Each validates the source's columns to fail fast on a schema mismatch."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardledger.errors import SourceSchemaError
from wardledger.functions.calendar import BASE_YEAR, LATEST_YEAR
from wardledger.functions.parsing import normalise_header
from wardledger.schemas import (
    EPISODE_COLUMNS,
    MESSAGE_COLUMNS,
    SHEET_HEADERS,
    STORED_TYPES,
)
from wardledger.sources.results import sql_name

CATALOG_PREFIX = "catalog:"
EPISODES = "staged_episodes"
PRICE_SHEETS = {BASE_YEAR: "price_sheet_1718", LATEST_YEAR: "price_sheet_1819"}
PRICING_INPUTS = (EPISODES, *PRICE_SHEETS.values())


def _load(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    if source_format == "table":
        return spark.read.table(source)
    if source_format == "csv":
        return spark.read.csv(source, header=True, escape='"', mode="FAILFAST")
    return spark.read.load(source, source_format)


def _check_column_count(
    actual: Sequence[str], expected: Sequence[str], source: str
) -> None:
    if len(actual) != len(expected):
        raise SourceSchemaError(
            f"{source} has {len(actual)} columns, not {len(expected)}"
        )


def _rename_by_position(
    df: DataFrame, columns: Sequence[str], source: str
) -> DataFrame:
    _check_column_count(df.columns, columns, source)
    return df if df.columns == list(columns) else df.toDF(*columns)


def _select_by_name(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    if missing := [name for name in columns if name not in df.columns]:
        raise SourceSchemaError(f"{source} lacks the columns {missing}")
    return df.select(*columns)


def scan_episodes(
    spark: SparkSession, source: str, source_format: str = "parquet"
) -> DataFrame:
    """Read raw episodes, mapping the 34 columns by position regardless of their source names.

    ``source_format`` is ``table`` for a catalog table, or a file format such as ``csv``.
    """
    return _rename_by_position(
        _load(spark, source, source_format), EPISODE_COLUMNS, source
    )


def scan_tariff_sheet(
    spark: SparkSession, source: str, source_format: str = "parquet"
) -> DataFrame:
    """Read the twelve price sheet columns as strings, matched by short name or published header."""
    sheet_df = _load(spark, source, source_format)
    headers = [normalise_header(column) for column in sheet_df.columns]
    select_exprs, missing = [], []
    for name, header in SHEET_HEADERS.items():
        aliases = (name, normalise_header(header))
        position = next(
            (i for i, candidate in enumerate(headers) if candidate in aliases), None
        )
        if position is None:
            missing.append(header)
        select_exprs.append(f"string(cell_{position}) AS {name}")
    if missing:
        raise SourceSchemaError(f"{source} lacks the columns {missing}")
    return sheet_df.toDF(*(f"cell_{i}" for i in range(len(headers)))).selectExpr(
        *select_exprs
    )


@dataclass(frozen=True)
class Staging:
    """Reader for the staged input tables.

    ``source`` is a directory containing a ``<table>.parquet`` file or directory for each table, or
    ``catalog:<schema>`` to read the tables from a schema in the session catalog.
    """

    spark: SparkSession
    source: str

    def locate(self, table: str) -> tuple[str, str]:
        """Return a table's path or catalog name, and its format."""
        if self.source.startswith(CATALOG_PREFIX):
            return f"{self.source.removeprefix(CATALOG_PREFIX)}.{table}", "table"
        return f"{self.source.rstrip('/')}/{table}.parquet", "parquet"

    def fingerprint(self, *tables: str) -> str:
        """Return a hash that changes when any file in ``tables`` is added, removed or rewritten.

        Reads file metadata only. Catalog tables have no change tracking, so always count as changed.
        """
        if self.source.startswith(CATALOG_PREFIX):
            return uuid.uuid4().hex
        paths = [self.locate(table)[0] for table in tables]
        df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            df.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[
                0
            ]
        )

    def episodes(self) -> DataFrame:
        """Read the staged episodes, one row per submitted episode."""
        return scan_episodes(self.spark, *self.locate(EPISODES))

    def price_sheets(self) -> dict[int, DataFrame]:
        """Read the price sheets, keyed by tariff year."""
        return {
            year: scan_tariff_sheet(self.spark, *self.locate(table))
            for year, table in PRICE_SHEETS.items()
        }

    def feed(self) -> DataFrame:
        """Read the episode change feed, one row per delivery of an upsert or delete message."""
        source, source_format = self.locate("episode_feed")
        feed_df = _load(self.spark, source, source_format)
        return _rename_by_position(feed_df, MESSAGE_COLUMNS + EPISODE_COLUMNS, source)

    def sheet_uploads(self) -> DataFrame:
        """Read spreadsheet exports for additional tariff years, one row of cells per sheet row."""
        return self._named("sheet_uploads", ("sheet_year", "row_no", "cells"))

    def price_revisions(self) -> DataFrame:
        """Read in-year price revisions, each of which applies to one HRG code."""
        metadata_cols = ("revision_id", "published_at", "effective_from")
        return self._named("price_revisions", (*metadata_cols, *SHEET_HEADERS))

    def extract_lines(self) -> DataFrame:
        """Read the episode text extracts, one row per line."""
        return self._named("extract_lines", ("file_id", "line_no", "line_text"))

    def episode_stream(self, max_batch_bytes: int) -> DataFrame:
        """Read ``episodes`` as a stream of incoming files."""
        return self._stream(EPISODES, EPISODE_COLUMNS, max_batch_bytes)

    def feed_stream(self, max_batch_bytes: int) -> DataFrame:
        """Read ``feed`` as a stream of incoming files."""
        return self._stream(
            "episode_feed", MESSAGE_COLUMNS + EPISODE_COLUMNS, max_batch_bytes
        )

    def _named(self, table: str, columns: Sequence[str]) -> DataFrame:
        source, source_format = self.locate(table)
        return _select_by_name(
            _load(self.spark, source, source_format), columns, source
        )

    def _stream(
        self, table: str, columns: Sequence[str], max_batch_bytes: int
    ) -> DataFrame:
        """Read a table as a stream, mapping columns by position as the batch readers do."""
        source, source_format = self.locate(table)
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        if source_format == "table":
            return _rename_by_position(reader.table(source), columns, source)
        source_cols = self._names_in_files(source) or columns
        _check_column_count(source_cols, columns, source)
        types = (STORED_TYPES.get(name, "string") for name in columns)
        schema = ", ".join(
            f"{sql_name(col)} {dtype}" for col, dtype in zip(source_cols, types)
        )
        # A plain streaming source path must be a directory; a glob also matches a single file.
        return (
            reader.schema(schema).parquet(self.locate(f"{{{table}}}")[0]).toDF(*columns)
        )

    def _names_in_files(self, path: str) -> list[str]:
        """Return the column names in the source files, or an empty list if none have arrived."""
        try:
            return self.spark.read.parquet(path).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []
