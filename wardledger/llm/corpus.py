"""Shared helpers for reading tables, processing text in Arrow batches and filtering documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.errors import WardledgerError
from wardledger.llm.words import counts_to_offsets
from wardledger.operators.skew import lookup_join

TEXT_SQL = "coalesce(text, '')"
TEXT_HASH_SQL = f"xxhash64({TEXT_SQL}) AS text_hash"
# Join key for matching operator results to documents. The struct makes the join null-safe on the
# ID, and the hash distinguishes rows that share an ID.
DOC_KEY_SQL = "struct(bigint(doc_id) AS doc_id, text_hash) AS doc_key"

# Small enough that the arrays built from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class DigestCollisionError(WardledgerError):
    """Different contents have the same digest."""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from the ``source`` folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB, unless the session already configures a size.

    The JVM and every idle Python worker retain the memory allocated for their largest batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of about ``slice_bytes`` bytes each, never splitting a text."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.unique(
        counts_to_offsets(byte_lengths)[:-1] // slice_bytes, return_index=True
    )[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by ``func`` one slice at a time.

    Task memory therefore scales with the slice size or the longest text, not the partition size.
    """
    set_default_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                result = batch[row_slice].drop_columns("text")
                for field, values in zip(
                    arrow_schema, func(batch["text"][row_slice]), strict=True
                ):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    texts = df.withColumn("text", col("text").cast("string"))
    return texts.mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *added_schema])
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``doc_key`` and a ``row`` struct to avoid column name collisions."""
    return docs.selectExpr("doc_id", TEXT_HASH_SQL, "struct(*) AS row").selectExpr(
        DOC_KEY_SQL, "row"
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on the document key, preserving all columns."""
    keys = exclusions.selectExpr(DOC_KEY_SQL).distinct()
    return lookup_join(pack_documents(docs), keys, ["doc_key"], "anti").select("row.*")


def check_digest_collisions(digests: DataFrame) -> None:
    """Raise ``DigestCollisionError`` if the digests of distinct contents contain a duplicate."""
    collision = (
        digests.groupBy(*digests.columns).count().where(col("count") > 1).first()
    )
    if collision:
        raise DigestCollisionError(
            f"different contents have the digest {collision[0].hex()}"
        )
