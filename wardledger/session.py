"""Spark session helpers and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.errors import WardledgerError
from wardledger.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let batch and streaming jobs reuse the compiled code for their shared episode parsing.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "wardledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. ``settings`` override ``TUNING_CONF``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**TUNING_CONF, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to every executor.

    It may be unset only in local mode, where it defaults to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise WardledgerError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="wardledger-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/wardledger-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def spool(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet, for wide or very large DataFrames.

    The files are deleted on exit.
    """
    spark = df.sparkSession
    folder = Folder.until_exit(spark, f"{get_checkpoint_dir(spark)}/wardledger-{label}")
    df.write.parquet(f"{folder.path}/rows", compression="zstd")
    return spark.read.schema(df.schema).parquet(f"{folder.path}/rows")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
