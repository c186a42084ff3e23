"""Reader for a directory of episode extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.operators.ordered import ROW_NUMBER, scan_groups


def scan_extract_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 files into ``file_id``, ``line_no`` and ``line_text`` columns.

    A file named ``<number>.txt`` uses that number as its ID; other files use a hash of the name.
    Large files are read in parallel splits, so line numbers are assigned after the read.
    """
    file_number = r"regexp_extract(_metadata.file_name, r'^(0|-?[1-9]\d*)\.txt\z')"
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        f"coalesce(try_cast(nullif({file_number}, '') AS bigint), xxhash64(_metadata.file_name))"
        " AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    numbered_df = scan_groups(
        lines_df, ["file_id"], ["block", "place"], line_no=ROW_NUMBER
    )
    return numbered_df.select("file_id", col("line_no").cast("bigint"), "line_text")
