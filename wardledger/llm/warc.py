"""Build and parse WARC records (ISO 28500), and read and write standard WARC files.

A records DataFrame has a binary ``record`` column containing the header and the content block,
without the two CRLFs that terminate each record in a file.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

from wardledger.functions.generators import evaluate_once_sql
from wardledger.operators.skew import lookup_join
from wardledger.session import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_RECORDS_PER_BATCH = 256


def _build_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_captures(pages: DataFrame) -> DataFrame:
    uri = coalesce(nullif(col("url"), lit("")), lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    payload = expr("binary(coalesce(html, ''))")
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    # Use a name-based UUID so that task retries produce identical records.
    name_hash = md5(concat_ws(" ", "page_id", "uri", "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    uuid = regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
    return captures.withColumn("record_id", uuid)


def build_page_records(
    pages: DataFrame,
    revisit_bytes: int = 1000,
    fetched_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    becomes a response record, and the others become revisit records that refer to it. The id is
    stored in the ``Page-ID`` field.

    Null HTML is treated as empty, pages are never truncated, and a null URL is ``about:blank``.
    A null id is omitted from the header and ranks lowest. Rows tied for the largest id all become
    responses, and duplicate rows produce duplicate records. Other columns are ignored, and empty
    input gives empty output.
    """
    captures = _build_captures(pages)
    originals = (
        captures.filter(length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("max(struct(page_id, record_id)) AS original"),
            count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": col("uri"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(block),
    }
    record = concat(_build_header("WARC/1.1", warc_fields).cast("binary"), block)
    joined = lookup_join(captures, materialize(originals), ["digest"], "left")
    return joined.select(record.alias("record"))


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into ``head`` (the WARC header and any HTTP header) and ``payload``.

    Concatenating the two always reproduces the record byte for byte. Null is treated as empty, and
    a record without a header is returned entirely as payload.
    """
    is_http = r"left(bytes, warc_end) RLIKE r'(?i)\nContent-Type:\s*application/http'"
    http_end = r"nullif(locate('\r\n\r\n', bytes, warc_end + 1), 0) + 3"
    return (
        records.selectExpr("coalesce(record, X'') AS record")
        # ISO-8859-1 maps each byte to one character, so string positions are byte offsets.
        .selectExpr("record", evaluate_once_sql(bytes="decode(record, 'ISO-8859-1')"))
        .withColumn(
            "warc_end", expr(r"coalesce(nullif(instr(bytes, '\r\n\r\n'), 0) + 3, 0)")
        )
        .withColumn(
            "head_end", expr(f"coalesce(if({is_http}, {http_end}, null), warc_end)")
        )
        .selectExpr(
            "left(record, head_end) AS head", "substr(record, head_end + 1) AS payload"
        )
    )


def warc_field(head_col: str, name: str) -> Column:
    """Extract a field from the WARC header in ``head_col``, or return null if it is missing."""
    header = substring_index(col(head_col).cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the records to a new directory as gzip-compressed WARC files, one file per task."""
    records.selectExpr("string(record)").write.text(
        output_dir, compression="gzip", lineSep="\r\n\r\n"
    )


def _iter_warc_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header = bytearray()
    while line := stream.readline():
        if line != b"\r\n":
            header += line
        elif header:
            length_match = _CONTENT_LENGTH.search(header)
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                break
            yield bytes(header) + line + block
            header.clear()
    if header:
        raise ValueError(
            f"a WARC record is cut short or has no length: {bytes(header[:200])}"
        )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzip-compressed WARC files. A corrupt record fails the job.

    These files are not splittable, so each must fit in a task's memory at its on-disk size.
    """

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                for records in batched(
                    _iter_warc_records(content.as_py()), _RECORDS_PER_BATCH
                ):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse, "record binary")
