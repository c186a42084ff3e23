"""A content-addressed archive of WARC records, stored as a folder with two Parquet tables::

    payloads    address, payload    deduplicated payloads, keyed by SHA-256 digest
    heads       address, head       the exact headers of every record

Joining the two on ``address`` reconstructs the original records, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha1

from wardledger.llm.corpus import read_table, check_digest_collisions
from wardledger.llm.warc import build_page_records, split_records, warc_field
from wardledger.operators.skew import lookup_join, skew_join
from wardledger.session import new_scratch_path, materialize

_CONTENT_ADDRESS_SQL = "unhex(sha2(payload, 256))"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), judged AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM judged
"""


class Archive:
    """A content-addressed WARC archive stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._heads = f"{folder.rstrip('/')}/heads"
        self._payloads = f"{folder.rstrip('/')}/payloads"

    @classmethod
    def create(cls, records: DataFrame, folder: str) -> Archive:
        """Write ``records`` to a folder with no existing archive. The input is read more than once.

        Payloads that share a digest are compared byte for byte. Each task deduplicates locally
        first, so even the most frequent payload is shuffled only once per task.

        Records are never truncated, and a null record is stored as empty. Duplicate records each
        keep their headers. Other columns are ignored, and empty input produces an empty archive.
        """
        archive = cls(records.sparkSession, folder)
        parsed_records = split_records(records).withColumn(
            "address", expr(_CONTENT_ADDRESS_SQL)
        )
        parsed_records.select("address", "head").write.parquet(
            archive._heads, compression="zstd"
        )

        address_counts = archive.heads().groupBy("address").count()
        duplicate_addresses = materialize(address_counts.filter(col("count") > 1))
        payloads = parsed_records.select("address", "payload")
        unique_payloads = lookup_join(
            payloads, duplicate_addresses, ["address"], "anti"
        )
        deduplicated_payloads = lookup_join(
            payloads, duplicate_addresses, ["address"], "semi"
        ).distinct()
        unique_payloads.union(deduplicated_payloads).write.parquet(
            archive._payloads, compression="zstd"
        )
        check_digest_collisions(archive.payloads().select("address"))
        return archive

    def heads(self) -> DataFrame:
        """Return one row per record, with its ``head`` and the ``address`` of its payload."""
        return self._spark.read.schema("address binary, head binary").parquet(
            self._heads
        )

    def payloads(self) -> DataFrame:
        """Return one row per distinct ``payload``, with its ``address``."""
        return self._spark.read.schema("address binary, payload binary").parquet(
            self._payloads
        )

    def records(self) -> DataFrame:
        """Reconstruct the original records. A missing or corrupt payload fails the job."""
        joined = skew_join(self.heads(), self.payloads(), ["address"], "left")
        raise_error_sql = (
            "raise_error('the payload ' || hex(address) || ' is missing or damaged')"
        )
        return joined.selectExpr(
            f"if({_CONTENT_ADDRESS_SQL} = address, head || payload, {raise_error_sql}) AS record"
        )


def index_pages(records: DataFrame) -> DataFrame:
    """Return the page ID, type and payload metadata of each record from ``build_page_records``.

    A revisit record takes its payload size and SHA-1 digest from the response it references, and
    has that response's page ID in ``refers_to``.
    """
    entries = materialize(
        split_records(records).select(
            warc_field("head", "Page-ID").cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            warc_field("head", "WARC-Type").alias("record_type"),
            warc_field("head", "WARC-Record-ID").alias("record_id"),
            warc_field("head", "WARC-Refers-To").alias("original_id"),
        )
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = entries.filter("record_type = 'response'")
    revisits = entries.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved = lookup_join(revisits, originals.distinct(), ["original_id"], "left")
    return resolved.unionByName(responses, allowMissingColumns=True).select(columns)


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and return a page index."""
    records = build_page_records(read_table(spark, source, "pages"))
    return index_pages(
        Archive.create(records, folder or new_scratch_path(spark, "archive")).records()
    )
