import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException

from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import (
    LONG_TEXT,
    declared,
    make_pages_df,
    run_reference_sql,
    write_tables,
    table,
)
from wardledger.llm.archive import ARCHIVED_PAGES_SQL, Archive, archived_pages
from wardledger.llm.warc import build_page_records, read_warc_files, write_warc_files

PAGES = [
    *(
        (page_id, "é" * 500, f"http://example.org/{page_id}")
        for page_id in range(20, 40)
    ),
    (39, "é" * 500, "http://example.org/tie"),
    (None, "é" * 500, None),
    (1, "x" * 999, "http://example.org/a b\r\nWARC-Type: revisit\r\n\r\n"),
    (2, "x" * 999, ""),
    (3, None, None),
    (4, "", None),
    (5, LONG_TEXT, None),
    (5, LONG_TEXT, None),
    (-6, LONG_TEXT, None),
    (7, "\r\n\r\nWARC/1.1\r\nPage-ID: 8\r\nContent-Length: 0\r\n\r\n", None),
    (None, "y" * 2000, None),
    (None, "y" * 2000, None),
]


def make_warc_record(header, block):
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s" % (
        header,
        len(block),
        block,
    )


IMAGE = bytes(range(256)) * 4
EXTERNAL_WARC_RECORDS = [
    make_warc_record(b"WARC-Type: warcinfo", b""),
    make_warc_record(b"WARC-Type: resource\r\nX-Name: caf\xe9", IMAGE),
    *[
        make_warc_record(
            b"content-type: application/http", b"HTTP/1.0 200 OK\r\nA:b\r\n\r\n" + IMAGE
        )
    ]
    * 9,
    make_warc_record(b"Content-Type: application/http", b"HTTP/1.0 200 OK"),
]


def records(spark, contents):
    return table(spark, zip(contents), "record binary")


def test_sample_pages_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    result = archived_pages(spark, folder)
    assert declared(result) == (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    )
    assert_same_rows(
        collect_rows(result), run_reference_sql(folder, ARCHIVED_PAGES_SQL, "pages")
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_reference_sql(either_spark, tmp_path, rows):
    folder = write_tables(tmp_path, pages=make_pages_df(either_spark, rows))
    expected = run_reference_sql(folder, ARCHIVED_PAGES_SQL, "pages")
    assert_same_rows(collect_rows(archived_pages(either_spark, folder)), expected)


def test_archive_round_trips_records_and_deduplicates_payloads(either_spark, warehouse):
    contents = [*EXTERNAL_WARC_RECORDS, b"no header", None]
    archive = Archive.create(records(either_spark, contents), warehouse)
    assert values(archive.records()) == sorted(
        (content or b"",) for content in contents
    )
    payloads = [b"", IMAGE, b"HTTP/1.0 200 OK", b"no header"]
    assert values(archive.payloads(), "payload") == list(zip(payloads))
    with pytest.raises(AnalysisException, match="already exists"):
        Archive.create(records(either_spark, []), warehouse)


def test_detects_corrupted_payload(spark, tmp_path):
    archive = Archive.create(
        records(spark, EXTERNAL_WARC_RECORDS[1:2]), str(tmp_path / "sound")
    )
    # Copy the archive with a deliberately corrupted payload.
    corrupted_payloads = (
        archive.payloads().toArrow().set_column(1, "payload", pa.array([IMAGE[::-1]]))
    )
    pq.write_table(corrupted_payloads, tmp_path / "payloads")
    pq.write_table(archive.heads().toArrow(), tmp_path / "heads")
    with pytest.raises(SparkRuntimeException, match="missing or damaged"):
        Archive(spark, str(tmp_path)).records().collect()


def test_records_round_trip_through_warc_files(spark, tmp_path):
    records_df = build_page_records(make_pages_df(spark, PAGES)).union(
        records(spark, EXTERNAL_WARC_RECORDS)[["record"]]
    )
    write_warc_files(records_df, str(tmp_path / "files"))
    assert values(read_warc_files(spark, str(tmp_path / "files"))) == values(records_df)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.gz")
    )
    assert EXTERNAL_WARC_RECORDS[1] + b"\r\n\r\n" in content


def test_rejects_truncated_warc_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC_RECORDS[1][:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_warc_files(spark, str(tmp_path)).collect()
