"""Build staging data for tests. All patients, identifiers and prices are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardledger.schemas import EPISODE_COLUMNS, SHEET_HEADERS

_ID_COLUMNS = ("spell", "hesid", "lopatid", "natno")
_EPISODE_FIELDS = [
    (name, pa.int64() if name in _ID_COLUMNS else pa.string())
    for name in EPISODE_COLUMNS
]
_SHEET_FIELDS = [
    (name, pa.string()) for name in ("hrg", "hrg_name", *list(SHEET_HEADERS)[1:])
]
_TIMESTAMP_TYPE = pa.timestamp("us")

TABLE_SCHEMAS = {
    "staged_episodes": _EPISODE_FIELDS,
    "price_sheet_1718": _SHEET_FIELDS,
    "price_sheet_1819": _SHEET_FIELDS,
    "sheet_uploads": [
        ("sheet_year", pa.int64()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
    ],
    "price_revisions": [
        ("revision_id", pa.int64()),
        ("published_at", _TIMESTAMP_TYPE),
        ("effective_from", pa.date32()),
        *_SHEET_FIELDS,
    ],
    "episode_feed": [
        ("msg_id", pa.int64()),
        ("sent_at", _TIMESTAMP_TYPE),
        ("msg_kind", pa.string()),
        *_EPISODE_FIELDS,
    ],
    "extract_lines": [
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
}


def make_episode(hesid=1, spell=1, **overrides):
    """Build a valid raw episode, defaulting to a two-night elective stay for an adult."""
    row = dict.fromkeys(EPISODE_COLUMNS, "1")
    row.update(
        hesid=hesid,
        spell=spell,
        lopatid=hesid,
        natno=hesid,
        natno_check="Y",
        ethnos="A",
    )
    row.update(admidate="2017-06-01", epistart="2017-06-01", epiend="2017-06-03")
    row.update(dob="1977-01-01", elecdate="1800-01-01", admiage="40", admimeth="11")
    row.update(diag_01="X01", hrgcode="AA01A")
    row.update(overrides)
    return {
        name: value if name in _ID_COLUMNS or value is None else str(value)
        for name, value in row.items()
    }


def make_sheet_row(hrg="AA01A", **overrides):
    """Build a valid raw price row. Defaults: 500 elective, 1,000 emergency, 200 per excess day."""
    cells = (
        hrg,
        "120",
        "500",
        "-",
        "-",
        "1,000",
        "5",
        "10",
        "200",
        "Yes",
        "30%",
        "300",
    )
    return dict(zip(SHEET_HEADERS, cells)) | overrides


def make_revision(revision_id, effective_from, published_at="2019-01-01", **overrides):
    return make_sheet_row(**overrides) | {
        "revision_id": revision_id,
        "published_at": datetime.fromisoformat(published_at),
        "effective_from": effective_from and date.fromisoformat(effective_from),
    }


def make_message(msg_id, sent_at, kind="put", **overrides):
    envelope = {
        "msg_id": msg_id,
        "sent_at": datetime.fromisoformat(sent_at),
        "msg_kind": kind,
    }
    return envelope | make_episode(**overrides)


def format_episode_line(row):
    """Format an episode as a pipe-delimited line of an extract file."""
    return "|".join(
        "" if row[name] is None else str(row[name]) for name in EPISODE_COLUMNS
    )


def make_delivered_file(file_id, *lines, header="header"):
    numbered_lines = enumerate([header, *lines], start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def make_upload(year, *rows, headers=SHEET_HEADERS):
    """Build a spreadsheet export with the columns in ``headers``, in that order."""
    cells = [
        list(headers.values()),
        *([row.get(name) for name in headers] for row in rows),
    ]
    return [
        {"sheet_year": year, "row_no": row_no, "cells": row}
        for row_no, row in enumerate(cells, 1)
    ]


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table]))


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_staged_file(folder, table, rows):
    """Append the rows to a staging table as a new Parquet part file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_staging_tables(folder, **tables):
    """Write all staging tables. Price sheets default to ``make_sheet_row()``, others to empty."""
    for table in TABLE_SCHEMAS:
        default_rows = [make_sheet_row()] if table.startswith("price_sheet") else []
        append_staged_file(folder, table, tables.get(table, default_rows))
    return str(folder)
