"""Small synthetic corpora for tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from wardledger.session import create_small_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_salt",
    "a.b",
    "address",
    "block",
    "component",
    "count",
    "digest",
    "doc_key",
    "draw",
    "epoch",
    "found",
    "grade",
    "kept",
    "payload",
    "record",
    "row",
    "row_id",
    "run",
    "size",
    "source_key",
    "text_hash",
    "toxic",
)


def random_text(seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


LONG_TEXT = random_text("long", 120_000)

# (doc_id, text, source) rows covering nulls, blank texts, very long texts and duplicates.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", ""),
    (None, random_text("no id"), "web"),
    (None, None, None),
    (9004, LONG_TEXT, "books"),
    (9005, "x" * 600_000, "books"),
    (9006, "ÉCOLE École école \U0001f600 a\x00b", "wéb"),
    (9007, random_text("twice"), "web"),
    (9007, random_text("twice"), "web"),
    (9008, random_text("one id"), "web"),
    (9008, random_text("two texts"), "books"),
    (-(2**63), "lowest", None),
    (2**63 - 1, "highest", None),
]


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = {
        name: create_map(lit("extra"), lit(name)) for name in CONFLICTING_COLUMN_NAMES
    }
    df = create_small_dataframe(spark, rows, schema)
    columns_to_add = {
        name: value for name, value in extra_columns.items() if name not in df.columns
    }
    return df.withColumns(columns_to_add).repartition(5)


def make_documents_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, source string")


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id long, html string, url string")


def write_tables(folder, **tables):
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(folder, sql, *tables):
    connection = duckdb.connect()
    for name in tables:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def declared(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
