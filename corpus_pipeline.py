"""Build a training mix from raw documents: filter, deduplicate, decontaminate, and mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Stages require the ``doc_id`` and ``text`` columns (mixing also requires ``source``) and pass all
other columns through unchanged, regardless of name. Empty input produces empty output, and long
texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.llm.corpus import read_table
from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.exact_duplicates import drop_exact_duplicates
from wardledger.llm.mixing import mix_sources
from wardledger.llm.near_duplicates import drop_near_duplicates
from wardledger.llm.toxicity import drop_toxic, labelled_model
from wardledger.session import spool


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Rows are classified independently. Rows whose text is null or has no words are kept.
    """
    return drop_toxic(docs, labelled_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (null ids rank lowest).

    Null text is treated as an empty string. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on 5-word shingles).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Rows are checked independently. Rows whose text is null or has no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 5, 2 and 1.

    Copies are numbered in ``epoch``, overwriting any existing column of that name. A null source
    is treated as a separate source, rows with no words are dropped, and duplicate rows are sampled
    the same number of times.
    """
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir), name)
    return docs
