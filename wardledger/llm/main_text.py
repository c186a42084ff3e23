"""Extract the main text of web pages using the line-block distribution (Chen, 2010).

After stripping markup, a rolling sum of line lengths is computed over a small window. The sum rises
sharply where an article begins and drops to zero where it ends, and the text in between is kept.
Pages are processed within their input partition, so no shuffle is needed.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm.corpus import map_texts, read_table
from wardledger.llm.markup import extract_page_lines
from wardledger.llm.words import counts_to_offsets


def select_content_lines(
    lengths: np.ndarray,
    page_indices: np.ndarray,
    window: int,
    min_chars: int,
    min_peak_ratio: float,
) -> np.ndarray:
    """Return a mask of content lines, given the length and page index of each line in a batch.

    Pages are split into segments wherever the rolling sum is zero. A segment is kept, from its
    first text to its last, if its rolling sum reaches both ``min_chars`` and ``min_peak_ratio``
    times the page's peak, or reaches the peak itself.
    """
    positions = np.arange(len(lengths)) + window * (page_indices + 1)
    padded_lengths = np.zeros(positions.max(initial=0) + window, np.int64)
    padded_lengths[positions] = lengths
    prefix_sums = counts_to_offsets(padded_lengths)
    rolling_sums = prefix_sums[window:] - prefix_sums[:-window]
    boundaries = np.flatnonzero(rolling_sums == 0)
    segment_ids = np.searchsorted(boundaries, positions, side="right") - 1
    segment_peaks = np.maximum.reduceat(rolling_sums, boundaries)[segment_ids]
    page_peaks = np.zeros(page_indices.max(initial=0) + 1, np.int64)
    np.maximum.at(page_peaks, page_indices, segment_peaks)
    thresholds = np.minimum(
        page_peaks, np.maximum(min_chars, min_peak_ratio * page_peaks)
    )
    has_text_started = prefix_sums[positions + 1] > prefix_sums[boundaries[segment_ids]]
    return has_text_started & (segment_peaks >= thresholds[page_indices])


def extract_main_text(
    pages: DataFrame,
    window: int = 3,
    min_chars: int = 160,
    min_peak_ratio: float = 0.25,
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are separated by a blank line.

    Null or empty pages yield an empty string, and there is no limit on page length or nesting
    depth. Tied segments are all kept. Rows are processed independently, even with a null or
    duplicate id or URL. Other columns are ignored, and empty input returns no rows.
    """

    def process_batch(documents):
        page_lines = [
            extract_page_lines(html, window) for html in documents.to_pylist()
        ]
        line_counts = np.array([len(lines) for lines in page_lines])
        lengths = np.array([length for _, length in chain(*page_lines)], np.int64)
        page_indices = np.repeat(np.arange(len(page_lines)), line_counts)
        is_content = select_content_lines(
            lengths, page_indices, window, min_chars, min_peak_ratio
        )
        content_lines = map(
            compress,
            page_lines,
            np.split(is_content, counts_to_offsets(line_counts)[1:-1]),
        )
        return [
            ["\n\n".join(line for line, _ in lines if line) for lines in content_lines]
        ]

    texts = map_texts(
        pages.selectExpr("page_id", "url", "html AS text"), process_batch, "text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main content as plain text."""
    return extract_main_text(read_table(spark, source, "pages"))
