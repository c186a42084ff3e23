"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join.

Two signatures are close if their Hamming distance is at most ``max_distance``. By the pigeonhole
principle, close signatures split into ``chunks`` chunks have one with at most ``chunk_errors``
mismatches. Each chunk gets one key per combination of positions allowed to differ, so close
signatures always share a key (Norouzi, Punjani and Fleet, 2012; Li and König, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa

from wardledger.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    combine,
    factorize,
    concat_ranges,
    splitmix64,
)

_MAX_CHUNK_WIDTH = 16
_COMPARISON_BATCH_ROWS = 16


def _build_shingles(
    words: TokenizedTexts,
    values: np.ndarray,
    size: int,
    combine_fn: Callable[..., np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``size``-word shingles, each reduced by ``combine_fn``, and their count per text.

    A shorter text is zero-padded to a single shingle, unless it has no words.
    """
    padding = size - 1
    padded = np.zeros(len(values) + padding * len(words.counts), values.dtype)
    padded[np.arange(len(values)) + padding * words.owners] = values
    counts = np.minimum(words.counts, np.maximum(words.counts - padding, 1))
    starts = concat_ranges(counts_to_offsets(words.counts + padding)[:-1], counts)
    shingles = padded[starts]
    for offset in range(1, size):
        shingles = combine_fn(shingles, padded[starts + offset])
    return shingles, counts


class ShingleSets:
    """Full shingle sets for a batch of texts, encoded as exact ids rather than hashes."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = TokenizedTexts.of(texts)
        base = len(words.starts) + 1
        shingles, counts = _build_shingles(
            words,
            factorize(words.spelled()),
            shingle_words,
            lambda a, b: factorize(a * base + b),
        )
        pair_keys = np.sort(np.repeat(np.arange(len(counts)), counts) * base + shingles)
        text_indices, self._members = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], base
        )
        self._sizes = np.bincount(text_indices, minlength=len(counts))
        self._bounds = counts_to_offsets(self._sizes)
        self._is_marked = np.zeros(base, bool)

    def are_similar(
        self, query: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a mask of ``candidates`` with at least ``percent`` Jaccard similarity to ``query``.

        Candidate sets must be non-empty.
        """
        query_shingles = self._members[self._bounds[query] : self._bounds[query + 1]]
        sizes = self._sizes[candidates]
        self._is_marked[query_shingles] = True
        is_shared = self._is_marked[
            self._members[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_marked[query_shingles] = False
        overlap = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * overlap >= percent * (len(query_shingles) + sizes - overlap)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing for signatures of ``chunks * width`` values, each ``bits`` bits wide."""

    chunks: int
    width: int
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.width):
            raise ValueError(
                "values have 1 to 16 bits, and a chunk has more values than errors"
            )

    @classmethod
    def for_similarity(cls, percent: int, miss_rate: float = 1e-5) -> HammingIndex:
        """Return the smallest index that meets ``miss_rate`` at ``percent`` Jaccard similarity.

        ``miss_rate`` is the false negative rate for a pair exactly at the threshold. The rate falls
        steeply for pairs above it.
        """
        if not 50 <= percent <= 100:
            raise ValueError(
                "near duplicates share 50 to 100 percent of their shingles"
            )
        width = min(100 // max(100 - percent, 1), _MAX_CHUNK_WIDTH)
        indexes = (cls(chunks, width) for chunks in count(1))
        return next(
            index for index in indexes if index.miss_rate(percent / 100) <= miss_rate
        )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return an upper bound on the false negative rate at the given Jaccard similarity."""
        return sum(
            math.comb(self.length, n_matches)
            * similarity**n_matches
            * (1 - similarity) ** (self.length - n_matches)
            for n_matches in range(self.length - self.max_distance)
        )

    def sketch(
        self, texts: pa.Array, shingle_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle count and MinHash signature of each text."""
        words = TokenizedTexts.of(texts)
        shingles, counts = _build_shingles(words, words.hashes, shingle_words, combine)
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        has_words = counts > 0
        starts = offsets[:-1][has_words]
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[starts] = True

        values = shingles.astype(np.uint32)
        multipliers = (
            splitmix64(np.arange(1, self.length + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = np.zeros((len(counts), self.length), np.uint32)
        for i, multiplier in enumerate(multipliers):
            min_hashes[has_words, i] = np.minimum.reduceat(values * multiplier, starts)
        signatures = splitmix64(min_hashes.astype(np.uint64)) >> np.uint64(
            64 - self.bits
        )
        return np.diff(
            counts_to_offsets(is_first_occurrence)[offsets]
        ), signatures.astype("<u2")

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Deserialise binary signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            -1, self.length
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's join keys, one per chunk and combination of ignored positions."""
        chunks = signatures.reshape(-1, self.chunks, self.width).astype(np.uint64)
        key_positions = np.array(
            list(combinations(range(self.width), self.width - self.chunk_errors))
        )
        n_tables = self.chunks * len(key_positions)
        keys = np.arange(1, n_tables + 1, dtype=np.uint64).reshape(self.chunks, -1)
        for positions in key_positions.T:
            keys = combine(keys, chunks[:, :, positions])
        return keys.reshape(-1, n_tables).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the left and right signatures within ``max_distance``."""
        is_close = np.empty((len(left), len(right)), bool)
        for start in range(0, len(left), _COMPARISON_BATCH_ROWS):
            rows = slice(start, start + _COMPARISON_BATCH_ROWS)
            distances = (left[rows, None] != right).sum(axis=2, dtype=np.uint16)
            is_close[rows] = distances <= self.max_distance
        return is_close
