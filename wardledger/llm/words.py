"""Tokenize batches of texts into flat NumPy arrays, for operators that run inside Spark tasks.

Separators and case folding are ASCII-only, so texts are split as UTF-8 bytes without decoding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER_CASE_TABLE = bytes(range(256)).lower()

# Translation tables that lowercase A-Z and map every separator to a space.
SPLIT_AT_SPACE = bytes(32 if 9 <= byte <= 13 else byte for byte in _LOWER_CASE_TABLE)
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in _LOWER_CASE_TABLE
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return splitmix64(first * _GOLDEN_RATIO + second)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts), values)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of ``window_size`` values, by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows]
    for offset in range(1, window_size):
        window_hashes = combine(window_hashes, hashes[offset : offset + n_windows])
    return window_hashes


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer codes starting at 1."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64) + 1


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` consists of the words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = SPLIT_AT_SPACE
    ) -> TokenizedTexts:
        """Tokenize ``texts`` using a ``SPLIT_AT_*`` translation table. Null text has no words."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad with trailing spaces so that every word can be read eight bytes at a time.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != 32
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = combine(
            lengths.astype(np.uint64), self._bytes_at(self.starts, lengths)
        )
        long_indices = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_indices] - 1) // 8
        offsets = 8 * concat_ranges(1, block_counts)
        word_indices = np.repeat(long_indices, block_counts)
        tail_blocks = self._bytes_at(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        tail_hashes = np.add.reduceat(
            combine(offsets.astype(np.uint64), tail_blocks),
            counts_to_offsets(block_counts)[:-1],
        )
        hashes[long_indices] = combine(hashes[long_indices], tail_hashes)
        return hashes

    def stems(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, size))

    def spelled(self) -> pa.Array:
        """Return the words as a binary array, for exact comparisons."""
        offsets = np.append(np.stack((self.starts, self.ends), axis=1), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).cast(
            pa.binary()
        )

    def phrase(self, first: int, last: int) -> bytes:
        """Join the words from position ``first`` to ``last`` (inclusive) with single spaces."""
        return b" ".join(self.data[self.starts[first] : self.ends[last]].split())

    def _bytes_at(self, positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTES[np.minimum(counts, 8)]
