"""A hashed maximum-entropy language model with a class-factored softmax.

Each word maps to an output slot, a (class, member) pair. The model computes ``P(class | context)``
times ``P(member | class, context)``, using two small softmaxes instead of one over the vocabulary
(Goodman, 2001). The context's n-gram and skip-gram features are hashed to rows of a single weight
table (Mikolov et al., 2011). These rows are added to the slots' log priors, so all-zero weights
give the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardledger.llm.words import counts_to_offsets, combine, concat_ranges

# Number of classes and of members per class, and therefore of weights per row.
WIDTH = 32
OUTPUT_SLOTS = WIDTH * WIDTH
# Context word offsets for each feature: a bigram, a trigram and two skip bigrams.
FEATURE_OFFSETS = ((1,), (1, 2), (2,), (3,))

_ROW_DTYPE = np.dtype((np.void, 4 * WIDTH))
_BATCH_TOKENS = 2048
_LEARNING_RATE = 1.0
# A row's learning rate decays as 1 / sqrt(visits). This initial count keeps early updates small.
_INITIAL_VISITS = 100


def get_context_words(word_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return the preceding word's ID plus 1 per offset and word, zero-padded at each text's start."""
    context = np.zeros((max(map(max, FEATURE_OFFSETS)), len(word_ids)), np.uint32)
    text_starts = counts_to_offsets(word_counts)[:-1]
    for offset, row in enumerate(context, start=1):
        row[offset:] = word_ids[:-offset] + 1
        row[concat_ranges(text_starts, np.minimum(word_counts, offset))] = 0
    return context


def _feature_hashes(context: np.ndarray) -> np.ndarray:
    packed = np.zeros((len(FEATURE_OFFSETS), context.shape[1]), np.uint64)
    for feature, offsets in zip(packed, FEATURE_OFFSETS):
        for offset in offsets:
            feature <<= np.uint64(32)
            feature |= context[offset - 1]
    return combine(packed, np.arange(len(FEATURE_OFFSETS), dtype=np.uint64)[:, None])


@dataclass(frozen=True)
class MaxEnt:
    """Model state: ``weights``, per-row update counts (``visits``) and slot priors (``shares``)."""

    weights: np.ndarray
    visits: np.ndarray
    shares: np.ndarray

    def copy(self) -> MaxEnt:
        """Return a copy with aligned weight rows, so each spans two cache lines instead of three."""
        buffer = np.empty(self.weights.size + WIDTH, np.float32)
        offset = -buffer.ctypes.data % _ROW_DTYPE.itemsize // buffer.itemsize
        weights = buffer[offset : offset + self.weights.size].reshape(
            self.weights.shape
        )
        weights[:] = self.weights
        return MaxEnt(weights, self.visits.copy(), self.shares)

    def log10_gains(self, context: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return ``log10(P(slot | context) / P(slot))`` for each word."""
        gains = 1 / self.shares[slots]
        for batch, rows, priors, target_indices in self._choices(context, slots):
            scores = self._odds(rows, priors)
            gains[batch] *= scores.take(target_indices) / np.einsum("ij->i", scores)
        return np.log10(gains, out=gains)

    def learn(self, context: np.ndarray, slots: np.ndarray) -> None:
        """Run mini-batch gradient descent, updating only the rows of each batch's features."""
        for _, rows, priors, target_indices in self._choices(context, slots):
            learning_rates = self._visit(rows)
            # Leave the gradients unnormalised; it is cheaper to divide the learning rates instead.
            gradients = self._odds(rows, priors)
            normalisers = np.einsum("ij->i", gradients)
            gradients.ravel()[target_indices] -= normalisers
            for feature_rows, feature_rates in zip(rows, -learning_rates / normalisers):
                self._add(feature_rows, np.einsum("i,ij->ij", feature_rates, gradients))

    def _visit(self, rows: np.ndarray) -> np.ndarray:
        """Increment the visit counts of ``rows`` and return their learning rates."""
        old_visits = self.visits.take(rows)
        np.add.at(self.visits, rows.ravel(), 1)
        visits = self.visits.take(rows)
        batch_visits = (visits - old_visits).astype(np.float32)
        visits = visits.astype(np.float32)
        # Cap the rate for rows that dominate a batch, since their gradients all point the same way.
        return np.minimum(
            _LEARNING_RATE / np.sqrt(visits + _INITIAL_VISITS), 1 / batch_visits
        )

    def _odds(self, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
        """Compute unnormalised output probabilities from each feature's weight ``rows``.

        Gathering one feature at a time keeps the rows in the CPU cache for the subsequent update.
        """
        scores = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            scores += self.weights.take(feature_rows, axis=0)
        np.exp(scores.clip(-20, 20, out=scores), out=scores)
        scores *= priors
        return scores

    def _add(self, rows: np.ndarray, updates: np.ndarray) -> None:
        """Add ``updates`` to the given weight ``rows``, overwriting ``updates`` in the process.

        One update per row is applied as a whole-row write. Only duplicate row indices need the slow
        scatter-add, which processes two weights at a time by viewing them as a complex number.
        """
        positions = np.arange(len(rows), dtype=np.int16)
        last_position = np.empty(len(self.weights), np.int16)
        last_position[rows] = positions
        duplicates = np.flatnonzero(last_position.take(rows) != positions)
        packed_updates = updates.take(duplicates, axis=0).view(np.complex64)
        updates += self.weights.take(rows, axis=0)
        self.weights.view(_ROW_DTYPE).put(rows, updates.view(_ROW_DTYPE))
        flat_indices = rows[duplicates, None] * (WIDTH // 2) + np.arange(WIDTH // 2)
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            flat_indices.ravel(),
            packed_updates.ravel(),
        )

    def _choices(self, context: np.ndarray, slots: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, weight rows, priors, flat target indices) per batch and softmax level."""
        slot_priors = self.shares.reshape(WIDTH, WIDTH).astype(np.float32)
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, members = np.divmod(slots[batch], WIDTH)
            features = _feature_hashes(context[:, batch])
            for hashes, priors, targets in (
                (features, slot_priors.sum(axis=1), classes),
                (
                    combine(features, classes.astype(np.uint64)),
                    slot_priors.take(classes, 0),
                    members,
                ),
            ):
                rows = (hashes >> np.uint64(32)).view(np.int64) * len(
                    self.weights
                ) >> 32
                yield batch, rows, priors, np.arange(len(targets)) * WIDTH + targets
