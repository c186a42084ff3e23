"""The Fellegi-Sunter model of record linkage, fitted to a small table of pair counts.

A pair of records has a *pattern*: its level of agreement in each comparison. Spark counts the pairs
per pattern; the arrays here have one axis per comparison and one cell per pattern.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardledger.errors import warn_unconverged

# The fit has converged when every probability changes by less than this in one iteration.
_CONVERGENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class Comparison:
    """The agreement levels for one attribute of a record pair, from no match to the closest match.

    Each level has SQL keys, and records agree at that level if any of its keys is equal. Records
    that agree at a higher level match on all of a lower level's keys; others match on at most one.
    """

    name: str
    levels: Mapping[str, Sequence[str]]

    def keys(self) -> Column:
        """Return a record's comparison keys as an array of (``level``, ``key``) structs."""
        entries = [
            f"struct({level} AS level, concat('{i}:', {key}) AS key)"
            for level, keys in enumerate(self.levels.values())
            for i, key in enumerate(keys)
        ]
        return expr(f"array({', '.join(entries)})")


def count_pairs_by_pattern(
    agreement_counts: np.ndarray, comparisons: Sequence[Comparison]
) -> np.ndarray:
    """Convert key agreement counts, which include higher levels, to exact counts per pattern."""
    counts = agreement_counts.copy()
    for axis, comparison in enumerate(comparisons):
        counts_by_level = np.moveaxis(counts, axis, 0)
        for level, keys in reversed(list(enumerate(comparison.levels.values()))):
            counts_by_level[level] -= len(keys) * counts_by_level[level + 1 :].sum(
                axis=0
            )
    return counts.clip(min=0)


def _independent_pattern_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate each pattern's probability within a class, assuming independent comparisons."""
    axes = range(counts.ndim)
    marginals = [counts.sum(axis=tuple(set(axes) - {axis})) + 0.5 for axis in axes]
    return reduce(
        np.multiply.outer, [marginal / marginal.sum() for marginal in marginals]
    )


def learn_match_weights(
    counts: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each pattern's match weight in bits and its match probability.

    Expectation-maximisation is initialised with pairs at the highest level of the second
    comparison as likely matches, which determines which latent class is the match class.
    """
    probability = np.full(counts.shape, 0.05)
    probability[:, -1] = 0.95
    for _ in range(max_steps):
        matches = counts * probability
        non_matches = counts * (1 - probability)
        likelihood_ratio = _independent_pattern_probs(
            matches
        ) / _independent_pattern_probs(non_matches)
        odds = likelihood_ratio * (matches.sum() + 1) / (non_matches.sum() + 1)
        previous_probability = probability
        probability = odds / (1 + odds)
        if np.abs(probability - previous_probability).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        warn_unconverged("the fit of match weights", max_steps)
    return np.log2(likelihood_ratio), probability
