"""A keyed permutation of short symbol sequences, as a column expression.

Implements an alternating mixed-radix Feistel network. The even and odd positions form the two
halves, and each round adds a keyed hash of one half to the other. Every position keeps its radix,
which makes the permutation format-preserving. Running the rounds in reverse inverts it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, struct, transform

ROUNDS = 10


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


@dataclass(frozen=True)
class Feistel:
    """A permutation keyed by ``secret`` and ``domain``. Set ``backwards`` for its inverse."""

    secret: str = field(repr=False)
    domain: str
    backwards: bool = False

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Apply the permutation to an integer array, where ``0 <= symbols[i] < radices[i]``."""
        inputs = struct(
            symbols.cast("array<int>").alias("symbols"), radices.alias("radices")
        )
        return call_function("transform", array(inputs), expr(self._network()))[0]

    def _network(self) -> str:
        """Return all rounds as one SQL lambda, which is much faster to build than a Column tree."""
        key = hashlib.sha256(f"{self.domain}:{self.secret}".encode()).hexdigest()
        first_round, last_round, sign = (
            (ROUNDS - 1, 0, "-") if self.backwards else (0, ROUNDS - 1, "+")
        )
        unchanged_half_sql = "filter(state, (symbol, place) -> place % 2 != number % 2)"
        seed_sql = f"sha2('{key}' || string(number) || string(given.radices) || string({unchanged_half_sql}), 256)"
        offset_sql = (
            "bigint(conv(substring(sha2(seed || string(place), 256), 1, 14), 16, 10))"
        )
        new_symbol_sql = f"int(pmod(symbol {sign} {offset_sql}, given.radices[place]))"
        return f"""given -> aggregate(
            sequence({first_round}, {last_round}),
            given.symbols,
            (state, number) -> transform(array({seed_sql}), seed ->
                transform(state, (symbol, place) -> if(place % 2 = number % 2, {new_symbol_sql}, symbol))
            )[0])"""
