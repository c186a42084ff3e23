"""Generator columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit


def explode_literals(values: Sequence[object]) -> Column:
    """A column that repeats its row once for each of a few constants."""
    return explode(lit(list(values)))


def evaluate_once_sql(**expressions: str) -> str:
    """SQL that adds costly expressions as the named columns, through a one-row generator.

    The optimiser copies a plain column's definition into every place where a filter mentions it,
    but leaves the output of a generator alone. A generator is also compiled as a method of its own.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return f"inline(array(struct({fields})))"
