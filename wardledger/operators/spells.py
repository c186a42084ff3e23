"""Aggregate episodes into stays and spells.

A *stay* is all episodes with the same ``(hesid, spell)``. It is *withheld* if any is rejected,
because the remaining episodes could give a wrong length of stay and price; otherwise it is *clean*.
A clean stay has one *spell row* for each distinct HRG code among its episodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    datediff,
    explode,
    expr,
    lit,
    posexplode_outer,
    sort_array,
)

from wardledger.operators.skew import with_group_aggregates
from wardledger.schemas import SPELL_COLUMNS, STAY_KEY
from wardledger.session import materialize

# Episodes are ordered by `epiorder`. The other fields break ties, nulls first, so that the
# first and last episode are deterministic regardless of input order.
EPISODE_ORDER = "struct(epiorder, epiend, admidate, admimeth, admiage, classpat)"
_FIRST_EPISODE = f"min({EPISODE_ORDER})"
_LAST_EPISODE = "max(struct(epiorder, epiend))"

_ADMISSION_ATTRIBUTES = {
    "admiage": "_first.admiage",
    "spelstart": "_first.admidate",
    "admimeth": "_first.admimeth",
    "classpat": "_first.classpat",
}
_DISCHARGE_ATTRIBUTES = {"spelend": "_last.epiend"}


def _as_columns(expressions: dict[str, str]) -> dict[str, Column]:
    return {name: expr(sql) for name, sql in expressions.items()}


def _ensure_rejected_column(episodes: DataFrame) -> DataFrame:
    """Add a ``rejected`` column set to false if it is missing."""
    if "rejected" in episodes.columns:
        return episodes
    return episodes.withColumn("rejected", lit(False))


def add_stay_days(rows: DataFrame) -> DataFrame:
    """Add ``speldur``, the calendar days from admission to discharge. It can be negative."""
    return rows.withColumn("speldur", datediff("spelend", "spelstart"))


def aggregate_stays(
    episodes: DataFrame, *extra_aggs: Column, by: Sequence[str] = STAY_KEY
) -> DataFrame:
    """Aggregate to one row per stay, including withheld stays, and compute any ``extra_aggs``.

    Admission attributes come from the first episode, and discharge from the last even if another
    ends later. Using an aggregation rather than a window allows partial aggregation before the
    shuffle and also supports streaming. Row size is bounded by the number of distinct HRG codes
    in the stay.
    """
    aggregates = (
        f"{_FIRST_EPISODE} AS _first",
        f"{_LAST_EPISODE} AS _last",
        "collect_set(if(rejected, NULL, hrgcode)) AS hrgcodes",
        "bool_or(rejected) AS withheld",
    )
    return (
        _ensure_rejected_column(episodes)
        .groupBy(*by)
        .agg(*map(expr, aggregates), *extra_aggs)
        .withColumns(_as_columns(_ADMISSION_ATTRIBUTES | _DISCHARGE_ATTRIBUTES))
        .drop("_first", "_last")
        .transform(add_stay_days)
    )


def filter_clean_stays(stays: DataFrame) -> DataFrame:
    """Drop withheld stays. Rows without a stay key are rejected, so they are dropped too."""
    return stays.filter("NOT withheld").drop("withheld")


def explode_to_spells(stays: DataFrame) -> DataFrame:
    """Explode to one row per stay and HRG code. Each is priced on the full length of stay."""
    return stays.withColumn("hrgcode", explode("hrgcodes")).drop("hrgcodes")


def build_spells(episodes: DataFrame) -> DataFrame:
    """Build spell rows from typed episodes in a single shuffle."""
    return explode_to_spells(filter_clean_stays(aggregate_stays(episodes))).select(
        *SPELL_COLUMNS
    )


def _with_stay_attributes(episodes: DataFrame, attributes: dict[str, str]) -> DataFrame:
    aggregates = {
        "_first": _FIRST_EPISODE,
        "_last": _LAST_EPISODE,
        "_bad": "bool_or(rejected)",
    }
    keyed_episodes = _ensure_rejected_column(episodes).filter(
        "hesid IS NOT NULL AND spell IS NOT NULL"
    )
    return (
        with_group_aggregates(
            materialize(keyed_episodes), STAY_KEY, _as_columns(aggregates)
        )
        .filter("NOT _bad")
        .withColumns(_as_columns(attributes))
        .drop("rejected", *aggregates)
    )


def with_first_episode_values(episodes: DataFrame) -> DataFrame:
    """Copy the first episode's admission attributes, even nulls, to all of a clean stay's rows."""
    return _with_stay_attributes(episodes, _ADMISSION_ATTRIBUTES)


def with_last_episode_end(episodes: DataFrame) -> DataFrame:
    """Add the last episode's end time as ``spelend`` to each episode of a clean stay."""
    return _with_stay_attributes(episodes, _DISCHARGE_ATTRIBUTES)


def with_spell_values(episodes: DataFrame) -> DataFrame:
    """Combine ``with_first_episode_values`` and ``with_last_episode_end`` in one pass."""
    return _with_stay_attributes(
        episodes, _ADMISSION_ATTRIBUTES | _DISCHARGE_ATTRIBUTES
    )


def deduplicate_spells(rows: DataFrame) -> DataFrame:
    """Return distinct spell rows from episodes that already have stay attributes and length."""
    return rows.select(*SPELL_COLUMNS).distinct()


def summarise_stay_rejections(rows: DataFrame) -> DataFrame:
    """Count rejected and accepted ``rows`` per stay after validation, and list invalid columns."""
    violations = rows.filter("hesid IS NOT NULL AND spell IS NOT NULL").select(
        *STAY_KEY,
        posexplode_outer("violations.column_name").alias("fault_no", "bad_column"),
    )
    return violations.groupBy(*STAY_KEY).agg(
        expr("count_if(fault_no = 0) AS rejected_rows"),
        expr("count_if(fault_no IS NULL) AS accepted_rows"),
        sort_array(collect_set("bad_column")).alias("bad_columns"),
    )
