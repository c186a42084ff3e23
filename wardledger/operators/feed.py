"""Process change feed messages that insert, update or delete episodes.

A message is *usable* if it is a ``put`` of a valid episode, or a ``delete`` with a parseable
episode key. For each key, the usable message with the greatest ``(sent_at, msg_id)`` takes
precedence, regardless of arrival order. Any message is treated as newer than a staged row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from wardledger.operators.conform import (
    conform_episodes,
    validate_episodes,
    single_violation_sql,
)
from wardledger.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    scan_groups,
)
from wardledger.schemas import EPISODE_COLUMNS, EPISODE_KEY

MESSAGE_ORDER = ("sent_at", "msg_id")

_OUTCOME = f"""
    CASE
        WHEN msg_kind = 'put' THEN if(rejected, 'invalid', 'put')
        WHEN msg_kind = 'delete'
        THEN if({" OR ".join(f"{name} IS NULL" for name in EPISODE_KEY)}, 'invalid', 'delete')
        ELSE 'unknown_kind'
    END
"""
IS_USABLE = "outcome IN ('put', 'delete')"


def conform_messages(
    feed: DataFrame, columns: Sequence[str] = EPISODE_COLUMNS
) -> DataFrame:
    """Return every message with its typed ``columns``, which must include the episode key.

    ``outcome`` is ``put``, ``delete``, ``invalid`` or ``unknown_kind``.
    """
    typed_df = conform_episodes(feed, columns)
    return typed_df.withColumn("outcome", expr(_OUTCOME)).drop("msg_kind", "rejected")


def validate_messages(feed: DataFrame) -> DataFrame:
    """Add an ``outcome`` to every message and flag unusable ones as ``rejected``.

    Rejected messages include their raw values and violations. For deletes, only the key is checked.
    """
    violations_sql = f"""
        CASE
            WHEN outcome = 'unknown_kind' THEN {single_violation_sql("msg_kind", "outcome")}
            WHEN outcome = 'invalid'
            THEN filter(violations, v -> msg_kind = 'put' OR v.column_name IN {EPISODE_KEY})
        END
    """
    return (
        validate_episodes(feed)
        .withColumn("outcome", expr(_OUTCOME))
        .withColumns(
            {
                "rejected": expr(f"NOT {IS_USABLE}"),
                "violations": expr(violations_sql),
                "raw": expr(f"if({IS_USABLE}, NULL, raw)"),
            }
        )
    )


def get_usable_messages(
    feed: DataFrame, columns: Sequence[str] = EPISODE_COLUMNS
) -> DataFrame:
    """Return usable messages with their typed ``columns``; deletes are flagged as ``deleted``."""
    usable_df = conform_messages(feed, columns).filter(IS_USABLE)
    return usable_df.selectExpr(
        *columns, *MESSAGE_ORDER, "outcome = 'delete' AS deleted"
    )


def get_latest_messages(
    messages: DataFrame, by: Sequence[str] = EPISODE_KEY
) -> DataFrame:
    """Return the latest message for each key. Duplicate deliveries do not affect the result."""
    payload_columns = [
        name for name in messages.columns if name not in (*by, *MESSAGE_ORDER)
    ]
    latest = F.max(struct(*MESSAGE_ORDER, *payload_columns))
    return messages.groupBy(*by).agg(latest.alias("newest")).select(*by, "newest.*")


def to_merge_schema(staged: DataFrame) -> DataFrame:
    """Convert conformed staged episodes to the schema of the message merge target."""
    return staged.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "CAST(NULL AS bigint) AS msg_id",
        "false AS deleted",
    )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build one row per episode version (SCD Type 2) from usable messages with all episode columns.

    A put starts a new version unless it duplicates the put immediately before it. The version is
    valid until the next message that deletes the episode or starts another version.
    """
    value_columns = [name for name in EPISODE_COLUMNS if name not in EPISODE_KEY]
    states = messages.distinct().select(
        *EPISODE_KEY, *MESSAGE_ORDER, struct("deleted", *value_columns).alias("state")
    )
    changes = (
        scan_groups(states, EPISODE_KEY, MESSAGE_ORDER, earlier=PreviousValue("state"))
        .filter("NOT state <=> earlier")
        .drop("earlier")
    )
    versions = scan_groups(
        changes,
        EPISODE_KEY,
        MESSAGE_ORDER,
        version_no=RunningSum("int(NOT state.deleted)"),
        valid_to=NextValue("sent_at"),
    )
    return versions.filter("NOT state.deleted").selectExpr(
        *EPISODE_KEY,
        "int(version_no) AS version_no",
        "msg_id",
        *(f"state.{name}" for name in value_columns),
        "sent_at AS valid_from",
        "valid_to",
    )
