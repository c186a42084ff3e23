"""Cast raw columns to their declared types and identify rows that violate the schema.

A row is rejected if a required column is null or any value cannot be parsed. Values are never
truncated or silently converted to null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardledger.errors import InvalidRowsError
from wardledger.functions.generators import evaluate_once_sql
from wardledger.functions.parsing import (
    ID,
    MONEY,
    PERCENT,
    TIME,
    DeclaredType,
    FormattedTime,
    normalise_code_sql,
)
from wardledger.schemas import EPISODE_COLUMNS, EPISODE_FIELDS, EPISODE_KEY, Field

OnInvalid = Literal["raise", "quarantine"]

# Columns added by `validate_rows`.
VALIDATION_COLUMNS = ("rejected", "violations", "raw")

# Spark codegen would fuse all column checks into one method, which the JVM JIT-compiles late or
# never. Batching the columns keeps the generated methods short and makes the scan much faster.
_COLUMNS_PER_METHOD = 5


class _FieldExpressions:
    """Build SQL to validate and cast ``fields``, based on their types in the source DataFrame."""

    def __init__(self, raw: DataFrame, fields: Sequence[Field]) -> None:
        source_types = dict(raw.dtypes)
        self.raw = raw
        self.fields = {field.name: field for field in fields}
        self.others = [f"`{name}`" for name in raw.columns if name not in self.fields]
        # IDs stored as bigint need no parsing. All other fields are parsed from strings.
        self.texts = {
            name: name if source_types[name] == "string" else f"string({name})"
            for name, declared_type, _ in fields
            if not (declared_type == ID and source_types[name] == "bigint")
        }

    def _is_valid(self, name: str) -> str:
        _, declared_type, required = self.fields[name]
        parseable_sql = (
            declared_type.readable(self.texts[name]) if name in self.texts else "true"
        )
        return f"if({name} IS NULL, {not required}, {parseable_sql})"

    def _violation(self, name: str) -> str:
        error = (
            self.fields[name].declared.fault(self.texts[name])
            if name in self.texts
            else "NULL"
        )
        return (
            f"if({self._is_valid(name)}, NULL, struct('{name}' AS column_name,"
            f" if({name} IS NULL, 'missing', {error}) AS violation, string({name}) AS raw_value))"
        )

    def _typed(self, name: str, is_key: bool) -> str:
        if name not in self.texts:
            return name
        declared_type = self.fields[name].declared
        text_sql = self.texts[name]
        return (
            declared_type.read(text_sql) if is_key else declared_type.convert(text_sql)
        )

    def violations(self) -> str:
        """Return SQL for the array of a raw row's violations."""
        return f"array_compact(array({', '.join(map(self._violation, self.fields))}))"

    def parsed(self, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
        """Return the raw rows with ``rejected`` and a ``_typed_<name>`` for each of ``columns``."""
        validity_columns, batch_exprs = [], []
        for batch_index, names in enumerate(batched(self.fields, _COLUMNS_PER_METHOD)):
            exprs = {
                f"_typed_{n}": self._typed(n, n in keys) for n in names if n in columns
            }
            exprs[f"_valid_{batch_index}"] = " AND ".join(map(self._is_valid, names))
            validity_columns.append(f"_valid_{batch_index}")
            batch_exprs.append(evaluate_once_sql(**exprs))
        is_rejected = expr(f"NOT ({' AND '.join(validity_columns)})")
        return self.raw.selectExpr("*", *batch_exprs).withColumn(
            "rejected", is_rejected
        )


def conform(
    raw: DataFrame,
    fields: Sequence[Field],
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Cast the declared columns and add a ``rejected`` flag. Undeclared columns pass through.

    All ``fields`` are validated, but only ``columns`` are kept. In a rejected row only the ``keys``
    are reliable: each holds its parsed value, or null if that key cannot be parsed.
    """
    field_exprs = _FieldExpressions(raw, fields)
    columns = columns or list(field_exprs.fields)
    typed = [f"_typed_{name} AS {name}" for name in columns]
    return field_exprs.parsed(columns, keys).selectExpr(
        *field_exprs.others, *typed, "rejected"
    )


def validate_rows(
    raw: DataFrame,
    fields: Sequence[Field],
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (),
    explain: bool = True,
) -> DataFrame:
    """Validate and cast rows like ``conform``, adding the details needed to quarantine them.

    A rejected row has all its ``violations`` and its original values in ``raw``; its typed columns
    other than the ``keys`` are null. With ``explain=False`` the violations are deferred, which
    keeps their large expression out of the plan that processes every row.
    """
    field_exprs = _FieldExpressions(raw, fields)
    columns = columns or list(field_exprs.fields)
    typed = [
        (
            f"_typed_{name} AS {name}"
            if name in keys
            else f"if(rejected, NULL, _typed_{name}) AS {name}"
        )
        for name in columns
    ]
    return field_exprs.parsed(columns, keys).selectExpr(
        *field_exprs.others,
        *typed,
        "rejected",
        *(
            [f"if(rejected, {field_exprs.violations()}, NULL) AS violations"]
            if explain
            else []
        ),
        f"if(rejected, struct({', '.join(field_exprs.fields)}), NULL) AS raw",
    )


def single_violation_sql(column: str, violation_sql: str) -> str:
    """Return SQL for a ``violations`` array with one entry: ``violation_sql`` for ``column``."""
    return (
        f"array(struct('{column}' AS column_name, {violation_sql} AS violation,"
        f" string({column}) AS raw_value))"
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return rows that passed ``conform`` or ``validate_rows``, without the validation columns."""
    return df.filter("NOT rejected").drop(*VALIDATION_COLUMNS)


def check_policy(on_invalid: str) -> None:
    """Raise on an unknown policy, which would otherwise be treated as ``quarantine``."""
    if on_invalid not in get_args(OnInvalid):
        raise ValueError(
            f"on_invalid must be one of {get_args(OnInvalid)}, not {on_invalid!r}"
        )


class ValidationResult(NamedTuple):
    """Valid rows cast to their declared types, and invalid raw rows with their violations."""

    valid: DataFrame
    invalid: DataFrame


def enforce_contract(
    raw: DataFrame, fields: Sequence[Field], on_invalid: OnInvalid = "raise"
) -> ValidationResult:
    """Enforce required columns, widths and ranges.

    With ``on_invalid="raise"`` validation runs eagerly, because an error in a lazy plan could be
    optimised away or raised only after an output has been modified.
    """
    check_policy(on_invalid)
    field_names = [field.name for field in fields]
    invalid_df = (
        validate_rows(raw, fields).filter("rejected").drop("rejected", *field_names)
    )
    if on_invalid == "raise" and (
        sample_row := invalid_df.select("violations").first()
    ):
        details = ", ".join(
            f"{v.column_name} is {v.violation}" for v in sample_row.violations
        )
        raise InvalidRowsError(f"some rows are invalid; in one of them {details}")
    return ValidationResult(accepted(conform(raw, fields)), invalid_df)


def episode_fields(date_format: str | None = None) -> Sequence[Field]:
    """Return the episode fields, with timestamps in ISO format or the given Spark pattern."""
    if date_format is None:
        return EPISODE_FIELDS
    return [
        (
            field._replace(declared=FormattedTime(date_format))
            if field.declared == TIME
            else field
        )
        for field in EPISODE_FIELDS
    ]


def conform_episodes(
    raw: DataFrame,
    columns: Sequence[str] = EPISODE_COLUMNS,
    date_format: str | None = None,
) -> DataFrame:
    """Apply ``conform`` to episodes. A rejected one keeps its key so its stay can be excluded."""
    return conform(raw, episode_fields(date_format), columns, EPISODE_KEY)


def validate_episodes(
    raw: DataFrame,
    columns: Sequence[str] = EPISODE_COLUMNS,
    date_format: str | None = None,
    explain: bool = True,
) -> DataFrame:
    """Apply ``validate_rows`` to episodes."""
    return validate_rows(
        raw, episode_fields(date_format), columns, EPISODE_KEY, explain
    )


def explain_rejections(
    episodes: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Add ``violations`` to rejected episodes that were validated with ``explain=False``."""
    raw = episodes.selectExpr("struct(*) AS _episode", "raw.*")
    violations_sql = _FieldExpressions(raw, episode_fields(date_format)).violations()
    return raw.selectExpr("_episode.*", f"{violations_sql} AS violations")


def _parse_columns(
    df: DataFrame, columns: Sequence[str], declared_type: DeclaredType
) -> DataFrame:
    return df.withColumns(
        {name: expr(declared_type.read(f"`{name}`")) for name in columns}
    )


def parse_money_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings such as ``£1,250.50`` as exact amounts. Invalid values become null."""
    return _parse_columns(df, columns, MONEY)


def parse_percent_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings such as ``30%`` as fractions. Invalid values become null."""
    return _parse_columns(df, columns, PERCENT)


def normalise_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalise codes so that case and trailing blanks do not affect comparisons."""
    return df.withColumns(
        {name: expr(normalise_code_sql(f"`{name}`")) for name in columns}
    )
