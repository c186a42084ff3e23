"""Declared column types and their rules for validating and parsing raw strings.

Spark's casts are more lenient than the declared types in some ways (they ignore tabs and accept
``2017-2`` as a date) and stricter in others (a lone dash is not zero), so each type defines its own
rule. The rules are Spark SQL strings, so a wide table can be parsed in one ``selectExpr`` call.

Regular expressions dominate the cost of a scan, so integers and timestamps have a fast path for
their most common format. Only the remaining values go through full validation.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

EARLIEST_DATE = "DATE '1753-01-01'"
_HEADER_SPACING = r"[ \t\r\n]+"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalise_header(header: str) -> str:
    """Normalise a spreadsheet header for comparison: collapse whitespace, trim and lowercase."""
    return re.sub(_HEADER_SPACING, " ", header).strip(" ").lower()


def normalise_header_sql(header: str) -> str:
    """Return the SQL equivalent of ``normalise_header``, for headers stored as column values."""
    return f"lower(trim(regexp_replace({header}, r'{_HEADER_SPACING}', ' ')))"


def _full_match_sql(raw: str, pattern: str) -> str:
    """Return SQL that checks if ``raw`` fully matches ``pattern``, ignoring surrounding spaces."""
    return rf"({raw} RLIKE r'^ *+(?:{pattern}) *\z')"


class DeclaredType(ABC):
    """A rule for validating and parsing strings. Each method takes and returns a SQL expression."""

    @abstractmethod
    def readable(self, raw: str) -> str:
        """Check whether a value is valid. The result is never null for non-null input."""

    @abstractmethod
    def convert(self, raw: str) -> str:
        """Cast a valid value to this type. Invalid values give an undefined result, not an error."""

    def fault(self, raw: str) -> str:
        """Return the error code for an invalid value."""
        return "'malformed'"

    def read(self, raw: str) -> str:
        """Return the parsed value, or null if it is invalid."""
        return f"CASE WHEN {self.readable(raw)} THEN {self.convert(raw)} END"


def _integer_range_pattern(max_value: int) -> str:
    """Build a regex matching integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_patterns = [rf"\d{{1,{len(digits) - 1}}}"] if len(digits) > 1 else []
    same_length_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([*shorter_patterns, *same_length_patterns, digits])})"


@dataclass(frozen=True)
class Integer(DeclaredType):
    """An optionally signed integer within a range, which must include 0 to 99.

    An empty string or a lone dash parses as 0.
    """

    spark_type: str
    lowest: int
    highest: int

    def is_placeholder(self, raw: str) -> str:
        """Check whether the value is empty or a dash, which silently parses as zero."""
        return f"startswith('-', trim({raw}))"

    def readable(self, raw: str) -> str:
        one_or_two_digits = (
            f"octet_length({raw}) <= 2 AND {raw} >= '0'"
            f" AND try_cast({raw} AS int) >= if(octet_length({raw}) = 1, 0, 10)"
        )
        in_range = _full_match_sql(
            raw,
            rf"\+?{_integer_range_pattern(self.highest)}|-{_integer_range_pattern(-self.lowest)}|-?",
        )
        return f"if({one_or_two_digits}, true, {in_range})"

    def convert(self, raw: str) -> str:
        return (
            f"try_cast(if({self.is_placeholder(raw)}, '0', {raw}) AS {self.spark_type})"
        )

    def fault(self, raw: str) -> str:
        well_formed = _full_match_sql(raw, r"[+-]?\d+")
        return f"if({well_formed}, 'out_of_range', 'malformed')"


@dataclass(frozen=True)
class IsoTime(DeclaredType):
    """A valid ``yyyy-MM-dd`` date, optionally followed by a space or ``T`` and ``HH:mm:ss``."""

    def readable(self, raw: str) -> str:
        is_date_only = (
            f"octet_length({raw}) = 10 AND {raw} >= '1753' AND {raw} < '3'"
            f" AND locate('-', {raw}, 7) = 8 AND contains('0123456789', substr({raw}, 10))"
            f" AND try_cast({raw} AS date) < DATE '3000-01-01'"
        )
        well_formed = _full_match_sql(
            raw, r"\d\d\d\d-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
        )
        is_valid_date = f"coalesce(try_cast({raw} AS date) >= {EARLIEST_DATE}, false)"
        return f"if({is_date_only}, true, {well_formed} AND {is_valid_date})"

    def convert(self, raw: str) -> str:
        return f"try_cast({raw} AS timestamp_ntz)"


@dataclass(frozen=True)
class FormattedTime(DeclaredType):
    """A timestamp formatted with a Spark datetime pattern, such as ``dd/MM/yyyy``."""

    pattern: str

    def readable(self, raw: str) -> str:
        return f"coalesce({self.convert(raw)} >= {EARLIEST_DATE}, false)"

    def convert(self, raw: str) -> str:
        # Parse as UTC so that a DST transition in the session time zone cannot shift the value.
        utc_timestamp = (
            f"try_to_timestamp(concat(trim({raw}), 'Z'), {quoted(self.pattern + 'X')})"
        )
        return f"timestampadd(SECOND, unix_seconds({utc_timestamp}), TIMESTAMP_NTZ '1970-01-01')"


@dataclass(frozen=True)
class Text(DeclaredType):
    """A string of at most ``width`` characters after trailing spaces are trimmed."""

    width: int

    def readable(self, raw: str) -> str:
        return f"(length(rtrim({raw})) <= {self.width})"

    def convert(self, raw: str) -> str:
        return f"rtrim({raw})"

    def fault(self, raw: str) -> str:
        return "'too_long'"


def normalise_code_sql(raw: str) -> str:
    """Return SQL that normalises a code for comparison: trim trailing spaces and uppercase."""
    return f"upper(rtrim({raw}))"


@dataclass(frozen=True)
class Code(Text):
    """A case-insensitive string, normalised to upper case."""

    def convert(self, raw: str) -> str:
        return normalise_code_sql(raw)


_DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"


@dataclass(frozen=True)
class Money(DeclaredType):
    """An amount with optional pound signs and commas. An empty string or lone dash parses as 0."""

    @staticmethod
    def _bare(raw: str) -> str:
        return f"trim(translate({raw}, '£,', ''))"

    def readable(self, raw: str) -> str:
        well_formed = _full_match_sql(self._bare(raw), f"{_DECIMAL_PATTERN}|-?")
        return f"({well_formed} AND {self.convert(raw)} IS NOT NULL)"

    def convert(self, raw: str) -> str:
        return rf"try_cast(regexp_replace({self._bare(raw)}, r'^-?\z', '0') AS decimal(19, 4))"


@dataclass(frozen=True)
class Percent(DeclaredType):
    """A percentage with an optional ``%`` sign, parsed as a fraction."""

    def readable(self, raw: str) -> str:
        return _full_match_sql(f"replace({raw}, '%')", _DECIMAL_PATTERN)

    def convert(self, raw: str) -> str:
        return f"(try_cast(replace({raw}, '%') AS double) / 100)"


TINYINT = Integer("smallint", 0, 255)
SMALLINT = Integer("smallint", -(2**15), 2**15 - 1)
ID = Integer("bigint", -(2**63), 2**63 - 1)
TIME = IsoTime()
MONEY = Money()
PERCENT = Percent()
