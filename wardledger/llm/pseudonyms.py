"""Format-preserving pseudonymisation of PII in text, implemented as a single JVM projection.

Each value is matched by regex, validated, and replaced with another valid value of the same format
using a keyed Feistel permutation. Equal values get equal pseudonyms across documents, even when
their separators differ, with no lookup table or shuffle. The mapping is reversible with the secret.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    inline,
    left,
    lit,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from wardledger.llm.corpus import read_table
from wardledger.llm.feistel import Feistel, let

SECRET_CONFIG_KEY = "spark.wardledger.pseudonymSecret"
# For demo runs only: anyone can reverse pseudonyms generated with this secret.
DEMO_SECRET = "wardledger trial secret"

# Dates are permuted within the 271 * 270 days starting at _FIRST_DAY, a range that ends in 2100.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (271, 270)
ENGLISH_MONTHS = tuple(
    "January February March April May June July August September October November December".split()
)

_TOKEN_START = r"(?<![\p{L}\p{N}])"
_NUMBER_START = r"(?<!\d\.)"
_NUMBER_END = r"(?![\p{L}\p{N}]|\.\d)"
_ALPHANUMERIC = "[0-9A-Za-z]"
# Card numbers never start with a year, so sequences of years are left unchanged.
_GROUPED_CARD = r"(?!19|20)\d{4}(?:[ -]\d{4}){3}"
# Five to seven groups contain at most one card. Longer sequences are matched four groups at a time.
_DIGIT_GROUP_SEQUENCE = (
    rf"(?!(?:\d{{4}}[ -]){{7}}\d{{4}}){_GROUPED_CARD}(?:[ -]\d{{4}}){{1,3}}(?![/-]\d)"
)
# Countries whose IBANs end in a full group of four. Only the length shows where such an IBAN ends.
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding replacement."""
    segments = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _permute_alphanumerics(value: Column, cipher: Feistel) -> Column:
    """Map digits to digits and letters to same-case letters, leaving other characters unchanged."""

    def base_code(char: Column) -> Column:
        return (
            when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))
        )

    def permute_chars(chars: Column) -> Column:
        offsets = transform(chars, lambda char: F.ascii(char) - base_code(char))
        radices = transform(chars, lambda char: when(char >= "A", 26).otherwise(10))
        permuted = cipher.permute(offsets, radices)
        return zip_with(
            chars, permuted, lambda char, offset: F.char(base_code(char) + offset)
        )

    return _replace_matches(
        value, _ALPHANUMERIC, let(_extract_matches(value, _ALPHANUMERIC), permute_chars)
    )


def _permute_between(
    prefix: str, suffix: str = ""
) -> Callable[[Column, Feistel], Column]:
    """Return a function that permutes the text between the ``prefix`` and ``suffix`` patterns."""

    def permute(value: Column, cipher: Feistel) -> Column:
        pattern = f"(?s)^({prefix})(.*?)({suffix})\\z"
        before, middle, after = (
            regexp_extract(value, pattern, group) for group in (1, 2, 3)
        )
        return concat(before, _permute_alphanumerics(middle, cipher), after)

    return permute


def _luhn_remainder(number: Column) -> Column:
    digits = F.reverse(_extract_matches(number, r"\d").cast("array<int>"))
    doubled = transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        aggregate(doubled, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int"))
        % 10
    )


def _is_valid_card(value: Column) -> Column:
    return _luhn_remainder(value) == 0


def _pseudonymise_card(value: Column, cipher: Feistel) -> Column:
    """Permute a card number and recompute its Luhn check digit.

    The first digit is preserved, as is the second if changing it could produce a year.
    """
    body = _permute_between(r"[12]?\d")(left(value, F.length(value) - 1), cipher)

    def append_check_digit(body: Column) -> Column:
        check_digit = pmod(-_luhn_remainder(concat(body, lit("0"))), lit(10))
        return concat(body, check_digit.cast("string"))

    return let(body, append_check_digit)


def _find_first_card(groups: Column) -> Column:
    """Return the first valid card number in a sequence of four-digit groups, or null if none.

    Numbers starting with 2 to 6 (the major card networks) take priority. Any other number is
    checked last, and only at the start of the sequence.
    """
    windows = regexp_extract_all(groups, lit(f"(?=[2-6])(?=({_GROUPED_CARD}))"), 1)
    fallback = regexp_extract(groups, _GROUPED_CARD, 0)
    return get(F.filter(concat(windows, array(fallback)), _is_valid_card), 0)


def _pseudonymise_card_in_groups(groups: Column, cipher: Feistel) -> Column:
    def replace_card(card: Column) -> Column:
        return overlay(groups, _pseudonymise_card(card, cipher), position(card, groups))

    return let(_find_first_card(groups), replace_card)


def _iban_remainder(iban: Column) -> Column:
    chars = _extract_matches(
        concat(substr(iban, lit(5)), substring(iban, 1, 4)), _ALPHANUMERIC
    )
    numbers = transform(chars, lambda char: conv(char, 36, 10))
    return aggregate(numbers, lit(0), lambda acc, x: concat(acc, x).cast("int") % 97)


def _is_valid_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & substring(value, 3, 2).between("02", "98")


def _pseudonymise_iban(value: Column, cipher: Feistel) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - _iban_remainder(iban)), 3)

    return let(
        _permute_between(".{4}")(overlay(value, lit("00"), 3), cipher), set_check_digits
    )


def _pseudonymise_ip_address(value: Column, cipher: Feistel) -> Column:
    """Permute each octet within the range that preserves its length: 0-9, 10-99 or 100-255."""
    octets = split(value, r"\.")
    lower_bounds = transform(
        octets, lambda octet: lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = transform(octets, lambda octet: lit([10, 90, 156])[F.length(octet) - 1])
    permuted = cipher.permute(
        zip_with(octets, lower_bounds, lambda x, low: x.cast("int") - low), radices
    )
    return array_join(
        zip_with(permuted, lower_bounds, lambda x, low: (x + low).cast("string")), "."
    )


def _pseudonymise_ssn(value: Column, cipher: Feistel) -> Column:
    """Map an SSN to a valid one: area 1 to 899 except 666, with a non-zero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") - 1 for i in range(3))
    symbols = array(area - (area > 665).cast("int"), group, serial)
    return let(
        transform(
            cipher.permute(symbols, lit([898, 99, 9999])), lambda symbol: symbol + 1
        ),
        lambda permuted: format_string(
            "%03d-%02d-%04d",
            permuted[0] + (permuted[0] >= 666).cast("int"),
            permuted[1],
            permuted[2],
        ),
    )


@dataclass(frozen=True)
class PiiRule:
    """A rule for detecting, validating and replacing one type of PII."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]
    is_valid: Callable[[Column], Column] = lambda _: lit(True)


def _make_date_rule(
    pattern: str,
    to_iso: Callable[[Column], Column],
    format_date: Callable[[Column], Column],
) -> PiiRule:
    """Build a rule for one date format. All formats share the same permutation of days."""
    high, low = _DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        return datediff(to_iso(value).try_cast("date"), lit(_FIRST_DAY))

    def pseudonymise_date(value: Column, cipher: Feistel) -> Column:
        halves = let(
            to_day_offset(value),
            lambda offset: array(floor(offset / low), offset % low),
        )
        offset = let(
            cipher.permute(halves, lit([high, low])),
            lambda permuted: permuted[0] * low + permuted[1],
        )
        return let(date_add(lit(_FIRST_DAY), offset), format_date)

    def is_valid(value: Column) -> Column:
        return to_day_offset(value).between(0, high * low - 1)

    return PiiRule(
        "date", rf"{_NUMBER_START}{pattern}(?!\d)", pseudonymise_date, is_valid
    )


def numeric_date_rule(order: str, separator: str) -> PiiRule:
    """Build a rule for valid zero-padded dates (1900 to 2099) in an ``order`` such as ``dmy``."""
    pattern = f"[{separator}]".join(
        r"(\d{4})" if part == "y" else r"(\d\d)" for part in order
    )
    to_iso = "-".join(f"${order.index(part) + 1}" for part in "ymd")
    from_iso = separator.join(f"${'ymd'.index(part) + 1}" for part in order)
    return _make_date_rule(
        pattern,
        lambda value: regexp_replace(value, pattern, to_iso),
        lambda day: regexp_replace(day.cast("string"), r"(\d+)-(\d+)-(\d+)", from_iso),
    )


def named_month_date_rule(
    layout: str, months: Sequence[str] = ENGLISH_MONTHS
) -> PiiRule:
    """Build a rule for valid dates with a month name, in a ``layout`` such as ``{m} {d}, {y}``.

    A leading zero in the day is parsed but never written, so it is lost in a round trip.
    """
    order = re.findall("{([dmy])}", layout)
    month_pattern = "|".join(rf"\Q{month}\E" for month in months)
    pattern = rf"\Q{layout}\E".format(
        d=r"\E(\d\d?)\Q", m=rf"\E({month_pattern})\Q", y=r"\E(\d{4})\Q"
    )

    def to_iso(value: Column) -> Column:
        year, month, day = (
            regexp_extract(value, pattern, order.index(x) + 1) for x in "ymd"
        )
        return concat_ws("-", year, array_position(lit(list(months)), month), day)

    def format_date(day: Column) -> Column:
        parts = {
            "d": F.day(day),
            "m": lit(list(months))[F.month(day) - 1],
            "y": F.year(day),
        }
        return format_string(
            layout.format(d="%d", m="%s", y="%d"), *map(parts.get, order)
        )

    return _make_date_rule(pattern, to_iso, format_date)


def _number_pattern(*alternatives: str) -> str:
    return f"{_NUMBER_START}(?:{'|'.join(alternatives)}){_NUMBER_END}"


_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?"""
_ACCESS_KEY_PREFIX = "A[KS]IA"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

DEFAULT_PII_RULES = (
    PiiRule("email", _EMAIL, _permute_between("", r"\.\p{L}+")),
    PiiRule(
        "secret",
        rf"""{_SECRET_LABEL}[^\s"']{{7,}}{_ALPHANUMERIC}""",
        _permute_between(_SECRET_LABEL),
    ),
    PiiRule(
        "secret",
        rf"{_ACCESS_KEY_PREFIX}[A-Z0-9]{{16}}\b",
        _permute_between(_ACCESS_KEY_PREFIX),
    ),
    PiiRule(
        "iban",
        _number_pattern(
            *(
                rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
                for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
            ),
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})",
        ),
        _pseudonymise_iban,
        _is_valid_iban,
    ),
    PiiRule(
        "card",
        _number_pattern(_DIGIT_GROUP_SEQUENCE),
        _pseudonymise_card_in_groups,
        lambda groups: _find_first_card(groups).isNotNull(),
    ),
    PiiRule(
        "card",
        _number_pattern(r"\d{13,19}", _GROUPED_CARD, r"\d{4}[ -]\d{6}[ -]\d{4,5}"),
        _pseudonymise_card,
        _is_valid_card,
    ),
    PiiRule(
        "ssn",
        _number_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        _pseudonymise_ssn,
    ),
    PiiRule(
        "ip_address",
        _number_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _pseudonymise_ip_address,
    ),
    PiiRule(
        "phone",
        _number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        ),
        _permute_between(r"\+\d{1,3}(?!\d)|\+\d|"),
    ),
    numeric_date_rule("ymd", "-"),
    numeric_date_rule("ymd", "/"),
    numeric_date_rule("dmy", "."),
    numeric_date_rule("dmy", "/"),
    named_month_date_rule("{d} {m} {y}"),
    named_month_date_rule("{m} {d}, {y}"),
)


def _pseudonymise_match(
    value: Column, rules: Sequence[PiiRule], secret: str, reverse: bool
) -> Column:
    """Return a match's ``kind`` and ``pseudonym``, or a null kind and the original if invalid."""

    def make_finding(kind: str | None, pseudonym: Column) -> Column:
        return struct(
            lit(kind).cast("string").alias("kind"), pseudonym.alias("pseudonym")
        )

    findings = (
        when(
            value.rlike(rf"^(?:{rule.pattern})\z") & rule.is_valid(value),
            make_finding(
                rule.name, rule.pseudonym(value, Feistel(secret, rule.name, reverse))
            ),
        )
        for rule in rules
    )
    return coalesce(*findings, make_finding(None, value))


def pseudonymise(
    docs: DataFrame,
    secret: str,
    rules: Sequence[PiiRule] = DEFAULT_PII_RULES,
    reverse: bool = False,
) -> DataFrame:
    """Replace PII with pseudonyms in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the new ``text``, ``n_replaced`` and ``findings``, an array of kind and
    pseudonym structs. ``reverse`` restores text that was pseudonymised with the same secret. Keys
    derived from the secret appear in query plans, so treat event logs as equally sensitive. For
    month-first dates, pass ``rules`` with ``numeric_date_rule("mdy", "/")``.

    A number from 2100 to 6999 directly before a card number in groups of four is mistaken for the
    start of the card 10% of the time. The card is still altered, but cannot be reliably linked or
    restored.

    Null or empty text is unchanged, and long text is never truncated. When matches overlap, the
    earliest takes precedence, with ties broken by rule order. Rows are processed independently,
    even with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    pattern = f"{_TOKEN_START}(?:{'|'.join(rule.pattern for rule in rules)})"
    text = col("text")

    def build_result(replacements: Column) -> Column:
        findings = F.filter(replacements, lambda finding: finding["kind"].isNotNull())
        new_text = when(
            size(replacements) > 0,
            _replace_matches(text, pattern, replacements["pseudonym"]),
        )
        return struct(
            new_text.otherwise(text).alias("text"),
            size(findings).cast("long").alias("n_replaced"),
            findings.alias("findings"),
        )

    matches = coalesce(_extract_matches(text, pattern), array())
    replacements = transform(
        matches, lambda value: _pseudonymise_match(value, rules, secret, reverse)
    )
    return docs.select("doc_id", inline(transform(array(replacements), build_result)))


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymise each document using the secret in ``spark.wardledger.pseudonymSecret``."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    return pseudonymise(read_table(spark, source, "documents"), secret)
