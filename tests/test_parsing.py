"""Tests for parsing strings into declared types. All corrupted values are synthetic."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_episode, make_dataframe
from tests.comparing import values
from wardledger.errors import InvalidRowsError
from wardledger.functions.parsing import (
    ID,
    MONEY,
    PERCENT,
    SMALLINT,
    TIME,
    TINYINT,
    Code,
    Text,
)
from wardledger.operators.conform import (
    conform_episodes,
    enforce_contract,
    validate_rows,
)
from wardledger.schemas import EPISODE_FIELDS, Field
from wardledger.session import create_small_dataframe

MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"

EXAMPLES = {
    TINYINT: {
        **{
            "7": 7,
            " +007 ": 7,
            "255": 255,
            "": 0,
            "  ": 0,
            " - ": 0,
            "-0": 0,
            "0" * 5000: 0,
        },
        **dict.fromkeys(["256", "-1", "9" * 30], OUT_OF_RANGE),
        **dict.fromkeys(
            ["+", "--", "1.0", "1e2", "２", "1\t", "1\n", "1 1", "1;1"], MALFORMED
        ),
    },
    SMALLINT: {
        "-32768": -32768,
        "32767": 32767,
        "32768": OUT_OF_RANGE,
        "-32769": OUT_OF_RANGE,
    },
    ID: {str(-(2**63)): -(2**63), str(2**63 - 1): 2**63 - 1, str(2**63): OUT_OF_RANGE},
    TIME: {
        " 2016-02-29 ": datetime(2016, 2, 29),
        "1753-01-01T00:00:00": datetime(1753, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        # This timestamp falls in a daylight saving gap in the test session's time zone.
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        **dict.fromkeys(
            ["", "-", "2017-02", "2017-2-1", "1900-02-29", "1752-12-31"], MALFORMED
        ),
        **dict.fromkeys(
            ["2017-02-01\n", "2017-02-01 24:00:00", "2017-02-01 10:00"], MALFORMED
        ),
        **dict.fromkeys(
            ["2017-02-01  10:00:00", "2017-02-01T10:00:00Z", "01/02/2017"], MALFORMED
        ),
    },
    Text(2): {"": "", " a   ": " a", "😀😀": "😀😀", "ab\t": TOO_LONG, "  a": TOO_LONG},
    Code(2): {"2a ": "2A", "é": "É", "ßa": "SSA", "abc": TOO_LONG},
    MONEY: {
        **{"£ 1,2,50.5 ": Decimal("1250.5"), "": 0, "£": 0, " -": 0, "-£3": -3},
        **{
            "0.00005": Decimal("0.0001"),
            "-0.00005": Decimal("-0.0001"),
            "0.00004" + "9" * 60: 0,
        },
        **{"0" * 60 + "1": 1, "9" * 15 + ".9999": Decimal("9" * 15 + ".9999")},
        **dict.fromkeys(
            ["9" * 15 + ".99995", "9" * 60, ".5", "5.", "1e3", "$5", "-\n"], MALFORMED
        ),
    },
    PERCENT: {
        **{"30%": 0.3, " 62.5 % ": 0.625, "-45": -0.45},
        **dict.fromkeys(["", "-", "%", "NaN", "1e2", "5d"], MALFORMED),
    },
}


def read(spark, declared_type, texts):
    """Map each input string to its parsed value, or to its violation name if rejected."""
    raw_df = create_small_dataframe(
        spark, zip(texts, texts), "text string, value string"
    )
    return {
        row.text: row.violations[0].violation if row.rejected else row.value
        for row in validate_rows(raw_df, [Field("value", declared_type)]).collect()
    }


@pytest.mark.parametrize("declared", EXAMPLES, ids=repr)
def test_examples_parse_as_expected(spark, declared):
    expected = EXAMPLES[declared] | {None: None}
    assert read(spark, declared, list(expected)) == expected


def reference_parse_integer(text, declared_type):
    text = text.strip(" ")
    if text in ("", "-"):
        return 0
    if not re.fullmatch("[+-]?[0-9]+", text):
        return MALFORMED
    return (
        int(text)
        if declared_type.lowest <= int(text) <= declared_type.highest
        else OUT_OF_RANGE
    )


@pytest.mark.parametrize("declared", [TINYINT, SMALLINT, ID], ids=repr)
@settings(max_examples=4, deadline=None, database=None)
@given(
    noise=st.lists(st.text("0123456789 +-;.\t", max_size=7), min_size=80, max_size=80)
)
def test_integer_parsing_matches_python_reference(spark, declared, noise):
    offsets = [digit * 10**power for digit in range(-9, 10) for power in range(20)]
    bounds = (declared.lowest, declared.highest)
    texts = noise + [str(bound + offset) for bound in bounds for offset in offsets]
    assert read(spark, declared, texts) == {
        t: reference_parse_integer(t, declared) for t in texts
    }


def test_integer_parsing_matches_reference_for_strings_up_to_two_characters(spark):
    characters = ["", "é", *map(chr, range(128))]
    texts = list({first + second for first in characters for second in characters})
    assert read(spark, TINYINT, texts) == {
        text: reference_parse_integer(text, TINYINT) for text in texts
    }


def reference_parse_timestamp(text):
    text = text.strip(" ")
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d:\d\d)?", text, re.ASCII):
        return MALFORMED
    try:
        return datetime.fromisoformat(text) if text >= "1753" else MALFORMED
    except ValueError:
        return MALFORMED


def test_timestamp_parsing_matches_reference_with_up_to_two_substitutions(spark):
    texts = {
        "2016-02-29",
        "1753-01-01",
        "2017-1-01 ",
        "2017-1-1 1",
        "2017-12-31 23:59:59",
    }
    for _ in range(2):
        texts |= {
            text[:index] + replacement + text[index + 1 :]
            for text in texts
            for index in range(len(text))
            for replacement in "049-+ T:\t\x7f"
        }
    assert read(spark, TIME, list(texts)) == {
        text: reference_parse_timestamp(text) for text in texts
    }


def test_violation_in_one_column_does_not_mask_another(spark):
    rows = [
        make_episode(sex=None, epitype="1;1"),
        make_episode(epiorder=None, epidur="1;1"),
    ]
    typed_df = conform_episodes(make_dataframe(spark, "staged_episodes", rows))
    assert values(typed_df, "rejected") == [(True,)] * 2


def test_rejected_row_retains_raw_values_and_all_violations(spark):
    raw_df = make_dataframe(
        spark,
        "staged_episodes",
        [make_episode(1), make_episode(2, epiend=None, sex=256)],
    )
    valid_df, invalid_df = enforce_contract(raw_df, EPISODE_FIELDS, "quarantine")
    assert values(valid_df, "hesid") == [(1,)]
    (row,) = invalid_df.collect()
    assert row.raw.asDict() == make_episode(2, epiend=None, sex=256)
    assert row.violations == [("epiend", "missing", None), ("sex", OUT_OF_RANGE, "256")]


def test_raise_policy_fails_eagerly(spark):
    raw_df = make_dataframe(
        spark, "staged_episodes", [make_episode(1), make_episode(2, hrgcode="A" * 7)]
    )
    assert (
        enforce_contract(raw_df.filter("hesid = 1"), EPISODE_FIELDS).valid.count() == 1
    )
    with pytest.raises(InvalidRowsError, match="hrgcode is too_long"):
        enforce_contract(raw_df, EPISODE_FIELDS)
    with pytest.raises(ValueError, match="on_invalid"):
        enforce_contract(raw_df, EPISODE_FIELDS, "ignore")


def test_timestamps_support_custom_date_format(spark):
    dates = dict.fromkeys(
        ["epistart", "epiend", "dob", "admidate", "elecdate"], "15/10/2017"
    )
    rows = [
        make_episode(1, **dates),
        make_episode(2, **dates | {"dob": "31/02/2017"}),
        make_episode(3),
    ]
    typed_df = conform_episodes(
        make_dataframe(spark, "staged_episodes", rows), date_format="dd/MM/yyyy"
    )
    assert values(typed_df.filter("NOT rejected"), "hesid", "epiend") == [
        (1, datetime(2017, 10, 15))
    ]


def test_conform_leaves_already_typed_columns_unchanged(spark):
    typed_df = conform_episodes(
        make_dataframe(spark, "staged_episodes", [make_episode()])
    )
    assert conform_episodes(typed_df.drop("rejected")).collect() == typed_df.collect()
