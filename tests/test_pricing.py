"""Pricing tests against hand-calculated payments. All patients and prices are synthetic."""

import itertools
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tests.builders import make_episode, make_dataframe, make_sheet_row
from tests.comparing import values
from wardledger.operators import pricing
from wardledger.operators.conform import conform_episodes
from wardledger.operators.spells import build_spells
from wardledger.operators.tariffs import build_tariff_history
from wardledger.rules import AS_WRITTEN, CORRECTED
from wardledger.session import create_small_dataframe

SPLIT_PRICE_FIELDS = {
    "outpatient": "-",
    "combined": "-",
    "elective_trim": "3",
    "nonelective_trim": "6",
}
SPLIT_PRICE_FIELDS |= {
    "hrg": "BB02B",
    "ssem_flag": "No",
    "ssem_pct": "-",
    "ssem_price": "-",
}
SHEETS = {
    2017: [
        make_sheet_row(),
        make_sheet_row(
            **SPLIT_PRICE_FIELDS,
            daycase="400",
            elective="900",
            nonelective="1500",
            per_day="150.50",
        ),
        make_sheet_row("NOTRIM", elective_trim=None),
        make_sheet_row("NORATE", per_day=None),
        make_sheet_row("NOCOMB", combined=None, elective="900"),
        make_sheet_row("NOFLAG", ssem_flag=None),
        make_sheet_row("DASHED", nonelective="-"),
        make_sheet_row("HUGE", per_day="9" * 15),
        make_sheet_row("UNUSED", daycase="junk"),
        *[make_sheet_row("TWICE")] * 2,
    ],
    2018: [
        make_sheet_row(
            outpatient="-",
            combined="520",
            nonelective="1,040",
            per_day="210",
            ssem_price="312",
        ),
        make_sheet_row(
            **SPLIT_PRICE_FIELDS,
            daycase="410",
            elective="930",
            nonelective="1550",
            per_day="155",
        ),
    ],
}


def make_stay(days=0, method="11", code="AA01A", **overrides):
    return {
        "epiend": f"2017-06-{1 + days:02d}",
        "admimeth": method,
        "hrgcode": code,
    } | overrides


def make_dated_stay(start, end, **overrides):
    return make_stay(admidate=start, epiend=end, **overrides)


# Per case: the input episodes and the expected payments under the AS_WRITTEN rules.
CASES = {
    "day case at the combined price": ([make_stay(classpat=2)], [500]),
    "outpatient": ([make_stay()], [120]),
    "first null class is kept": (
        [make_stay(classpat=None), make_stay(epiorder=2, classpat=2)],
        [120],
    ),
    "exactly at the trim point": ([make_stay(5, "12")], [500]),
    "one excess day": ([make_stay(6, "13")], [700]),
    "emergency trim point": ([make_stay(12, "21")], [1400]),
    "short-stay child": ([make_stay(1, "2A", admiage=18)], [500]),
    "just too old": ([make_stay(1, "2A", admiage=19)], [1000]),
    "just too long": ([make_stay(2, "2A", admiage=18)], [1000]),
    "code without short stays": ([make_stay(1, "28", "BB02B", admiage=18)], [1500]),
    "unlisted method": ([make_stay(6, "31", "BB02B")], [Decimal("1351.5")]),
    "last second of a year": (
        [
            make_dated_stay(
                "2018-03-31", "2018-03-31 23:59:59", code="BB02B", classpat=2
            )
        ],
        [400],
    ),
    "first instant of a year": (
        [make_dated_stay("2018-04-01", "2018-04-01", code="BB02B", classpat=2)],
        [1],
    ),
    "two minutes over midnight": (
        [make_dated_stay("2017-06-01 23:59:00", "2017-06-02 00:01:00")],
        [500],
    ),
    "first method and last year": (
        [
            make_dated_stay("2018-03-25", "2018-03-28", method="21"),
            make_dated_stay("2018-03-25", "2018-04-06", epiorder=2),
        ],
        [1460],
    ),
    "tied order": ([make_stay(12), make_stay(3, "21")], [1400]),
    "two codes": (
        [make_stay(1), make_stay(4, code="BB02B", epiorder=2)],
        [500, Decimal("1050.5")],
    ),
    "last end, not the latest": ([make_stay(19), make_stay(2, epiorder=2)], [500]),
    "negative length": (
        [make_dated_stay("2017-06-05", "2017-06-01", method="21", admiage=10)],
        [500],
    ),
    "lower case": (
        [
            make_dated_stay(
                "2018-06-01", "2018-06-01", method="2b", code="aa01a ", admiage=5
            )
        ],
        [520],
    ),
    "at the moment of expiry": ([make_dated_stay("2019-03-30", "2019-04-01")], []),
    "unknown code": ([make_stay(1, code="ZZ99Z")], []),
    "leading blank": ([make_stay(1, code=" AA01A")], []),
    "repeated episode": ([make_stay(6), make_stay(6)], [700]),
    "withheld": ([make_stay(1), make_stay(6, epiorder=2, sex="n/a")], []),
    "age beyond a byte": ([make_stay(1, admiage=999)], [500]),
    "no outpatient price": ([make_stay(code="BB02B")], [None]),
    "no trim point": ([make_stay(1, code="NOTRIM")], [None]),
    "no daily rate": ([make_stay(1, code="NORATE")], [None]),
    "flat price needs no rate": ([make_stay(code="NORATE")], [120]),
    "only a dash falls back": ([make_stay(1, code="NOCOMB")], [None]),
    "no short-stay flag": ([make_stay(1, "21", "NOFLAG", admiage=5)], [1000]),
    "a dash is zero elsewhere": ([make_stay(1, "21", "DASHED")], [0]),
    "too large to store": ([make_stay(7, code="HUGE")], [None]),
    "junk in an unused cell": ([make_stay(1, code="UNUSED")], [500]),
    "code listed twice": ([make_stay(1, code="TWICE")], [500, 500]),
}
CORRECTIONS = {
    "short-stay child": [300],
    "first instant of a year": [410],
    "negative length": [300],
    "lower case": [312],
}


@pytest.mark.parametrize(
    ("rules", "changes", "partitions"),
    [(AS_WRITTEN, {}, 1), (CORRECTED, CORRECTIONS, 5)],
)
def test_payments_match_hand_calculated_values(
    either_spark, rules, changes, partitions
):
    case_names = list(CASES)
    rows = [
        make_episode(case_names.index(name), **row)
        for name, (rows, _) in CASES.items()
        for row in rows
    ]
    raw_df = make_dataframe(either_spark, "staged_episodes", rows).repartition(
        partitions
    )
    sheets = {
        year: make_dataframe(either_spark, "price_sheet_1718", rows)
        for year, rows in SHEETS.items()
    }
    priced_df = pricing.apply_tariffs(
        build_spells(conform_episodes(raw_df)),
        build_tariff_history(sheets, rules),
        rules,
    )
    payments = {name: [] for name in case_names}
    for hesid, payment in values(priced_df, "hesid", "final_payment"):
        payments[case_names[hesid]].append(payment)
    assert (
        payments == {name: expected for name, (_, expected) in CASES.items()} | changes
    )


EMERGENCY_METHODS = "21 22 23 24 25 28 2A 2B 2C 2D".split()
PLANNED_METHODS = ["11", "12", "13"]


def reference_category(method, age, patient_class, days, ssem_flag):
    if method in EMERGENCY_METHODS:
        return (
            "ssem"
            if age == 18 and days in (-1, 0, 1) and ssem_flag == "YES"
            else "non-elective"
        )
    if method not in PLANNED_METHODS:
        return "other"
    if days != 0:
        return "ord-elective"
    return "daycase" if patient_class == 2 else "outpatient"


def test_category_operator_and_sql_function_match_truth_table(spark):
    methods = [*EMERGENCY_METHODS, *PLANNED_METHODS, "26", None]
    inputs = itertools.product(
        methods, [18, 19, None], [1, 2, None], [-1, 0, 1, 2, None], ["YES", "NO", None]
    )
    schema = "admimeth string, admiage smallint, classpat smallint, speldur int, ssem_valid string"
    pricing.register_sql_functions(spark)
    unnormalised_sql = "spell_category(lower(admimeth) || ' ', admiage, classpat, speldur, lower(ssem_valid))"
    classified_df = pricing.classify_spells(
        create_small_dataframe(spark, inputs, schema)
    )
    for row in classified_df.withColumn("in_sql", expr(unnormalised_sql)).collect():
        assert row.category == row.in_sql == reference_category(*row[:5])
        assert None not in row[5:]
    assert spark.sql("SELECT spell_category(NULL, NULL, NULL, NULL, NULL)").first() == (
        "other",
    )
