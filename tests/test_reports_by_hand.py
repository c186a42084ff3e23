"""Report tests on small sets of synthetic stays, checked against hand-calculated values."""

import logging
from datetime import date, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.builders import make_episode, make_sheet_row, write_staging_tables
from tests.comparing import values
from wardledger.catalog import JOBS

EMERGENCY = {"admimeth": "21"}


def date_at_offset(days):
    return date(2017, 6, 1) + timedelta(days)


def make_stay(hesid, spell, admission_day, discharge_day, **overrides):
    dates = {
        "admidate": date_at_offset(admission_day),
        "epistart": date_at_offset(admission_day),
        "epiend": date_at_offset(discharge_day),
    }
    return make_episode(hesid, spell, **dates | overrides)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, episodes, *columns, **tables):
        source = write_staging_tables(tmp_path, staged_episodes=episodes, **tables)
        return values(JOBS[name](spark, source), *columns)

    return run_report


def test_readmission_is_first_emergency_within_thirty_days(report):
    stays = [make_stay(hesid, 1, 0, 2) for hesid in (1, 2, 3, 4)]
    stays += [
        make_stay(1, 2, 32, 33, **EMERGENCY),
        make_stay(2, 2, 33, 34, **EMERGENCY),
    ]
    stays += [
        make_stay(3, 2, 3, 3),
        make_stay(3, 3, 5, 50, **EMERGENCY),
        make_stay(3, 4, 9, 50, **EMERGENCY),
    ]
    stays += [make_stay(4, 2, 1, 40, **EMERGENCY), make_stay(4, 3, 2, 2, **EMERGENCY)]
    columns = ("hesid", "spell", "readmission_spell", "gap_days")
    rows = report("emergency_readmissions", stays, *columns)
    assert len(rows) == len(stays)
    expected_readmissions = [(1, 1, 2, 30), (3, 1, 3, 3), (3, 2, 3, 2), (4, 1, 3, 0)]
    assert [row for row in rows if row[2]] == expected_readmissions


def test_stays_overlap_only_if_they_share_a_night(report):
    stays = [
        make_stay(1, 1, 0, 10),
        make_stay(1, 2, 2, 5),
        make_stay(1, 3, 4, 6),
        make_stay(1, 4, 10, 12),
    ]
    stays += [make_stay(1, 5, 3, 3), make_stay(2, 1, 0, 10)]
    rows = report("overlapping_stays", stays, "spell", "other_stays", "shared_nights")
    assert rows == [(1, 2, 4), (2, 2, 3), (3, 2, 2)]


def test_care_periods_split_on_full_day_gap(report):
    stays = [
        make_stay(1, 1, 0, 5),
        make_stay(1, 2, 1, 2),
        make_stay(1, 3, 6, 7),
        make_stay(1, 4, 9, 10),
    ]
    periods = [
        (1, date_at_offset(0), date_at_offset(7), 3, 1500),
        (1, date_at_offset(9), date_at_offset(10), 1, 500),
    ]
    assert report("continuous_care_periods", stays) == periods


def test_income_accrual_is_prorated_by_night(report):
    assert report(
        "monthly_income_accrual", [make_stay(1, 1, 27, 31), make_stay(2, 1, 30, 30)]
    ) == [
        (date(2017, 6, 1), "ord-elective", 1, 3, 375),
        (date(2017, 7, 1), "ord-elective", 1, 1, 125),
        (date(2017, 7, 1), "outpatient", 1, 0, 120),
    ]


def test_trim_point_is_upper_quartile_plus_one_and_a_half_iqr(report):
    stays = [
        make_stay(n, 1, 0, nights)
        for n, nights in enumerate([0, 1, 2, 3, 4, 5, 5, 10, 14])
    ]
    assert report("recompute_trim_points", stays) == [
        ("AA01A", "planned", 8, 2, 4, 5, 10, 1, 4)
    ]


def test_payment_outlier_exceeds_twice_the_median(report):
    stays = [
        make_stay(n, 1, 0, nights, **EMERGENCY)
        for n, nights in enumerate([2, 2, 2, 15, 16])
    ]
    columns = ("hesid", "final_payment", "peer_rows", "peer_median", "share_below")
    assert report("payment_outliers", stays, *columns) == [(4, 2200, 5, 1000, 0.8)]


def test_audit_samples_one_percent_per_stratum_rounded_up(report):
    stays = [make_stay(hesid, 1, 0, 2) for hesid in range(101)] + [
        make_stay(500, 1, 0, 2, **EMERGENCY)
    ]
    sampled_ids = sorted(
        range(101), key=lambda n: sha256(f"audit|{n}|1|AA01A".encode()).digest()
    )[:2]
    rows = report("stratified_audit_sample", stays, "hesid", "stratum_size", "weight")
    assert rows == [*((hesid, 101, 50.5) for hesid in sorted(sampled_ids)), (500, 1, 1)]


def test_monetary_unit_sampling_is_proportional_to_payment(report):
    # Sampling points are 2.5, 7.5, etc. The first falls exactly on a stay's running total.
    prices = ["2.5", "4", "0", "243.5", "750"]
    sheet = [make_sheet_row(f"C{n}", combined=price) for n, price in enumerate(prices)]
    stays = [make_stay(n, 1, 0, 2, hrgcode=f"C{n}") for n in range(len(prices))]
    columns = ("hesid", "running_total", "hits")
    rows = report("monetary_unit_sample", stays, *columns, price_sheet_1718=sheet)
    assert rows == [(0, 2.5, 1), (3, 250, 49), (4, 1000, 150)]


def test_distinct_patients_sharing_placeholder_id_are_not_duplicates(report):
    stays = [
        make_stay(9, spell, 0, 0, dob=f"197{spell}-01-01") for spell in range(1, 7)
    ]
    stays += [
        make_stay(9, 7, 0, 0, dob="1971-01-01", sex=2),
        make_stay(9, 8, 0, 0, dob="1973-01-01"),
    ]
    stays += [
        make_stay(1, 1, 0, 0),
        make_stay(1, 2, 0, 0, dob="1977-01-10"),
        make_stay(1, 3, 0, 1),
    ]
    rows = report("duplicate_stays", stays, "hesid", "spell", "duplicate_of")
    assert rows == [(1, 2, 1), (9, 8, 3)]


def test_episode_shares_sum_exactly_to_spell_payment(report):
    three_way_split = [make_stay(1, 1, n, n + 1, epiorder=n + 1) for n in range(3)] * 2
    two_way_split = [
        make_stay(2, 1, 0, 1, hrgcode="REFUND"),
        make_stay(2, 1, 1, 1, hrgcode="REFUND", epiorder=2),
    ]
    sheet = [make_sheet_row(), make_sheet_row("REFUND", combined="-0.0001")]
    columns = ("hesid", "epiorder", "episode_payment")
    rows = report(
        "attribute_episode_payments",
        three_way_split + two_way_split,
        *columns,
        price_sheet_1718=sheet,
    )
    expected_shares = ["166.6667", "166.6666", "166.6667", "-0.0001", "0"]
    assert [row[2] for row in rows] == [Decimal(share) for share in expected_shares]


def test_release_is_generalised_to_k_anonymity_of_five(report, caplog):
    stays = [make_stay(n, 1, 0, 2) for n in range(5)]
    stays += [make_stay(10 + n, 1, 0, 2, admiage=65 + n) for n in range(5)]
    stays += [make_stay(20 + n, 1, 31 * n, 31 * n + 2, admiage=41) for n in range(5)]
    stays += [make_stay(30, spell, 400, 402) for spell in range(6)]
    with caplog.at_level(logging.INFO, "wardledger"):
        rows = report("release_pseudonymised_payments", stays)
    expected_labels = [
        (1, "40", "2017-06"),
        (2, "65-84", "2017-06"),
        (3, "all", "2017"),
    ]
    assert sorted(row[1:4] for row in rows) == sorted(expected_labels * 5)
    assert sha256(b"release|10").hexdigest() in {row[0] for row in rows}
    assert "left 6 paid rows out" in caplog.text
