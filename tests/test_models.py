"""Model tests based on holdout accuracy, brute-force references and synthetic cases."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward import stage_edge_case_tables
from tests.builders import (
    append_staged_file,
    make_episode,
    make_sheet_row,
    write_staging_tables,
)
from tests.comparing import DuckDBReference, run_jobs, values
from wardledger import cross_checks
from wardledger.catalog import JOBS
from wardledger.errors import ConvergenceWarning

JOBS_WITHOUT_CROSS_CHECKS = [name for name in JOBS if name not in cross_checks.names()]

# Per job: the required SQL statement and a query for the deterministic part of the result.
DETERMINISTIC_CHECKS = {
    "approx_distinct_patients": (
        "exact_distinct_patients",
        "SELECT * EXCLUDE (patients) FROM exact_distinct_patients",
    ),
    "predict_long_stay": (
        "paid_spells",
        """SELECT hesid, spell, hrgcode, max(excess_days) > 0 AS is_long_stay
           FROM paid_spells WHERE tariff_year = 2018 GROUP BY ALL""",
    ),
    "predict_readmission": (
        "emergency_readmissions",
        """SELECT hesid, spell, gap_days IS NOT NULL AS was_readmitted FROM emergency_readmissions
           WHERE discharge_date BETWEEN '2018-04-01' AND '2019-03-31'""",
    ),
    "estimate_uncoded_payment": (
        "stay_payments",
        """SELECT hesid, spell, paid AS actual_payment FROM stay_payments
           WHERE discharge_year = 2018""",
    ),
    "suggest_hrg": (
        "stay_payments",
        """SELECT hesid, spell, if(count(*) = 1, min(listed), NULL) AS recorded_code
           FROM distinct_spells
           LEFT JOIN (SELECT DISTINCT hrgcode AS listed FROM load_tariff_history)
               ON hrgcode = listed
           WHERE spelend >= '2018-04-01' GROUP BY ALL""",
    ),
    "patient_segments": (
        "stay_payments",
        """SELECT hesid, count(*) AS stays, sum(greatest(speldur, 0)) AS bed_days,
                  count(*) FILTER (admission_group = 'emergency') AS emergency_stays,
                  coalesce(sum(paid), 0) AS total_payment
           FROM stay_payments WHERE discharge_year IN (2017, 2018) GROUP BY ALL""",
    ),
    "forecast_weekly_payments": (
        "year_to_date_payments",
        """SELECT category, date_trunc('week', discharge_date)::DATE AS week_start,
                  sum(day_total) AS actual_total
           FROM year_to_date_payments WHERE discharge_date >= '2018-12-31' GROUP BY ALL""",
    ),
}


class JobResults:
    def __init__(self, spark, folder):
        self.jobs = run_jobs(spark, folder, JOBS_WITHOUT_CROSS_CHECKS)
        self.database = DuckDBReference(folder)

    def of(self, name):
        return pd.DataFrame(self.jobs[name].result())

    def sql(self, name, query=None):
        return pd.DataFrame(self.database.rows(name, query))


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return JobResults(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def awkward(crowded_spark, tmp_path_factory):
    return JobResults(
        crowded_spark, stage_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def untrained(spark, tmp_path_factory):
    only_stay = make_episode(
        admidate="2019-02-01", epiend="2019-02-03", diag_01=None, classpat=None
    )
    return JobResults(
        spark,
        write_staging_tables(
            tmp_path_factory.mktemp("untrained"), staged_episodes=[only_stay]
        ),
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return JobResults(spark, write_staging_tables(tmp_path_factory.mktemp("empty")))


def area_under_curve(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def test_risk_models_meet_auc_thresholds_on_holdout_year(sample):
    long_stays = sample.of("predict_long_stay")
    readmissions = sample.of("predict_readmission")
    assert area_under_curve(long_stays.is_long_stay, long_stays.risk) > 0.75
    assert area_under_curve(readmissions.was_readmitted, readmissions.risk) > 0.7


def test_suggested_codes_meet_accuracy_threshold(sample):
    stays = sample.of("suggest_hrg").dropna()
    assert (stays.suggested_code == stays.recorded_code).mean() > 0.4


def test_segments_have_low_within_cluster_variance(sample):
    patients = sample.of("patient_segments")
    features = np.log1p(
        patients.drop(columns=["hesid", "segment"]).astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(patients.segment).transform("mean")
    assert set(patients.segment) == set(range(6))
    assert (residuals**2).to_numpy().sum() < 0.35 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [2, 3, 6])
def test_few_distinct_profiles_yield_one_segment_each(spark, tmp_path, kinds):
    end_dates = [
        "2017-06-02",
        "2018-06-01",
        "2018-06-02",
        "2018-06-03",
        "2018-06-04",
        "2018-06-05",
    ]
    source = write_staging_tables(
        tmp_path,
        staged_episodes=[
            make_episode(n, epiend=end_dates[n % kinds]) for n in range(9)
        ],
    )
    pairs = set(values(JOBS["patient_segments"](spark, source), "segment", "bed_days"))
    assert sorted(segment for segment, _ in pairs) == list(range(kinds))


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_patient_counts_are_within_tolerance(request, data):
    results = request.getfixturevalue(data)
    counts = results.of("approx_distinct_patients").merge(
        results.sql("exact_distinct_patients")
    )
    assert (
        (counts.patients_estimate - counts.patients).abs() <= 1 + 0.03 * counts.patients
    ).all()


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_regression_matches_ordinary_least_squares(request, data):
    results = request.getfixturevalue(data)
    stays = results.sql("stay_list").query("speldur >= 0 and 0 <= admiage <= 120")
    group_flags = [stays.admission_group == group for group in ("emergency", "planned")]
    is_weekend = [day.weekday() >= 5 for day in stays.admission_date]
    features = np.column_stack(
        [np.ones(len(stays)), stays.admiage / 10, *group_flags, is_weekend]
    )
    log_lengths = np.log1p(stays.speldur)
    coefficients, (rss,), *_ = np.linalg.lstsq(features, log_lengths)
    fit = results.of("stay_length_drivers")
    assert list(fit.coefficient) == pytest.approx(coefficients)
    assert fit.r_squared[0] == pytest.approx(
        1 - rss / log_lengths.var(ddof=0) / len(stays)
    )
    assert fit.stays[0] == len(stays)


@pytest.mark.parametrize("data", ["untrained", "empty"])
def test_insufficient_data_yields_no_findings(request, data):
    results = request.getfixturevalue(data)
    assert list(results.of("stay_length_drivers").coefficient) == [None] * 5
    assert results.of("probable_patient_matches").empty
    assert all(
        row["score"] is None for row in results.jobs["unusual_coding_scores"].result()
    )
    assert len(results.of("expected_pathway_payment")) == (data == "untrained")


def test_expensive_outlier_code_has_highest_anomaly_score(spark, tmp_path):
    episodes = [make_episode(hesid) for hesid in range(30)] + [
        make_episode(99, hrgcode="DEAR")
    ]
    sheet = [make_sheet_row(), make_sheet_row("DEAR", combined="5000")]
    source = write_staging_tables(
        tmp_path, staged_episodes=episodes, price_sheet_1718=sheet
    )
    *inliers, outlier = values(
        JOBS["unusual_coding_scores"](spark, source), "score", "typical_price"
    )
    assert outlier == pytest.approx((np.log(10) / 0.1, 500))
    assert all(score < 0 for score, _ in inliers)


def test_later_diagnosis_can_justify_expensive_code(spark, tmp_path):
    episodes = [make_episode(hesid) for hesid in range(30)]
    episodes += [
        make_episode(hesid, hrgcode="DEAR", diag_01="Z99") for hesid in range(30, 60)
    ]
    episodes += [
        make_episode(97, hrgcode="FREE"),
        *(make_episode(n, hrgcode="DEAR") for n in (98, 99)),
    ]
    episodes += [make_episode(99, epiorder=2, hrgcode="DEAR", diag_01="z99")]
    sheet = [
        make_sheet_row(),
        make_sheet_row("DEAR", combined="5000"),
        make_sheet_row("FREE", combined="0"),
    ]
    source = write_staging_tables(
        tmp_path, staged_episodes=episodes, price_sheet_1718=sheet
    )
    scores = values(
        JOBS["unusual_coding_scores"](spark, source), "hesid", "diagnosis", "score"
    )
    zero_priced, unexplained, justified = scores[-3:]
    assert zero_priced == (97, "X01", None) and unexplained[2] > 5
    assert justified == (99, "Z99", pytest.approx(0, abs=1e-6))


def test_fit_warns_if_not_converged_within_max_steps(spark, data_dir):
    for name in ("patient_segments", "predict_long_stay", "probable_patient_matches"):
        with pytest.warns(ConvergenceWarning):
            JOBS[name](spark, str(data_dir / "sf0.001"), max_steps=1)


def test_linkage_matches_duplicates_with_typos_but_not_id_collisions(spark, tmp_path):
    rng = random.Random(2)
    episodes = []
    expected_matches = []
    for hesid in range(1, 300):
        dob = date(1930, 1, 1) + timedelta(97 * hesid)
        patient = {
            "dob": dob,
            "sex": rng.choice("12"),
            "ethnos": rng.choice("ABCDEFGH"),
        }
        if hesid <= 100:
            mistyped = {"dob": dob.replace(year=dob.year - 4)} if hesid % 5 == 0 else {}
            episodes.append(
                make_episode(1000 + hesid, natno=hesid, **patient | mistyped)
            )
            expected_matches.append((1000 + hesid, hesid))
            if hesid % 10 == 1:
                # Only a minority of this duplicate patient's episodes have the shared natno.
                episodes += [
                    make_episode(1000 + hesid, spell, **patient) for spell in (2, 3)
                ]
        elif hesid <= 200:
            patient |= {"natno": 0, "natno_check": "N"}
        else:
            patient |= {"lopatid": 5000 + hesid // 2}
        episodes.append(make_episode(hesid, **patient))
    matches = JOBS["probable_patient_matches"](
        spark, write_staging_tables(tmp_path, staged_episodes=episodes)
    )
    assert values(matches, "hesid", "matched_hesid") == expected_matches


def test_scoring_period_does_not_leak_into_training(spark, tmp_path):
    names = [
        "predict_long_stay",
        "predict_readmission",
        "estimate_uncoded_payment",
        "suggest_hrg",
    ]
    names.append("forecast_weekly_payments")
    source = stage_edge_case_tables(tmp_path)
    before = run_jobs(spark, source, names)
    long_stay = {"admidate": "2018-12-01", "epiend": "2019-02-01", "hrgcode": "FF06F"}
    append_staged_file(
        source,
        "staged_episodes",
        [make_episode(1000 + n, **long_stay) for n in range(200)],
    )
    after = run_jobs(spark, source, names)
    for name in names:
        old, new = (pd.DataFrame(results[name].result()) for results in (before, after))
        new = new[new.hesid < 1000] if "hesid" in new else new
        assert sorted(new.iloc[:, -1]) == pytest.approx(sorted(old.iloc[:, -1]))
