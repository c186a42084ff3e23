"""Linear regression on the drivers of length of stay."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, weekday

from wardledger.functions.categories import admission_group
from wardledger.plans import views
from wardledger.reports.stay_lengths import PLAUSIBLE_STAY
from wardledger.session import create_small_dataframe

TERMS = ("intercept", "age_decades", "emergency", "planned", "weekend")


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations given as an augmented matrix. Return None if the system is singular.

    The arithmetic is exact, so the singularity check needs no tolerance.
    """
    for i in range(len(equations)):
        if equations[i][i] == 0:
            return None
        pivot_row = [value / equations[i][i] for value in equations[i]]
        equations = [
            [a - row[i] * b for a, b in zip(row, pivot_row)] for row in equations
        ]
        equations[i] = pivot_row
    return [row[-1] for row in equations]


def _build_design_row(age: int, group: str, is_weekend: bool) -> Sequence[Fraction]:
    values = (
        1,
        Fraction(age, 10),
        group == "emergency",
        group == "planned",
        is_weekend,
    )
    return [Fraction(value) for value in values]


def stay_length_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Fit an OLS regression of ``ln(1 + days)`` on age, admission group and weekend admission.

    Spark aggregates the stays to sufficient statistics per age, admission group and weekend flag,
    so at most 726 rows are collected to the driver.
    """
    group_stats = (
        views.load_clean_stays(spark, source)
        .filter(PLAUSIBLE_STAY)
        .groupBy("admiage", admission_group(), weekday("spelstart") >= 5)
        .agg(
            count("*").alias("stays"),
            expr("sum(log1p(speldur)) AS lengths"),
            expr("sum(pow(log1p(speldur), 2)) AS squares"),
            F.min("speldur").alias("shortest"),
            F.max("speldur").alias("longest"),
        )
        .collect()
    )
    equations = [[Fraction(0)] * (len(TERMS) + 1) for _ in TERMS]
    for group in group_stats:
        terms = _build_design_row(*group[:3])
        sums = [*(term * group.stays for term in terms), Fraction(group.lengths)]
        for i, term in enumerate(terms):
            equations[i] = [acc + term * x for acc, x in zip(equations[i], sums)]

    stay_count = sum(group.stays for group in group_stats)
    solution, r_squared = _solve_normal_equations(equations), None
    if solution and min(group.shortest for group in group_stats) < max(
        group.longest for group in group_stats
    ):
        mean_correction = equations[0][-1] ** 2 / stay_count
        explained_ss = (
            sum(value * row[-1] for value, row in zip(solution, equations))
            - mean_correction
        )
        r_squared = float(
            explained_ss
            / (sum(Fraction(group.squares) for group in group_stats) - mean_correction)
        )
    coefficients = map(float, solution) if solution else [None] * len(TERMS)
    return create_small_dataframe(
        spark,
        [
            (term, value, stay_count, r_squared)
            for term, value in zip(TERMS, coefficients)
        ],
        "term string, coefficient double, stays bigint, r_squared double",
    )
