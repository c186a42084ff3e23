"""Tariff calendar helpers. A tariff year begins on 1 April and is identified by its start year.

Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    expr,
    lit,
    substring,
    trunc,
)

# The years of the two staged price sheets, which the period reports cover.
BASE_YEAR, LATEST_YEAR = 2017, 2018
FIRST_DAY = date(BASE_YEAR, 4, 1)
LAST_DAY = date(LATEST_YEAR + 1, 3, 31)


def tariff_year(date_col: Column | str) -> Column:
    """Return the tariff year of a date or timestamp."""
    return F.year(add_months(date_col, -3))


def tariff_year_start(year: Column) -> Column:
    """Return the start timestamp of a tariff year, or null if the year is invalid."""
    return concat(year.cast("string"), lit("-04-01")).try_cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def period_labels(month_col: str) -> Column:
    """Return a month's reporting period labels: ``yyyy-MM``, its tariff year and ``all``."""
    return array(
        substring(col(month_col).cast("string"), 1, 7),
        tariff_year(month_col).cast("string"),
        lit("all"),
    )


def age_on(as_of_date: str, birth_date: str) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    return expr(
        f"year({as_of_date}) - year({birth_date})"
        f" - int(month({as_of_date}) * 100 + day({as_of_date}) < month({birth_date}) * 100 + day({birth_date}))"
    )


def date_range(
    spark: SparkSession, column_name: str, start: date, end: date, step: str = "1 day"
) -> DataFrame:
    """Build a date spine from ``start`` to ``end`` inclusive, so reports can show empty periods."""
    dates = f"sequence(DATE '{start}', DATE '{end}', INTERVAL {step})"
    return spark.sql(f"SELECT explode({dates}) AS {column_name}")


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the ``start`` month through the ``end`` month."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]
