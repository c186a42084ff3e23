"""Patient timelines: readmissions, prior history, transitions, overlaps and care periods.

Comparisons use dates and ignore the time of day. One patient id can have a large share of all
stays, so these operators avoid self-joining a patient's stays or sorting them in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    when,
)

from wardledger.functions.categories import is_emergency
from wardledger.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    scan_groups,
)
from wardledger.operators.skew import lookup_join
from wardledger.schemas import STAY_KEY
from wardledger.session import materialize

STAY_ORDER = ("admission_date", "discharge_date", "spell")
READMISSION_DAYS = 30
TRANSITION_DAYS = 90


def get_dated_stays(stays: DataFrame) -> DataFrame:
    """Keep stays with a non-negative length, and add their admission and discharge dates."""
    return stays.filter("speldur >= 0").selectExpr(
        "*", "date(spelstart) AS admission_date", "date(spelend) AS discharge_date"
    )


def build_stay_events(stays: DataFrame) -> DataFrame:
    """Unpivot dated stays into admission and discharge events with ``day`` and ``is_admission``."""
    unpivot_sql = (
        "stack(2, admission_date, true, discharge_date, false) AS (day, is_admission)"
    )
    return stays.selectExpr("*", unpivot_sql)


def with_readmissions(stays: DataFrame) -> DataFrame:
    """Add the first emergency readmission within 30 days of discharge, and the gap in days.

    Emergency admissions and all discharges form one timeline per patient, and each discharge is
    matched to the next admission. Ties within a day are broken by the stay's other date and spell
    number, so a same-day stay matches only later stays, while a longer one can match any that day.
    """
    events = (
        build_stay_events(stays)
        .filter(is_emergency() | ~col("is_admission"))
        .selectExpr(
            "*",
            "if(is_admission, discharge_date, admission_date) AS other_end",
            "NOT is_admission AS is_discharge",
        )
    )
    scanned = scan_groups(
        events,
        ["hesid"],
        ["day", "other_end", "spell", "is_discharge"],
        next=NextValue("if(is_admission, struct(day, spell), NULL)"),
    )
    is_readmission = f"datediff(next.day, day) <= {READMISSION_DAYS}"
    return scanned.filter("is_discharge").selectExpr(
        *stays.columns,
        f"if({is_readmission}, next.spell, NULL) AS readmission_spell",
        f"if({is_readmission}, datediff(next.day, day), NULL) AS gap_days",
    )


def with_history(stays: DataFrame) -> DataFrame:
    """Add the count and recency of stays and emergencies that ended before the admission date."""
    events = build_stay_events(stays).withColumns(
        {
            "is_discharge": ~col("is_admission"),
            "ends_emergency": ~col("is_admission") & is_emergency(),
        }
    )
    scanned = scan_groups(
        events,
        ["hesid"],
        ["day", "is_discharge", "spell"],
        earlier_stays=RunningSum("int(is_discharge)"),
        earlier_emergencies=RunningSum("int(ends_emergency)"),
        last_stay=PreviousValue("if(is_discharge, day, NULL)"),
        last_emergency=PreviousValue("if(ends_emergency, day, NULL)"),
    )
    return scanned.filter("is_admission").selectExpr(
        *stays.columns,
        "earlier_stays",
        "earlier_emergencies",
        "datediff(day, last_stay) AS days_since_stay",
        "datediff(day, last_emergency) AS days_since_emergency",
    )


def with_next_code(stays: DataFrame) -> DataFrame:
    """Add the next stay's ``code`` as ``to_code``, if it begins 0 to 90 days after discharge."""
    scanned = scan_groups(
        stays, ["hesid"], STAY_ORDER, next=NextValue("struct(admission_date, code)")
    )
    gap = "datediff(next.admission_date, discharge_date)"
    is_transition = f"{gap} BETWEEN 0 AND {TRANSITION_DAYS}"
    return scanned.selectExpr(
        *stays.columns,
        f"if({is_transition}, next.code, NULL) AS to_code",
        f"if({is_transition}, {gap}, NULL) AS gap_days",
    )


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return each patient's overlapping stays, with counts of the other stays and shared nights.

    Both counts are differences between running totals at discharge and admission. The totals are
    aggregated per patient and day, so window size is bounded by the number of calendar days.
    """
    stay_columns = (*STAY_KEY, "admission_date", "discharge_date")
    events = build_stay_events(
        materialize(stays.filter("speldur > 0").select(*stay_columns))
    )
    window = Window.partitionBy("hesid").orderBy("day")
    overlap_nights = when(
        lag("open").over(window) > 1, datediff("day", lag("day").over(window))
    )
    running_totals = (
        events.groupBy("hesid", "day")
        .agg(
            expr("count_if(is_admission) AS begin"),
            expr("count_if(NOT is_admission) AS end"),
        )
        .withColumns(
            {"begun": F.sum("begin").over(window), "ended": F.sum("end").over(window)}
        )
        .withColumn("open", expr("begun - ended"))
        .withColumn("newly_shared", coalesce(overlap_nights, lit(0)))
        .withColumns(
            {
                "shared": F.sum("newly_shared").over(window),
                "most_open": F.max("open").over(Window.partitionBy("hesid")),
            }
        )
        .filter("most_open > 1")
        .selectExpr("hesid", "day", "begun - begin AS begun_before", "ended", "shared")
    )
    return (
        lookup_join(events, materialize(running_totals), ["hesid", "day"])
        .groupBy(*stay_columns)
        .agg(
            expr("sum(if(is_admission, -ended, begun_before)) - 1 AS other_stays"),
            expr("int(sum(if(is_admission, -shared, shared))) AS shared_nights"),
        )
        .filter("other_stays > 0")
    )


def build_care_periods(stays: DataFrame) -> DataFrame:
    """Merge priced stays into care periods, starting a new period after a gap of more than a day.

    Stays with the same admission date always share a period, so they are aggregated first and the
    window holds one row per patient and day.
    """
    window = Window.partitionBy("hesid").orderBy("admission_date")
    max_prior_end = F.max("period_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stays.groupBy("hesid", "admission_date")
        .agg(
            F.max("discharge_date").alias("period_end"),
            count("*").alias("stays"),
            F.sum("total_payment").alias("total_payment"),
        )
        .withColumn("after_break", datediff("admission_date", max_prior_end) > 1)
        .withColumn("period", count_if("after_break").over(window))
        .groupBy("hesid", "period")
        .agg(
            F.min("admission_date").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.sum("stays").alias("stays"),
            F.sum("total_payment").alias("total_payment"),
        )
        .drop("period")
    )
