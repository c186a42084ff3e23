"""Data quality reports on unparseable and inconsistent values in staged episodes."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    expr,
    inline_outer,
    lead,
)

from wardledger.functions.calendar import age_on, month_start
from wardledger.functions.parsing import SMALLINT, TINYINT
from wardledger.operators.conform import conform, validate_episodes
from wardledger.operators.skew import lookup_join
from wardledger.operators.spells import EPISODE_ORDER, summarise_stay_rejections
from wardledger.plans import views
from wardledger.schemas import EPISODE_COLUMNS, EPISODE_FIELDS, EPISODE_KEY, STAY_KEY
from wardledger.session import materialize, create_small_dataframe
from wardledger.sources.staging import Staging
from wardledger.sources.tables import Warehouse


def episode_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return every value that causes a staged episode to be rejected, so the sender can correct it."""
    validated_episodes = validate_episodes(Staging(spark, source).episodes(), STAY_KEY)
    return validated_episodes.filter("rejected").select(
        *STAY_KEY, inline_outer("violations")
    )


def withheld_stays(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine all raw rows of each stay that has a rejected episode, and return those stays.

    Rows missing a patient ID or spell number are also quarantined.
    """
    rejected_episodes = (
        views.episodes(spark, source, STAY_KEY).filter("rejected").dropna()
    )
    withheld_keys = materialize(
        rejected_episodes.selectExpr(*STAY_KEY, "true AS withheld").distinct()
    )
    # The second pass filters on the stay key alone and fully validates only the selected rows.
    raw_episodes = (
        Staging(spark, source).episodes().selectExpr(*STAY_KEY, "struct(*) AS row")
    )
    keyed_episodes = conform(
        raw_episodes, [field for field in EPISODE_FIELDS if field.name in STAY_KEY]
    )
    withheld_episodes = lookup_join(
        keyed_episodes, withheld_keys, STAY_KEY, "left"
    ).filter("withheld OR rejected")
    validated_episodes = validate_episodes(
        withheld_episodes.select("row.*", "row"), STAY_KEY
    )
    quarantine_table = Warehouse(spark, warehouse).table("withheld_episodes")
    quarantine_table.replace(
        validated_episodes.selectExpr(*STAY_KEY, "violations", "row AS raw")
    )
    return summarise_stay_rejections(quarantine_table.read())


def profile_staged_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile staged columns for nulls, unparseable values and placeholders silently coerced to 0.

    Value counts are partially aggregated before the shuffle, so each distinct value is validated once.
    """
    column_numbers_by_type = defaultdict(list)
    for column_no, field in enumerate(EPISODE_FIELDS, start=1):
        column_numbers_by_type[field.declared].append(str(column_no))
    type_conditions = {
        dtype: f"column_no IN ({', '.join(numbers)})"
        for dtype, numbers in column_numbers_by_type.items()
    }
    parseable_cases = " ".join(
        f"WHEN {type_conditions[dtype]} THEN {dtype.readable('value')}"
        for dtype in type_conditions
    )
    is_silent_zero = f"({type_conditions[TINYINT]} OR {type_conditions[SMALLINT]}) AND {SMALLINT.is_placeholder('value')}"

    stack_args = ", ".join(
        f"{column_no}, string({name})"
        for column_no, name in enumerate(EPISODE_COLUMNS, start=1)
    )
    value_counts = (
        Staging(spark, source)
        .episodes()
        .selectExpr(
            f"stack({len(EPISODE_COLUMNS)}, {stack_args}) AS (column_no, value)"
        )
        .groupBy("column_no", "value")
        .count()
    )
    column_lookup = create_small_dataframe(
        spark, enumerate(EPISODE_COLUMNS, start=1), "column_no int, column_name string"
    )
    metrics = {
        "null_values": "sum(if(value IS NULL, coalesce(count, 0), 0))",
        "unreadable_values": f"sum(if(value IS NOT NULL AND NOT CASE {parseable_cases} END, count, 0))",
        "silent_zeros": f"sum(if({is_silent_zero}, count, 0))",
        "distinct_values": "count(value)",
        "max_length": "max(length(value))",
    }
    return (
        value_counts.unionByName(column_lookup, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            F.max("column_name").alias("column_name"),
            *(expr(f"{sql} AS {name}") for name, sql in metrics.items()),
        )
        .select("column_name", "column_no", *metrics)
    )


def episode_sequence_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return clean stays with duplicate or missing episodes, order ties or non-contiguous dates."""
    grouped_episodes = views.episodes(spark, source, EPISODE_COLUMNS).groupBy(
        *EPISODE_COLUMNS, "rejected"
    )
    episode_stats = (
        grouped_episodes.count()
        .groupBy(*EPISODE_KEY)
        .agg(
            F.sum("count").alias("episode_rows"),
            count("*").alias("variants"),
            bool_or("rejected").alias("rejected"),
            F.min("numepisodesinspell").alias("least_reported"),
            F.max("numepisodesinspell").alias("most_reported"),
            expr("date(min(epistart))").alias("first_day"),
            expr("date(max(epiend))").alias("last_day"),
        )
    )
    # Each window partition has one row per epiorder, regardless of the stay's row count.
    next_start_date = lead("first_day").over(
        Window.partitionBy(*STAY_KEY).orderBy("epiorder")
    )
    flags = {
        "has_repeats": "bool_or(episode_rows > variants)",
        "has_order_tie": "bool_or(variants > 1)",
        "has_order_gap": "min(epiorder) != 1 OR max(epiorder) != count(*)",
        "has_wrong_count": "min(least_reported) != count(*) OR max(most_reported) != count(*)",
        "has_date_break": "count_if(last_day != next_day) > 0",
    }
    return (
        episode_stats.withColumn("next_day", next_start_date)
        .groupBy(*STAY_KEY)
        .agg(
            bool_or("rejected").alias("withheld"),
            F.sum("episode_rows").alias("episode_rows"),
            count("*").alias("distinct_orders"),
            *(expr(f"{sql} AS {flag}") for flag, sql in flags.items()),
        )
        .filter(f"NOT withheld AND ({' OR '.join(flags)})")
        .drop("withheld")
    )


def inconsistent_stays(spark: SparkSession, source: str) -> DataFrame:
    """Report conflicting admission fields within clean stays, with the number of overridden rows.

    A cheap first pass finds the few stays with conflicts, so values are counted only for those.
    """
    admission_columns = ("admiage", "admidate", "admimeth", "classpat")
    episodes = materialize(views.episodes(spark, source))
    admission_struct = f"struct({', '.join(admission_columns)})"
    inconsistent_keys = materialize(
        episodes.groupBy(*STAY_KEY)
        .agg(
            expr(
                f"min({admission_struct}) != max({admission_struct}) AND NOT bool_or(rejected) AS suspect"
            )
        )
        .filter("suspect")
        .select(*STAY_KEY)
    )
    stack_args = ", ".join(
        f"'{column}', string({column})" for column in admission_columns
    )
    unpivot_sql = (
        f"stack({len(admission_columns)}, {stack_args}) AS (column_name, value)"
    )
    return (
        lookup_join(episodes, inconsistent_keys, STAY_KEY, "semi")
        .selectExpr(*STAY_KEY, f"{EPISODE_ORDER} AS place", unpivot_sql)
        .groupBy(*STAY_KEY, "column_name", "value")
        .agg(count("*").alias("value_rows"), F.min("place").alias("first_place"))
        .groupBy(*STAY_KEY, "column_name")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("value_rows").alias("episode_rows"),
            expr("sum(value_rows) - min_by(value_rows, first_place)").alias(
                "overruled_rows"
            ),
        )
        .filter("distinct_values > 1")
    )


def derived_field_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare reported ages and durations with values recomputed from their source dates, by month."""
    expected = {
        "epidur": datediff("epiend", "epistart"),
        "elecdur_calc": datediff("admidate", "elecdate"),
        "admiage": age_on("admidate", "dob"),
        "endage": age_on("epiend", "dob"),
    }
    date_columns = ("epistart", "epiend", "admidate", "elecdate", "dob")
    differences = views.load_accepted_episodes(
        spark, source, (*expected, *date_columns)
    ).select(
        month_start("epiend").alias("end_month"),
        *(F.abs(col(name) - value).alias(name) for name, value in expected.items()),
    )
    return (
        differences.unpivot("end_month", list(expected), "column_name", "difference")
        .groupBy("end_month", "column_name")
        .agg(
            count("difference").alias("rows_checked"),
            expr("count_if(difference > 0)").alias("rows_wrong"),
            F.max("difference").alias("max_difference"),
        )
    )
