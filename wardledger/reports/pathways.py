"""Patient pathway reports: readmissions, overlapping stays, care periods and HRG transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, coalesce, col, count, expr, lit

from wardledger.functions.money import safe_divide
from wardledger.operators import timelines
from wardledger.operators.graphs import solve_discounted_values
from wardledger.operators.pricing import cost_stays
from wardledger.plans import views
from wardledger.schemas import STAY_KEY
from wardledger.session import materialize

# Discount factor applied to the next stay's payment, relative to the current stay.
PATHWAY_DISCOUNT = 0.9


def emergency_readmissions(spark: SparkSession, source: str) -> DataFrame:
    """Return each stay with the patient's next emergency admission within 30 days, if any."""
    stays = timelines.get_dated_stays(views.load_clean_stays(spark, source))
    stays_with_readmissions = timelines.with_readmissions(
        stays.select("hesid", "admimeth", *timelines.STAY_ORDER)
    )
    return stays_with_readmissions.select(
        *STAY_KEY, "discharge_date", "readmission_spell", "gap_days"
    )


def overlapping_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find same-patient stays with overlapping nights, which suggest double billing or ID errors."""
    return timelines.find_overlapping_stays(
        timelines.get_dated_stays(views.load_clean_stays(spark, source))
    )


def continuous_care_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge each patient's transfers and overlapping stays into continuous care periods with costs."""
    return timelines.build_care_periods(
        timelines.get_dated_stays(views.load_costed_stays(spark, source))
    )


def _load_coded_stays(spark: SparkSession, source: str) -> DataFrame:
    """Load dated stays, with ``code`` set to each stay's minimum HRG code."""
    stays = timelines.get_dated_stays(views.load_clean_stays(spark, source))
    return stays.withColumn("code", array_min("hrgcodes"))


def _count_code_transitions(
    stays: DataFrame, *extra_aggs: Column, using: Sequence[str] = ()
) -> DataFrame:
    """Count stays by current and next HRG code; ``to_code`` is null if no stay follows."""
    stays_with_next_code = timelines.with_next_code(
        stays.select("hesid", *timelines.STAY_ORDER, "code", *using)
    )
    grouped_transitions = stays_with_next_code.groupBy(
        col("code").alias("from_code"), "to_code"
    )
    # Each window partition has one row per distinct next code.
    probability = col("moves") / F.sum("moves").over(Window.partitionBy("from_code"))
    return grouped_transitions.agg(count("*").alias("moves"), *extra_aggs).withColumn(
        "move_share", probability
    )


def hrg_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarise HRG code transitions between a patient's consecutive stays within 90 days."""
    transitions = _count_code_transitions(
        _load_coded_stays(spark, source), avg("gap_days").alias("mean_gap_days")
    )
    return transitions.filter("to_code IS NOT NULL")


def expected_pathway_payment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the expected payment per HRG code, including discounted payments for subsequent stays."""
    transitions = materialize(
        _count_code_transitions(
            cost_stays(
                _load_coded_stays(spark, source),
                views.load_tariff_history(spark, source),
            ),
            expr("count_if(paid_rows > 0) AS paid_stays"),
            expr("sum(total_payment) AS paid"),
            using=("paid_rows", "total_payment"),
        )
    )
    mean_payment = coalesce(safe_divide(F.sum("paid"), F.sum("paid_stays")), lit(0.0))
    nodes = materialize(
        transitions.groupBy(col("from_code").alias("node")).agg(
            F.sum("moves").alias("stays"), mean_payment.alias("reward")
        )
    )
    edges = transitions.filter("to_code IS NOT NULL").selectExpr(
        "from_code AS node", "to_code AS target", "move_share AS share"
    )
    return nodes.join(
        solve_discounted_values(nodes, edges, PATHWAY_DISCOUNT), "node"
    ).selectExpr(
        "node AS hrgcode", "stays", "reward AS mean_payment", "value AS pathway_payment"
    )
