"""Payment estimation, HRG code suggestion and cost outlier detection for hospital stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log

from wardledger.functions.calendar import BASE_YEAR, LATEST_YEAR, tariff_year
from wardledger.models.features import build_stay_features
from wardledger.models.peer_groups import PeerGroups
from wardledger.operators.pricing import apply_tariffs, cost_stays
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.operators.skew import lookup_join
from wardledger.operators.spells import explode_to_spells
from wardledger.plans import views
from wardledger.rules import CORRECTED
from wardledger.schemas import SPELL_KEY, STAY_KEY
from wardledger.session import materialize

_FEATURES = ("diagnosis", "kind", "age_band", "length_band")

_PAYMENT_PEERS = PeerGroups(
    [
        ("diagnosis", "kind", "age_band", "length_band"),
        ("diagnosis", "kind", "length_band"),
        ("diagnosis", "kind"),
        ("kind", "length_band"),
        ("kind",),
    ]
)
_CODE_PEERS = PeerGroups(
    [("diagnosis", "age_band"), ("diagnosis",), ("kind", "age_band")]
)

_MIN_ROWS_FOR_MEDIAN = 3
_MIN_ROWS_FOR_DISPERSION = 15
# Minimum standard deviation of log prices (roughly their relative variation). Without it, a
# zero-variance peer group would give any other price an infinite score.
_MIN_DISPERSION = 0.1


def estimate_uncoded_payment(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each latest-year stay's payment without its HRG code, to accrue income early.

    The estimate is the median payment of the stay's peer group in the previous year.
    """
    stays = materialize(
        cost_stays(
            build_stay_features(spark, source), views.load_tariff_history(spark, source)
        )
        .select(
            *STAY_KEY,
            *_FEATURES,
            tariff_year("spelend").alias("year"),
            expr("if(paid_rows > 0, total_payment, NULL) AS actual_payment"),
        )
        .filter(col("year").isin(BASE_YEAR, LATEST_YEAR))
    )
    training = stays.filter(f"year = {BASE_YEAR} AND actual_payment IS NOT NULL")
    medians = (
        cumulative_histogram(
            _PAYMENT_PEERS.spread(training), ["peer_group"], "actual_payment"
        )
        .filter(f"group_rows >= {_MIN_ROWS_FOR_MEDIAN}")
        .groupBy("peer_group")
        .agg(quantile("actual_payment", 50).cast("double").alias("median"))
    )
    estimate = greatest("peers.median", lit(0.0))
    estimated = _PAYMENT_PEERS.attach(stays.filter(f"year = {LATEST_YEAR}"), medians)
    return estimated.select(
        *STAY_KEY, "actual_payment", estimate.alias("estimated_payment")
    )


def suggest_hrg(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a valid HRG code for each stay from the latest year on, to help fix unknown codes.

    The suggestion is the most frequent tariff code among peer stays that ended before that year.
    """
    tariff_codes = views.load_tariff_history(spark, source).selectExpr(
        "hrgcode", "hrgcode AS recorded_code"
    )
    stays = build_stay_features(spark, source).select(
        *STAY_KEY,
        *_FEATURES,
        (tariff_year("spelend") < LATEST_YEAR).alias("is_earlier"),
        expr("if(size(hrgcodes) = 1, hrgcodes[0], NULL) AS hrgcode"),
    )
    stays = materialize(
        lookup_join(stays, tariff_codes.distinct(), ["hrgcode"], "left")
    )
    training = stays.filter("is_earlier AND recorded_code IS NOT NULL")
    most_frequent_codes = (
        _CODE_PEERS.spread(training)
        .groupBy("peer_group", "recorded_code")
        .count()
        .groupBy("peer_group")
        .agg(
            expr(
                "min_by(recorded_code, struct(-count, recorded_code)) AS suggested_code"
            )
        )
    )
    suggestions = _CODE_PEERS.attach(
        stays.filter("NOT is_earlier"), most_frequent_codes
    )
    return suggestions.select(*STAY_KEY, "recorded_code", "peers.suggested_code")


def unusual_coding_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute a cost outlier score for each priced spell's code, to prioritise coding audits.

    ``score`` is the leave-one-out z-score of the log base price among spells with a similar
    diagnosis, kind, age and length. Every diagnosis of the stay is scored, and the one with the
    lowest score is returned. The score is null if there are too few peers or the price isn't
    positive. Corrected prices are used so that known pricing errors aren't flagged as coding
    anomalies.
    """
    tariffs = views.load_tariff_history(spark, source, CORRECTED)
    spell_diagnoses = materialize(
        apply_tariffs(
            explode_to_spells(build_stay_features(spark, source)), tariffs, CORRECTED
        )
        .groupBy(*SPELL_KEY, "diagnoses", *_FEATURES[1:])
        .agg(F.max("base_price").alias("base_price"))
        .withColumn("cost", log("base_price"))
        .selectExpr(
            "* EXCEPT (diagnoses)", "posexplode_outer(diagnoses) AS (nth, diagnosis)"
        )
    )
    # Count each spell once per peer group, even if it has multiple diagnoses.
    members = _PAYMENT_PEERS.spread(
        spell_diagnoses.filter("coalesce(nth, 0) = 0")
    ).union(_PAYMENT_PEERS.spread_by(spell_diagnoses.filter("nth > 0"), "diagnosis"))
    peer_stats = members.groupBy("peer_group").agg(
        expr("count(cost) - 1 AS others"),
        expr("sum(cost) AS costs"),
        expr("sum(cost * cost) AS squares"),
    )
    score_sql = (
        f"(cost - mean) / sqrt(mean_square - mean * mean + pow({_MIN_DISPERSION}, 2))"
    )
    result_sql = f"struct({score_sql} AS score, diagnosis, exp(mean) AS typical_price, peers.others)"
    return (
        _PAYMENT_PEERS.attach(
            spell_diagnoses, peer_stats.filter(f"others >= {_MIN_ROWS_FOR_DISPERSION}")
        )
        .withColumn("mean", expr("(peers.costs - cost) / peers.others"))
        .withColumn("mean_square", expr("(peers.squares - cost * cost) / peers.others"))
        .groupBy(*SPELL_KEY, "base_price")
        .agg(expr(f"min({result_sql}) AS mildest"))
        .selectExpr(
            *SPELL_KEY,
            "mildest.diagnosis",
            "base_price",
            "mildest.typical_price",
            "coalesce(mildest.others, 0) AS peer_rows",
            "mildest.score",
        )
    )
