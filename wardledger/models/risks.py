"""Risk models for long stays and emergency readmissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, concat_ws, expr, lit, weekday, when

from wardledger.errors import warn_unconverged
from wardledger.functions.calendar import BASE_YEAR, LATEST_YEAR, tariff_year
from wardledger.functions.categories import admission_group, hrg_chapter, is_emergency
from wardledger.models.features import age_band, bucketize, length_band
from wardledger.operators import timelines
from wardledger.plans import views
from wardledger.schemas import SPELL_KEY, STAY_KEY
from wardledger.session import materialize

# L2 regularisation corresponds to a normal prior with this variance on every coefficient, so rare
# codes shrink towards the average, and the penalty weakens as the training set grows.
_PRIOR_VARIANCE = 0.1
MAX_STEPS = 200


def score_risk(
    training: DataFrame,
    scoring: DataFrame,
    label: str,
    features: Sequence[str],
    max_steps: int,
) -> DataFrame:
    """Fit a logistic regression on categorical ``features`` and add ``risk`` to ``scoring``.

    Features are hashed, so null and unseen values need no vocabulary. Identical training rows are
    first aggregated into one weighted row. If either class is absent, all rows get the smoothed
    base rate. A fit that hasn't converged in ``max_steps`` is used with a ``ConvergenceWarning``.
    """
    weighted_training = materialize(
        training.groupBy(*features, col(label).cast("double").alias("outcome")).count()
    )
    row_count, positive_count = (
        weighted_training.agg(F.sum("count"), expr("sum(count * outcome)"))
        .fillna(0)
        .first()
    )
    if positive_count in (0, row_count):
        return scoring.withColumn("risk", lit((positive_count + 1) / (row_count + 2)))
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * row_count),
        standardization=False,
        maxIter=max_steps,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted_training)
    if model.stages[-1].summary.totalIterations >= max_steps:
        warn_unconverged(f"the regression of {label}", max_steps)
    scored = model.transform(scoring)
    return scored.select(
        *scoring.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def predict_long_stay(
    spark: SparkSession, source: str, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Predict which spells exceed their trim point: train on one tariff year and score the next.

    Only features available at admission are used.
    """
    trim_point = when(is_emergency(), col("trim_nelec")).otherwise(col("trim_oelec"))
    features = {
        "route": concat_ws("/", admission_group(), "classpat"),
        "chapter": hrg_chapter(),
        "age_band": age_band(),
        "weekday": weekday("spelstart"),
        "trim_band": concat_ws(
            "/", admission_group(), bucketize("trim", (3, 6, 9, 13, 20, 30, 45))
        ),
    }
    spells = materialize(
        views.paid_rows(spark, source)
        .groupBy(
            *SPELL_KEY, "tariff_year", "admimeth", "classpat", "admiage", "spelstart"
        )
        .agg(
            expr("bool_or(excess_days > 0) AS is_long_stay"),
            F.min(trim_point).alias("trim"),
        )
        .withColumns(features)
        .select(*SPELL_KEY, "tariff_year", "is_long_stay", *features)
    )
    return score_risk(
        spells.filter(f"tariff_year = {BASE_YEAR}"),
        spells.filter(f"tariff_year = {LATEST_YEAR}"),
        "is_long_stay",
        ("hrgcode", *features),
        max_steps,
    ).select(*SPELL_KEY, "is_long_stay", "risk")


def predict_readmission(
    spark: SparkSession, source: str, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Predict the 30-day emergency readmission risk of each discharge in the latest year.

    To avoid label leakage, training data ends a month before that year. Patient history features
    use only stays that ended before the admission date.
    """
    stays = timelines.get_dated_stays(views.load_clean_stays(spark, source)).select(
        "hesid",
        *timelines.STAY_ORDER,
        "admimeth",
        concat_ws("/", admission_group(), "classpat").alias("route"),
        array_min("hrgcodes").alias("hrgcode"),
        age_band().alias("age_band"),
        length_band().alias("length_band"),
    )
    recency_bounds = (8, 31, 91, 181)
    history_features = {
        "earlier_stays": bucketize("earlier_stays", (1, 2, 4, 10)),
        "earlier_emergencies": bucketize("earlier_emergencies", (1, 2, 3, 5, 10)),
        "days_since_stay": bucketize("days_since_stay", recency_bounds),
        "days_since_emergency": bucketize("days_since_emergency", recency_bounds),
    }
    labelled = timelines.with_readmissions(stays).selectExpr(
        *stays.columns, "readmission_spell IS NOT NULL AS was_readmitted"
    )
    stays = materialize(timelines.with_history(labelled).withColumns(history_features))
    return score_risk(
        stays.filter(f"discharge_date < DATE '{LATEST_YEAR}-03-01'"),
        stays.filter(tariff_year("discharge_date") == LATEST_YEAR),
        "was_readmitted",
        ("route", "hrgcode", "age_band", "length_band", *history_features),
        max_steps,
    ).select(*STAY_KEY, "was_readmitted", "risk")
