"""Patient segmentation by hospital usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
)

from wardledger.errors import warn_unconverged
from wardledger.functions.calendar import BASE_YEAR, LATEST_YEAR, tariff_year
from wardledger.functions.categories import is_emergency
from wardledger.plans import views
from wardledger.session import materialize

_USAGE_FEATURES = ("stays", "emergency_stays", "bed_days", "total_payment")


def patient_segments(
    spark: SparkSession, source: str, segments: int = 6, max_steps: int = 100
) -> DataFrame:
    """Segment patients by their stays, emergencies, bed days and cost, using k-means.

    The four features are highly skewed, so they are log-transformed and standardised first. A
    model that hasn't converged in ``max_steps`` is used with a ``ConvergenceWarning``.
    """
    patients = materialize(
        views.load_costed_stays(spark, source)
        .filter(tariff_year("spelend").between(BASE_YEAR, LATEST_YEAR))
        .groupBy("hesid")
        .agg(
            count("*").alias("stays"),
            count_if(is_emergency()).alias("emergency_stays"),
            expr("sum(greatest(speldur, 0)) AS bed_days"),
            F.sum("total_payment").alias("total_payment"),
        )
    )
    log_features = [
        expr(f"log1p(greatest(double({name}), 0))") for name in _USAGE_FEATURES
    ]
    # Spark's k-means fails unless it can initialise from k distinct points.
    k = patients.select(*log_features).distinct().limit(segments).count()
    if k < 2:
        return patients.withColumn("segment", lit(0))
    feature_stats = patients.agg(
        *(
            struct(avg(value).alias("mean"), stddev_pop(value).alias("sd"))
            for value in log_features
        )
    ).first()
    scaled = [
        (value - mean) / sd if sd else lit(0.0)
        for value, (mean, sd) in zip(log_features, feature_stats)
    ]
    points = patients.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(k=k, initSteps=k - 1, seed=1, maxIter=max_steps, tol=0.02)
    model = k_means.setPredictionCol("segment").fit(points)
    if model.summary.numIter >= max_steps:
        warn_unconverged("the segmentation of patients", max_steps)
    return model.transform(points).drop("features")
