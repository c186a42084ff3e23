"""Stay-level features shared by several models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardledger.functions.categories import admission_flags, category_sql, stay_flags
from wardledger.plans import views
from wardledger.rules import AS_WRITTEN


def bucketize(column: str, lower_bounds: Sequence[int]) -> Column:
    """Return the bucket index: the number of ascending bounds <= the value, or -1 for null."""
    bucket_sql = " + ".join(f"int({column} >= {bound})" for bound in lower_bounds)
    return expr(f"coalesce({bucket_sql}, -1)")


def age_band() -> Column:
    """Bucket age at admission into bands. The last band holds placeholder ages."""
    return bucketize("admiage", (19, 35, 50, 60, 70, 80, 121))


def length_band() -> Column:
    """Bucket length of stay into bands that roughly double in width."""
    return bucketize("speldur", (1, 2, 4, 8, 16, 32, 64, 128, 256, 512))


def build_stay_features(spark: SparkSession, source: str) -> DataFrame:
    """Load the clean stays and add features that don't depend on the HRG code.

    ``diagnoses`` holds the distinct diagnoses, and ``diagnosis`` is the first recorded. ``kind`` is
    the category that the stay would have if its code had a short-stay price.
    """
    first_diagnosis_sql = "(min(struct(epiorder, upper(diag_01) AS code)) FILTER (WHERE diag_01 IS NOT NULL)).code"
    kind_sql = category_sql(
        admission_flags(AS_WRITTEN) | stay_flags(AS_WRITTEN, ssem_valid="'YES'")
    )
    stays = views.load_clean_stays(
        spark,
        source,
        expr(first_diagnosis_sql).alias("diagnosis"),
        expr("sort_array(collect_set(upper(diag_01))) AS diagnoses"),
        using=["diag_01"],
    )
    return stays.withColumns(
        {"kind": expr(kind_sql), "age_band": age_band(), "length_band": length_band()}
    )
