"""Publish payments for analysts as catalog views or as a pseudonymised release."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_distinct, expr, lit, sha2

from wardledger.functions.calendar import month_start
from wardledger.functions.money import total
from wardledger.operators.skew import lookup_join
from wardledger.plans import views
from wardledger.plans.payments import run_payment_job
from wardledger.schemas import STAY_KEY
from wardledger.session import materialize
from wardledger.sources.results import register_catalog_view
from wardledger.sources.staging import CATALOG_PREFIX, PRICING_INPUTS, Staging
from wardledger.sources.tables import Warehouse

log = logging.getLogger(__name__)

RESULT_NAME = "calculated_tariff"
MIN_PATIENTS = 5

_AGE_BAND = """
    CASE
        WHEN admiage BETWEEN 0 AND 18 THEN '0-18'
        WHEN admiage BETWEEN 19 AND 64 THEN '19-64'
        WHEN admiage BETWEEN 65 AND 84 THEN '65-84'
        WHEN admiage BETWEEN 85 AND 120 THEN '85-120'
        ELSE 'unknown'
    END
"""
_MONTH_LABEL = "left(string(month), 7)"
# Age and period label expressions for each generalisation level, from finest to coarsest.
_GENERALISATION_LEVELS = (
    ("string(admiage)", _MONTH_LABEL),
    (_AGE_BAND, _MONTH_LABEL),
    ("'all'", "string(tariff_year)"),
)
_QUASI_IDENTIFIERS = ("admiage", "month")
_LABELS = ("detail_level", "age_label", "period_label")
_PASSTHROUGH_COLUMNS = ("hrgcode", "category", "final_payment")


def _describe_table(spark: SparkSession, name: str) -> DataFrame:
    table = spark.table(name)
    columns = [column.lower() for column in table.columns]
    agg_exprs = [
        lit(name.rpartition(".")[2]).alias("table_name"),
        lit(columns).alias("column_names"),
        count("*").alias("table_rows"),
    ]
    if set(STAY_KEY) <= set(columns):
        agg_exprs.append(count_distinct(*STAY_KEY).alias("stays"))
    if "final_payment" in columns:
        agg_exprs.append(total("final_payment").alias("total_payment"))
    return table.agg(*agg_exprs)


def refresh_catalog_tables(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    stage_schema: str = "stage",
    result_schema: str = "result",
) -> DataFrame:
    """Run the payment job on catalog tables, register the result and summarise each table.

    If ``source`` is a folder, its tables are first registered in ``stage_schema``. A ``source`` of
    the form ``catalog:<schema>`` is read directly and is not modified.
    """
    if not source.startswith(CATALOG_PREFIX):
        for table in PRICING_INPUTS:
            path, _ = Staging(spark, source).locate(table)
            register_catalog_view(spark, path, f"{stage_schema}.{table}")
        source = CATALOG_PREFIX + stage_schema
    result_view = f"{result_schema}.{RESULT_NAME}"
    run_payment_job(spark, source, warehouse, name=result_view)
    names = [
        result_view,
        *(Staging(spark, source).locate(table)[0] for table in PRICING_INPUTS),
    ]
    summaries = (_describe_table(spark, name) for name in names)
    return materialize(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    )


def _generalise_cells(paid_rows: DataFrame) -> DataFrame:
    """Map each releasable age and month to the finest labels shared by ``MIN_PATIENTS`` or more."""
    remaining = materialize(
        paid_rows.select(*_QUASI_IDENTIFIERS, "tariff_year", "hesid").distinct()
    )
    resolved = []
    for level, labels in enumerate(_GENERALISATION_LEVELS, start=1):
        labelled = remaining.withColumns(
            dict(zip(_LABELS, map(expr, (str(level), *labels))))
        )
        group_sizes = labelled.groupBy(*_LABELS).agg(
            count_distinct("hesid").alias("patients")
        )
        releasable = group_sizes.filter(col("patients") >= MIN_PATIENTS)
        cells = (
            labelled.select(*_LABELS, *_QUASI_IDENTIFIERS)
            .distinct()
            .join(releasable, list(_LABELS), "semi")
        )
        resolved.append(materialize(cells))
        remaining = lookup_join(
            remaining,
            resolved[-1].select(*_QUASI_IDENTIFIERS),
            _QUASI_IDENTIFIERS,
            "anti",
        )
    return reduce(DataFrame.union, resolved)


def release_pseudonymised_payments(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    secret: str = "release",
) -> DataFrame:
    """Release paid rows with tokenised patient IDs and k-anonymous ages and periods.

    Rows in groups with fewer than ``MIN_PATIENTS`` patients even at the coarsest level are
    suppressed, and their count is logged. Anyone who knows the ``secret`` can recompute the tokens,
    so a production release needs its own secret.
    """
    paid_rows = materialize(
        views.paid_rows(spark, source).select(
            "hesid",
            "admiage",
            month_start("spelend").alias("month"),
            "tariff_year",
            *_PASSTHROUGH_COLUMNS,
        )
    )
    labelled = lookup_join(paid_rows, _generalise_cells(paid_rows), _QUASI_IDENTIFIERS)
    token = sha2(concat(lit(f"{secret}|"), col("hesid").cast("string")), 256)
    table = Warehouse(spark, warehouse).result("payment_release")
    table.replace(
        labelled.select(token.alias("patient_token"), *_LABELS, *_PASSTHROUGH_COLUMNS)
    )
    released = table.read()
    log.info(
        "left %d paid rows out of %s", paid_rows.count() - released.count(), table.path
    )
    return released
