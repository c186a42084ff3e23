"""Deterministic record linkage of patient ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from wardledger.operators.graphs import connected_components
from wardledger.operators.skew import lookup_join, with_group_aggregates
from wardledger.plans import views
from wardledger.session import materialize

# An id with more birth dates than this is a catch-all for untraced patients and is never linked.
MAX_BIRTH_DATES = 5

IDENTITY_COLUMNS = ("natno", "is_verified", "lopatid", "born")


def load_identities(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    """Load the distinct identities recorded for each patient id, with their episode ``count``."""
    columns = ("hesid", "natno", "natno_check", "lopatid", "dob", *extra_columns)
    episodes = views.load_accepted_episodes(spark, source, columns).selectExpr(
        "*", "natno_check IN ('Y', 'y') AS is_verified", "date(dob) AS born"
    )
    return materialize(
        episodes.groupBy("hesid", *IDENTITY_COLUMNS, *extra_columns).count()
    )


def get_patient_ids(identities: DataFrame) -> DataFrame:
    """Return one row per patient id, with an ``is_catch_all`` flag."""
    is_catch_all = count_distinct("born") > MAX_BIRTH_DATES
    return identities.groupBy("hesid").agg(is_catch_all.alias("is_catch_all"))


def exclude_catch_all_ids(identities: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter out the identities that belong to catch-all ids."""
    catch_all_ids = materialize(patients.filter("is_catch_all").select("hesid"))
    return lookup_join(identities, catch_all_ids, ["hesid"], "anti")


def _build_identity_edges(identities: DataFrame) -> DataFrame:
    """Build an edge from each id to the lowest id sharing an identifier, rather than all pairs."""
    unpivot_sql = (
        "stack(2, if(is_verified, natno, NULL), 'national', lopatid, string(born))"
    )
    identifiers = identities.selectExpr(
        "hesid", f"{unpivot_sql} AS (number, scope)"
    ).dropna()
    with_min_id = with_group_aggregates(
        identifiers, ["number", "scope"], {"low": F.min("hesid")}
    )
    return with_min_id.filter("hesid > low").selectExpr("hesid AS high", "low")


def link_patient_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign one ``person_id`` to transitively linked ids, using connected components.

    Ids are linked if they share a verified national number, or a local number and birth date.
    """
    identities = load_identities(spark, source)
    patients = materialize(get_patient_ids(identities))
    components = connected_components(
        _build_identity_edges(exclude_catch_all_ids(identities, patients))
    )
    node_count = components.count()
    persons = lookup_join(
        patients,
        components.withColumnRenamed("node", "hesid"),
        ["hesid"],
        "left",
        lookup_rows=node_count,
    ).selectExpr("hesid", "coalesce(component, hesid) AS person_id", "is_catch_all")
    component_sizes = components.groupBy(col("component").alias("person_id")).count()
    return lookup_join(
        persons, component_sizes, ["person_id"], "left", lookup_rows=node_count
    ).selectExpr(
        "hesid", "person_id", "1 + coalesce(count, 0) AS linked_ids", "is_catch_all"
    )
