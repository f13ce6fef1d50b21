"""The rep dimension (SCD Type 2), with a new version for every change of name or team."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from funnelmill.functions.sales import UNASSIGNED_REP_ID, UNASSIGNED_REP_NAME
from funnelmill.functions.times import time_bucket
from funnelmill.ingest.export_format import (
    REP,
    read_validated_exports,
    filter_valid_lines,
)
from funnelmill.operators.combine import latest_by, union_by_name
from funnelmill.operators.sequences import with_neighbour
from funnelmill.session import single_row_df
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Table, Target, open_warehouse
from funnelmill.warehouse.table import REP_ID, fields

REP_DIMENSION = Table(
    "dim_rep",
    [
        REP_ID,
        *fields(
            valid_from="timestamp_ntz",
            valid_to="timestamp_ntz",
            rep_name="string",
            team="string",
        ),
    ],
    key=["rep_id", "valid_from"],
)


def build_rep_dimension(crm: Crm) -> DataFrame:
    """Build one row per rep version. Initial versions come from the ``reps`` table and later ones from exports.

    ``valid_from`` is null for an initial version, and ``valid_to`` is null for a current version.
    A deleted rep has no current version until a later export restores them.
    """
    initial_versions = crm.read("reps", "rep_id", "rep_name", "team").select(
        "rep_id",
        _profile_struct(col("rep_name"), col("team")).alias("profile"),
        lit(0).alias("precedence"),
    )
    unassigned = single_row_df(crm.spark).select(
        lit(UNASSIGNED_REP_ID).alias("rep_id"),
        _profile_struct(lit(UNASSIGNED_REP_NAME), lit(None)).alias("profile"),
    )
    updates = filter_valid_lines(read_validated_exports(crm, REP)).select(
        col("record_id").alias("rep_id"),
        col("modified_at").alias("valid_from"),
        when(
            ~col("is_deleted"), _profile_struct(REP.value("Name"), REP.value("Team"))
        ).alias("profile"),
        col("line_id").alias("precedence"),
    )
    versions = latest_by(
        union_by_name(initial_versions, unassigned, updates),
        ["rep_id", "valid_from"],
        ["precedence"],
    )

    # Export timestamps have second precision, so an hourly bucket has at most 3,600 versions per rep.
    versions = versions.withColumn(
        "hour", time_bucket("valid_from", timedelta(hours=1))
    )
    with_previous = with_neighbour(
        versions,
        "rep_id",
        "hour",
        ["valid_from"],
        ["profile"],
        "previous",
        steps_back=1,
    )
    changes = with_previous.where(~col("profile").eqNullSafe(col("previous.profile")))
    return (
        with_neighbour(
            changes,
            "rep_id",
            "hour",
            ["valid_from"],
            ["valid_from"],
            "next",
            steps_back=-1,
        )
        .where(col("profile").isNotNull())
        .select(
            "rep_id",
            "valid_from",
            col("next.valid_from").alias("valid_to"),
            "profile.*",
        )
    )


def rep_dimension_history(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Rebuild the rep dimension with validity periods and a default member for unassigned facts."""
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    return warehouse.rebuild(REP_DIMENSION, build_rep_dimension(crm))


def _profile_struct(name: Column, team: Column) -> Column:
    return struct(name.alias("rep_name"), team.cast("string").alias("team"))
