"""Deduplicate leads and opportunities to the latest loaded version of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from funnelmill.functions.numbers import MONEY_TOTAL_TYPE, money, or_zero, total
from funnelmill.functions.sales import won_amount
from funnelmill.operators.combine import latest_by
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Table, Target, open_warehouse
from funnelmill.warehouse.table import fields

CURRENT_OPPORTUNITIES = Table(
    "current_opportunities",
    fields(
        opp_id="bigint",
        lead_id="bigint",
        amount="decimal(14,2)",
        close_date="timestamp_ntz",
        stage_name="string",
        loaded_at="timestamp_ntz",
        row_count="bigint",
        excess_revenue=MONEY_TOTAL_TYPE,
    ),
    key=["opp_id"],
    check_key=False,
)


def current_leads(crm: Crm) -> DataFrame:
    """Return the owner, status and creation time from each lead's latest loaded row, dropping null ids."""
    order_by = ("loaded_at", "rep_id", "status", "created_at")
    return latest_by(
        crm.read("leads", "lead_id", *order_by).dropna(subset="lead_id"),
        ["lead_id"],
        order_by,
    )


def current_opportunities(crm: Crm) -> DataFrame:
    """Return each opportunity's latest loaded row, breaking ties by the remaining columns in descending order."""
    order_by = ("loaded_at", "amount", "close_date", "stage_name", "lead_id")
    return (
        crm.read("opportunities", "opp_id", *order_by)
        .groupBy("opp_id")
        .agg(
            F.max(struct(*order_by)).alias("kept"),
            count("*").alias("row_count"),
            total(won_amount()).alias("counted_revenue"),
        )
        .select("*", "kept.*")
        .withColumn(
            "excess_revenue", money(col("counted_revenue") - or_zero(won_amount()))
        )
        .select(*CURRENT_OPPORTUNITIES.columns)
    )


def latest_opportunity_versions(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Store the latest row per opportunity. ``excess_revenue`` is the revenue overcounted due to its duplicates."""
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    return warehouse.rebuild(CURRENT_OPPORTUNITIES, current_opportunities(crm))
