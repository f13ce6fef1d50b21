"""Rep rankings within each team and rollups over the management hierarchy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank, struct

from funnelmill.functions.numbers import money, ratio, total
from funnelmill.functions.sales import is_won
from funnelmill.functions.times import period_start
from funnelmill.metrics.credit import attribute_deals
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.hierarchy import subtree_totals
from funnelmill.session import materialize
from funnelmill.sources import Source, open_crm

LEADERBOARD_SIZE = 10


def rep_leaderboard(
    spark: SparkSession, source: Source, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top reps by won revenue per team and month, with their share of team revenue. Ties share a rank."""
    crm = open_crm(spark, source)
    wins = (
        crm.dated("opportunities", "lead_id", "amount", "stage_name")
        .where(is_won())
        .groupBy("lead_id", period_start("metric_date", "month").alias("month_start"))
        .agg(count("*").alias("deals_won"), F.sum("amount").alias("revenue_won"))
    )
    monthly = materialize(
        attribute_deals(["rep_id"], crm, wins, ["deals_won", "revenue_won"])
        .groupBy("month_start", "rep_id")
        .agg(
            F.sum("deals_won").alias("deals_won"),
            money(F.sum("revenue_won")).alias("revenue_won"),
        )
        .join(crm.read("reps", "rep_id", "rep_name", "team"), "rep_id")
        # A struct join key is null-safe, so reps with a null team get their own leaderboard.
        .withColumn("board", struct("month_start", "team"))
    )
    # When rank is the only window function, Spark applies the top-N limit in each task before the shuffle.
    top_reps = monthly.withColumn(
        "revenue_rank",
        rank().over(Window.partitionBy("board").orderBy(desc("revenue_won"))),
    ).where(col("revenue_rank") <= places)
    return top_reps.join(
        monthly.groupBy("board").agg(F.sum("revenue_won").alias("team_revenue")),
        "board",
    ).select(
        "month_start",
        "rep_id",
        "rep_name",
        "team",
        "deals_won",
        "revenue_won",
        "revenue_rank",
        ratio("revenue_won", "team_revenue").alias("team_share"),
    )


def manager_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's own touches and won revenue, plus totals that include all direct and indirect reports."""
    crm = open_crm(spark, source)
    wins = (
        crm.read("opportunities", "lead_id", "amount", "stage_name")
        .where(is_won())
        .groupBy("lead_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    rep_totals = (
        union_by_name(
            crm.read("activities", "rep_id")
            .groupBy("rep_id")
            .agg(count("*").alias("touches")),
            attribute_deals(["rep_id"], crm, wins, ["revenue"]),
        )
        .groupBy("rep_id")
        .agg(total("touches").alias("touches"), total("revenue").alias("revenue"))
    )
    reps = materialize(
        crm.read("reps", "rep_id", "manager_id")
        .join(rep_totals, "rep_id", "left")
        .fillna(0, ["touches", "revenue"])
    )
    nodes = reps.withColumnsRenamed({"rep_id": "node", "manager_id": "parent"})
    org_totals = subtree_totals(
        nodes.withColumn("size", lit(1).cast("bigint")), ["size", "touches", "revenue"]
    )
    return reps.join(
        org_totals.toDF("rep_id", "org_size", "org_touches", "org_revenue"), "rep_id"
    ).select(
        "rep_id",
        "org_size",
        col("touches").alias("own_touches"),
        money("revenue").alias("own_revenue"),
        "org_touches",
        money("org_revenue").alias("org_revenue"),
    )
