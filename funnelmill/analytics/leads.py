"""Reports with one row per lead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, datediff, lit

from funnelmill.days import Day, as_day
from funnelmill.defaults import RUN_DATE
from funnelmill.functions.numbers import total
from funnelmill.functions.times import MICROS_PER_DAY, day_of, micros_between
from funnelmill.metrics.lead_facts import build_lead_histories
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.skew import skew_join
from funnelmill.session import materialize
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import EVENT_TIME
from funnelmill.warehouse import Target, open_warehouse
from funnelmill.warehouse.csv_export import export_csv

INTERACTION_EXPORT = "lead_interactions"
PREVIEW_ROWS = 5


def lead_interaction_counts(crm: Crm) -> DataFrame:
    """Count interactions per distinct lead id, creation time and rep name.

    A duplicated lead row double-counts its interactions. Interactions with a null id are excluded.
    """
    leads = crm.read("leads", "lead_id", "created_at", "rep_id")
    counts_per_lead = (
        crm.read("interactions", "lead_id", "interaction_id")
        .groupBy("lead_id")
        .agg(count("interaction_id").alias("interactions"))
    )
    with_rep_name = skew_join(
        leads,
        crm.read("reps", "rep_id", "rep_name"),
        "rep_id",
        crm.hot_keys("leads", "rep_id"),
    )
    return (
        skew_join(
            with_rep_name, counts_per_lead, "lead_id", crm.hot_keys("leads", "lead_id")
        )
        .groupBy("lead_id", "created_at", "rep_name")
        .agg(total("interactions").alias("interaction_count"))
    )


def lead_interaction_export(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Export leads with their rep and interaction count to CSV in id order. Print the first five and return all."""
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    counts = materialize(lead_interaction_counts(crm))
    # Secondary sort keys let Spark split the rows of one lead id across partitions.
    sorted_counts = counts.orderBy(
        *[asc_nulls_last(name) for name in ("lead_id", "created_at", "rep_name")]
    )
    output_dir = export_csv(sorted_counts, warehouse, INTERACTION_EXPORT)
    print(f"Exported to {output_dir}")
    sorted_counts.show(PREVIEW_ROWS, truncate=False)
    return counts


def lead_stage_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return funnel detail per lead: touches, opportunities, stage and days to first touch (may be negative)."""
    days_to_first_touch = (
        micros_between("created_at", "first_touch_at") / MICROS_PER_DAY
    )
    return (
        build_lead_histories(open_crm(spark, source))
        .where(col("lead_id").isNotNull())
        .select(
            "lead_id",
            "created_at",
            "touches",
            "first_touch_at",
            "last_touch_at",
            "opps",
            "lead_stage",
        )
        .withColumn("days_to_first_touch", days_to_first_touch)
    )


def untouched_leads(
    spark: SparkSession, source: Source, run_date: Day = RUN_DATE
) -> DataFrame:
    """Return leads with at least one interaction but no rep touches as of the end of ``run_date``."""
    crm, run_date = open_crm(spark, source), as_day(run_date)
    events_to_date = [
        crm.read(table, "lead_id", EVENT_TIME[table]).where(
            day_of(EVENT_TIME[table]) <= run_date
        )
        for table in ("leads", "activities", "interactions")
    ]
    return (
        union_by_name(*events_to_date)
        .where(col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.min("created_at").alias("created_at"),
            datediff(lit(run_date), day_of(F.min("created_at"))).alias("age_days"),
            count("interaction_ts").alias("interaction_count"),
            F.max("interaction_ts").alias("last_interaction_at"),
            count("activity_ts").alias("touches"),
        )
        .where(
            col("created_at").isNotNull()
            & (col("interaction_count") > 0)
            & (col("touches") == 0)
        )
        .drop("touches")
    )
