"""Daily efficiency metrics comparing each rep's activity with their sales outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelmill.days import Day, Days
from funnelmill.defaults import QUARTER_START, RUN_DATE
from funnelmill.functions.numbers import exact_ratio, or_zero
from funnelmill.metrics.credit import (
    REP_DAY_KEY,
    attribute_opportunities,
    credits_by_source_and_rep,
)
from funnelmill.metrics.metric import Metric
from funnelmill.operators.combine import sum_by
from funnelmill.session import shuffle_partitions
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Field, Table, Target
from funnelmill.warehouse.table import METRIC_DATE, REP_ID, UPDATED_AT, measure_fields

REP_EFFICIENCY_DAILY = Table(
    "rep_efficiency_daily",
    [
        METRIC_DATE,
        REP_ID,
        *measure_fields("int", "touches", "leads_created", "opps_created"),
        *measure_fields("decimal(14,2)", "pipeline_created", "revenue_won"),
        Field("touches_per_opp", "decimal(12,4)"),
        UPDATED_AT,
    ],
    key=REP_DAY_KEY,
    day="metric_date",
)


def build_rep_efficiency(
    crm: Crm, days: Days, credits: DataFrame | None = None
) -> DataFrame:
    """Return one row per day for each rep in the ``reps`` table, with zeros for inactive days.

    Records with a null or unknown rep, and opportunities with a null or unknown lead, are excluded.
    """
    # Repartition before exploding to one row per day, since the few input splits would limit parallelism.
    reps = crm.read("reps", "rep_id").repartition(
        shuffle_partitions(crm.spark), "rep_id"
    )
    activity_totals = sum_by(
        REP_DAY_KEY,
        reps.select(days.each(), "rep_id", lit(1).alias("on_roster")),
        crm.dated("activities", "rep_id", days=days).withColumn("touches", lit(1)),
        crm.dated("leads", "rep_id", days=days).withColumn("leads_created", lit(1)),
    )
    # Few (rep, day) pairs have deals, so keep the expensive decimal sums out of the large aggregation.
    outcome_cols = ("opps_created", "pipeline_created", "revenue_won")
    credits = (
        attribute_opportunities(crm, days, "rep_id") if credits is None else credits
    )
    deal_totals = sum_by(REP_DAY_KEY, credits.select(*REP_DAY_KEY, *outcome_cols))
    return (
        activity_totals.where(col("on_roster") > 0)
        .join(deal_totals, REP_DAY_KEY, "left")
        .select(
            *REP_DAY_KEY,
            "touches",
            "leads_created",
            *[or_zero(name).alias(name) for name in outcome_cols]
        )
        .withColumn("touches_per_opp", exact_ratio("touches", "opps_created"))
    )


REP_EFFICIENCY = Metric(
    REP_EFFICIENCY_DAILY,
    build_rep_efficiency,
    upserts=True,
    basis=credits_by_source_and_rep,
)


def rep_efficiency_daily(
    spark: SparkSession,
    source: Source,
    run_date: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Compute every rep's touches, leads, opportunities and revenue for one day and upsert them."""
    return REP_EFFICIENCY.run(spark, source, Days([run_date]), warehouse)


def rep_efficiency_backfill(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Compute and upsert rep efficiency for a date range in one pass. Results match separate daily runs."""
    return REP_EFFICIENCY.run(
        spark, source, Days.between(first_day, last_day), warehouse
    )
