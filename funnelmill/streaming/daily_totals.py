"""Daily aggregates that accept arbitrarily late data.

A streaming aggregation would have to keep state for every past day indefinitely. Instead, the stored table
is the state: each micro-batch is aggregated into deltas, which are added to the affected days.
"""

from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from funnelmill.days import Days
from funnelmill.functions.numbers import MONEY_TOTAL_TYPE
from funnelmill.functions.times import day_of
from funnelmill.metrics.credit import REP_DAY_KEY, assign_reps, opportunity_measures
from funnelmill.metrics.rep_work import count_activities_by_rep
from funnelmill.operators.checkpoints import checkpoint
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.session import materialize, run_concurrently
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.streaming.job import DEFAULT_DELIVERIES, StreamJob
from funnelmill.warehouse import Table, Target, Transaction
from funnelmill.warehouse.table import (
    LEAD_ID,
    METRIC_DATE,
    REP_ID,
    fields,
    measure_fields,
)

LIVE_REP_ACTIVITY = Table(
    "live_rep_daily_activity",
    [
        METRIC_DATE,
        REP_ID,
        *measure_fields("bigint", "calls", "emails", "meetings", "total_activities"),
    ],
    key=REP_DAY_KEY,
    day="metric_date",
    check_key=False,
)

LIVE_EXEC_FUNNEL = Table(
    "live_exec_funnel",
    [
        METRIC_DATE,
        *measure_fields(
            "bigint",
            "leads_created",
            "leads_engaged",
            "opps_created",
            "opps_won",
            "opps_lost",
        ),
        *measure_fields(MONEY_TOTAL_TYPE, "revenue_won"),
    ],
    key=["metric_date"],
    day="metric_date",
)

# State per lead ID: whether the lead record has arrived, and the earliest touch date seen so far.
ENGAGEMENT = Table(
    "live_lead_engagement",
    [LEAD_ID, *fields(is_known="boolean", touched_on="date")],
    key=["lead_id"],
    check_key=False,
)


def apply_daily_deltas(
    transaction: Transaction, table: Table, deltas: DataFrame, days: Days
) -> None:
    """Add deltas, which must fall within ``days``, to the stored measures. Drop rows whose measures are all zero."""
    totals = sum_by(table.key, transaction.read(table, days), deltas)
    has_nonzero_measure = " OR ".join(
        f"{name} <> 0" for name in table.columns if name not in table.key
    )
    transaction.replace_days(table, totals.where(has_nonzero_measure), days)


def rep_activity_stream(crm: Crm) -> StreamJob:
    """Build the streaming job for daily activity counts per rep, using the reps in ``crm`` as a static table."""

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        counts = assign_reps(
            count_activities_by_rep(crm.with_tables(activities=batch), None), crm
        ).drop("rep_name")
        apply_daily_deltas(
            transaction, LIVE_REP_ACTIVITY, counts, Days.found_in(batch, "activity_ts")
        )

    inputs = {"activities": ("rep_id", "activity_ts", "activity_type")}
    return StreamJob(
        LIVE_REP_ACTIVITY, inputs, lambda activities: activities, write_batch
    )


def _union_funnel_events(
    leads: DataFrame, activities: DataFrame, opportunities: DataFrame
) -> DataFrame:
    return union_by_name(
        leads.withColumn("is_lead", lit(True)), activities, opportunities
    )


def _write_funnel_batch(transaction: Transaction, events: DataFrame) -> None:
    lead_updates = checkpoint(
        events.where(col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            (count("is_lead") > 0).alias("is_known"),
            day_of(F.min("activity_ts")).alias("touched_on"),
        )
    )
    previous_state = transaction.look_up(ENGAGEMENT, lead_updates).toDF(
        "lead_id", "was_known", "was_touched_on"
    )
    changed_leads = materialize(
        lead_updates.rows.join(previous_state, "lead_id", "left")
        .withColumns(
            {
                "is_known": greatest("is_known", "was_known"),
                "touched_on": least("touched_on", "was_touched_on"),
            }
        )
        .where("NOT (is_known <=> was_known AND touched_on <=> was_touched_on)")
    )
    # For each changed lead, decrement the count on its previous engagement date and increment it on the new one.
    engagement_deltas = array(
        struct(
            when(col("was_known"), col("was_touched_on")).alias("metric_date"),
            lit(-1).alias("leads"),
        ),
        struct(
            when(col("is_known"), col("touched_on")).alias("metric_date"),
            lit(1).alias("leads"),
        ),
    )
    deltas = sum_by(
        ["metric_date"],
        changed_leads.select(inline(engagement_deltas)).withColumnRenamed(
            "leads", "leads_engaged"
        ),
        _group_by_day(events, "created_at").agg(count("*").alias("leads_created")),
        _group_by_day(events, "close_date")
        .agg(*opportunity_measures())
        .drop("pipeline_created"),
    )

    def update_daily_totals() -> None:
        daily_deltas = materialize(deltas.where(col("metric_date").isNotNull()))
        apply_daily_deltas(
            transaction, LIVE_EXEC_FUNNEL, daily_deltas, Days.found_in(daily_deltas)
        )

    upsert_engagement = partial(
        transaction.upsert, ENGAGEMENT, changed_leads.select(*ENGAGEMENT.columns)
    )
    run_concurrently(transaction.spark, [update_daily_totals, upsert_engagement])


def _group_by_day(events: DataFrame, time_col: str) -> GroupedData:
    return events.where(col(time_col).isNotNull()).groupBy(
        day_of(time_col).alias("metric_date")
    )


EXEC_FUNNEL_STREAM = StreamJob(
    LIVE_EXEC_FUNNEL,
    {
        "leads": ("lead_id", "created_at"),
        "activities": ("lead_id", "activity_ts"),
        "opportunities": ("close_date", "amount", "stage_name"),
    },
    _union_funnel_events,
    _write_funnel_batch,
)


def stream_rep_daily_activity(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
) -> DataFrame:
    """Stream activities into daily call, email, meeting and total counts per rep. Late rows update their event date."""
    crm = open_crm(spark, source)
    return rep_activity_stream(crm).replay(spark, crm, deliveries, warehouse)


def stream_exec_funnel(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
) -> DataFrame:
    """Stream leads, activities and opportunities into daily funnel volumes and revenue.

    An activity may arrive before its lead. A late-arriving earlier touch corrects the totals of past days.
    """
    return EXEC_FUNNEL_STREAM.replay(spark, source, deliveries, warehouse)
