"""Recompute a set of days across several tables and log the run in one atomic transaction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from funnelmill.days import Day, Days
from funnelmill.defaults import TODAY
from funnelmill.functions.numbers import money
from funnelmill.functions.sales import CONVERTED, ENGAGED, UNENGAGED
from funnelmill.logs.run_log import RUN_LOG, log_run
from funnelmill.logs.system_log import failures_logged
from funnelmill.metrics.exec_funnel import EXEC_FUNNEL
from funnelmill.metrics.lead_funnel import LEAD_FUNNEL
from funnelmill.metrics.lead_stages import STAGE_SNAPSHOT
from funnelmill.metrics.lead_status import STATUS_SNAPSHOT
from funnelmill.metrics.metric import Metric, share_common_bases
from funnelmill.metrics.rep_efficiency import REP_EFFICIENCY
from funnelmill.metrics.rep_work import REP_ACTIVITY, REP_OPPORTUNITIES
from funnelmill.operators.combine import sum_by
from funnelmill.session import run_concurrently, transient_tables
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Target, Warehouse, open_warehouse

DAILY_METRICS = (LEAD_FUNNEL, REP_ACTIVITY, REP_OPPORTUNITIES, STATUS_SNAPSHOT)
EXECUTIVE_METRICS = (EXEC_FUNNEL, STAGE_SNAPSHOT, REP_EFFICIENCY)


def scheduled_metrics(executive: bool) -> Sequence[Metric]:
    """Return the four daily metrics, plus the three executive metrics if ``executive`` is set."""
    return DAILY_METRICS + EXECUTIVE_METRICS if executive else DAILY_METRICS


def run_days(
    crm: Crm,
    warehouse: Warehouse,
    days: Days,
    metrics: Sequence[Metric] = DAILY_METRICS,
) -> None:
    """Recompute ``days`` in each metric table, then append one run log row per day.

    All days are computed in one pass and the tables are refreshed concurrently. Readers see either
    the complete run or the previous one. Failures are logged as ERROR events and re-raised.
    """
    if not days:
        return
    with (
        failures_logged(
            warehouse, "run_daily_metrics", first_day=days.first, metric_date=days.last
        ),
        transient_tables(crm.spark),
    ):
        metrics = share_common_bases(metrics, crm, days)
        with warehouse.transaction() as transaction:
            run_concurrently(
                crm.spark,
                [partial(metric.refresh, transaction, crm, days) for metric in metrics],
            )
            log_run(transaction, days)


def get_run_totals(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return, for each day, one control total per daily table and the number of logged runs."""
    snapshot = warehouse.snapshot()
    totals_df = sum_by(
        ["metric_date"],
        days.as_frame(warehouse.spark),
        snapshot.read(LEAD_FUNNEL.table, days).select("metric_date", "new_leads"),
        snapshot.read(REP_ACTIVITY.table, days).select(
            "metric_date", "total_activities"
        ),
        snapshot.read(REP_OPPORTUNITIES.table, days).select(
            "metric_date", "revenue_won"
        ),
        snapshot.read(STATUS_SNAPSHOT.table, days).select(
            "metric_date", "leads_in_status"
        ),
        snapshot.read(RUN_LOG, days).select("metric_date", lit(1).alias("runs_logged")),
    )
    return totals_df.withColumn("revenue_won", money("revenue_won")).withColumnRenamed(
        "leads_in_status", "leads_in_snapshot"
    )


def run_daily_metrics(
    spark: SparkSession,
    source: Source,
    days_back: int = 1,
    today: Day | None = None,
    warehouse: Target = None,
    executive: bool = False,
) -> DataFrame:
    """Run the scheduled job: recompute yesterday, or the last ``days_back`` days, and return the control totals.

    ``today`` defaults to the current UTC date. Reruns are idempotent for the metrics, but each is logged.
    With ``executive``, the three executive tables are upserted in the same transaction.
    """
    days = Days.before(today, days_back)
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    run_days(crm, warehouse, days, scheduled_metrics(executive))
    return get_run_totals(warehouse, days)


def run_executive_metrics(
    spark: SparkSession,
    source: Source,
    run_date: Day | None = None,
    warehouse: Target = None,
) -> DataFrame:
    """Upsert the three executive tables for a day (default: yesterday) in one logged run and return the totals."""
    days = Days.before(None, 1) if run_date is None else Days([run_date])
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    run_days(crm, warehouse, days, EXECUTIVE_METRICS)
    return get_executive_totals(warehouse, days)


def get_executive_totals(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return, for each day, the KPIs stored in the three executive tables and the number of logged runs."""
    snapshot = warehouse.snapshot()
    stages = {"unengaged": UNENGAGED, "engaged": ENGAGED, "converted": CONVERTED}
    lead_count = col("leads_in_stage")
    stage_cols = [
        when(col("lead_stage") == stage, lead_count).alias(name)
        for name, stage in stages.items()
    ]
    rep_exprs = (
        "1 AS rep_rows",
        "touches AS rep_touches",
        "revenue_won AS rep_revenue",
    )
    totals_df = sum_by(
        ["metric_date"],
        snapshot.read(EXEC_FUNNEL.table, days).select(
            "metric_date", "leads_engaged", "revenue_won"
        ),
        snapshot.read(STAGE_SNAPSHOT.table, days).select("metric_date", *stage_cols),
        snapshot.read(REP_EFFICIENCY.table, days).selectExpr("metric_date", *rep_exprs),
        snapshot.read(RUN_LOG, days).select("metric_date", lit(1).alias("runs_logged")),
    )
    return totals_df.withColumns(
        {name: money(name) for name in ("revenue_won", "rep_revenue")}
    )


def smoke_test_daily_run(
    spark: SparkSession, source: Source, today: Day = TODAY
) -> DataFrame:
    """Run the scheduled job twice against a new, empty warehouse and return the day's control totals.

    Use this to validate a source or cluster before scheduling the job. The totals must match those
    of a single run, with two runs logged.
    """
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark)
    run_daily_metrics(spark, crm, today=today, warehouse=warehouse)
    return run_daily_metrics(spark, crm, today=today, warehouse=warehouse)
