"""Backfill jobs for date ranges, recent days, interrupted backfills and missed runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelmill.days import Day, Days
from funnelmill.defaults import (
    HALF_YEAR_START,
    QUARTER_START,
    RUN_DATE,
    TODAY,
    YEAR_END,
)
from funnelmill.logs.run_log import RUN_LOG, find_unlogged_days
from funnelmill.metrics.metric import Metric
from funnelmill.plans.daily_run import (
    DAILY_METRICS,
    run_daily_metrics,
    run_days,
    get_run_totals,
)
from funnelmill.quality.freshness import STALE, freshness
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Target, Warehouse, open_warehouse


def backfill_last_n_days(
    spark: SparkSession,
    source: Source,
    days_back: int = 30,
    today: Day = TODAY,
    warehouse: Target = None,
) -> DataFrame:
    """Backfill the four daily tables for the ``days_back`` days before today in one run and return the control totals."""
    return run_daily_metrics(spark, source, days_back, today, warehouse)


def backfill_date_range(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    warehouse: Target = None,
    metrics: Sequence[Metric] = DAILY_METRICS,
) -> DataFrame:
    """Backfill the four daily tables for a date range in one run and return the control totals.

    Days outside the range are unchanged.
    """
    days = Days.between(first_day, last_day)
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    run_days(crm, warehouse, days, metrics)
    return get_run_totals(warehouse, days)


def resumable_backfill(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    since: datetime | str | None = None,
    warehouse: Target = None,
    metrics: Sequence[Metric] = DAILY_METRICS,
) -> DataFrame:
    """Backfill a long date range one month at a time. Call again to resume after an interruption.

    Progress is tracked solely by the run log, and a partially written month is never committed.
    To reprocess days logged by older runs, pass the backfill's original start time (UTC)
    as ``since``.
    """
    days = Days.between(first_day, last_day)
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    for month in find_unlogged_days(warehouse.snapshot(), days, since).by_month():
        run_days(crm, warehouse, month, metrics)
    return get_run_totals(warehouse, days)


def catch_up_missed_runs(
    spark: SparkSession,
    source: Source,
    first_day: Day = HALF_YEAR_START,
    last_day: Day = YEAR_END,
    warehouse: Target = None,
    metrics: Sequence[Metric] = DAILY_METRICS,
) -> DataFrame:
    """Process the days in a range that are missing from the run log in one pass and return their control totals."""
    days = Days.between(first_day, last_day)
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    _seed_run_log(crm, warehouse)
    missed_days = find_unlogged_days(warehouse.snapshot(), days)
    run_days(crm, warehouse, missed_days, metrics)
    return get_run_totals(warehouse, missed_days)


def rerun_stale_days(
    spark: SparkSession,
    source: Source,
    first_day: Day = HALF_YEAR_START,
    last_day: Day = YEAR_END,
    warehouse: Target = None,
    metrics: Sequence[Metric] = DAILY_METRICS,
) -> DataFrame:
    """Rerun the days in a range that received source rows after their last run and return their control totals."""
    days = Days.between(first_day, last_day)
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    _seed_run_log(crm, warehouse)
    freshness_df = freshness(crm, warehouse.read(RUN_LOG), days)
    stale_days = Days.found_in(freshness_df.where(freshness_df.freshness == STALE))
    run_days(crm, warehouse, stale_days, metrics)
    return get_run_totals(warehouse, stale_days)


def _seed_run_log(crm: Crm, warehouse: Warehouse) -> None:
    """Seed an empty warehouse run log from the source's run log, if there is one."""
    with warehouse.transaction() as transaction:
        if transaction.is_empty(RUN_LOG) and crm.has("run_log"):
            transaction.overwrite(RUN_LOG.unchecked(), crm.read("run_log"))
