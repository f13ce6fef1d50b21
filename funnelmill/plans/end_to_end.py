"""End-to-end pipeline from raw exports to daily metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmill.days import Day, Days
from funnelmill.ingest.export_format import ACTIVITY, LEAD, OPPORTUNITY
from funnelmill.ingest.mirror import load_exports, with_mirror_tables
from funnelmill.plans.daily_run import run_days, get_run_totals
from funnelmill.sources import Source, open_crm
from funnelmill.warehouse import Target, open_warehouse


def exports_to_daily_metrics(
    spark: SparkSession,
    source: Source,
    first_day: Day = date(2025, 12, 1),
    last_day: Day = date(2026, 1, 14),
    mirror: Target = None,
    warehouse: Target = None,
) -> DataFrame:
    """Load the lead, activity and opportunity exports into the mirror, then backfill a date range from it.

    The mirror and the metrics are stored separately so that analysts never need access to raw records.
    Returns the control totals for the range, which are unchanged by rerunning the pipeline.
    """
    days = Days.between(first_day, last_day)
    crm = open_crm(spark, source)
    mirror = open_warehouse(spark, mirror)
    warehouse = open_warehouse(spark, warehouse)
    load_exports(crm, mirror, [LEAD, ACTIVITY, OPPORTUNITY])
    run_days(with_mirror_tables(crm, mirror), warehouse, days)
    return get_run_totals(warehouse, days).drop("runs_logged")
