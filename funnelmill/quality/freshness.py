"""Reports on metric freshness and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from funnelmill.days import Day, Days
from funnelmill.defaults import HALF_YEAR_START, YEAR_END
from funnelmill.functions.numbers import or_zero, ratio
from funnelmill.functions.times import day_of
from funnelmill.logs.run_log import RUN_LOG
from funnelmill.operators.combine import union_by_name
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import FUNNEL_TABLES
from funnelmill.warehouse import Target, open_warehouse

MISSING = "missing"
STALE = "stale"
FRESH = "fresh"


def freshness(crm: Crm, run_log: DataFrame, days: Days) -> DataFrame:
    """Return each day's freshness status with counts of finished runs, source rows and unprocessed rows."""
    runs = (
        union_by_name(days.as_frame(crm.spark), run_log.where(days.hold()))
        .groupBy("metric_date")
        .agg(
            count("finished_at").alias("runs"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )
    is_unprocessed = col("last_finished_at").isNull() | (
        col("loaded_at") > col("last_finished_at")
    )
    source_counts = (
        union_by_name(
            *[crm.dated(table, "loaded_at", days=days) for table in FUNNEL_TABLES]
        )
        # Safe to broadcast: one row per requested day, regardless of data volume.
        .join(broadcast(runs), "metric_date")
        .groupBy("metric_date")
        .agg(
            count("*").alias("source_rows"),
            count_if(is_unprocessed).alias("unseen_rows"),
        )
    )
    return runs.join(source_counts, "metric_date", "left").select(
        *runs.columns,
        or_zero("source_rows").alias("source_rows"),
        or_zero("unseen_rows").alias("unseen_rows"),
        when(col("runs") == 0, MISSING)
        .when(col("unseen_rows") > 0, STALE)
        .otherwise(FRESH)
        .alias("freshness"),
    )


def metrics_freshness(
    spark: SparkSession,
    source: Source,
    first_day: Day = HALF_YEAR_START,
    last_day: Day = YEAR_END,
    warehouse: Target = None,
) -> DataFrame:
    """Classify each day's metrics as missing, fresh or stale (rows were loaded after the day's last run).

    Uses the warehouse's run log if a warehouse is given, otherwise the source's.
    """
    crm = open_crm(spark, source)
    run_log = (
        open_warehouse(spark, warehouse).read(RUN_LOG)
        if warehouse
        else crm.read("run_log")
    )
    return freshness(crm, run_log, Days.between(first_day, last_day))


def load_delay_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of days between event date and load date for each funnel table.

    ``covered_share`` is the cumulative share of rows that a routine backfill of ``delay_days`` days would capture.
    """
    crm = open_crm(spark, source)
    delay = greatest(datediff(day_of("loaded_at"), "metric_date"), lit(0))
    window = Window.partitionBy("table_name")
    covered_share = ratio(
        F.sum("row_count").over(window.orderBy("delay_days")),
        F.sum("row_count").over(window),
    )
    return (
        union_by_name(
            *[
                crm.dated(name, "loaded_at").withColumn("table_name", lit(name))
                for name in FUNNEL_TABLES
            ]
        )
        .groupBy("table_name", delay.alias("delay_days"))
        .agg(count("*").alias("row_count"))
        .withColumn("covered_share", covered_share)
    )
