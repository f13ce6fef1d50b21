"""The date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    extract,
    last_day,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from funnelmill.functions.times import period_start
from funnelmill.operators.combine import union_by_name
from funnelmill.session import materialize
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import FUNNEL_TABLES
from funnelmill.warehouse import Table, Target, open_warehouse
from funnelmill.warehouse.table import METRIC_DATE, fields

DATE_DIMENSION = Table(
    "dim_date",
    [
        METRIC_DATE,
        *fields(calendar_year="int", calendar_quarter="int", calendar_month="int"),
        *fields(iso_year="int", iso_week="int", week_start="date", day_of_week="int"),
        *fields(is_month_end="boolean", has_events="boolean"),
    ],
    key=["metric_date"],
)


def build_date_dimension(crm: Crm) -> DataFrame:
    """Build one row per date from the first event to the last. Weeks start on Monday, which is day 1."""
    event_days = materialize(
        union_by_name(*[crm.dated(table) for table in FUNNEL_TABLES]).distinct()
    )
    day = col("metric_date")
    date_spine = (
        event_days.agg(
            F.min(day).alias("first"), datediff(F.max(day), F.min(day)).alias("length")
        )
        .select("first", explode(sequence(lit(0), "length")).alias("offset"))
        .select(date_add("first", "offset").alias("metric_date"))
    )
    return date_spine.join(
        event_days.withColumn("is_event_day", lit(True)), "metric_date", "left"
    ).select(
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        extract(lit("yearofweek"), day).alias("iso_year"),
        weekofyear(day).alias("iso_week"),
        period_start(day, "week").alias("week_start"),
        (weekday(day) + 1).alias("day_of_week"),
        (day == last_day(day)).alias("is_month_end"),
        col("is_event_day").isNotNull().alias("has_events"),
    )


def date_dimension(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Rebuild the date dimension to cover the full date range of CRM events, without gaps."""
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    return warehouse.rebuild(DATE_DIMENSION, build_date_dimension(crm))
