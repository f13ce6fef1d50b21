"""The system log: job events with a level, a message and JSON details."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from funnelmill.functions.json_text import is_json
from funnelmill.functions.times import day_of, utc_now
from funnelmill.logs.ids import get_max_id
from funnelmill.operators.combine import union_by_name
from funnelmill.session import single_row_df
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import EVENT_TIME, FUNNEL_TABLES
from funnelmill.warehouse import (
    Field,
    Table,
    Target,
    Transaction,
    Warehouse,
    open_warehouse,
)

SYSTEM_LOG = Table(
    "system_log",
    [
        Field("log_id", "bigint", required=True),
        Field("event_time", "timestamp_ntz", default=utc_now),
        Field("log_level", "string", required=True),
        Field("message", "string", required=True),
        Field("extra_json", "string", check=is_json),
    ],
    key=["log_id"],
    check_key=False,
)

LOAD_DETAILS_SCHEMA = (
    "table_name string, load_date date, rows_loaded bigint, rows_undated bigint"
)


def log_events(transaction: Transaction, events: DataFrame) -> int:
    """Append events (``log_level``, ``message``, ``extra_json``) with new ids and the current timestamp.

    The whole batch is rejected if any event is missing a level or message, or has invalid JSON details.
    Returns the previous maximum id; only the new events have higher ids.
    """
    max_id = get_max_id(transaction, SYSTEM_LOG)
    # Sort deterministically so a retried task assigns the same id to each event.
    sorted_events = events.sortWithinPartitions(*events.columns)
    transaction.append(
        SYSTEM_LOG,
        sorted_events.withColumn("log_id", monotonically_increasing_id() + max_id + 1),
    )
    return max_id


def log_event(warehouse: Warehouse, level: str, message: str, **details) -> None:
    """Append a single event in its own transaction."""
    event = single_row_df(warehouse.spark).select(
        lit(level).alias("log_level"),
        lit(message).alias("message"),
        lit(json.dumps(details, default=str)).alias("extra_json"),
    )
    with warehouse.transaction() as transaction:
        log_events(transaction, event)


@contextmanager
def failures_logged(warehouse: Warehouse, job: str, **details) -> Iterator[None]:
    """Log any exception raised in the block as one ERROR event, then re-raise it."""
    try:
        yield
    except Exception as exc:
        try:
            error = {"code": type(exc).__name__}
            log_event(
                warehouse,
                "ERROR",
                f"{job} failed: {exc}",
                job=job,
                **details,
                error=error,
            )
        except Exception as log_exc:
            exc.add_note(f"This failure could not be logged: {log_exc}")
        raise


def system_log_append(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Log the number of rows loaded per source table and day, and return the new events as stored.

    Loads with null event timestamps are logged as warnings. An empty warehouse log is seeded from the source's log.
    """
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    events = union_by_name(
        *[_count_daily_loads(crm, table) for table in FUNNEL_TABLES]
    ).select(
        when(col("rows_undated") > 0, "WARN").otherwise("INFO").alias("log_level"),
        lit("load checked").alias("message"),
        to_json(struct("table_name", "load_date", "rows_loaded", "rows_undated")).alias(
            "extra_json"
        ),
    )
    with warehouse.transaction() as transaction:
        if transaction.is_empty(SYSTEM_LOG) and crm.has("system_log"):
            transaction.overwrite(SYSTEM_LOG.unchecked(), crm.read("system_log"))
        previous_max_id = log_events(transaction, events)
    return (
        warehouse.read(SYSTEM_LOG)
        .where(col("log_id") > previous_max_id)
        .select(
            "log_id",
            "log_level",
            "message",
            inline(array(from_json("extra_json", LOAD_DETAILS_SCHEMA))),
        )
        .select(
            "table_name",
            "load_date",
            "log_id",
            "log_level",
            "message",
            "rows_loaded",
            "rows_undated",
        )
    )


def _count_daily_loads(crm: Crm, table: str) -> DataFrame:
    return (
        crm.read(table, EVENT_TIME[table], "loaded_at")
        .groupBy(day_of("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("rows_loaded"),
            count_if(col(EVENT_TIME[table]).isNull()).alias("rows_undated"),
        )
        .withColumn("table_name", lit(table))
    )
