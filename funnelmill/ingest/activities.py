"""Parse raw exports into typed activity rows, retaining every version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelmill.ingest.export_format import (
    ACTIVITY,
    read_validated_exports,
    filter_valid_lines,
)
from funnelmill.ingest.quarantine import (
    LINE_KEY,
    materialise_validated_lines,
    set_aside,
)
from funnelmill.operators.combine import anti_join_null_safe
from funnelmill.session import run_concurrently
from funnelmill.sources import Source, open_crm
from funnelmill.warehouse import Table, Target, open_warehouse
from funnelmill.warehouse.table import fields

EXPORTED_ACTIVITIES = Table(
    "exported_activities",
    fields(
        line_id="bigint",
        activity_id="bigint",
        lead_id="bigint",
        rep_id="bigint",
        activity_ts="timestamp_ntz",
        activity_type="string",
        modified_at="timestamp_ntz",
        is_deleted="boolean",
        bad_fields="int",
        file_name="string",
    ),
    key=LINE_KEY,
    day="activity_ts",
    day_folders=True,
    check_key=False,
)


def parse_activities(lines: DataFrame) -> DataFrame:
    """Parse each valid activity line into a typed row. ``bad_fields`` counts non-null values that failed to parse."""
    parse_error_flags = [
        (col("fields")[field].isNotNull() & col(column).isNull()).cast("int")
        for field, column in ACTIVITY.columns.items()
    ]
    return (
        lines.select("*", col("record_id").alias("activity_id"), *ACTIVITY.values())
        .withColumn("bad_fields", sum(parse_error_flags))
        .select(*EXPORTED_ACTIVITIES.columns)
    )


def ingest_activity_exports(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Load activity exports as typed rows in UTC, partitioned by day, and return the table.

    Rows with a null timestamp go to a separate partition, invalid lines are quarantined, and
    previously ingested lines are skipped.
    """
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    checked = materialise_validated_lines(read_validated_exports(crm, ACTIVITY))
    with warehouse.transaction() as transaction:
        new_activities = anti_join_null_safe(
            parse_activities(filter_valid_lines(checked)),
            transaction.read(EXPORTED_ACTIVITIES),
            LINE_KEY,
        )
        run_concurrently(
            spark,
            [
                lambda: set_aside(transaction, checked),
                lambda: transaction.append(EXPORTED_ACTIVITIES, new_activities),
            ],
        )
    return warehouse.read(EXPORTED_ACTIVITIES).drop("file_name")
