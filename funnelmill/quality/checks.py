"""Row-level data quality checks to run on the CRM mirror before building metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    to_json,
    trim,
)

from funnelmill.functions.numbers import total
from funnelmill.functions.sales import ACTIVITY_TYPES, is_lost, is_won
from funnelmill.logs.system_log import log_events
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.skew import skew_join
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Table, Target, open_warehouse
from funnelmill.warehouse.table import CREATED_AT, fields

QUALITY_RESULTS = Table(
    "source_quality_results",
    [
        *fields(
            table_name="string",
            check_name="string",
            failed_rows="bigint",
            total_rows="bigint",
            passed="boolean",
        ),
        CREATED_AT,
    ],
    key=["table_name", "check_name"],
)


def check_sources(crm: Crm) -> DataFrame:
    """Return one row per check with its failed row count. All checks on a table run in a single pass."""
    rep_ids = crm.read("reps", "rep_id")
    lead_times = (
        crm.read("leads", "lead_id", "created_at")
        .groupBy("lead_id")
        .agg(F.min("created_at").alias("since"))
    )

    leads = crm.read("leads", "lead_id", "rep_id", "created_at", "loaded_at")
    lead_checks = {
        "null_id": col("lead_id").isNull(),
        "null_time": col("created_at").isNull(),
        "future_time": col("created_at") > col("loaded_at"),
    }

    activities = crm.read(
        "activities", "lead_id", "rep_id", "activity_ts", "activity_type"
    )
    known_leads = lead_times.withColumn("has_lead", lit(True))
    activities = skew_join(
        activities, known_leads, "lead_id", crm.hot_keys("activities", "lead_id")
    )
    activity_checks = {
        "null_time": col("activity_ts").isNull(),
        "no_lead": col("has_lead").isNull(),
        "before_lead": col("activity_ts") < col("since"),
        "odd_type": col("activity_type").isNull()
        | ~col("activity_type").isin(*ACTIVITY_TYPES),
    }

    opportunities = crm.read(
        "opportunities", "lead_id", "close_date", "amount", "stage_name", "status"
    )
    opportunity_checks = {
        "null_time": col("close_date").isNull(),
        "null_amount": col("amount").isNull(),
        "negative_amount": col("amount") < 0,
        "won_and_lost": is_won() & is_lost(),
        # Outcomes are derived from stage_name because status is blank. Detect if status gets populated.
        "status_filled": trim("status") != "",
    }

    results = union_by_name(
        _count_failures("leads", leads, lead_checks, "no_rep", rep_ids),
        _count_failures("activities", activities, activity_checks, "no_rep", rep_ids),
        _count_failures(
            "opportunities",
            opportunities,
            opportunity_checks,
            "no_lead",
            lead_times.select("lead_id"),
        ),
    )
    return results.withColumn("passed", col("failed_rows") == 0)


def source_quality_checks(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Check the mirror for missing, unknown and implausible values; store the results and log each failed check."""
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    with warehouse.transaction() as transaction:
        transaction.overwrite(QUALITY_RESULTS, check_sources(crm))
        results = transaction.read(QUALITY_RESULTS).drop(CREATED_AT.name)
        warnings = results.where(~col("passed")).select(
            lit("WARN").alias("log_level"),
            format_string("%s failed the check %s", "table_name", "check_name").alias(
                "message"
            ),
            to_json(struct(lit("quality_checks").alias("job"), *results.columns)).alias(
                "extra_json"
            ),
        )
        log_events(transaction, warnings)
    return results


def _count_failures(
    table: str,
    df: DataFrame,
    checks: Mapping[str, Column],
    fk_check_name: str,
    parent_ids: DataFrame,
) -> DataFrame:
    """Count the rows matching each failure condition, plus foreign key violations as ``fk_check_name``.

    Rows are pre-aggregated by foreign key, so hot keys do not skew the join to ``parent_ids``.
    """
    (join_key,) = parent_ids.columns
    return (
        df.groupBy(join_key)
        .agg(
            count("*").alias("rows"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
        .join(parent_ids.withColumn("known", lit(True)), join_key, "left")
        .agg(
            total("rows").alias("total_rows"),
            total("rows", where=col("known").isNull()).alias(fk_check_name),
            *[total(name).alias(name) for name in checks],
        )
        .unpivot("total_rows", [fk_check_name, *checks], "check_name", "failed_rows")
        .select(
            lit(table).alias("table_name"), "check_name", "failed_rows", "total_rows"
        )
    )
