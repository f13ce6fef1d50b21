"""System log reporting: job activity, durations and errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get_json_object,
    lit,
    struct,
    when,
)

from funnelmill.functions.json_text import parse_digits, with_json_fields
from funnelmill.functions.numbers import WIDE_INTEGER_TYPE, ratio
from funnelmill.functions.sales import UNKNOWN, equals_ignore_case
from funnelmill.functions.times import day_of
from funnelmill.sources import Source, open_crm


def with_details(events: DataFrame) -> DataFrame:
    """Add ``job_name``, ``duration_ms`` and ``error_code`` from each event's JSON details."""
    fields = col("fields")
    return with_json_fields(events, "extra_json").select(
        *events.columns,
        coalesce(fields["job"], lit(UNKNOWN)).alias("job_name"),
        parse_digits(fields["duration_ms"], most=15).alias("duration_ms"),
        when(
            fields["error"].isNotNull(), get_json_object("extra_json", "$.error.code")
        ).alias("error_code"),
    )


def system_log_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize event, error and warning counts, mean and max duration, and the top error code per day and job.

    Ties for the most frequent error code go to the first in code-point order.
    """
    events = with_details(open_crm(spark, source).spread("system_log"))
    stats_by_code = events.groupBy(
        day_of("event_time").alias("log_date"), "job_name", "error_code"
    ).agg(
        count("*").alias("events"),
        count_if(equals_ignore_case("log_level", "ERROR")).alias("errors"),
        count_if(equals_ignore_case("log_level", "WARN")).alias("warnings"),
        count("duration_ms").alias("durations"),
        F.sum(col("duration_ms").cast(WIDE_INTEGER_TYPE)).alias("total_ms"),
        F.max("duration_ms").alias("longest_ms"),
    )
    error_sort_key = when(
        col("error_code").isNotNull(), struct(-col("events"), "error_code")
    )
    return stats_by_code.groupBy("log_date", "job_name").agg(
        *[F.sum(name).alias(name) for name in ("events", "errors", "warnings")],
        ratio(F.sum("total_ms"), F.sum("durations")).alias("avg_duration_ms"),
        F.max("longest_ms").alias("max_duration_ms"),
        F.min(error_sort_key)["error_code"].alias("top_error_code"),
    )
