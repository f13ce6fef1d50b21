"""Helpers that use small tables to check how a job would behave at scale."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from funnelmill.session import settings_changed


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins within the block. Explicit broadcast hints still apply."""
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def max_task_row_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single final-stage task, using 32 shuffle partitions."""
    conf = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    with settings_changed(df.sparkSession, conf):
        partition_ids_df = df.select(spark_partition_id().alias("task"))
        row_counts = [
            count for _, count in partition_ids_df.groupBy("task").count().collect()
        ]
    return max(row_counts) / sum(row_counts)


def sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute the DataFrame and sum a metric over the physical plan nodes of the given operator."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == operator else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    with settings_changed(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
        return sum_subtree(executed_df._jdf.queryExecution().executedPlan())
