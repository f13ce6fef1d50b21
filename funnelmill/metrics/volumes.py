"""Daily row counts for source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from funnelmill.days import Days
from funnelmill.sources import Crm


def count_rows_by_day(
    crm: Crm, table: str, output_col: str, days: Days | None
) -> DataFrame:
    """Return the table's row count per ``metric_date``, including duplicates, in ``output_col``."""
    return (
        crm.dated(table, days=days)
        .groupBy("metric_date")
        .agg(count("*").alias(output_col))
    )
