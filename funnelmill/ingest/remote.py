"""Copy the CRM tables from a read-only source to the metrics warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from funnelmill.errors import SourceError
from funnelmill.functions.numbers import total
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.repeats import find_duplicate_id_rows
from funnelmill.operators.skew import find_hot_keys
from funnelmill.session import run_concurrently
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import MIRROR_TABLES, SCHEMAS, id_column
from funnelmill.warehouse import Table, Target, Transaction, open_warehouse
from funnelmill.warehouse.table import fields

SOURCE_COPY_TABLES = {
    table: Table(f"source_{table}", fields(**SCHEMAS[table])) for table in MIRROR_TABLES
}


def remote_source_read(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Copy the six CRM tables into the warehouse and return row and id statistics for each copy.

    Nothing is committed unless all six have their declared columns and match their source row counts.
    """
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    with warehouse.transaction() as transaction:
        profiles = run_concurrently(
            spark,
            [
                partial(_copy_table, transaction, crm, table)
                for table in SOURCE_COPY_TABLES
            ],
        )
    return union_by_name(*profiles)


def _copy_table(transaction: Transaction, crm: Crm, table: str) -> DataFrame:
    """Copy a table, verify its row count and return a profile of the copy."""
    source_df = crm.read(table)
    copied_count = transaction.overwrite(SOURCE_COPY_TABLES[table], source_df).rows
    expected_count = source_df.count()
    if copied_count != expected_count:
        raise SourceError(
            f"source table {table} has {expected_count} rows, but {copied_count} arrived"
        )
    return _profile_table(
        table, transaction.read(SOURCE_COPY_TABLES[table]), copied_count
    )


def _profile_table(table: str, df: DataFrame, row_count: int) -> DataFrame:
    """Profile a table. Only rows with a duplicate or null id can be identical, so only those are compared in full."""
    key = id_column(table)
    duplicate_candidates = union_by_name(
        find_duplicate_id_rows(df, key, find_hot_keys(df, key, row_count)),
        df.where(isnull(key)),
    )
    duplicate_counts = (
        duplicate_candidates.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(
            (F.sum("count") - 1).alias("surplus_ids"),
            F.sum(col("count") - 1).alias("surplus_rows"),
        )
    )
    is_data_row = isnull("surplus_rows")
    has_id = isnotnull(key)
    return union_by_name(df.select(key), duplicate_counts).select(
        lit(table).alias("table_name"),
        count_if(is_data_row).alias("row_count"),
        count_if(is_data_row & ~has_id).alias("null_ids"),
        (count_if(is_data_row & has_id) - total("surplus_ids", where=has_id)).alias(
            "distinct_ids"
        ),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        (count_if(is_data_row) - total("surplus_rows")).alias("distinct_rows"),
    )
