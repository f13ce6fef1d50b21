"""Key uniqueness and referential integrity checks for the CRM mirror."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from funnelmill.operators.combine import union_by_name
from funnelmill.operators.repeats import find_duplicate_id_rows
from funnelmill.session import run_concurrently
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import EVENT_TIME, id_column

# Maps each parent table to its child tables. Foreign keys have the same name as the parent's ID column.
REFERENCING_TABLES = {
    "leads": ("activities", "opportunities", "interactions"),
    "reps": ("leads", "activities"),
    "accounts": ("leads", "opportunities"),
}


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate IDs in the append-only tables.

    ``versions`` is 1 for harmless duplicates, which are identical apart from ``loaded_at``.
    """
    crm = open_crm(spark, source)
    return union_by_name(
        *run_concurrently(
            spark, [partial(_find_duplicate_ids, crm, table) for table in EVENT_TIME]
        )
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Report lead, rep and account IDs that are referenced but missing from the mirror, so they can be refetched."""
    crm = open_crm(spark, source)
    return union_by_name(
        *[_find_missing_ids(crm, parent_table) for parent_table in REFERENCING_TABLES]
    )


def _find_duplicate_ids(crm: Crm, table: str) -> DataFrame:
    key = id_column(table)
    df = find_duplicate_id_rows(
        crm.read(table), key, crm.hot_keys(table, key)
    ).withColumnRenamed(key, "record_id")
    return (
        df.groupBy(*[name for name in df.columns if name != "loaded_at"])
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
        .groupBy(lit(table).alias("table_name"), "record_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
    )


def _find_missing_ids(crm: Crm, parent_table: str) -> DataFrame:
    key = id_column(parent_table)
    child_tables = REFERENCING_TABLES[parent_table]
    # Give each child table its own load time column, so a single groupBy on the ID covers all tables.
    references = [
        crm.read(table, key, "loaded_at").toDF(key, table) for table in child_tables
    ]
    reference_stats = [
        struct(
            lit(table).alias("table_name"),
            count(table).alias("row_count"),
            F.min(table).alias("first"),
        )
        for table in child_tables
    ]
    return (
        union_by_name(
            crm.read(parent_table, key).withColumn("is_target", lit(True)), *references
        )
        .where(col(key).isNotNull())
        .groupBy(col(key).alias("missing_id"))
        .agg(
            count("is_target").alias("targets"), array(*reference_stats).alias("usage")
        )
        .where(col("targets") == 0)
        .select(
            "missing_id",
            inline("usage").alias("table_name", "row_count", "first_loaded_at"),
        )
        .where(col("row_count") > 0)
        .select(
            "table_name",
            lit(key).alias("column_name"),
            "missing_id",
            "row_count",
            "first_loaded_at",
        )
    )
