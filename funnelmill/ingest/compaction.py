"""Compact the small files that incremental loads leave in mirror tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from funnelmill.functions.times import day_of
from funnelmill.ingest.mirror import MIRROR
from funnelmill.operators.combine import union_by_name
from funnelmill.warehouse import Table, Warehouse


def compact_table(warehouse: Warehouse, table: Table) -> list[str]:
    """Compact fragmented day partitions without changing their data, then clean up the replaced files.

    Readers see either the old files or the new ones, even if compaction is interrupted. A job only deletes
    files written by its own run; obsolete directories from earlier runs are returned for their owner to delete.
    """
    with warehouse.transaction() as transaction:
        transaction.compact(table)
    return warehouse.free_unused(table)


def activity_layout(mirror: Warehouse) -> DataFrame:
    """Return row statistics and the file count (``data_files``) for each day of the mirror's activities."""
    activities = mirror.snapshot().read_with_files(MIRROR["activities"], "file")
    activity_date = day_of("activity_ts").alias("activity_date")
    # Two distinct counts in one aggregation would triple the rows and buffer every aggregate for every id.
    id_counts = activities.groupBy(activity_date).agg(
        count_distinct("activity_id").alias("ids")
    )
    file_stats = activities.groupBy(activity_date, "file").agg(
        count("*").alias("rows"),
        count("notes").alias("noted"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return (
        union_by_name(id_counts, file_stats)
        .groupBy("activity_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("ids").alias("distinct_ids"),
            F.sum("noted").alias("noted_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
            count("file").cast("int").alias("data_files"),
        )
    )
