"""Landing zone for incoming CRM data."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx

from funnelmill.errors import InvalidParameter, WriteConflict
from funnelmill.files import Folder, numbered_subfolder
from funnelmill.functions.numbers import one_if
from funnelmill.functions.times import time_literal
from funnelmill.operators.combine import union_by_name
from funnelmill.session import single_row_df, run_concurrently
from funnelmill.sources import Crm
from funnelmill.sources.schemas import EVENT_TIME, get_schema_ddl

HEARTBEATS = "heartbeats"
CLOSED = "_closed"
END_OF_TIME = "+10001-01-01"
MIN_ROWS_PER_FILE = 25_000


class Inbox:
    """A landing directory with one subdirectory per table, each holding numbered deliveries of Parquet files.

    Deliveries are published atomically, so a stream never reads a partial one.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)

    def deliver(self, table: str, df: DataFrame) -> None:
        staging_dir = self._root.new_name("_drafts/")
        df.write.parquet(self._root.path(staging_dir))
        self.release(table, staging_dir)

    def deliver_loads(self, crm: Crm, since: str, until: str) -> None:
        """Deliver rows loaded into the append-only tables from ``since`` (inclusive) to ``until`` (exclusive)."""
        loads = crm.loaded_between(since, until)
        run_concurrently(
            self.spark,
            [partial(self.deliver, table, loads.read(table)) for table in EVENT_TIME],
        )
        self.heartbeat(until)

    def prepare(
        self, tables: Mapping[str, DataFrame], arrival_col: str, num_parts: int
    ) -> list[dict[str, str]]:
        """Range-partition tables on a shared column into roughly equal parts, and stage them without publishing.

        Returns a mapping of table name to staging directory for each part. Each part is written as
        enough files to keep all cores busy.
        """
        if num_parts < 1:
            raise InvalidParameter(
                f"the number of deliveries must be positive, not {num_parts}"
            )
        arrivals = union_by_name(*[df.select(arrival_col) for df in tables.values()])
        quantiles = percentile_approx(
            arrival_col, [i / num_parts for i in range(1, num_parts + 1)], accuracy=100
        )
        row_count, upper_bounds = arrivals.agg(
            count("*"), quantiles.cast("array<string>")
        ).first()
        splits = [
            lit(bound).cast(arrivals.schema[arrival_col].dataType)
            for bound in (upper_bounds or [])[:-1]
        ]
        part_number = sum(
            (one_if(col(arrival_col) > split) for split in splits), lit(0)
        )
        rows_per_file = max(
            MIN_ROWS_PER_FILE,
            row_count // (num_parts * self.spark.sparkContext.defaultParallelism),
        )
        staging_root = self._root.new_name("_drafts/")

        def stage_table(table: str) -> None:
            writer = (
                tables[table]
                .withColumn("part", part_number)
                .write.option("maxRecordsPerFile", rows_per_file)
            )
            writer.partitionBy("part").parquet(
                self._root.path(f"{staging_root}/{table}")
            )

        run_concurrently(self.spark, [partial(stage_table, table) for table in tables])
        return [
            {table: f"{staging_root}/{table}/part={part}" for table in tables}
            for part in range(len(splits) + 1)
        ]

    def release(self, table: str, staging_dir: str) -> None:
        """Publish a staged delivery. This is a no-op for an empty part, which has no staging directory."""
        if not self._root.exists(staging_dir):
            return
        self._root.make(table)
        if not self._root.publish(
            staging_dir, numbered_subfolder(table, self._root.highest_number(table) + 1)
        ):
            raise WriteConflict(f"another job delivered {table} at the same moment")

    def heartbeat(self, complete_until: str) -> None:
        """Signal that all rows loaded before ``complete_until`` have been delivered, so idle streams can advance."""
        self.deliver(
            HEARTBEATS,
            single_row_df(self.spark).select(
                time_literal(complete_until).alias("loaded_at")
            ),
        )

    def close(self) -> None:
        """Signal the end of input, so streams flush all pending results."""
        self._root.make(CLOSED)
        self.heartbeat(END_OF_TIME)

    def final_state(self, tables: Iterable[str]) -> list | None:
        """Return the inbox location and each table's last delivery number, or None if the inbox is still open."""
        return (
            [self._root.location, *map(self._root.highest_number, tables)]
            if self._root.exists(CLOSED)
            else None
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table's deliveries, or the heartbeats, as a stream with the declared schema."""
        schema = (
            "loaded_at timestamp_ntz" if table == HEARTBEATS else get_schema_ddl(table)
        )
        self._root.make(table)
        return (
            self.spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self._root.path(table))
        )
