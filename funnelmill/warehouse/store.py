"""Atomic transactions across Parquet tables, using the write-audit-publish pattern.

Plain Parquet has no MERGE or transactions, and overwriting in place exposes partial results.
Every write therefore goes to a new folder, and a run commits by publishing one small versioned
manifest that lists the active folders. Readers use the latest manifest, so they see either all of
a run's writes or none, and a failed job leaves the tables unchanged.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from funnelmill.days import Days
from funnelmill.files import Folder
from funnelmill.session import new_scratch_path
from funnelmill.warehouse.catalog import NAMESPACE_KEY, refresh_views
from funnelmill.warehouse.snapshot import Snapshot
from funnelmill.warehouse.table import Table
from funnelmill.warehouse.transaction import Transaction


class Warehouse:
    """A namespace of tables under one root folder, which is created by the first transaction."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Tables read from the same snapshot are consistent with each other."""
        return Snapshot(self.spark, self.root)

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        return self.snapshot().read(table, days)

    def rebuild(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows as stored."""
        with self.transaction() as transaction:
            transaction.overwrite(table, df)
        return transaction.read(table)

    def free_unused(self, table: Table) -> list[str]:
        """Delete folders written by this run that the table no longer references. They must not still be in use.

        Returns the unreferenced folders of other runs, which this job must not delete.
        """
        unused_folders = self.snapshot().unused_by(table)
        for folder in filter(self.root.is_own, unused_folders):
            self.root.discard(folder)
        return [
            self.root.path(folder)
            for folder in unused_folders
            if not self.root.is_own(folder)
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back on error."""
        transaction = Transaction(self.spark, self.root)
        try:
            yield transaction
        except BaseException:
            transaction.roll_back()
            raise
        transaction.publish()
        if transaction.bookmark(NAMESPACE_KEY):
            refresh_views(self.snapshot(), transaction.changed_tables)


Target = Warehouse | str | None


def open_warehouse(spark: SparkSession, warehouse: Target = None) -> Warehouse:
    """Open the given warehouse or location. Defaults to a new, empty warehouse in the cluster's shared folder."""
    if isinstance(warehouse, Warehouse):
        return warehouse
    return Warehouse(spark, warehouse or new_scratch_path(spark, "warehouse"))
