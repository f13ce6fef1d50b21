"""Snapshot reads: a manifest lists the active Parquet folders of each table and their active days."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, coalesce, col, expr, lit, when

from funnelmill.days import Days
from funnelmill.errors import TableSchemaMismatch
from funnelmill.files import Folder, numbered_subfolder
from funnelmill.operators.checkpoints import Checkpoint
from funnelmill.operators.combine import union_by_name, anti_join_null_safe
from funnelmill.warehouse.audit import (
    DAY_PARTITION_COLUMN,
    UNDATED_PARTITION,
    day_partition_value,
)
from funnelmill.warehouse.table import DELETED, Table

VERSIONS_DIR = "_versions"
MANIFEST_FILE = "manifest.json"
WRITE_PARTITION_COLUMN = "write"

# A transformation applied to each scan of a table before the scans are combined.
ScanTransform = Callable[[DataFrame], DataFrame]


class Part(NamedTuple):
    """The output folder of one write and the days that are still active in it.

    ``trimmed`` means the folder also contains days that have since been overwritten. The rows of a
    ``patch`` replace or delete earlier rows with the same key.
    """

    folder: str
    days: list[str]
    trimmed: bool = False
    patch: bool = False


def prune_parts(parts: list[Part], days: Iterable) -> list[Part]:
    """Prune the parts to the given days. Patches are kept in full because they can affect any day."""
    requested_days = set(map(str, days))
    return [
        part._replace(
            days=retained_days, trimmed=part.trimmed or retained_days != part.days
        )
        for part in parts
        if (
            retained_days := [
                day for day in part.days if part.patch or day in requested_days
            ]
        )
    ]


def get_part_paths(table: Table, parts: list[Part]) -> list[str]:
    """Return the folders that contain the data files of the given parts."""
    if table.day_folders:
        return [
            f"{part.folder}/{DAY_PARTITION_COLUMN}={day}"
            for part in parts
            for day in part.days
        ]
    return [part.folder for part in parts]


def day_filter_sql(table: Table, days: Iterable[str]) -> str:
    """Build a SQL predicate that matches rows on any of the given manifest days."""
    predicate = Days(day for day in days if day != UNDATED_PARTITION).condition(
        table.day
    )
    return (
        f"({predicate} OR {table.day} IS NULL)"
        if UNDATED_PARTITION in days
        else predicate
    )


class Snapshot:
    """All tables as of one published version."""

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self.root = root
        self.version = root.highest_number(VERSIONS_DIR)
        manifest_path = (
            f"{numbered_subfolder(VERSIONS_DIR, self.version)}/{MANIFEST_FILE}"
        )
        self.manifest: dict = (
            json.loads(root.read_text(manifest_path)) if self.version else {}
        )

    def has(self, table: Table) -> bool:
        return f"table:{table.name}" in self.manifest

    def is_empty(self, table: Table) -> bool:
        return not self.parts(table)

    def tables(self) -> list[Table]:
        """Return the definitions of the stored tables, with the metadata needed to read them."""
        entries = (
            entry
            for name, entry in sorted(self.manifest.items())
            if name.startswith("table:")
        )
        return [Table.from_layout(entry["layout"]) for entry in entries]

    def bookmark(self, name: str, default=None):
        """Return a small value that a job committed with its data, such as a read offset."""
        return self.manifest.get(f"bookmark:{name}", default)

    def parts(self, table: Table) -> list[Part]:
        entry = self.manifest.get(f"table:{table.name}")
        if entry and entry["layout"] != table.layout:
            raise TableSchemaMismatch(
                f"table {table.name} is stored as {entry['layout']}, not as {table.layout}"
            )
        return [Part(*part) for part in entry["parts"]] if entry else []

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days``. Folders with no matching day are pruned."""
        if days is None:
            return self._read(table, self.parts(table))
        return self._read(table, prune_parts(self.parts(table), days)).where(
            days.hold(table.day)
        )

    def read_partitioned(self, table: Table, day_column: str) -> DataFrame:
        """Read a day-partitioned table with its partition date as ``day_column``. Filters on it prune partitions."""
        df = self._patched(table, self.parts(table))
        return df.select(
            *table.columns, col(DAY_PARTITION_COLUMN).try_cast("date").alias(day_column)
        )

    def read_with_files(self, table: Table, file_column: str) -> DataFrame:
        """Read a table with each row's source file path as ``file_column``."""
        file_path = lit("") if self.is_empty(table) else col("_metadata.file_path")
        df = self._patched(
            table,
            self.parts(table),
            lambda scan_df: scan_df.withColumn(file_column, file_path),
        )
        return df.select(*table.columns, file_column)

    def look_up(self, table: Table, batch: Checkpoint) -> DataFrame:
        """Read a table, prefiltering each scan by the batch's keys. The result may include non-matching rows."""
        return self._patched(
            table, self.parts(table), partial(batch.sieve, keys=table.key)
        ).select(*table.columns)

    def unused_folders(self) -> list[str]:
        """List folders this version does not reference: superseded, orphaned by a killed job, or being written."""
        return [
            self.root.path(folder)
            for table in self.tables()
            for folder in self.unused_by(table)
        ]

    def unused_by(self, table: Table) -> list[str]:
        parts = self.parts(table)
        trimmed_parts = [part for part in parts if part.trimmed and table.day_folders]
        folders = [
            f"{table.name}/{name}" for name in self.root.names(f"{table.name}/*")
        ]
        folders += [
            f"{part.folder}/{name}"
            for part in trimmed_parts
            for name in self.root.names(f"{part.folder}/*=*")
        ]
        return sorted(
            set(folders)
            - {part.folder for part in parts}
            - set(get_part_paths(table, trimmed_parts))
        )

    def _read(self, table: Table, parts: list[Part]) -> DataFrame:
        return self._patched(table, parts).select(*table.columns)

    def _patched(
        self,
        table: Table,
        parts: list[Part],
        transform: ScanTransform = lambda df: df,
        replaced: DataFrame | None = None,
    ) -> DataFrame:
        """Read the parts and apply their patches. ``replaced`` holds the patched base keys, if already known."""
        base_df = transform(
            self._scan(table, [part for part in parts if not part.patch])
        )
        patches = [part for part in parts if part.patch]
        if not patches:
            return base_df
        upserts_df = (
            self._newest_changes(table, patches, transform)
            .where(~col(DELETED.name))
            .drop(DELETED.name)
        )
        if table.day_folders:
            upserts_df = upserts_df.withColumn(
                DAY_PARTITION_COLUMN, day_partition_value(table.day)
            )
        if replaced is None:
            replaced = transform(self._scan(table.of_changes(), patches))
        return union_by_name(
            anti_join_null_safe(base_df, replaced, table.key), upserts_df
        )

    def _newest_changes(
        self,
        table: Table,
        patches: list[Part],
        transform: ScanTransform = lambda df: df,
    ) -> DataFrame:
        """Return each key's rows from the latest patch that contains that key."""
        changes_df = self._scan(table.of_changes(), patches)
        if len(patches) == 1:
            return transform(changes_df)
        patch_index_exprs = [
            when(_is_from_part(part), index) for index, part in enumerate(patches)
        ]
        changes_df = transform(
            changes_df.withColumn("_patch", coalesce(*patch_index_exprs))
        )
        superseded_df = (
            changes_df.groupBy(*table.key)
            .agg(F.min("_patch").alias("_first"), F.max("_patch").alias("_last"))
            .where("_first < _last")
            .withColumn("_patch", expr("explode(sequence(_first, _last - 1))"))
        )
        return anti_join_null_safe(
            changes_df, superseded_df, [*table.key, "_patch"]
        ).drop("_patch")

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        """Read all the parts in a single scan. Day-partitioned tables include the partition column."""
        if not parts:
            empty_df = self.spark.sql(empty_table_sql(table))
            return (
                empty_df.withColumn(DAY_PARTITION_COLUMN, lit(UNDATED_PARTITION))
                if table.day_folders
                else empty_df
            )
        reader = self.spark.read.schema(table.schema)
        if table.day_folders:
            reader = reader.schema(
                f"{table.schema}, {WRITE_PARTITION_COLUMN} string, {DAY_PARTITION_COLUMN} string"
            )
            reader = reader.option("basePath", self.root.path(table.name))
        df = reader.parquet(*map(self.root.path, get_part_paths(table, parts)))
        if table.day_folders or not any(part.trimmed for part in parts):
            return df
        # The first filter is pushed down to Parquet. The second drops a part's stale days that are active in another.
        active_days = {day for part in parts for day in part.days}
        stale_conditions = [
            _is_from_part(part) & ~expr(f"({day_filter_sql(table, part.days)}) IS TRUE")
            for part in parts
            if part.trimmed
        ]
        return df.where(day_filter_sql(table, active_days)).where(
            ~array_contains(array(*stale_conditions), True)
        )


def empty_table_sql(table: Table) -> str:
    """Build a query the optimizer knows is empty, so it can eliminate joins and unions that involve it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return f"SELECT {columns} WHERE false"


def _is_from_part(part: Part) -> Column:
    return col("_metadata.file_path").contains(part.folder)
