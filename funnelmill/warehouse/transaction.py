"""Transactional writes: each write goes to a new folder, and a single new manifest commits them all."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count, from_json, lit, pmod

from funnelmill.days import Days
from funnelmill.errors import TableSchemaMismatch, WriteConflict, WriteRejected
from funnelmill.files import Folder, numbered_subfolder
from funnelmill.operators.checkpoints import Checkpoint, checkpoint
from funnelmill.operators.combine import (
    union_by_name,
    semi_join_null_safe,
    anti_join_null_safe,
)
from funnelmill.warehouse.audit import (
    DAY_PARTITION_COLUMN,
    BatchAudit,
    day_partition_value,
    write_audited,
)
from funnelmill.warehouse.snapshot import (
    MANIFEST_FILE,
    VERSIONS_DIR,
    WRITE_PARTITION_COLUMN,
    Part,
    Snapshot,
    prune_parts,
)
from funnelmill.warehouse.table import DELETED, Table

# Each patch and each partially overwritten folder adds read overhead; above this limit they are compacted.
MOST_LOOSE_PARTS = 16
ROWS_PER_FILE = 5_000_000


class Transaction(Snapshot):
    """A set of writes committed atomically. It reads its own writes; threads may write to different tables.

    Every write creates its table if needed, fills omitted columns with their defaults and raises
    ``WriteRejected`` on a duplicate key, an overflow or an invalid value.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        super().__init__(spark, root)
        self._at_start = dict(self.manifest)
        self._written: list[str] = []
        self.changed_tables: set[str] = set()

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. An existing table keeps its rows."""
        self._set_parts(table, self.parts(table))

    def set_bookmark(self, name: str, value) -> None:
        self.manifest[f"bookmark:{name}"] = value

    def append(self, table: Table, df: DataFrame) -> BatchAudit:
        """Append rows. With ``check_key``, the write is rejected if a key already exists in the table."""
        existing_parts, (part, audit) = self._unpatched_parts(table), self._write(
            table, df
        )
        candidate_parts = (
            prune_parts(existing_parts, part.days)
            if table.day in table.key
            else existing_parts
        )
        if table.key and table.check_key and candidate_parts and audit.rows:
            new_count = anti_join_null_safe(
                self._read(table, [part]), self._read(table, candidate_parts), table.key
            ).count()
            if new_count < audit.rows:
                raise WriteRejected(
                    f"{table.name} already holds the keys of {audit.rows - new_count} rows",
                    audit,
                )
        self._set_parts(table, [*existing_parts, part])
        return audit

    def overwrite(self, table: Table, df: DataFrame) -> BatchAudit:
        """Replace all rows."""
        part, audit = self._write(table, df)
        self._set_parts(table, [part])
        return audit

    def replace_days(self, table: Table, df: DataFrame, days: Days) -> BatchAudit:
        """Overwrite the given days with ``df``. Days with no new rows become empty."""
        part, audit = self._write(table, df)
        if unexpected_days := sorted(set(part.days) - set(map(str, days))):
            raise WriteRejected(
                f"rows for {table.name} lie outside the days to replace, first on {unexpected_days[0]}",
                audit,
            )
        self._swap_days(table, days, [part])
        return audit

    def upsert(self, table: Table, df: DataFrame) -> BatchAudit:
        """Update existing rows that match a key in ``df`` and insert the rest. No rows are deleted.

        If the key includes the day column, only the days present in ``df`` are read and rewritten.
        """
        if table.day not in table.key:
            return self.merge(table, df, deleted=lit(False))
        part, audit = self._write(table, df)
        overlapping_parts = prune_parts(self.parts(table), part.days)
        new_parts = [part]
        if overlapping_parts and len(table.key) > 1:
            unchanged_df = anti_join_null_safe(
                self._read(table, overlapping_parts),
                self._read(table, new_parts),
                table.key,
            )
            new_parts.append(self._rewrite(table, unchanged_df))
        self._swap_days(table, part.days, new_parts)
        return audit

    def merge(self, table: Table, changes_df: DataFrame, deleted: Column) -> BatchAudit:
        """Delete existing rows that match a key in ``changes_df``, and insert the changes not marked ``deleted``.

        Only the changes are written, as a merge-on-read patch, so the cost scales with the changes rather
        than the table size. Accumulated patches are merged into one; full compaction is left to ``compact``.
        """
        columns = [name for name in changes_df.columns if name in table.columns]
        if self.is_empty(table):
            return self.overwrite(table, changes_df.where(~deleted).select(*columns))
        part, audit = self._write(
            table.of_changes(), changes_df.select(*columns, deleted.alias(DELETED.name))
        )
        self._set_parts(table, [*self.parts(table), part._replace(patch=True)])
        base_parts, patches = _split_base_and_patches(self.parts(table))
        if len(patches) > MOST_LOOSE_PARTS:
            merged_patch = self._rewrite(
                table.of_changes(), self._newest_changes(table, patches)
            )
            self._set_parts(table, [*base_parts, merged_patch._replace(patch=True)])
        return audit

    def compact(self, table: Table) -> None:
        """Compact the table into fewer files without changing its rows. Already compact data is not rewritten.

        Day-partitioned tables are evaluated per partition, and other tables as a whole.
        """
        parts = self.parts(table)
        if not table.day_folders:
            if len(parts) > 1 or any(part.trimmed for part in parts):
                self._set_parts(table, [self._rewrite(table, self.read(table))])
            return
        base_parts, patches = _split_base_and_patches(parts)
        replaced_keys = (
            self._replaced_keys(table, base_parts, patches)
            if base_parts and patches
            else None
        )
        files_per_day = (
            self._untidy_days(table, base_parts, patches, replaced_keys)
            if base_parts
            else {}
        )
        self._set_parts(table, base_parts)
        if files_per_day:
            keys_df = replaced_keys.as_lookup(*table.key) if patches else None
            df = self._patched(
                table, prune_parts(parts, files_per_day), replaced=keys_df
            ).where(col(DAY_PARTITION_COLUMN).isin(*files_per_day))
            file_count = from_json(lit(json.dumps(files_per_day)), "map<string, int>")[
                day_partition_value(table.day)
            ]
            file_bucket = pmod(F.hash(*table.columns), file_count)
            part, _ = self._write(
                table.unchecked(), df.select(*table.columns), file_bucket
            )
            self._swap_days(table, files_per_day, [part])

    def publish(self) -> None:
        """Commit the next version on top of any concurrent commits to other tables."""
        changed_entries = {
            name: entry
            for name, entry in self.manifest.items()
            if entry != self._at_start.get(name)
        }
        while changed_entries:
            latest = Snapshot(self.spark, self.root)
            if conflicts := [
                name
                for name in changed_entries
                if latest.manifest.get(name) != self._at_start.get(name)
            ]:
                self.roll_back()
                raise WriteConflict(
                    f"another job changed {', '.join(conflicts)} meanwhile"
                )
            staging_folder = self.root.new_name(f"{VERSIONS_DIR}/_draft-")
            self.root.write_text(
                f"{staging_folder}/{MANIFEST_FILE}",
                json.dumps(latest.manifest | changed_entries),
            )
            if self.root.publish(
                staging_folder, numbered_subfolder(VERSIONS_DIR, latest.version + 1)
            ):
                return

    def roll_back(self) -> None:
        """Delete the folders written by this transaction."""
        for folder in self._written:
            self.root.discard(folder)

    def _write(
        self, table: Table, df: DataFrame, file_bucket: Column | None = None
    ) -> tuple[Part, BatchAudit]:
        folder = self.root.new_name(f"{table.name}/{WRITE_PARTITION_COLUMN}=")
        self._written.append(folder)
        audit = write_audited(df, table, self.root.path(folder), file_bucket)
        if not audit.rows:
            self.root.discard(folder)
        return Part(folder, audit.days), audit

    def _rewrite(self, table: Table, existing_df: DataFrame) -> Part:
        return self._write(table.unchecked(), existing_df)[0]

    def _unpatched_parts(self, table: Table) -> list[Part]:
        if any(part.patch for part in self.parts(table)):
            raise TableSchemaMismatch(
                f"changes were merged into {table.name}; compact it before writing it in another way"
            )
        return self.parts(table)

    def _replaced_keys(
        self, table: Table, base_parts: list[Part], patches: list[Part]
    ) -> Checkpoint:
        """Return the base keys that a patch replaces or deletes, with their day partitions.

        This join only processes keys. Full rows are later joined to just these, however many keys the patches insert.
        """
        base_keys_df = self._scan(table, base_parts).select(
            *table.key, DAY_PARTITION_COLUMN
        )
        return checkpoint(
            semi_join_null_safe(
                base_keys_df, self._scan(table.of_changes(), patches), table.key
            ).distinct()
        )

    def _untidy_days(
        self,
        table: Table,
        base_parts: list[Part],
        patches: list[Part],
        replaced_keys: Checkpoint | None,
    ) -> dict[str, int]:
        """Return the target file count for each day partition that is affected by a patch or has too many files."""
        base_df = self._scan(table, base_parts).select(
            DAY_PARTITION_COLUMN, col("_metadata.file_path").alias("file")
        )
        counts_df = (
            base_df.groupBy(DAY_PARTITION_COLUMN, "file")
            .count()
            .withColumn("patched", lit(False))
        )
        if patches:
            changes_df = self._scan(table.of_changes(), patches)
            upsert_counts_df = (
                changes_df.where(~col(DELETED.name))
                .groupBy(day_partition_value(table.day).alias(DAY_PARTITION_COLUMN))
                .count()
            )
            counts_df = union_by_name(
                counts_df,
                union_by_name(
                    upsert_counts_df, replaced_keys.rows.select(DAY_PARTITION_COLUMN)
                ).withColumn("patched", lit(True)),
            )
        target_file_count = ceil(F.sum("count") / ROWS_PER_FILE)
        needs_compaction = bool_or("patched") | (count("file") > target_file_count)
        day_stats_df = counts_df.groupBy(DAY_PARTITION_COLUMN).agg(
            target_file_count.alias("needed"), needs_compaction.alias("untidy")
        )
        return dict(day_stats_df.where("untidy").drop("untidy").collect())

    def _swap_days(self, table: Table, days: Iterable, new_parts: list[Part]) -> None:
        parts = self._unpatched_parts(table)
        retained_parts = prune_parts(
            parts, {day for part in parts for day in part.days} - set(map(str, days))
        )
        trimmed_parts = [part for part in retained_parts if part.trimmed]
        if len(trimmed_parts) > MOST_LOOSE_PARTS and not table.day_folders:
            retained_parts = [part for part in retained_parts if not part.trimmed] + [
                self._rewrite(table, self._read(table, trimmed_parts))
            ]
        self._set_parts(table, retained_parts + new_parts)

    def _set_parts(self, table: Table, parts: list[Part]) -> None:
        non_empty_parts = [list(part) for part in parts if part.days]
        self.manifest[f"table:{table.name}"] = {
            "layout": table.layout,
            "parts": non_empty_parts,
        }
        self.changed_tables.add(table.name)


def _split_base_and_patches(parts: list[Part]) -> tuple[list[Part], list[Part]]:
    return [part for part in parts if not part.patch], [
        part for part in parts if part.patch
    ]
