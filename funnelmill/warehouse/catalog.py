"""Spark catalog views that let any session query warehouse tables by name."""

from collections.abc import Collection

from funnelmill.warehouse.snapshot import (
    Part,
    Snapshot,
    get_part_paths,
    day_filter_sql,
    empty_table_sql,
)
from funnelmill.warehouse.table import DELETED, Table

# Bookmark key for the catalog namespace in which the warehouse is published.
NAMESPACE_KEY = "catalog_namespace"


def refresh_views(snapshot: Snapshot, changed_tables: Collection[str]) -> None:
    """Point the views of changed tables at this snapshot's files, and create any missing views."""
    spark = snapshot.spark
    namespace = snapshot.bookmark(NAMESPACE_KEY)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for table in snapshot.tables():
        if table.name in changed_tables or not spark.catalog.tableExists(
            f"{namespace}.{table.name}"
        ):
            spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{table.name} AS {_build_view_sql(snapshot, table)}"
            )


def _build_view_sql(snapshot: Snapshot, table: Table) -> str:
    """Build a standalone Spark SQL query equivalent to ``Snapshot.read``."""

    def build_source_sql(parts: list[Part]) -> str:
        pattern = snapshot.root.path("{" + ",".join(get_part_paths(table, parts)) + "}")
        return f"parquet.`{pattern.replace('`', '``')}`"

    def build_select_sql(
        parts: list[Part], condition: str, later_patches: list[Part]
    ) -> str:
        join_condition = " AND ".join(
            f"later.{key} <=> stored.{key}" for key in table.key
        )
        anti_join = (
            f"ANTI JOIN {build_source_sql(later_patches)} AS later ON {join_condition}"
            if later_patches
            else ""
        )
        return f"SELECT {', '.join(table.columns)} FROM {build_source_sql(parts)} AS stored {anti_join} WHERE {condition}"

    parts = snapshot.parts(table)
    patches = [part for part in parts if part.patch]
    trimmed_parts = [part for part in parts if part.trimmed and not table.day_folders]
    full_parts = [part for part in parts if part not in patches + trimmed_parts]
    selects = [build_select_sql(full_parts, "true", patches)] if full_parts else []
    selects += [
        build_select_sql([part], day_filter_sql(table, part.days), patches)
        for part in trimmed_parts
    ]
    selects += [
        build_select_sql([part], f"NOT {DELETED.name}", patches[i:])
        for i, part in enumerate(patches, start=1)
    ]
    return " UNION ALL ".join(selects) or empty_table_sql(table)
