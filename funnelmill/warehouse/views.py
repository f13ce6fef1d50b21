"""SQL access to the warehouse tables, for analysts and dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from funnelmill.warehouse.store import Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each table as a temporary view with the same name, all from a single snapshot."""
    snapshot = warehouse.snapshot()
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in snapshot.tables()]


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query against the warehouse tables. ``:name`` parameters are bound, never interpolated into the SQL."""
    register_views(warehouse)
    return warehouse.spark.sql(query, args=dict(parameters or {}))
