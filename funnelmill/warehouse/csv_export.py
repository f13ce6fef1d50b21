"""CSV exports for people and tools outside Spark."""

from pyspark.sql import DataFrame

from funnelmill.errors import WriteConflict
from funnelmill.files import numbered_subfolder
from funnelmill.warehouse.store import Warehouse

# RFC 4180 quoting, preserving whitespace and microseconds. Null is an empty field; an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Write ``df`` as a new export version that supersedes the previous one, and return its path.

    The version is published only once it is fully written. Reading its files in name order
    preserves the row order of ``df``.
    """
    root = warehouse.root
    export_dir = f"_exports/{name}"
    staging_dir = root.new_name(f"{export_dir}/_draft-")
    df.write.options(**CSV_OPTIONS).csv(root.path(staging_dir))
    version_dir = numbered_subfolder(export_dir, root.highest_number(export_dir) + 1)
    if not root.publish(staging_dir, version_dir):
        raise WriteConflict(f"another job exported {name} at the same moment")
    return root.path(version_dir)


def get_latest_export_path(warehouse: Warehouse, name: str) -> str | None:
    """Return the path of an export's latest version, or None if it has no versions."""
    export_dir = f"_exports/{name}"
    latest_version = warehouse.root.highest_number(export_dir)
    return (
        warehouse.root.path(numbered_subfolder(export_dir, latest_version))
        if latest_version
        else None
    )


def list_export_names(warehouse: Warehouse) -> list[str]:
    return warehouse.root.names("_exports/*")


def list_stale_export_paths(warehouse: Warehouse) -> list[str]:
    """Return the paths of all superseded or incomplete export versions."""
    root = warehouse.root
    names = list_export_names(warehouse)
    paths = {
        root.path(f"_exports/{name}/{subdir}")
        for name in names
        for subdir in root.names(f"_exports/{name}/*")
    }
    return sorted(paths - {get_latest_export_path(warehouse, name) for name in names})
