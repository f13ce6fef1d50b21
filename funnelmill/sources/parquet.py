"""Reader for CRM tables stored as Parquet files or directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelmill.files import Folder

_schema_cache: dict[str, tuple[int, StructType]] = {}


def read_parquet_table(spark: SparkSession, folder: Folder, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its inferred schema.

    Schema inference triggers a Spark job, so the schema is cached until the table is modified.
    """
    name = f"{table}.parquet"
    path = folder.path(name)
    modified_at = folder.modified_at(name)
    cached_modified_at, schema = _schema_cache.get(path, (None, None))
    if modified_at and modified_at == cached_modified_at:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    _schema_cache[path] = modified_at, df.schema
    return df


def parquet_table_bytes(folder: Folder, table: str) -> int:
    return folder.size(f"{table}.parquet")
