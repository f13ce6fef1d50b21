"""Read-only JDBC access to CRM tables."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from funnelmill.sources.schemas import id_column

NUM_CONNECTIONS = 32
FETCH_SIZE = 10_000


def read_jdbc_query(spark: SparkSession, url: str, query: str) -> DataFrame:
    """Push a query down to the database and read the result over a single connection."""
    return _jdbc_reader(spark, url).option("query", query).load()


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, connections: int = NUM_CONNECTIONS
) -> DataFrame:
    """Read a full table in parallel, range-partitioned on its ID column."""
    key = id_column(table)
    bounds_query = f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
    min_id, max_id = read_jdbc_query(spark, url, bounds_query).first()
    return (
        _jdbc_reader(spark, url)
        .options(
            dbtable=table, **build_partition_options(key, min_id, max_id, connections)
        )
        .load()
    )


def build_partition_options(
    key: str, min_id: int | None, max_id: int | None, connections: int
) -> dict:
    """Return JDBC options for range partitioning on ``key``, or an empty dict if the table has no IDs.

    The bounds only set the partition stride: the first and last partitions are open-ended and the first
    also includes null IDs, so every row is read exactly once.
    """
    if min_id is None:
        return {}
    return {
        "partitionColumn": key,
        "lowerBound": min_id,
        "upperBound": max_id,
        "numPartitions": connections,
    }


def _jdbc_reader(spark: SparkSession, url: str) -> DataFrameReader:
    return spark.read.format("jdbc").options(
        url=url, fetchsize=FETCH_SIZE, preferTimestampNTZ=True
    )
