"""Shared helpers for document tables, which must have an integer ``doc_id`` and a ``text`` column.

Other columns are never read, so their names cannot collide with an operator's own columns. Rows with
the same id and text are one document; the same id with a different text is a separate document.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from funnelmill.operators.checkpoints import Checkpoint
from funnelmill.session import written

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def clean_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def select_texts(documents: DataFrame) -> DataFrame:
    return select_keyed_texts(documents).drop("text_hash")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*document_key(), clean_text("text"))


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` (at most one row per document) on the document key, using null-safe equality."""
    renamed_findings = findings.withColumnsRenamed(
        {name: f"_found_{name}" for name in DOCUMENT_KEY_COLUMNS}
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_found_{name}")) for name in DOCUMENT_KEY_COLUMNS
    ]
    return df.join(renamed_findings, join_conditions, "left").drop(
        *[f"_found_{name}" for name in DOCUMENT_KEY_COLUMNS]
    )


def nest_rows_with_key(documents: DataFrame) -> DataFrame:
    """Return the document key and a ``row`` struct of all columns. ``select("row.*")`` restores the input."""
    return documents.select(*document_key(), struct("*").alias("row"))


def checkpoint_to_parquet(df: DataFrame, pending: Column | None = None) -> Checkpoint:
    """Write ``df`` to the shared folder as Parquet so Spark has size statistics, counting rows in the same pass."""
    observation = Observation()
    pending_count = count("*") if pending is None else count_if(pending)
    observed_df = df.observe(
        observation, count("*").alias("size"), pending_count.alias("pending")
    )
    return Checkpoint(written(observed_df), **observation.get)
