"""Maintain the latest version of each exported record from lines that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelmill.ingest.export_format import (
    validate_lines,
    get_newer_versions,
    filter_valid_lines,
)
from funnelmill.ingest.quarantine import set_aside
from funnelmill.session import cached, run_concurrently
from funnelmill.sources import Source
from funnelmill.streaming.job import DEFAULT_DELIVERIES, StreamJob
from funnelmill.warehouse import Table, Target, Transaction
from funnelmill.warehouse.table import fields

LIVE_RECORDS = Table(
    "live_export_records",
    fields(
        object_name="string",
        record_id="bigint",
        modified_at="timestamp_ntz",
        line_id="bigint",
        is_deleted="boolean",
        payload="string",
    ),
    key=["object_name", "record_id"],
    check_key=False,
)


def _validate_export_lines(crm_exports: DataFrame) -> DataFrame:
    return validate_lines(crm_exports).drop("fields")


def _write_batch(transaction: Transaction, checked: DataFrame) -> None:
    with cached(checked):
        versions = filter_valid_lines(checked).select(*LIVE_RECORDS.columns)
        newer_versions = get_newer_versions(versions, transaction, LIVE_RECORDS)
        run_concurrently(
            transaction.spark,
            [
                partial(transaction.upsert, LIVE_RECORDS, newer_versions),
                partial(set_aside, transaction, checked),
            ],
        )


EXPORT_RECORD_STREAM = StreamJob(
    LIVE_RECORDS,
    {"crm_exports": ("line_id", "file_name", "object_name", "payload")},
    _validate_export_lines,
    _write_batch,
    arrival="line_id",
)


def stream_export_upsert(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
) -> DataFrame:
    """Upsert streamed export lines into one row per record, and quarantine invalid lines.

    Deleted records are kept as tombstones so that an older, late-arriving line cannot restore them.
    """
    return EXPORT_RECORD_STREAM.replay(spark, source, deliveries, warehouse)
