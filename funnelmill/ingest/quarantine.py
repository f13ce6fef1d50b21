"""Split export lines into valid lines to load and invalid lines to quarantine for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from funnelmill.ingest.export_format import read_validated_exports, filter_valid_lines
from funnelmill.session import materialize, run_concurrently
from funnelmill.sources import Source, open_crm
from funnelmill.sources.schemas import SCHEMAS
from funnelmill.warehouse import Table, Target, Transaction, open_warehouse
from funnelmill.warehouse.table import fields

# Composite key that uniquely identifies an export line.
LINE_KEY = ["line_id", "file_name"]

QUARANTINE = Table(
    "export_quarantine",
    fields(line_id="bigint", file_name="string", reason="string", payload="string"),
    key=LINE_KEY,
    check_key=False,
)

ACCEPTED = Table(
    "export_accepted", fields(**SCHEMAS["crm_exports"]), key=LINE_KEY, check_key=False
)


def materialise_validated_lines(checked: DataFrame) -> DataFrame:
    """Materialise validated lines for reuse by the load and the quarantine. Only invalid lines retain their payload."""
    return materialize(
        checked.withColumn("payload", when(col("reason").isNotNull(), col("payload")))
    )


def set_aside(transaction: Transaction, checked: DataFrame) -> None:
    """Quarantine invalid lines with their raw payload and rejection reason. The upsert deduplicates redelivered lines."""
    transaction.upsert(
        QUARANTINE, checked.where(col("reason").isNotNull()).select(*QUARANTINE.columns)
    )


def export_quarantine(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Write each export line to the accepted or quarantine table, and return the quarantine table.

    Rejection reasons, in evaluation order: ``unknown_object``, ``not_json``,
    ``bad_id`` and ``bad_time``.
    """
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    checked = materialize(
        read_validated_exports(crm).select(*ACCEPTED.columns, "reason")
    )
    valid_lines = filter_valid_lines(checked).drop("reason")
    with warehouse.transaction() as transaction:
        run_concurrently(
            spark,
            [
                lambda: set_aside(transaction, checked),
                lambda: transaction.upsert(ACCEPTED, valid_lines),
            ],
        )
    return warehouse.read(QUARANTINE)
