"""Erase the personal data of leads deleted in the CRM, preserving activity and revenue totals."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit, when

from funnelmill.errors import ErasureIncomplete
from funnelmill.ingest.export_format import (
    LEAD,
    VERSION_ORDER,
    read_validated_exports,
    filter_valid_lines,
)
from funnelmill.ingest.mirror import MIRROR, TOUCH_CHANGES, with_mirror_tables
from funnelmill.ingest.quarantine import ACCEPTED, LINE_KEY, QUARANTINE
from funnelmill.operators.checkpoints import Checkpoint, checkpoint, join_by_pointer
from funnelmill.operators.combine import (
    latest_by,
    union_by_name,
    sum_by,
    anti_join_null_safe,
)
from funnelmill.operators.skew import HotKeys, skew_join
from funnelmill.session import run_concurrently, written
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import SCHEMAS
from funnelmill.warehouse import Table, Target, Transaction, Warehouse, open_warehouse
from funnelmill.warehouse.table import LEAD_ID, fields, measure_fields

# Maps each table that references leads to its row count column in the erasure receipt.
COUNT_COLUMN_BY_TABLE = {
    "crm_exports": "export_lines",
    "leads": "lead_rows",
    "interactions": "interaction_rows",
    "lead_status_changes": "status_rows",
    "activities": "activity_rows",
    "opportunities": "opportunity_rows",
}
# Rows in these tables contribute to totals, so they are retained and only their identifying columns are nulled.
COLUMNS_TO_NULLIFY = {"activities": ("lead_id", "notes"), "opportunities": ("lead_id",)}
# Loads do not maintain these tables, so each erasure copies them from the source.
RAW_TABLES = {
    name: Table(f"raw_{name}", fields(**SCHEMAS[name]))
    for name in COUNT_COLUMN_BY_TABLE
    if name not in MIRROR
}
ERASURE_TABLES = {name: (MIRROR | RAW_TABLES)[name] for name in COUNT_COLUMN_BY_TABLE}

ERASURE_RECEIPT = Table(
    "erasure_receipt",
    [LEAD_ID, *measure_fields("bigint", *COUNT_COLUMN_BY_TABLE.values())],
    key=["lead_id"],
)


def erase_deleted_leads(
    spark: SparkSession, source: Source, mirror: Target = None
) -> DataFrame:
    """Atomically erase from the mirror all leads whose latest export line is a delete, and return the receipt.

    A lead's export lines and its rows in leads, interactions and the status history are deleted. Its activities and
    opportunities are retained with ``lead_id`` and notes nulled. The source is never modified; tables missing from
    the mirror are copied with the erasure applied. The receipt records each lead's row counts at its first erasure.

    Raises ``ErasureIncomplete`` if any row of an erased lead is still readable, or if earlier runs left obsolete
    directories, which this job may not delete: delete the ones listed in the error. Erasure is idempotent.
    """
    crm, mirror = open_crm(spark, source), open_warehouse(spark, mirror)
    lines = checkpoint(_read_lead_export_lines(crm))
    latest_versions = latest_by(
        filter_valid_lines(lines.rows), ["lead_id"], VERSION_ORDER
    )
    erased = written(latest_versions.where("is_deleted").select("lead_id"))

    with mirror.transaction() as transaction:
        all_in_receipt = (
            transaction.has(ERASURE_RECEIPT)
            and erased.join(
                transaction.read(ERASURE_RECEIPT), "lead_id", "anti"
            ).isEmpty()
        )
        if not all_in_receipt or _has_residual_data(crm, mirror, erased):
            _erase(transaction, with_mirror_tables(crm, mirror), lines, erased)

    if _has_residual_data(crm, mirror, erased):
        raise ErasureIncomplete(
            "rows of erased leads can still be read from the mirror"
        )
    tables = (*ERASURE_TABLES.values(), QUARANTINE, ACCEPTED, TOUCH_CHANGES)
    if obsolete_dirs := [
        folder for table in tables for folder in mirror.free_unused(table)
    ]:
        raise ErasureIncomplete(
            f"the tables are erased, but earlier runs left folders to remove: {', '.join(obsolete_dirs)}"
        )
    return mirror.read(ERASURE_RECEIPT)


def _erase(
    transaction: Transaction, crm: Crm, lines: Checkpoint, erased: DataFrame
) -> None:
    erased_line_keys = written(
        join_by_pointer(lines.rows, lines.size, erased, "lead_id", "left_semi").select(
            *LINE_KEY
        )
    )
    touch_changes = transaction.read(TOUCH_CHANGES)
    hot_keys = crm.hot_keys("activities", "lead_id")
    overwrites = [
        (
            ERASURE_TABLES["crm_exports"],
            anti_join_null_safe(crm.read("crm_exports"), erased_line_keys, LINE_KEY),
        ),
        *[
            (
                table,
                anti_join_null_safe(
                    transaction.read(table), erased_line_keys, LINE_KEY
                ),
            )
            for table in (QUARANTINE, ACCEPTED)
        ],
        (
            TOUCH_CHANGES,
            _nullify_erased_columns(touch_changes, ["lead_id"], erased, hot_keys),
        ),
    ]
    new_receipts = _count_rows_per_lead(crm, lines.rows, erased).join(
        transaction.read(ERASURE_RECEIPT), "lead_id", "left_anti"
    )
    writes = [partial(transaction.overwrite, table, df) for table, df in overwrites]
    writes += [
        partial(_erase_from_table, transaction, crm, name, erased)
        for name in ERASURE_TABLES
        if name != "crm_exports"
    ]
    run_concurrently(
        crm.spark, [*writes, partial(transaction.append, ERASURE_RECEIPT, new_receipts)]
    )


def _erase_from_table(
    transaction: Transaction, crm: Crm, name: str, erased: DataFrame
) -> None:
    """Erase leads from a table. For existing mirror tables, rewrite only affected days and those with pending changes."""
    table = ERASURE_TABLES[name]
    hot_keys = crm.hot_keys(name, "lead_id")
    if name in RAW_TABLES or not transaction.has(table):
        source_df = (
            crm.read(name).withColumn("from_export", lit(False)).select(*table.columns)
        )
        transaction.overwrite(table, _remove_leads(source_df, name, erased, hot_keys))
        return
    affected_keys = checkpoint(
        skew_join(
            transaction.read(table), erased, "lead_id", hot_keys, "left_semi"
        ).select(*table.key)
    )
    affected_df = transaction.look_up(table, affected_keys)
    changes = union_by_name(
        affected_keys.rows.withColumn("goes", lit(True)),
        _remove_leads(affected_df, name, erased, hot_keys),
    )
    transaction.merge(table, changes, deleted=col("goes").isNotNull())
    transaction.compact(table)


def _remove_leads(
    df: DataFrame, name: str, erased: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    if name in COLUMNS_TO_NULLIFY:
        return _nullify_erased_columns(df, COLUMNS_TO_NULLIFY[name], erased, hot_keys)
    return skew_join(df, erased, "lead_id", hot_keys, "left_anti")


def _nullify_erased_columns(
    df: DataFrame, columns: Sequence[str], erased: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    flagged_df = skew_join(
        df, erased.withColumn("is_erased", lit(True)), "lead_id", hot_keys
    )
    masked_columns = {
        column: when(isnull("is_erased"), col(column)) for column in columns
    }
    return flagged_df.withColumns(masked_columns).drop("is_erased")


def _count_rows_per_lead(crm: Crm, lines: DataFrame, leads: DataFrame) -> DataFrame:
    """Count each given lead's rows in every table, aggregating by id before joining to the leads."""
    lead_references = [
        (lines if name == "crm_exports" else crm.read(name, "lead_id")).select(
            "lead_id", lit(1).alias(count_col)
        )
        for name, count_col in COUNT_COLUMN_BY_TABLE.items()
    ]
    return sum_by(["lead_id"], leads, *lead_references).join(
        leads, "lead_id", "left_semi"
    )


def _has_residual_data(crm: Crm, mirror: Warehouse, erased: DataFrame) -> bool:
    mirrored_crm = crm.with_tables(
        **{name: mirror.read(table) for name, table in ERASURE_TABLES.items()}
    )
    return (
        not _count_rows_per_lead(
            mirrored_crm, _read_lead_export_lines(mirrored_crm), erased
        )
        .where(greatest(*COUNT_COLUMN_BY_TABLE.values()) > 0)
        .isEmpty()
    )


def _read_lead_export_lines(crm: Crm) -> DataFrame:
    """Read the lead export lines that have a lead id, including those that fail validation."""
    lines = read_validated_exports(crm, LEAD).withColumnRenamed("record_id", "lead_id")
    return lines.where(col("lead_id").isNotNull()).drop("fields", "payload")
