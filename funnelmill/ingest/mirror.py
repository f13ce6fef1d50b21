"""The CRM mirror: stored copies of the six CRM tables, into which exports are merged."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from funnelmill.functions.numbers import money
from funnelmill.ingest.export_format import (
    EXPORT_OBJECTS,
    LEAD,
    OPPORTUNITY,
    ExportObject,
    read_validated_exports,
    matches_export_objects,
    get_newer_versions,
    filter_valid_lines,
)
from funnelmill.ingest.quarantine import materialise_validated_lines, set_aside
from funnelmill.metrics.credit import daily_opportunities
from funnelmill.operators.checkpoints import Checkpoint, checkpoint
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.skew import skew_join
from funnelmill.session import single_row_df, run_concurrently, written
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.sources.schemas import (
    EVENT_DAY_PARTITION,
    EVENT_TIME,
    MIRROR_TABLES,
    SCHEMAS,
    id_column,
)
from funnelmill.warehouse import Table, Target, Transaction, Warehouse, open_warehouse
from funnelmill.warehouse.table import fields

# Duplicate ids from the source are retained until an export replaces all rows for that id.
MIRROR = {
    name: Table(
        f"crm_{name}",
        fields(**SCHEMAS[name], from_export="boolean"),
        key=[id_column(name)],
        day=EVENT_TIME.get(name),
        day_folders=name in EVENT_TIME,
        check_key=False,
    )
    for name in MIRROR_TABLES
}

# Change log of the activities in each load after the initial one. Deleted activities have a null lead_id.
TOUCH_CHANGES = Table(
    "crm_touch_changes",
    fields(
        load_number="int",
        activity_id="bigint",
        lead_id="bigint",
        activity_ts="timestamp_ntz",
    ),
)
_LAST_LOAD_KEY = "activity_load_number"

# The last line applied to each record, including deleted records. Prevents a late-arriving older line
# from overwriting a newer one.
APPLIED_LINES = {
    name: Table(
        f"crm_{name}_applied_lines",
        fields(record_id="bigint", modified_at="timestamp_ntz", line_id="bigint"),
        key=["record_id"],
        check_key=False,
    )
    for name in MIRROR_TABLES
}


def with_mirror_tables(crm: Crm, mirror: Warehouse) -> Crm:
    """Return the source overlaid with the tables in the mirror's current snapshot."""
    snapshot = mirror.snapshot()

    def read_table(name: str) -> DataFrame:
        table = MIRROR[name]
        return (
            snapshot.read_partitioned(table, EVENT_DAY_PARTITION)
            if table.day_folders
            else snapshot.read(table)
        )

    mirrored_names = [name for name, table in MIRROR.items() if snapshot.has(table)]
    return crm.overlaid(mirrored_names, read_table, snapshot.read(TOUCH_CHANGES))


def replace_records(
    transaction: Transaction, name: str, changes: Checkpoint, deleted: Column
) -> None:
    """Delete the mirror rows for the changed ids across all partitions, then insert the changes not marked ``deleted``."""
    table = MIRROR[name]
    if name == "activities" and changes.size and transaction.has(table):
        load_number = transaction.bookmark(_LAST_LOAD_KEY, 0) + 1
        change_log = changes.rows.withColumns(
            {"load_number": lit(load_number), "lead_id": when(~deleted, col("lead_id"))}
        )
        transaction.append(TOUCH_CHANGES, change_log.select(*TOUCH_CHANGES.columns))
        transaction.set_bookmark(_LAST_LOAD_KEY, load_number)
    transaction.merge(table, changes.rows, deleted)


def load_rows(crm: Crm, mirror: Warehouse, name: str) -> None:
    """Load a batch of typed rows, replacing all existing rows for its ids. Duplicates within the batch are retained."""
    batch_df = crm.read(name).withColumn("from_export", lit(False))
    with mirror.transaction() as transaction:
        if transaction.has(MIRROR[name]):
            replace_records(transaction, name, checkpoint(batch_df), deleted=lit(False))
        else:
            # The initial load, usually the full history, is read only once and needs no checkpoint.
            transaction.overwrite(MIRROR[name], batch_df)


def load_exports(crm: Crm, mirror: Warehouse, objects: Sequence[ExportObject]) -> None:
    """Merge the exports for the given objects into the mirror and quarantine their invalid lines."""
    _merge_lines(
        crm,
        mirror,
        objects,
        materialise_validated_lines(read_validated_exports(crm, *objects)),
    )


def load_crm_mirror(
    spark: SparkSession, source: Source, mirror: Target = None
) -> DataFrame:
    """Atomically merge the exports into all six mirror tables and return a load report per object.

    Each record's latest line either deletes the record or replaces all its rows with a single row.
    ``superseded`` counts its remaining lines, plus any that are no newer than a previously applied line.
    ``ignored`` counts deletes for records that did not exist.
    """
    crm = open_crm(spark, source)
    mirror = open_warehouse(spark, mirror)
    crm_before = with_mirror_tables(crm, mirror)
    checked = materialise_validated_lines(read_validated_exports(crm))
    applied_changes = _merge_lines(crm_before, mirror, EXPORT_OBJECTS, checked)
    return _build_load_report(
        checked, applied_changes, crm_before, with_mirror_tables(crm, mirror)
    )


def merge_lead_exports(
    spark: SparkSession, source: Source, mirror: Target = None
) -> DataFrame:
    """Merge lead inserts, updates and deletes into the mirror and return the resulting leads table."""
    crm = open_crm(spark, source)
    mirror = open_warehouse(spark, mirror)
    load_exports(crm, mirror, [LEAD])
    return mirror.read(MIRROR["leads"]).select(
        "lead_id", *LEAD.columns.values(), "from_export"
    )


def merge_opportunity_exports(
    spark: SparkSession, source: Source, mirror: Target = None
) -> DataFrame:
    """Merge the opportunity exports into the mirror and return the close dates whose metrics changed."""
    crm, mirror = open_crm(spark, source), open_warehouse(spark, mirror)

    def get_daily_metrics(suffix: str) -> DataFrame:
        return daily_opportunities(with_mirror_tables(crm, mirror), None).select(
            "metric_date",
            col("opps_created").alias(f"opps_{suffix}"),
            col("pipeline_created").alias(f"amount_{suffix}"),
            col("revenue_won").alias(f"revenue_{suffix}"),
        )

    metrics_before = get_daily_metrics("before")
    load_exports(crm, mirror, [OPPORTUNITY])
    amount_columns = (
        "amount_before",
        "amount_after",
        "revenue_before",
        "revenue_after",
    )
    return (
        sum_by(["metric_date"], metrics_before, get_daily_metrics("after"))
        .where(
            "opps_before <> opps_after OR amount_before <> amount_after OR revenue_before <> revenue_after"
        )
        .select(
            "metric_date",
            "opps_before",
            "opps_after",
            *[money(name).alias(name) for name in amount_columns],
        )
    )


def _merge_lines(
    crm: Crm, mirror: Warehouse, objects: Sequence[ExportObject], checked: DataFrame
) -> list[Checkpoint]:
    """Merge valid lines, quarantine invalid ones, and return the applied changes for each object."""
    with mirror.transaction() as transaction:
        merges = [
            partial(_merge_object, transaction, crm, kind, checked) for kind in objects
        ]
        *applied_changes, _ = run_concurrently(
            crm.spark, [*merges, partial(set_aside, transaction, checked)]
        )
    return applied_changes


def _merge_object(
    transaction: Transaction, crm: Crm, kind: ExportObject, checked: DataFrame
) -> Checkpoint:
    applied_table = APPLIED_LINES[kind.table]
    versions = filter_valid_lines(checked.where(matches_export_objects(kind))).select(
        *applied_table.columns,
        *kind.values(),
        coalesce("exported_at", "modified_at").alias("loaded_at"),
        "is_deleted",
    )
    mirror_columns = {id_column(kind.table): col("record_id"), "from_export": lit(True)}
    changes = checkpoint(
        get_newer_versions(versions, transaction, applied_table).withColumns(
            mirror_columns
        )
    )
    upsert_applied_lines = partial(
        transaction.upsert, applied_table, changes.rows.select(*applied_table.columns)
    )
    run_concurrently(
        crm.spark,
        [
            partial(_apply_changes, transaction, crm, kind.table, changes),
            upsert_applied_lines,
        ],
    )
    return changes


def _apply_changes(
    transaction: Transaction, crm: Crm, name: str, changes: Checkpoint
) -> None:
    """Merge changes incrementally or, on the initial load, copy the source table with the changes applied."""
    table, key = MIRROR[name], id_column(name)
    if transaction.has(table):
        replace_records(transaction, name, changes, deleted=col("is_deleted"))
        return
    unchanged_df = skew_join(
        crm.read(name),
        changes.as_lookup(key),
        key,
        crm.hot_keys(name, key),
        "left_anti",
    )
    upserts = changes.rows.where(~col("is_deleted"))
    transaction.overwrite(
        table,
        union_by_name(
            unchanged_df.withColumn("from_export", lit(False)), upserts
        ).select(*table.columns),
    )


def _build_load_report(
    checked: DataFrame,
    applied_changes: Sequence[Checkpoint],
    crm_before: Crm,
    crm_after: Crm,
) -> DataFrame:
    object_names = explode(lit([kind.name for kind in EXPORT_OBJECTS])).alias(
        "object_name"
    )
    report = sum_by(
        ["object_name"],
        single_row_df(crm_before.spark).select(object_names),
        checked.where(matches_export_objects(*EXPORT_OBJECTS))
        .groupBy("object_name")
        .agg(count("*").alias("lines"), count("reason").alias("rejected")),
        *[
            _count_merge_outcomes(kind, changes, crm_before)
            for kind, changes in zip(EXPORT_OBJECTS, applied_changes, strict=True)
        ],
        _read_stored_ids(crm_after)
        .groupBy("object_name")
        .agg(count("*").alias("rows_after")),
    )
    return report.selectExpr(
        "object_name",
        "lines",
        "rejected",
        "lines - rejected - upserts - deletes AS superseded",
        "upserts - updated AS inserted",
        "updated",
        "deleted",
        "deletes - deleted AS ignored",
        "rows_after",
    )


def _count_merge_outcomes(
    kind: ExportObject, changes: Checkpoint, crm_before: Crm
) -> DataFrame:
    """Count an object's applied ``upserts`` and ``deletes``, and the existing records they ``updated`` and ``deleted``."""
    key = id_column(kind.table)
    deleted = col("is_deleted")
    existing_ids = crm_before.read(kind.table, key)
    hot_keys = crm_before.hot_keys(kind.table, key)
    # Deduplicate after the join so that tasks hold only the ids in this load, not every id in the table.
    matched_ids = skew_join(
        existing_ids, changes.as_lookup(key, "is_deleted"), key, hot_keys, "inner"
    ).distinct()
    return union_by_name(
        changes.rows.agg(
            count_if(~deleted).alias("upserts"), count_if(deleted).alias("deletes")
        ),
        matched_ids.agg(
            count_if(~deleted).alias("updated"), count_if(deleted).alias("deleted")
        ),
    ).withColumn("object_name", lit(kind.name))


def _read_stored_ids(crm: Crm) -> DataFrame:
    def read_ids(kind: ExportObject) -> DataFrame:
        return (
            crm.read(kind.table, id_column(kind.table))
            .toDF("record_id")
            .withColumn("object_name", lit(kind.name))
        )

    return union_by_name(*map(read_ids, EXPORT_OBJECTS))
