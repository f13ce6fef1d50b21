"""The first-touch table: one row per lead, updated incrementally from newly loaded activities.

Finding first touches is the only step of the daily executive funnel that needs a full scan of
activities. With this table, it reads only the activities of one load.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from funnelmill.days import Day, Days
from funnelmill.defaults import QUARTER_START, RUN_DATE
from funnelmill.metrics.exec_funnel import EXEC_FUNNEL, build_exec_funnel
from funnelmill.metrics.lead_facts import get_first_touches, read_valid_touches
from funnelmill.operators.checkpoints import checkpoint
from funnelmill.operators.combine import union_by_name
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Table, Target, Transaction, Warehouse, open_warehouse
from funnelmill.warehouse.table import LEAD_ID, fields

FIRST_TOUCH = Table(
    "lead_first_touch",
    [
        LEAD_ID,
        *fields(
            first_touch_at="timestamp_ntz",
            first_batch="int",
            changed_batch="int",
            activity_id="bigint",
        ),
    ],
    key=["lead_id"],
    check_key=False,
)

BATCH_STARTS = (QUARTER_START, date(2025, 12, 1))

_LAST_BATCH_KEY = "first_touch_batch"
_LAST_LOADED_AT_KEY = "first_touch_loaded_at"
_LAST_LOAD_NUMBER_KEY = "first_touch_load_number"


def merge_first_touches(
    transaction: Transaction, batch: Crm, batch_number: int
) -> None:
    """Merge one batch of activities into the first-touch table.

    Only new leads and leads with an earlier first touch are written. The merge is therefore
    idempotent: replaying a batch writes nothing, and an interrupted job can safely be restarted.
    """
    _write_first_touches(
        transaction,
        _join_stored_touches(transaction, get_first_touches(batch)).where(
            _is_earlier_than_stored()
        ),
        batch_number,
    )


def merge_new_loads(crm: Crm, warehouse: Warehouse) -> None:
    """Merge the source's activity changes since the last call, including deletes, as the next batch."""
    with warehouse.transaction() as transaction:
        merge_fn = (
            _merge_appended_loads if crm.touch_changes is None else _merge_logged_loads
        )
        merge_fn(transaction, crm, transaction.bookmark(_LAST_BATCH_KEY, 0) + 1)


def first_touch_incremental(
    spark: SparkSession,
    source: Source,
    batch_starts: Sequence[Day] = BATCH_STARTS,
    warehouse: Target = None,
) -> DataFrame:
    """Build the first-touch table batch by batch, in load order, and return it.

    Batch 1 covers everything loaded before the first date in ``batch_starts``, and each date starts a new batch.
    ``first_batch`` is the batch that inserted the lead; ``changed_batch`` is the last to update its first touch.
    """
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    for batch_number, (start, end) in enumerate(
        pairwise([None, *Days(batch_starts), None]), start=1
    ):
        with warehouse.transaction() as transaction:
            merge_first_touches(
                transaction, crm.loaded_between(start, end), batch_number
            )
    return warehouse.read(FIRST_TOUCH).drop("activity_id")


def exec_funnel_incremental(
    spark: SparkSession,
    source: Source,
    run_date: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Upsert one day's executive funnel, reading only the activities loaded since this job last ran.

    Results match ``exec_funnel_daily`` for append-only sources loaded in ``loaded_at`` order, and for the mirror.
    """
    days = Days([run_date])
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    merge_new_loads(crm, warehouse)
    touches = warehouse.read(FIRST_TOUCH).select("lead_id", "first_touch_at")
    return replace(EXEC_FUNNEL, build=partial(build_exec_funnel, touches=touches)).run(
        spark, crm, days, warehouse
    )


def _merge_appended_loads(
    transaction: Transaction, crm: Crm, batch_number: int
) -> None:
    """Merge activities from the ``loaded_at`` bookmark onwards.

    The last processed load is read again, because it may still have been in progress at the time.
    """
    batch = crm.loaded_between(transaction.bookmark(_LAST_LOADED_AT_KEY), None)
    (max_loaded_at,) = (
        batch.read("activities", "loaded_at")
        .agg(F.max("loaded_at").cast("string"))
        .first()
    )
    merge_first_touches(transaction, batch, batch_number)
    if max_loaded_at:
        transaction.set_bookmark(_LAST_LOADED_AT_KEY, max_loaded_at)


def _merge_logged_loads(transaction: Transaction, crm: Crm, batch_number: int) -> None:
    """Apply new loads from the mirror's change log, tracked by load number.

    After the initial full load, historical activities are read only if a first-touch activity has changed.
    """
    last_load_number = transaction.bookmark(_LAST_LOAD_NUMBER_KEY)
    changes = crm.touch_changes.where(col("load_number") > (last_load_number or 0))
    transaction.set_bookmark(
        _LAST_LOAD_NUMBER_KEY,
        changes.agg(F.max("load_number")).first()[0] or last_load_number or 0,
    )
    if last_load_number is None:
        batch_columns = dict.fromkeys(
            ("first_batch", "changed_batch"), lit(batch_number)
        )
        transaction.overwrite(
            FIRST_TOUCH,
            _get_earliest_touches(read_valid_touches(crm, "activity_id")).withColumns(
                batch_columns
            ),
        )
        transaction.set_bookmark(_LAST_BATCH_KEY, batch_number)
        return

    changed_ids = checkpoint(
        changes.groupBy("activity_id").agg(F.max("load_number").alias("load_number"))
    )
    candidates = changes.join(
        changed_ids.rows, ["activity_id", "load_number"], "left_semi"
    ).dropna()
    stored = transaction.read(FIRST_TOUCH).select("lead_id", "activity_id")
    stale_leads = checkpoint(
        changed_ids.sieve(stored, ["activity_id"]).join(
            changed_ids.rows, "activity_id", "left_semi"
        )
    )
    if stale_leads.size:
        candidates = union_by_name(
            candidates,
            stale_leads.sieve(read_valid_touches(crm, "activity_id"), ["lead_id"]),
        )
    leads = _get_earliest_touches(candidates).join(
        stale_leads.rows.selectExpr("lead_id", "true AS doubtful"), "lead_id", "full"
    )
    _write_first_touches(
        transaction,
        _join_stored_touches(transaction, leads).where(
            col("doubtful") | _is_earlier_than_stored()
        ),
        batch_number,
    )


def _get_earliest_touches(touches: DataFrame) -> DataFrame:
    """Return each lead's ``first_touch_at`` and the ``activity_id`` of a touch at that time."""
    earliest_touch = F.min(
        struct(col("activity_ts").alias("first_touch_at"), "activity_id")
    )
    return (
        touches.groupBy("lead_id")
        .agg(earliest_touch.alias("first"))
        .select("lead_id", "first.*")
    )


def _is_earlier_than_stored() -> Column:
    return col("stored_at").isNull() | (col("first_touch_at") < col("stored_at"))


def _join_stored_touches(transaction: Transaction, leads: DataFrame) -> DataFrame:
    """Left join ``leads`` (one row per lead) to the stored rows, exposing the stored first touch as ``stored_at``."""
    batch = checkpoint(leads)
    stored = transaction.look_up(FIRST_TOUCH, batch).withColumnRenamed(
        "first_touch_at", "stored_at"
    )
    return batch.rows.join(stored.drop("activity_id"), "lead_id", "left")


def _write_first_touches(
    transaction: Transaction, touches: DataFrame, batch_number: int
) -> None:
    """Upsert the changed leads, deleting any whose ``first_touch_at`` is now null."""
    updates = touches.withColumns(
        {
            "first_batch": coalesce("first_batch", lit(batch_number)),
            "changed_batch": lit(batch_number),
        }
    )
    transaction.merge(FIRST_TOUCH, updates, deleted=col("first_touch_at").isNull())
    transaction.set_bookmark(
        _LAST_BATCH_KEY, max(batch_number, transaction.bookmark(_LAST_BATCH_KEY, 0))
    )
