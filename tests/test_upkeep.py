"""Tests for mirror compaction and personal data erasure. All people and notes are synthetic test data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from funnelmill.days import Days
from funnelmill.errors import ErasureIncomplete
from funnelmill.files import Folder
from funnelmill.ingest.compaction import activity_layout, compact_table
from funnelmill.ingest.erasure import ERASURE_TABLES, erase_deleted_leads
from funnelmill.ingest.mirror import MIRROR, load_rows, merge_lead_exports
from funnelmill.session import get_shared_dir
from funnelmill.sources import open_crm
from funnelmill.warehouse import Warehouse
from funnelmill.warehouse.audit import write_audited
from tests.comparison import rows_of
from tests.scale import sum_plan_metric
from tests.tables import make_export_line

ACTIVITIES = MIRROR["activities"]


@pytest.fixture
def scattered(spark, crm_of, warehouse):
    """Load three batches of (ID, January day). ID 2 changes partition twice, ID 3 empties one, ID 1 is unchanged."""
    for batch in (
        [(1, 1), (2, 2), (3, 3), (5, 2)],
        [(2, 4), (3, 4), (4, None)],
        [(2, 2), (2, 2)],
    ):
        rows = [
            {"activity_id": key, "activity_ts": day and f"2025-01-0{day}"}
            for key, day in batch
        ]
        load_rows(open_crm(spark, crm_of(activities=rows)), warehouse, "activities")
    return warehouse


@pytest.fixture
def with_deleted_lead(crm_of):
    return crm_of(
        crm_exports=[
            make_export_line("Lead", 1, "2026-01-01T00:00:00Z", Status="private"),
            make_export_line("Lead", 1, "never", Status="private"),
            make_export_line("Lead", 1, IsDeleted=True),
            make_export_line("Lead", 2, "2026-01-01T00:00:00Z", IsDeleted=True),
            make_export_line("Lead", 2),
        ],
        leads=[{"email": "private"}, {}],
        interactions=[{"lead_id": 1, "channel": "private"}],
        lead_status_changes=[{"lead_id": 1, "new_status": "private"}],
        activities=[
            {"activity_id": 1, "lead_id": 1, "notes": "private"},
            {"activity_id": 1, "lead_id": 3},
            {
                "activity_id": 2,
                "lead_id": 2,
                "notes": "kept",
                "activity_ts": "2025-01-01",
            },
        ],
        opportunities=[{"lead_id": 1, "amount": "5"}] * 2,
    )


def test_compaction_preserves_rows_and_rewrites_only_affected_partitions(scattered):
    def get_input_files(days: Days | None = None) -> set[str]:
        return set(scattered.read(ACTIVITIES, days).inputFiles())

    rows = rows_of(scattered.read(ACTIVITIES))
    files_before = get_input_files()
    assert (date(2025, 1, 2), 3, 2) in rows_of(
        activity_layout(scattered), "activity_date", "row_count", "data_files"
    )
    assert compact_table(scattered, ACTIVITIES) == []
    assert rows_of(scattered.read(ACTIVITIES)) == rows and len(rows) == 6
    assert rows_of(activity_layout(scattered), "data_files") == [(1,)] * 4
    assert get_input_files() & files_before == get_input_files(Days(["2025-01-01"]))
    assert len(list(Path(scattered.root.path(ACTIVITIES.name)).rglob("*.parquet"))) == 4

    version = scattered.snapshot().version
    compact_table(scattered, ACTIVITIES)
    assert scattered.snapshot().version == version


def test_initial_load_writes_no_intermediate_copy(spark, crm_of, warehouse):
    shared_dir = Folder(spark, get_shared_dir(spark))
    entries_before = set(shared_dir.names("*"))
    load_rows(
        open_crm(spark, crm_of(activities=[{"activity_id": 1}] * 2)),
        warehouse,
        "activities",
    )
    assert set(shared_dir.names("*")) <= entries_before
    assert (
        rows_of(warehouse.read(ACTIVITIES), "activity_id", "from_export")
        == [(1, False)] * 2
    )


def test_compaction_does_not_shuffle_before_write(
    spark, crm_of, warehouse, at_scale, monkeypatch
):
    def record_shuffle_and_write(df, *args):
        shuffle_counts.append(sum_plan_metric(df, "Exchange", "shuffleRecordsWritten"))
        return write_audited(df, *args)

    shuffle_counts = []
    for ids in (range(1000), range(990, 1500)):
        load_rows(
            open_crm(spark, crm_of(activities=[{"activity_id": key} for key in ids])),
            warehouse,
            "activities",
        )
    monkeypatch.setattr(
        "funnelmill.warehouse.transaction.write_audited", record_shuffle_and_write
    )
    compact_table(warehouse, ACTIVITIES)
    assert rows_of(
        activity_layout(warehouse), "row_count", "distinct_ids", "data_files"
    ) == [(1500, 1500, 1)]
    assert shuffle_counts == [0]


@pytest.mark.parametrize("fits_a_broadcast", [True, False])
def test_compaction_applies_deletes_to_days_without_inserts(
    spark, crm_of, warehouse, monkeypatch, fits_a_broadcast
):
    def make_leads(*rows: tuple):
        records = [
            {"lead_id": lead_id, "created_at": f"2025-01-0{day}"}
            for lead_id, day in rows
        ]
        return open_crm(spark, crm_of(leads=records)).read("leads")

    if not fits_a_broadcast:
        monkeypatch.setattr("funnelmill.operators.checkpoints.MOST_BROADCAST_ROWS", 0)
    warehouse.rebuild(
        MIRROR["leads"], make_leads((1, 1), (2, 1), (1, 2), (None, 3), (3, 3), (4, 4))
    )
    with warehouse.transaction() as transaction:
        transaction.merge(
            MIRROR["leads"], make_leads((1, 5), (None, 5), (9, 5)), deleted=lit(True)
        )
    compact_table(warehouse, MIRROR["leads"])
    assert rows_of(warehouse.read(MIRROR["leads"]), "lead_id") == [(2,), (3,), (4,)]


def test_failed_compaction_rolls_back_and_files_from_other_runs_are_listed_not_deleted(
    spark, scattered
):
    before_df = scattered.read(ACTIVITIES)
    with pytest.raises(OSError), scattered.transaction() as transaction:
        transaction.compact(ACTIVITIES)
        raise OSError("the cluster went away")
    assert set(scattered.read(ACTIVITIES).inputFiles()) == set(before_df.inputFiles())
    assert (
        len(compact_table(Warehouse(spark, scattered.root.location), ACTIVITIES)) == 4
    )
    assert rows_of(before_df) == rows_of(scattered.read(ACTIVITIES))


def test_erasure_removes_personal_data_from_all_files_and_preserves_totals(
    spark, with_deleted_lead, warehouse
):
    merge_lead_exports(spark, with_deleted_lead, warehouse)
    load_rows(open_crm(spark, with_deleted_lead), warehouse, "activities")
    unaffected_files = warehouse.read(ACTIVITIES, Days(["2025-01-01"])).inputFiles()
    for _ in range(2):
        assert rows_of(erase_deleted_leads(spark, with_deleted_lead, warehouse)) == [
            (1, 3, 0, 1, 1, 1, 2)
        ]
        assert warehouse.snapshot().version == 3
    assert rows_of(warehouse.read(ACTIVITIES), "lead_id", "notes") == [
        (2, "kept"),
        (3, None),
        (None, None),
    ]
    assert (
        warehouse.read(ACTIVITIES, Days(["2025-01-01"])).inputFiles()
        == unaffected_files
    )
    assert (
        rows_of(warehouse.read(ERASURE_TABLES["opportunities"]), "lead_id", "amount")
        == [(None, 5)] * 2
    )
    stored = [
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(warehouse.root.location).rglob("*.parquet")
    ]
    assert "private" not in str(stored) and "kept" in str(stored)


def test_erasure_is_incomplete_when_stale_files_from_previous_run_remain(
    spark, with_deleted_lead, warehouse
):
    load_rows(open_crm(spark, with_deleted_lead), warehouse, "activities")
    with pytest.raises(
        ErasureIncomplete, match=f"folders to remove: .*{ACTIVITIES.name}"
    ):
        erase_deleted_leads(spark, with_deleted_lead, warehouse.root.location)
