"""Tests for export ingestion and source table copies. All malformed export lines are synthetic."""

import re
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from funnelmill.days import Days
from funnelmill.dimensions.reps import rep_dimension_history
from funnelmill.errors import SourceError
from funnelmill.ingest.activities import ingest_activity_exports
from funnelmill.ingest.export_format import ACTIVITY
from funnelmill.ingest.mirror import (
    MIRROR,
    load_crm_mirror,
    load_exports,
    merge_lead_exports,
    merge_opportunity_exports,
    with_mirror_tables,
)
from funnelmill.ingest.quarantine import ACCEPTED, QUARANTINE, export_quarantine
from funnelmill.ingest.remote import SOURCE_COPY_TABLES, remote_source_read
from funnelmill.metrics.exec_funnel import exec_funnel_daily
from funnelmill.metrics.first_touch import exec_funnel_incremental
from funnelmill.sources import open_crm
from funnelmill.warehouse import Warehouse
from tests.comparison import rows_of
from tests.scale import get_physical_plan, sum_plan_metric
from tests.tables import make_export_line


def test_lines_are_accepted_or_quarantined_with_first_validation_error(
    spark, crm_of, warehouse
):
    lines = [
        make_export_line("Lead", 1, OwnerId="nobody"),
        {"object_name": "lead", "payload": "{"},
        {"object_name": "Lead", "payload": '{"Id": 1'},
        make_export_line("Lead", " 1", "never"),
        make_export_line("Lead", "1", "2026-02-30T00:00:00Z"),
    ]
    source = crm_of(crm_exports=lines)
    for _ in range(2):
        quarantined = rows_of(
            export_quarantine(spark, source, warehouse), "line_id", "reason"
        )
        assert quarantined == [
            (2, "unknown_object"),
            (3, "not_json"),
            (4, "bad_id"),
            (5, "bad_time"),
        ]
        assert rows_of(warehouse.read(ACCEPTED), "line_id", "payload") == [
            (1, lines[0]["payload"])
        ]


def test_merge_applies_latest_record_in_initial_and_incremental_loads(
    spark, crm_of, warehouse
):
    def run_merge(*lines: dict) -> list[tuple]:
        leads = [
            {"lead_id": lead_id, "status": "old"} for lead_id in (1, 1, 2, 3, 3, None)
        ]
        source = crm_of(leads=leads, crm_exports=lines)
        return rows_of(
            merge_lead_exports(spark, source, warehouse), "lead_id", "status"
        )

    assert run_merge(
        make_export_line("Lead", "001", "2026-01-05T10:00:00Z", Status="newest"),
        make_export_line("Lead", 1, "2026-01-05T11:00:00+02:00", IsDeleted=True),
        make_export_line("Lead", 2, Status="tied"),
        make_export_line("Lead", 2, IsDeleted=True),
        make_export_line("Lead", 4),
    ) == [(1, "newest"), (3, "old"), (3, "old"), (4, None), (None, "old")]
    next_batch = [
        make_export_line("Lead", 1, "2026-01-01T00:00:00Z", Status="outdated"),
        make_export_line("Lead", 2, "2026-01-01T00:00:00Z", Status="revived"),
        make_export_line("Lead", 3, Status="changed"),
        make_export_line("Lead", 4, "2026-01-06T00:00:00Z", IsDeleted=True),
    ]
    assert (
        run_merge(*next_batch)
        == run_merge(*next_batch)
        == [(1, "newest"), (3, "changed"), (None, "old")]
    )


def test_repeated_opportunity_merge_reports_no_restatements(spark, crm_of, warehouse):
    line = make_export_line(
        "Opportunity", 1, Amount=12345678.9, CloseDate="2026-01-02", StageName="Won"
    )
    source = crm_of(crm_exports=[line])
    assert merge_opportunity_exports(
        spark, source, warehouse
    ).first().revenue_after == Decimal("12345678.90")
    assert merge_opportunity_exports(spark, source, warehouse).isEmpty()


def test_reloading_exports_is_idempotent_and_rewrites_no_mirror_files(
    spark, odd_crm, warehouse
):
    def load_and_collect() -> list:
        load_crm_mirror(spark, odd_crm, warehouse)
        return [
            rows_of(warehouse.read(table)) for table in (*MIRROR.values(), QUARANTINE)
        ]

    def list_mirror_files() -> list:
        return [sorted(warehouse.read(table).inputFiles()) for table in MIRROR.values()]

    assert (load_and_collect(), list_mirror_files()) == (
        load_and_collect(),
        list_mirror_files(),
    )


def test_activity_ingestion_is_idempotent_and_partitions_by_utc_date(
    spark, crm_of, warehouse
):
    source = crm_of(
        crm_exports=[
            make_export_line(
                "Activity", 1, ActivityTime="2026-01-01T23:30:00-01:00", LeadId=None
            ),
            make_export_line("Activity", 1, ActivityTime="soon", LeadId="", OwnerId=5),
            make_export_line("Activity", None),
        ]
    )
    for _ in range(2):
        stored_df = ingest_activity_exports(spark, source, warehouse)
        assert rows_of(stored_df, "activity_ts", "bad_fields") == [
            (datetime(2026, 1, 2, 0, 30), 0),
            (None, 2),
        ]
    assert {Path(file).parent.name for file in stored_df.inputFiles()} == {
        "day=2026-01-02",
        "day=undated",
    }
    assert rows_of(warehouse.read(QUARANTINE), "line_id") == [(3,)]


def test_rep_history_adds_versions_only_for_actual_changes(spark, crm_of):
    def make_change(day: int, **fields) -> dict:
        return make_export_line(
            "Rep", 1, f"2026-01-0{day}T00:00:00Z", Name="Ada", **fields
        )

    lines = [
        make_change(1, Team="North"),
        make_change(2, Team="South"),
        make_change(3, IsDeleted=True),
        make_change(4, Team="South"),
    ]
    history_df = rep_dimension_history(
        spark, crm_of(reps=[{"rep_name": "Ada", "team": "North"}], crm_exports=lines)
    )
    assert rows_of(
        history_df.selectExpr(
            "rep_id", "day(valid_from) AS opened", "day(valid_to) AS closed", "team"
        )
    ) == [
        (-1, None, None, None),
        (1, 2, 3, "South"),
        (1, 4, None, "South"),
        (1, None, 2, "North"),
    ]


def test_copied_tables_match_source_without_modifying_it(spark, odd_crm, warehouse):
    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(odd_crm).rglob("*")}
    remote_source_read(spark, odd_crm, warehouse)
    for source_table, target_table in SOURCE_COPY_TABLES.items():
        assert rows_of(warehouse.read(target_table)) == rows_of(
            open_crm(spark, odd_crm).read(source_table)
        )
    assert {
        path: path.stat().st_mtime_ns for path in Path(odd_crm).rglob("*")
    } == mtimes_before


def test_source_copy_publishes_no_tables_if_column_is_missing(
    spark, empty_crm, warehouse
):
    crm = open_crm(spark, empty_crm)
    with pytest.raises(SourceError, match="reps has no column team"):
        remote_source_read(
            spark, crm.with_tables(reps=crm.read("reps").drop("team")), warehouse
        )
    assert warehouse.snapshot().tables() == []


def test_files_with_same_timestamp_load_identically_regardless_of_batching(
    spark, empty_crm, tmp_path
):
    def make_jsonl(*ids) -> str:
        return "\n".join(
            make_export_line("Activity", record_id)["payload"] for record_id in ids
        )

    def load(folder: Path, warehouse: Warehouse) -> list[list[tuple]]:
        crm = open_crm(spark, empty_crm).with_export_files(str(folder))
        stored_dfs = [
            job(spark, crm, warehouse)
            for job in (ingest_activity_exports, export_quarantine)
        ]
        return list(map(rows_of, [*stored_dfs, warehouse.read(ACCEPTED)]))

    files = {
        "first/activity_2026-01-02T06_00.jsonl": make_jsonl(1, "broken"),
        "first/lead_2026-01-02T06_00.jsonl": make_jsonl(2),
        "late/activity_2026-01-02T06_00.jsonl": make_jsonl(3, 3),
        "late/activity_2026-01-02T06_00_b.json": make_jsonl(4),
        "late/lead_2026-01-02T06_00.jsonl": make_jsonl(2),
        "late/readme.txt": "no export",
    }
    for name, text in files.items():
        (tmp_path / "exports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "exports" / name).write_text(text)
    bulk_warehouse, incremental_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at_once", "in_turn")
    )
    load(tmp_path / "exports/late", incremental_warehouse)
    activities, quarantined, accepted = load(
        tmp_path / "exports/first", incremental_warehouse
    )
    assert [activities, quarantined, accepted] == load(
        tmp_path / "exports", bulk_warehouse
    )
    assert (
        len(activities),
        len(quarantined),
        len({line_id for line_id, *_ in quarantined + accepted}),
    ) == (4, 2, 7)


def test_stale_record_is_reported_as_superseded(spark, crm_of, warehouse):
    def load_and_get_counts(line: dict) -> tuple:
        report_df = load_crm_mirror(spark, crm_of(crm_exports=[line]), warehouse).where(
            "object_name = 'Rep'"
        )
        return tuple(
            report_df.select("superseded", "inserted", "deleted", "rows_after").first()
        )

    assert load_and_get_counts(make_export_line("Rep", 1)) == (0, 1, 0, 1)
    assert load_and_get_counts(
        make_export_line("Rep", 1, "2026-01-01T00:00:00Z", IsDeleted=True)
    ) == (1, 0, 0, 1)


def test_incremental_funnel_handles_late_updated_and_deleted_activities(
    spark, crm_of, warehouse, tmp_path
):
    mirror = Warehouse(spark, str(tmp_path / "mirror"))
    versions = count(10)

    def make_activity(activity_id: int, lead_id: int, day: int = 11, **fields) -> dict:
        version = next(versions)
        fields = {
            "LeadId": lead_id,
            "ActivityTime": f"2025-12-{day}T08:00:00Z",
            **fields,
        }
        line = make_export_line(
            "Activity", activity_id, f"2026-01-{version}T00:00:00Z", **fields
        )
        return line | {"exported_at": f"2026-03-{40 - version}"}

    def load_and_count_engaged(*lines: dict) -> int:
        crm = open_crm(
            spark, crm_of(leads=[{"created_at": "2025-12-11"}] * 3, crm_exports=lines)
        )
        load_exports(crm, mirror, [ACTIVITY])
        funnel = exec_funnel_incremental(
            spark, with_mirror_tables(crm, mirror), "2025-12-11", warehouse
        ).first()
        assert (
            funnel
            == exec_funnel_daily(
                spark, with_mirror_tables(crm, mirror), "2025-12-11"
            ).first()
        )
        return funnel.leads_engaged

    assert (
        load_and_count_engaged(
            make_activity(1, 1), make_activity(2, 3, day=10), make_activity(3, 3)
        )
        == 1
    )
    assert load_and_count_engaged(make_activity(4, 2), make_activity(2, 3, day=12)) == 3
    assert (
        load_and_count_engaged(make_activity(1, 1, IsDeleted=True), make_activity(4, 3))
        == 1
    )

    one_day_df = with_mirror_tables(open_crm(spark, crm_of()), mirror).dated(
        "activities", "activity_id", days=Days(["2025-12-12"])
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*day#[^]]*2025-12-12",
        get_physical_plan(one_day_df, "formatted"),
    )
    assert rows_of(one_day_df, "activity_id") == [(2,)]
    assert mirror.read(MIRROR["activities"], Days(["2025-12-10"])).isEmpty()


@pytest.mark.parametrize("fits_a_broadcast", [True, False])
def test_load_report_does_not_aggregate_or_sort_ids_outside_batch(
    spark, crm_of, warehouse, at_scale, monkeypatch, fits_a_broadcast
):
    if not fits_a_broadcast:
        monkeypatch.setattr("funnelmill.operators.checkpoints.MOST_BROADCAST_ROWS", 0)
    existing_rows = [
        {"interaction_id": row_id}
        for row_id in [*range(1, 2001), *[1] * 500, 2, *[None] * 500]
    ]
    lines = [
        make_export_line("Interaction", row_id, IsDeleted=row_id % 2 == 0)
        for row_id in (1, 2, 3, 9001, 9002)
    ]
    report_df = load_crm_mirror(
        spark, crm_of(interactions=existing_rows, crm_exports=lines), warehouse
    )
    assert ("Interaction", 5, 0, 0, 1, 2, 1, 1, 2500) in rows_of(report_df)
    assert sum_plan_metric(report_df, "HashAggregate", "numOutputRows") < 500
    assert "Sort" not in get_physical_plan(report_df)
