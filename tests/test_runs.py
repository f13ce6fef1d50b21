"""Test multi-table runs: reruns, failures, resumable backfills, catch-up runs and restatements."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from funnelmill.days import Days
from funnelmill.errors import InvalidParameter
from funnelmill.logs.run_log import RUN_LOG
from funnelmill.logs.system_log import SYSTEM_LOG
from funnelmill.plans.backfill import (
    backfill_date_range,
    backfill_last_n_days,
    catch_up_missed_runs,
    rerun_stale_days,
    resumable_backfill,
)
from funnelmill.plans.daily_run import (
    DAILY_METRICS,
    EXECUTIVE_METRICS,
    run_daily_metrics,
    run_days,
    run_executive_metrics,
    get_run_totals,
)
from funnelmill.plans.restatement import REPORTED_FIGURES, late_rows_restatement
from funnelmill.plans.setup import METRICS_SCHEMA, create_metrics_schema
from funnelmill.sources import open_crm
from tests.comparison import rows_of

OCT_31, NOV_1, NOV_2 = Days.between("2025-10-31", "2025-11-02")


@pytest.fixture
def leads_per_day(crm_of):
    def make_source(count: int, **tables) -> str:
        return crm_of(
            leads=[{"created_at": str(day)} for day in (OCT_31, NOV_1, NOV_2)] * count,
            reps=[{}],
            **tables
        )

    return make_source


def make_metrics_failing_on(day: date) -> list:
    """Return the daily metrics, with the last one raising OSError for any run that includes `day`."""
    *other_metrics, last_metric = DAILY_METRICS

    def build(crm, days):
        if day in days:
            raise OSError("the cluster went away")
        return last_metric.build(crm, days)

    return [*other_metrics, replace(last_metric, build=build)]


def test_rerun_overwrites_only_target_date_and_appends_to_run_log(
    spark, leads_per_day, warehouse
):
    backfill_date_range(spark, leads_per_day(1), OCT_31, NOV_2, warehouse)
    run_daily_metrics(
        spark, leads_per_day(2), today=NOV_2, warehouse=warehouse, executive=True
    )
    totals = get_run_totals(warehouse, Days.between(OCT_31, NOV_2))
    assert rows_of(totals, "metric_date", "new_leads", "runs_logged") == [
        (OCT_31, 1, 1),
        (NOV_1, 2, 2),
        (NOV_2, 1, 1),
    ]
    assert rows_of(warehouse.read(RUN_LOG), "run_id") == [(1,), (2,), (3,), (4,)]
    assert all(
        rows_of(warehouse.read(metric.table), "metric_date") == [(NOV_1,)]
        for metric in EXECUTIVE_METRICS
    )


def test_invalid_date_range_writes_nothing(spark, empty_crm, warehouse):
    with pytest.raises(InvalidParameter):
        backfill_date_range(spark, empty_crm, NOV_2, NOV_1, warehouse)
    with pytest.raises(InvalidParameter):
        backfill_last_n_days(spark, empty_crm, 0, warehouse=warehouse)
    assert warehouse.snapshot().version == 0


def test_failed_run_rolls_back_and_logs_error(spark, leads_per_day, warehouse):
    before = rows_of(
        backfill_date_range(spark, leads_per_day(1), NOV_1, NOV_1, warehouse)
    )
    with pytest.raises(OSError, match="went away"):
        run_days(
            open_crm(spark, leads_per_day(2)),
            warehouse,
            Days([NOV_1]),
            make_metrics_failing_on(NOV_1),
        )

    assert rows_of(get_run_totals(warehouse, Days([NOV_1]))) == before
    assert warehouse.snapshot().unused_folders() == []
    (event,) = warehouse.read(SYSTEM_LOG).collect()
    assert (event.log_level, event.message) == (
        "ERROR",
        "run_daily_metrics failed: the cluster went away",
    )
    assert json.loads(event.extra_json)["error"] == {"code": "OSError"}


def test_interrupted_backfill_resumes_from_incomplete_month(
    spark, leads_per_day, warehouse
):
    def run_backfill(lead_count: int, **options) -> list[tuple]:
        totals = resumable_backfill(
            spark,
            leads_per_day(lead_count),
            OCT_31,
            NOV_2,
            warehouse=warehouse,
            **options
        )
        return [
            row[1:]
            for row in rows_of(totals, "metric_date", "new_leads", "runs_logged")
        ]

    with pytest.raises(OSError):
        run_backfill(1, metrics=make_metrics_failing_on(NOV_2))
    restarted_at = datetime.now(UTC).replace(tzinfo=None)
    assert run_backfill(2) == [(1, 1), (2, 1), (2, 1)]
    assert run_backfill(3, since=restarted_at) == [(3, 2), (2, 1), (2, 1)]


def test_catch_up_runs_missed_days_once(spark, leads_per_day, warehouse):
    source = leads_per_day(1, run_log=[{"run_id": 50, "metric_date": NOV_1}])
    result_df = catch_up_missed_runs(spark, source, OCT_31, NOV_2, warehouse)
    assert rows_of(result_df, "metric_date") == [(OCT_31,), (NOV_2,)]
    assert catch_up_missed_runs(spark, source, OCT_31, NOV_2, warehouse).isEmpty()
    assert rows_of(warehouse.read(RUN_LOG), "run_id", "metric_date") == [
        (50, NOV_1),
        (51, OCT_31),
        (53, NOV_2),
    ]
    assert all(
        warehouse.read(metric.table, Days([NOV_1])).isEmpty()
        for metric in DAILY_METRICS
    )


def test_executive_run_matches_standalone_jobs(spark, odd_crm, warehouse):
    with pytest.raises(InvalidParameter):
        run_executive_metrics(spark, odd_crm, "yesterday", warehouse)
    run_executive_metrics(spark, odd_crm, "2025-12-11", warehouse)
    for metric in EXECUTIVE_METRICS:
        standalone_df = metric.run(spark, odd_crm, Days(["2025-12-11"]), None)
        assert rows_of(warehouse.read(metric.table), *standalone_df.columns) == rows_of(
            standalone_df
        )


def test_reruns_stale_days_for_requested_metrics(spark, leads_per_day, warehouse):
    source = leads_per_day(
        1, run_log=[{"metric_date": NOV_1, "finished_at": "2024-01-01"}]
    )
    rerun_stale_days(spark, source, OCT_31, NOV_2, warehouse, EXECUTIVE_METRICS)
    assert all(
        rows_of(warehouse.read(metric.table), "metric_date") == [(NOV_1,)]
        for metric in EXECUTIVE_METRICS
    )


def test_late_arriving_first_touch_restates_only_affected_days(
    spark, leads_per_day, warehouse
):
    activities = [
        {"lead_id": 1, "activity_ts": str(NOV_2)},
        {"lead_id": 1, "activity_ts": str(NOV_1), "loaded_at": "2025-12-20"},
    ]
    source = leads_per_day(1, activities=activities)
    assert rows_of(late_rows_restatement(spark, source, "2025-12-12", warehouse)) == [
        (NOV_1, "leads_engaged", 0, 1),
        (NOV_2, "leads_engaged", 1, 0),
    ]
    updated_at = dict(
        rows_of(warehouse.read(REPORTED_FIGURES), "metric_date", "updated_at")
    )
    assert updated_at[OCT_31] < updated_at[NOV_1] == updated_at[NOV_2]
    assert late_rows_restatement(spark, source, "2025-12-12", warehouse).isEmpty()


def test_setup_creates_missing_tables_and_preserves_existing_rows(
    spark, leads_per_day, warehouse
):
    metric = DAILY_METRICS[0]
    before = rows_of(metric.run(spark, leads_per_day(1), Days([NOV_1]), warehouse))
    for _ in range(2):
        create_metrics_schema(warehouse)
    assert {table.name for table in warehouse.snapshot().tables()} == {
        table.name for table in METRICS_SCHEMA
    }
    assert rows_of(warehouse.read(metric.table)) == before
    assert warehouse.snapshot().version == 2
