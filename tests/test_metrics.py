"""Tests for the fact tables, using inputs small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from funnelmill.days import Days
from funnelmill.errors import InvalidParameter, WriteRejected
from funnelmill.metrics.exec_funnel import EXEC_FUNNEL_DAILY, exec_funnel_daily
from funnelmill.metrics.first_touch import (
    FIRST_TOUCH,
    exec_funnel_incremental,
    first_touch_incremental,
)
from funnelmill.metrics.lead_stages import (
    funnel_stage_metrics,
    lead_stage_snapshot_daily,
)
from funnelmill.metrics.lead_status import lead_stage_snapshot
from funnelmill.metrics.rep_efficiency import REP_EFFICIENCY_DAILY, rep_efficiency_daily
from funnelmill.metrics.rep_work import rep_daily_opportunities
from funnelmill.plans.setup import ALL_METRICS
from funnelmill.sources import open_crm
from tests.comparison import rows_of

DAY = date(2025, 12, 11)


@pytest.fixture
def one_day(crm_of):
    """Build a source with a duplicate lead (1), one touched before creation (2) and one with a deal but no touch (3)."""
    return crm_of(
        reps=[{"rep_name": "Ada"}, {"rep_name": "Bo"}],
        leads=[
            {"lead_id": 1, "rep_id": 1, "created_at": "2025-12-11 00:00"},
            {"lead_id": 1, "rep_id": 1, "created_at": "2025-12-10 00:00"},
            {"lead_id": 2, "rep_id": 99, "created_at": "2025-12-11 12:00"},
            {"lead_id": 3},
            {"lead_id": None, "created_at": "2025-12-11 23:59:59.999999"},
        ],
        activities=[
            {"lead_id": 1, "rep_id": 1, "activity_ts": "2025-12-11 06:00"},
            {"lead_id": 2, "rep_id": 1, "activity_ts": "2025-12-10 12:00"},
            {"lead_id": 3, "rep_id": 1},
            {"lead_id": 404, "activity_ts": "2025-12-11 06:00"},
        ],
        opportunities=[
            {
                "lead_id": 1,
                "amount": "100.10",
                "close_date": "2025-12-11",
                "stage_name": "Closed Won",
            },
            {
                "lead_id": 3,
                "amount": "-0.10",
                "close_date": "2025-12-11",
                "stage_name": "won back / LOST",
            },
            {"lead_id": None, "close_date": "2025-12-11"},
            {"lead_id": 404, "amount": "5.00", "close_date": "2025-12-11 18:00"},
            {"lead_id": 1, "amount": "900.00", "stage_name": "Closed Won"},
        ],
    )


def test_executive_funnel(spark, one_day):
    assert exec_funnel_daily(spark, one_day, DAY).first().asDict() == {
        "metric_date": DAY,
        "leads_created": 3,
        "leads_engaged": 1,
        "opps_created": 4,
        "opps_won": 2,
        "opps_lost": 1,
        "pipeline_created": Decimal("105.00"),
        "revenue_won": Decimal("100.00"),
        "lead_to_opp_conv_pct": Decimal("1.3333"),
        "avg_days_to_first_touch": Decimal("-0.3750"),
        "avg_days_lead_to_opp": Decimal("0.5000"),
    }


def test_rep_efficiency_counts_duplicate_lead_rows_and_includes_idle_reps(
    spark, one_day
):
    assert rows_of(rep_efficiency_daily(spark, one_day, DAY)) == [
        (DAY, 1, 1, 1, 2, Decimal("200.20"), Decimal("200.20"), Decimal("0.5")),
        (DAY, 2, 0, 0, 0, 0, 0, None),
    ]


def test_opportunities_without_known_rep_are_unassigned(spark, one_day):
    assert rows_of(
        rep_daily_opportunities(spark, one_day, DAY, DAY),
        "rep_id",
        "rep_name",
        "opps_created",
    ) == [
        (-1, "Unassigned", 3),
        (1, "Ada", 2),
    ]


def test_lead_with_opportunity_but_no_touch_is_unengaged(spark, one_day):
    stages = rows_of(
        lead_stage_snapshot_daily(spark, one_day, DAY), "lead_stage", "leads_in_stage"
    )
    assert stages == [("Converted to Opportunity", 2), ("Engaged", 1), ("Unengaged", 2)]


def test_lead_creation_is_not_counted_as_stage_transition(spark, one_day):
    stages = rows_of(
        funnel_stage_metrics(spark, one_day, DAY, DAY),
        "stage_name",
        "leads_in_stage",
        "moved_forward",
    )
    assert stages == [
        ("Converted to Opportunity", 2, 0),
        ("Engaged", 1, 0),
        ("Unengaged", 1, 1),
    ]


def test_lead_age_is_zero_for_future_dates_and_null_for_missing_dates(spark, crm_of):
    leads = [
        {"created_at": "2025-12-01 23:00"},
        {"created_at": "2026-01-01"},
        {"status": "Unknown"},
        {"status": "New"},
    ]
    snapshot_df = lead_stage_snapshot(spark, crm_of(leads=leads), DAY, DAY)
    assert rows_of(snapshot_df) == [(DAY, "New", 1, None), (DAY, "Unknown", 3, 5.0)]


@pytest.mark.parametrize("metric", ALL_METRICS, ids=lambda metric: metric.table.name)
def test_metrics_for_selected_days_match_full_range_results(spark, odd_crm, metric):
    crm = open_crm(spark, odd_crm)
    days = Days(["2025-12-04", "2025-12-10"])
    expected_df = metric.build(crm, Days.between("2025-11-01", "2025-12-31")).where(
        days.hold()
    )
    assert rows_of(metric.build(crm, days)) == rows_of(expected_df) != []


def test_rerun_sets_updated_at_only_on_upserted_rows(spark, one_day, crm_of, warehouse):
    def get_updated_at_by_rep() -> dict:
        return dict(
            rows_of(warehouse.read(REP_EFFICIENCY_DAILY), "rep_id", "updated_at")
        )

    rep_efficiency_daily(spark, one_day, DAY, warehouse)
    before = get_updated_at_by_rep()
    rep_efficiency_daily(
        spark, crm_of(reps=[{"rep_id": 2}, {"rep_id": 3}]), DAY, warehouse
    )
    after = get_updated_at_by_rep()
    assert before[1] == before[2] == after[1] < after[2] == after[3]


def test_invalid_date_or_decimal_overflow_writes_nothing(spark, crm_of, warehouse):
    source = crm_of(
        opportunities=[{"amount": "999999999999.99", "close_date": "2025-12-11"}] * 2
    )
    with pytest.raises(InvalidParameter):
        exec_funnel_daily(spark, source, "2025-12-32", warehouse)
    with pytest.raises(WriteRejected, match="too large"):
        exec_funnel_daily(spark, source, DAY, warehouse)
    assert not warehouse.snapshot().has(EXEC_FUNNEL_DAILY)


def test_late_arriving_activity_backdates_first_touch_and_rerun_is_idempotent(
    spark, crm_of, warehouse
):
    touches = [
        (1, "09-20", "09-21"),
        (1, "09-10", "10-05"),
        (1, "09-10", "12-05"),
        (2, "11-30", "12-01"),
    ]
    activities = [
        {"lead_id": lead, "activity_ts": f"2025-{day}", "loaded_at": f"2025-{load_day}"}
        for lead, day, load_day in touches
    ]
    source = crm_of(activities=activities)
    for _ in range(2):
        first_touch_df = first_touch_incremental(spark, source, warehouse=warehouse)
        assert rows_of(first_touch_df) == [
            (1, datetime(2025, 9, 10), 1, 2),
            (2, datetime(2025, 11, 30), 3, 3),
        ]
        assert warehouse.snapshot().version == 3


def test_incremental_funnel_skips_rows_loaded_before_watermark(
    spark, crm_of, warehouse
):
    def make_source(*touches: tuple[int, str]) -> str:
        activities = [
            {"lead_id": lead, "activity_ts": "2025-12-11", "loaded_at": load_day}
            for lead, load_day in touches
        ]
        return crm_of(leads=[{}, {}, {}], activities=activities)

    exec_funnel_incremental(spark, make_source((1, "2025-12-12")), DAY, warehouse)
    funnel_df = exec_funnel_incremental(
        spark, make_source((2, "2025-12-11"), (3, "2025-12-13")), DAY, warehouse
    )
    assert funnel_df.first().leads_engaged == 2
    assert rows_of(warehouse.read(FIRST_TOUCH), "lead_id") == [(1,), (3,)]
