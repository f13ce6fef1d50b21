"""Check the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from funnelmill.analytics.response_times import follow_up_gaps
from funnelmill.analytics.teams import rep_leaderboard
from funnelmill.days import Days
from funnelmill.metrics.exec_funnel import build_exec_funnel
from funnelmill.metrics.lead_stages import build_stage_snapshot
from funnelmill.metrics.rep_work import build_rep_activity, build_rep_opportunities
from funnelmill.plans.setup import ALL_METRICS
from funnelmill.sources import open_crm
from tests.scale import get_physical_plan

ONE_DAY = Days(["2025-12-11"])
ONE_YEAR = Days.between("2025-01-01", "2025-12-31")


@pytest.fixture
def crm(spark, small_crm):
    return open_crm(spark, small_crm)


def count_scans_and_shuffles(plan: str) -> tuple[int, int]:
    return plan.count("FileScan"), plan.count("- Exchange")


@pytest.mark.parametrize("metric", ALL_METRICS, ids=lambda metric: metric.table.name)
def test_full_year_plan_has_no_extra_scans_shuffles_or_unscalable_operators(
    crm, metric, at_scale
):
    day_plan, year_plan = (
        get_physical_plan(metric.build(crm, days)) for days in (ONE_DAY, ONE_YEAR)
    )
    assert count_scans_and_shuffles(year_plan) == count_scans_and_shuffles(day_plan)
    assert not re.search(
        "CartesianProduct|NestedLoop|Broadcast|SinglePartition|Python", year_plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(crm):
    plan = get_physical_plan(build_rep_activity(crm, ONE_DAY), "formatted")
    assert (
        "GreaterThanOrEqual(activity_ts,2025-12-11T00:00), LessThan(activity_ts,2025-12-12T00:00)"
        in plan
    )
    assert (
        "ReadSchema: struct<rep_id:bigint,activity_ts:timestamp_ntz,activity_type:string>"
        in plan
    )


def test_exec_funnel_scans_each_table_once_and_shuffles_large_tables_once(
    crm, at_scale
):
    assert count_scans_and_shuffles(
        get_physical_plan(build_exec_funnel(crm, ONE_YEAR))
    ) == (3, 5)


def test_small_deal_set_filters_leads_with_broadcast_semi_join(crm):
    plan = get_physical_plan(build_rep_opportunities(crm, ONE_DAY))
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n.*Filter .*\n.*FileScan parquet \[lead_id#\d+L,rep_id",
        plan,
    )


def test_deals_are_materialized_once_for_both_joins(crm, at_scale):
    plan = get_physical_plan(build_rep_opportunities(crm, ONE_YEAR))
    assert plan.count("Scan ExistingRDD") == 2 and "close_date" not in plan


def test_stage_snapshot_has_no_joins(crm, at_scale):
    plan = get_physical_plan(build_stage_snapshot(crm, ONE_DAY))
    assert count_scans_and_shuffles(plan) == (3, 2) and "Join" not in plan


def test_timelines_without_hot_keys_shuffle_once(spark, crm_of):
    uniform_source = crm_of(activities=[{"lead_id": lead_id} for lead_id in range(100)])
    assert count_scans_and_shuffles(
        get_physical_plan(follow_up_gaps(spark, uniform_source))
    ) == (1, 1)


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, crm):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(rep_leaderboard(spark, crm))
    )
