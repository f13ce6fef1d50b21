"""Compare sketch-based and iterative jobs against exact brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from funnelmill.analytics.reach import (
    DAILY_TOUCH_SKETCHES,
    WINDOW_DAYS,
    approx_leads_touched,
    estimate_reach,
)
from funnelmill.analytics.response_times import approx_first_touch_quantiles
from funnelmill.analytics.status_trail import GOAL_STATUS, status_conversion_probability
from funnelmill.days import Days
from funnelmill.quality.anomalies import MONITORED_ID_COLUMNS, approx_catch_all_ids
from funnelmill.sql_specs import load_sql_spec
from tests.comparison import assert_same_rows, query, rows_of


@pytest.fixture(params=["large_crm", "odd_crm", "empty_crm"])
def source(request, at_scale):
    return request.getfixturevalue(request.param)


def test_approx_leads_touched_is_within_five_percent(spark, source):
    leads_by_day = dict(
        query(
            source, "SELECT activity_ts::DATE, list(lead_id) FROM activities GROUP BY 1"
        )
    )
    estimates = approx_leads_touched(spark, source).collect()
    assert sorted(row.metric_date for row in estimates) == list(
        Days.between("2025-07-01", "2025-12-31")
    )
    for row in estimates:
        assert row.touches == len(leads_by_day.get(row.metric_date, []))
        for window_days in WINDOW_DAYS:
            days = Days([row.metric_date]).span(lookback=window_days - 1)
            exact = len(
                set().union(*[leads_by_day.get(day, []) for day in days]) - {None}
            )
            assert row[f"leads_{window_days}d"] == (
                pytest.approx(exact, rel=0.05, abs=2) if exact else 0
            )


def test_stored_sketches_estimate_reach_without_source_activities(
    spark, crm_of, warehouse
):
    touches = [
        {"lead_id": lead, "activity_ts": f"2025-08-0{day}"}
        for lead, day in [(1, 1), (1, 2), (2, 2), (3, 3)]
    ]
    approx_leads_touched(
        spark, crm_of(activities=touches), "2025-08-01", "2025-08-03", warehouse
    )
    reach_df = estimate_reach(
        warehouse.read(DAILY_TOUCH_SKETCHES), Days(["2025-08-09"])
    )
    assert rows_of(reach_df, "leads_1d", "leads_7d", "leads_30d") == [(0, 1, 3)]
    next_day_df = approx_leads_touched(
        spark, crm_of(), "2025-08-04", "2025-08-04", warehouse
    )
    assert rows_of(next_day_df, "leads_1d", "leads_7d") == [(0, 3)]


def test_first_touch_quantile_rank_error_is_within_half_percent(spark, source):
    waits_sql = """
        SELECT coalesce(lead_source, 'Unknown'), list((epoch_us(touched_at) - epoch_us(created_at)) / 86400e6)
        FROM leads JOIN (SELECT lead_id, min(activity_ts) AS touched_at FROM activities GROUP BY 1) USING (lead_id)
        WHERE created_at IS NOT NULL AND touched_at IS NOT NULL GROUP BY 1"""
    wait_times = {name: sorted(values) for name, values in query(source, waits_sql)}
    estimates = rows_of(approx_first_touch_quantiles(spark, source))
    assert [row[:2] for row in estimates] == sorted(
        (name, len(values)) for name, values in wait_times.items()
    )
    for name, size, *quantiles in estimates:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * size))
            max_rank = min(size, math.ceil((q + 0.005) * size))
            assert (
                wait_times[name][min_rank - 1] - 1e-9
                <= estimate
                <= wait_times[name][max_rank - 1] + 1e-9
            )


def test_catch_all_ids_include_heavy_hitters_and_exclude_rare_ids(spark, source):
    estimates = approx_catch_all_ids(spark, source).collect()
    for table, column in MONITORED_ID_COLUMNS:
        exact_counts = Counter(
            dict(
                query(
                    source, f"SELECT {column}, count({column}) FROM {table} GROUP BY 1"
                )
            )
        )
        reported = {
            row.record_id: row
            for row in estimates
            if row.column_name == f"{table}.{column}"
        }
        total = exact_counts.total()
        assert {
            value
            for value, count in exact_counts.items()
            if count and count >= 0.002 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total and exact_counts[value] >= 0.001 * total
            assert abs(row.estimated_rows - exact_counts[value]) <= 0.001 * total


def test_conversion_probabilities_match_markov_chain_solution(spark, source):
    entries_sql = f"SELECT lead_id, status FROM ({load_sql_spec('status_entries')}) ORDER BY lead_id, changed_at, change_id"
    transitions = defaultdict(Counter)
    for _, history in groupby(query(source, entries_sql), key=lambda entry: entry[0]):
        path = [status for _, status in history]
        path = path[: path.index(GOAL_STATUS) + 1] if GOAL_STATUS in path else path
        for status, next_status in pairwise([*path, None]):
            transitions[status][next_status] += 1

    matrix = np.array(
        [
            [counts[status] / counts.total() for status in transitions]
            for counts in transitions.values()
        ]
    )
    is_goal = [status == GOAL_STATUS for status in transitions]
    probabilities = (
        np.linalg.solve(np.eye(len(transitions)) - matrix, is_goal)
        if transitions
        else []
    )
    expected = [
        (status, counts.total(), prob)
        for (status, counts), prob in zip(transitions.items(), probabilities)
    ]
    assert_same_rows(status_conversion_probability(spark, source).collect(), expected)
