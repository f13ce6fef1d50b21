"""Evaluate models on holdout data and check for target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from funnelmill.errors import FunnelmillError, InvalidParameter
from funnelmill.models.lead_forecast import daily_leads_forecast, forecast_daily_counts
from funnelmill.models.lead_score import lead_conversion_score, score_new_leads
from funnelmill.models.rep_segments import SHARE_FEATURES, rep_activity_segments
from funnelmill.models.revenue_forecast import open_revenue_forecast
from funnelmill.models.win_score import opportunity_win_score, score_new_deals
from funnelmill.sources import open_crm
from funnelmill.sql_specs import load_sql_spec
from tests.comparison import assert_same_rows, query, rows_of


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_lead_scores_rank_holdout_leads_and_are_calibrated(
    spark, medium_crm, warehouse
):
    scores = (
        lead_conversion_score(spark, medium_crm, "2025-10-01", warehouse)
        .toPandas()
        .set_index("lead_id")
    )
    base_sql = "SELECT lead_id FROM leads WHERE lead_id IS NOT NULL GROUP BY 1 HAVING min(created_at)"
    assert len(scores) == len(query(medium_crm, f"{base_sql} >= '2025-10-01'"))
    october = scores.loc[
        [
            lead_id
            for (lead_id,) in query(medium_crm, f"{base_sql}::VARCHAR LIKE '2025-10%'")
        ]
    ]
    assert roc_auc(october.converted, october.score) >= 0.68
    assert october.score.mean() == pytest.approx(october.converted.mean(), abs=0.08)

    saved_model_scores = rows_of(
        score_new_leads(spark, medium_crm, "2025-10-01", warehouse), "lead_id", "score"
    )
    assert dict(saved_model_scores) == pytest.approx(scores.score.to_dict())


def test_lead_scores_ignore_status_future_events_and_outcome(spark, crm_of):
    leads = [{"created_at": "2025-09-01", "lead_source": source} for source in "AAABBB"]
    leads += [
        {"lead_id": lead_id, "created_at": "2025-10-01", "lead_source": "A"}
        for lead_id in (10, 11)
    ]
    leads[-1]["status"] = "Converted"
    source = crm_of(
        leads=leads,
        activities=[
            {"lead_id": 1, "activity_ts": "2025-09-02"},
            {"lead_id": 11, "activity_ts": "2025-10-08"},
        ],
        opportunities=[{"lead_id": lead_id} for lead_id in (1, 2, 11)],
    )
    unconverted, converted = rows_of(lead_conversion_score(spark, source, "2025-10-01"))
    assert unconverted[:2] == (10, False) and converted[:2] == (11, True)
    assert 0 < unconverted[2] == converted[2] < 1


def test_win_scores_rank_holdout_deals_without_stage_name_leakage(
    spark, medium_crm, warehouse
):
    scores = (
        opportunity_win_score(spark, medium_crm, "2025-11-01", warehouse)
        .toPandas()
        .set_index("opp_id")
    )
    closed_deals = scores[scores.outcome != "open"]
    assert roc_auc(closed_deals.outcome == "won", closed_deals.win_chance) >= 0.62

    crm = open_crm(spark, medium_crm)
    masked_crm = crm.with_tables(
        opportunities=crm.read("opportunities").withColumn(
            "stage_name", lit("Proposal")
        )
    )
    saved_model_scores = rows_of(
        score_new_deals(spark, masked_crm, "2025-11-01", warehouse),
        "opp_id",
        "win_chance",
    )
    assert dict(saved_model_scores) == pytest.approx(scores.win_chance.to_dict())


def test_win_score_auc_improves_with_more_training_data(spark, large_crm):
    closed_deals = (
        opportunity_win_score(spark, large_crm).where("outcome <> 'open'").toPandas()
    )
    assert roc_auc(closed_deals.outcome == "won", closed_deals.win_chance) >= 0.67


@pytest.mark.parametrize("job", [lead_conversion_score, opportunity_win_score])
@pytest.mark.parametrize(
    "scored_from",
    ["2025-10-01", "1900-01-01"],
    ids=["with history", "with nothing to learn"],
)
def test_edge_case_rows_get_one_valid_probability_per_key(
    spark, odd_crm, at_scale, job, scored_from
):
    scored = rows_of(job(spark, odd_crm, scored_from))
    assert len({key for key, _, _ in scored}) == len(scored) > 0
    assert all(0 <= probability <= 1 for _, _, probability in scored)


def test_scoring_requires_saved_model(spark, empty_crm, warehouse):
    with pytest.raises(FunnelmillError, match="train one first"):
        score_new_leads(spark, empty_crm, "2025-10-01", warehouse)


@pytest.mark.parametrize(
    "tables, most_error", [("medium_crm", 0.9), ("large_crm", 0.6)]
)
def test_lead_forecast_beats_trailing_mean_baseline(spark, request, tables, most_error):
    source = request.getfixturevalue(tables)
    baseline_sql = """SELECT coalesce(lead_source, 'Unknown'), count(*) / 28 FROM leads
                WHERE created_at::DATE BETWEEN '2025-11-06' AND '2025-12-03' GROUP BY 1"""
    forecast = daily_leads_forecast(spark, source).toPandas()
    baseline = forecast.lead_source.map(dict(query(source, baseline_sql))).fillna(0)
    actual = forecast.actual_leads
    assert (forecast.forecast_leads - actual).abs().sum() <= most_error * (
        baseline - actual
    ).abs().sum()


def test_lead_forecast_does_not_leak_future_data(spark, odd_crm):
    crm = open_crm(spark, odd_crm)
    history = crm.with_tables(
        leads=crm.read("leads").where("date(created_at) <= '2025-12-03'")
    )
    full_df, history_only_df = (
        daily_leads_forecast(spark, source).drop("actual_leads")
        for source in (crm, history)
    )
    forecasts = {row[:2]: row[2] for row in full_df.collect()}
    assert {row[:2]: row[2] for row in history_only_df.collect()} == pytest.approx(
        forecasts
    )
    assert all(0 <= lead_count < np.inf for lead_count in forecasts.values())


def test_lead_forecast_requires_two_weeks_of_history(spark, empty_crm):
    with pytest.raises(InvalidParameter, match="14 days of history"):
        daily_leads_forecast(spark, empty_crm, "2025-12-01", "2025-12-13")


def test_outlier_does_not_distort_trend_or_weekly_seasonality():
    true_counts = np.tile([1.0, 1.2, 1.1, 1.0, 0.9, 0.2, 0.0], 12) * np.linspace(
        100, 180, 84
    )
    observed = true_counts[:70].copy()
    observed[60] *= 8
    assert forecast_daily_counts(observed, 14) == pytest.approx(
        true_counts[70:], rel=0.05
    )


def test_segments_are_compact_and_assign_reps_to_nearest_centroid(spark, medium_crm):
    reps = rep_activity_segments(spark, medium_crm).toPandas()
    points = reps[list(SHARE_FEATURES)].to_numpy()
    centroids = reps.groupby("segment")[list(SHARE_FEATURES)].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(reps.segment)
    assert (
        distances.min(axis=1).sum() <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segments_group_equal_activity_shares_and_exclude_low_activity_or_unknown_reps(
    spark, crm_of
):
    counts = {
        (1, "call"): 20,
        (2, "CALL"): 30,
        (3, "Call"): 19,
        (3, "Call "): 5,
        (99, "Email"): 40,
        (None, "Email"): 40,
    }
    activities = [
        {"rep_id": rep, "activity_type": kind}
        for (rep, kind), count in counts.items()
        for _ in range(count)
    ]
    segments = rep_activity_segments(
        spark, crm_of(reps=[{}, {}, {}], activities=activities)
    )
    assert rows_of(segments, "rep_id", "touches", "segment") == [(1, 20, 0), (2, 30, 0)]


def test_prediction_interval_covers_simulated_revenue(spark, crm_of):
    """Simulate a 40% win rate, with every other deal closing 20 days after its original close date."""
    rng = np.random.default_rng(2)
    deals = []
    next_quarter_revenue = 0
    for opp_id in range(3_000):
        planned_close = date(2025, 1, 1) + timedelta(days=int(rng.integers(500)))
        closed_on = planned_close + timedelta(days=20 * (opp_id % 2))
        won = opp_id % 5 < 2
        deal = {"opp_id": opp_id, "lead_id": 1, "amount": "1000"}
        outcome = {
            "close_date": str(closed_on),
            "stage_name": "Won" if won else "Lost",
            "loaded_at": str(closed_on),
        }
        deals += [
            deal | {"close_date": str(planned_close), "loaded_at": "2024-12-01"},
            deal | outcome,
        ]
        next_quarter_revenue += 1000 * (
            won and date(2026, 1, 1) <= closed_on < date(2026, 4, 1)
        )

    source = crm_of(
        opportunities=deals, leads=[{"rep_id": 1}], reps=[{"team": "North"}]
    )
    (forecast,) = open_revenue_forecast(spark, source, "2025-12-31").collect()
    assert (forecast.team, forecast.quarter_start) == ("North", date(2026, 1, 1))
    assert forecast.low_revenue < next_quarter_revenue < forecast.high_revenue
    assert float(forecast.forecast_revenue) == pytest.approx(
        next_quarter_revenue, rel=0.1
    )


def test_close_date_slippage_is_not_capped_at_one_year(spark, crm_of):
    def make_deal_versions(opp_id: int, planned_close: str, **updates) -> list[dict]:
        initial = {
            "opp_id": opp_id,
            "amount": "1000",
            "close_date": planned_close,
            "loaded_at": "2022-01-01",
        }
        return [initial, initial | updates]

    won_late = {
        "close_date": "2025-06-01",
        "stage_name": "Won",
        "loaded_at": "2025-06-01",
    }
    history = [
        row
        for opp_id in range(9)
        for row in make_deal_versions(opp_id, "2024-01-01", **won_late)
    ]
    (forecast,) = open_revenue_forecast(
        spark, crm_of(opportunities=history + make_deal_versions(9, "2024-09-01"))
    ).collect()
    assert forecast.expected_wins > 0.7


def test_revenue_forecast_assigns_each_open_deal_to_one_team(spark, odd_crm, at_scale):
    open_deals_sql = f"""
        WITH every_deal AS (FROM opportunities), owners AS (
            SELECT DISTINCT ON (lead_id) lead_id, rep_id FROM leads WHERE loaded_at < '2026-01-01'
            ORDER BY created_at NULLS LAST, lead_source NULLS FIRST, account_id NULLS FIRST, rep_id NULLS FIRST
        ), deals AS (
            WITH opportunities AS (FROM every_deal WHERE loaded_at < '2026-01-01')
            {load_sql_spec("latest_opportunity_versions")}
        )
        SELECT coalesce(team, 'Unassigned'), count(*), coalesce(sum(amount), 0)
        FROM deals LEFT JOIN owners USING (lead_id) LEFT JOIN reps USING (rep_id)
        WHERE (stage_name ILIKE '%won%') IS NOT DISTINCT FROM (stage_name ILIKE '%lost%')
        GROUP BY 1"""
    teams = open_revenue_forecast(spark, odd_crm).collect()
    assert_same_rows(
        [(team.team, team.open_deals, team.open_amount) for team in teams],
        query(odd_crm, open_deals_sql),
    )
    assert all(
        team.low_revenue <= team.forecast_revenue <= team.high_revenue for team in teams
    )


@pytest.mark.parametrize(
    "job", [daily_leads_forecast, rep_activity_segments, open_revenue_forecast]
)
def test_empty_input_returns_no_rows(spark, empty_crm, job):
    assert job(spark, empty_crm).isEmpty()
