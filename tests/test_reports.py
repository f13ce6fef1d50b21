"""Test reports on small datasets with hand-calculated expected results."""

from funnelmill.analytics.neglect import departed_rep_backlog
from tests.comparison import rows_of


def test_backlog_counts_only_latest_version_of_each_lead(spark, crm_of):
    update = {"loaded_at": "2025-02-01"}
    duplicated, reassigned, converted = (
        {"lead_id": lead_id, "rep_id": 1, "status": "New"} for lead_id in (1, 2, 3)
    )
    changes = [
        duplicated | update,
        reassigned | update | {"rep_id": 2},
        converted | update | {"status": "Converted"},
    ]
    source = crm_of(
        reps=[{"left_on": "2025-03-01"}, {}],
        leads=[duplicated, reassigned, converted, *changes],
        opportunities=[{"lead_id": 1, "amount": "100"}, {"lead_id": 2, "amount": "7"}],
    )
    backlog_df = departed_rep_backlog(spark, source)
    assert rows_of(backlog_df, "rep_id", "open_leads", "open_deals", "open_amount") == [
        (1, 1, 1, 100)
    ]
