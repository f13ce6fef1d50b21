"""Test streaming jobs with manually supplied micro-batches and failures injected around commits."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from funnelmill.errors import InvalidParameter, StreamClosed
from funnelmill.ingest.quarantine import QUARANTINE
from funnelmill.sources import open_crm
from funnelmill.streaming.activity_dedup import ACTIVITY_DEDUP_STREAM, LATE_ACTIVITIES
from funnelmill.streaming.daily_totals import EXEC_FUNNEL_STREAM, rep_activity_stream
from funnelmill.streaming.error_alerts import ERROR_ALERT_STREAM, stream_error_alerts
from funnelmill.streaming.export_records import EXPORT_RECORD_STREAM
from funnelmill.streaming.inbox import Inbox
from funnelmill.streaming.lead_stage import LEAD_STAGE_STREAM
from funnelmill.streaming.response_alerts import (
    RESPONSE_ALERT_STREAM,
    stream_response_alerts,
    find_unanswered_cases,
)
from funnelmill.streaming.sessions import SESSION_STREAM, stream_interaction_sessions
from funnelmill.warehouse import Warehouse
from tests.comparison import rows_of
from tests.scale import max_task_row_share, sum_plan_metric
from tests.tables import make_export_line


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(spark, inbox, crm_of):
    def deliver_rows(**tables: list[dict]) -> None:
        crm = open_crm(spark, crm_of(**tables))
        for table in tables:
            inbox.deliver(table, crm.read(table))

    return deliver_rows


@pytest.fixture
def feed(inbox, warehouse, deliver):
    """Return a helper that writes rows to the inbox, processes all available input and returns the sink's rows."""

    def feed_stream(stream, **tables: list[dict]) -> list[tuple]:
        deliver(**tables)
        stream.catch_up(inbox, warehouse)
        return rows_of(warehouse.read(stream.table))

    return feed_stream


class CrashAfterPublish(Warehouse):
    """Warehouse that commits a batch, then fails before Spark can mark it complete in the checkpoint."""

    @contextmanager
    def transaction(self):
        with super().transaction() as transaction:
            yield transaction
        raise OSError("the cluster went away")


def test_batch_is_applied_exactly_once_with_crash_before_or_after_commit(
    spark, crm_of, inbox, warehouse, deliver, feed
):
    stream = rep_activity_stream(open_crm(spark, crm_of(reps=[{}])))
    call = {"rep_id": 1, "activity_ts": "2025-12-11", "activity_type": "call"}

    def store_then_fail(transaction, batch) -> None:
        stream.store(transaction, batch)
        raise OSError("the cluster went away")

    deliver(activities=[call])
    with pytest.raises(StreamingQueryException):
        replace(stream, store=store_then_fail).catch_up(inbox, warehouse)
    assert warehouse.read(stream.table).isEmpty()
    with pytest.raises(StreamingQueryException):
        stream.catch_up(inbox, CrashAfterPublish(spark, warehouse.root.location))
    assert feed(
        stream, activities=[call, call | {"activity_ts": "2020-01-01", "rep_id": 99}]
    ) == [
        (date(2020, 1, 1), -1, 1, 0, 0, 1),
        (date(2025, 12, 11), 1, 2, 0, 0, 2),
    ]


def test_state_is_recovered_after_crash_and_retained_until_lead_arrives(
    spark, inbox, warehouse, deliver, feed
):
    deliver(
        activities=[{"lead_id": 1, "activity_ts": "2025-12-11"}],
        opportunities=[{"lead_id": 1}, {"lead_id": 2}],
    )
    with pytest.raises(StreamingQueryException):
        LEAD_STAGE_STREAM.catch_up(
            inbox, CrashAfterPublish(spark, warehouse.root.location)
        )
    assert feed(LEAD_STAGE_STREAM, leads=[{}, {}]) == [
        (1, datetime(2025, 12, 11), True, "Converted to Opportunity"),
        (2, None, True, "Unengaged"),
    ]


def test_out_of_order_activity_moves_engagement_to_earlier_date(feed):
    def feed_and_get_engaged(**tables) -> list[tuple]:
        return [
            (day, leads_engaged)
            for day, _, leads_engaged, *_ in feed(EXEC_FUNNEL_STREAM, **tables)
        ]

    assert (
        feed_and_get_engaged(activities=[{"lead_id": 1, "activity_ts": "2025-12-11"}])
        == []
    )
    assert feed_and_get_engaged(leads=[{"lead_id": 1}]) == [(date(2025, 12, 11), 1)]
    assert feed_and_get_engaged(
        activities=[{"lead_id": 1, "activity_ts": "2025-12-01"}]
    ) == [(date(2025, 12, 1), 1)]


def test_stale_update_does_not_overwrite_tombstone(feed, warehouse):
    tombstone = make_export_line("Lead", 1, "2026-01-09T00:00:00Z", IsDeleted=True)
    stored = feed(
        EXPORT_RECORD_STREAM, crm_exports=[tombstone, make_export_line("Lead", "no id")]
    )
    assert (
        feed(
            EXPORT_RECORD_STREAM,
            crm_exports=[make_export_line("Lead", 1) | {"line_id": 3}],
        )
        == stored
    )
    assert stored == [("Lead", 1, datetime(2026, 1, 9), 1, True, tombstone["payload"])]
    assert rows_of(warehouse.read(QUARANTINE), "line_id", "reason") == [(2, "bad_id")]


def test_drops_duplicates_and_quarantines_late_rows(feed, warehouse):
    activity = {"activity_id": 1, "activity_ts": "2025-06-01"}
    stored = feed(
        ACTIVITY_DEDUP_STREAM, activities=[activity, activity, {"activity_id": 2}]
    )
    duplicates = [
        activity | {"loaded_at": "2025-06-08"},
        activity | {"loaded_at": "2025-06-08 00:00:00.000001"},
    ]
    assert (
        feed(ACTIVITY_DEDUP_STREAM, activities=duplicates)
        == stored
        == [(1, None, None, datetime(2025, 6, 1), None)]
    )
    assert rows_of(warehouse.read(LATE_ACTIVITIES), "activity_id", "reason") == [
        (1, "late"),
        (2, "undated"),
    ]


def test_response_alert_is_emitted_only_after_allowed_lateness(feed, inbox):
    def make_activity(lead_id: int, event_time: str, loaded_at: str) -> dict:
        return {"lead_id": lead_id, "activity_ts": event_time, "loaded_at": loaded_at}

    leads = [{"created_at": "2025-12-01", "loaded_at": "2025-12-04"}] * 3
    assert (
        feed(
            RESPONSE_ALERT_STREAM,
            activities=[make_activity(1, "2025-12-01", "2025-12-01")],
        )
        == []
    )
    response_after_deadline = make_activity(
        3, "2025-12-02 00:00:00.000001", "2025-12-04"
    )
    assert (
        feed(RESPONSE_ALERT_STREAM, leads=leads, activities=[response_after_deadline])
        == []
    )
    inbox.heartbeat("2025-12-04 00:00:01")
    response_at_deadline = make_activity(2, "2025-12-02", "2025-12-04")
    alerts = feed(RESPONSE_ALERT_STREAM, activities=[response_at_deadline])
    assert alerts == [(3, datetime(2025, 12, 1), datetime(2025, 12, 2))]


def test_hot_key_cases_are_distributed_across_tasks(spark):
    cases = spark.range(3000).selectExpr(
        "1L AS lead_id", "TIMESTAMP_NTZ'2025-12-01' + id * INTERVAL 1 MINUTE AS at"
    )
    spans = cases.limit(1).selectExpr(
        "lead_id", "at AS earliest", "at + INTERVAL 1 DAY AS latest"
    )
    alerts = find_unanswered_cases(cases.toDF("lead_id", "created_at"), spans)
    assert alerts.count() == 3000 - 1441 and max_task_row_share(alerts) < 0.2


def test_spans_are_not_replicated_to_hour_buckets_of_other_leads(spark, at_scale):
    cases = spark.range(1000).selectExpr(
        "id AS lead_id", "TIMESTAMP_NTZ'2025-12-01' + id * INTERVAL 1 HOUR created_at"
    )
    end_expr = "created_at + element_at(array(-1, 0, 12, 24, 25), int(lead_id % 5) + 1) * INTERVAL 1 HOUR"
    spans = cases.selectExpr(
        "lead_id",
        f"{end_expr} - INTERVAL 24 HOURS AS earliest",
        f"{end_expr} AS latest",
    )
    alerts = find_unanswered_cases(cases, spans)
    assert sorted(rows_of(alerts, "lead_id")) == [
        (lead_id,) for lead_id in range(1000) if lead_id % 5 in (0, 4)
    ]
    assert sum_plan_metric(alerts, "Exchange", "shuffleRecordsWritten") < 4000


def test_late_event_merges_sessions_and_future_event_does_not_close_them_early(
    feed, inbox
):
    def make_event(event_time: str, loaded_at: str, channel: str | None = None) -> dict:
        return {
            "lead_id": 1,
            "interaction_ts": event_time,
            "loaded_at": loaded_at,
            "channel": channel,
        }

    events = [
        make_event("2025-12-01 10:00", "2025-12-02", "chat"),
        make_event("2025-12-01 11:00", "2025-12-02", "Chat"),
    ]
    assert (
        feed(
            SESSION_STREAM,
            interactions=[*events, make_event("2030-01-01", "2025-12-02")],
        )
        == []
    )
    inbox.close()
    assert feed(
        SESSION_STREAM,
        interactions=[make_event("2025-12-01 10:30", "2025-12-08 10:30")],
    ) == [
        (1, datetime(2025, 12, 1, 10), datetime(2025, 12, 1, 11), 3, 2),
        (1, datetime(2030, 1, 1), datetime(2030, 1, 1), 1, 0),
    ]


def test_session_stream_resumes_with_live_data_after_replay(
    spark, crm_of, warehouse, feed, inbox
):
    def make_event(event_time: str) -> dict:
        return {"lead_id": 1, "interaction_ts": event_time, "loaded_at": event_time}

    assert stream_interaction_sessions(
        spark, crm_of(interactions=[make_event("2025-12-01 10:00")]), 1, warehouse
    ).isEmpty()
    inbox.heartbeat("2026-01-01")
    sessions = feed(
        SESSION_STREAM,
        interactions=[make_event("2025-12-01 10:20"), make_event("2025-12-03")],
    )
    assert [(start.day, count) for _, start, _, count, _ in sessions] == [
        (1, 2),
        (3, 1),
    ]


def test_response_stream_emits_no_premature_alerts_after_replay(
    spark, crm_of, warehouse, feed, inbox
):
    new_lead = {"created_at": "2025-12-01", "loaded_at": "2025-12-01"}
    assert stream_response_alerts(
        spark, crm_of(leads=[new_lead]), 1, warehouse
    ).isEmpty()
    assert feed(RESPONSE_ALERT_STREAM, leads=[new_lead | {"lead_id": 2}]) == []
    inbox.heartbeat("2026-01-01")
    response = {
        "lead_id": 1,
        "activity_ts": "2025-12-01 09:00",
        "loaded_at": "2025-12-02",
    }
    assert [
        lead_id for lead_id, *_ in feed(RESPONSE_ALERT_STREAM, activities=[response])
    ] == [2]


def test_closed_stream_rejects_new_rows(spark, empty_crm, warehouse, feed):
    stream_interaction_sessions(spark, empty_crm, 1, warehouse, close=True)
    with pytest.raises(StreamClosed):
        feed(SESSION_STREAM, interactions=[{"lead_id": 1}])


def test_late_success_events_retract_error_alert(spark, feed, warehouse, empty_crm):
    def make_log_events(level: str, count: int) -> list[dict]:
        return [
            {
                "event_time": "2025-12-01 02:05",
                "log_level": level,
                "extra_json": '{"job": "load"}',
            }
        ] * count

    alerts = feed(
        ERROR_ALERT_STREAM,
        system_log=make_log_events("error", 3) + make_log_events("INFO", 3),
    )
    assert [(job, f"{start:%H:%M}", *counts) for job, start, *counts in alerts] == [
        ("load", start, 6, 3) for start in ("01:55", "02:00", "02:05")
    ]
    assert feed(ERROR_ALERT_STREAM, system_log=make_log_events("INFO", 1)) == []
    with pytest.raises(InvalidParameter, match="already fed"):
        stream_error_alerts(spark, empty_crm, warehouse=warehouse)
