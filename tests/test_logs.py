import json

import pytest

from funnelmill.errors import WriteRejected
from funnelmill.logs.system_log import SYSTEM_LOG, log_events, system_log_append
from funnelmill.quality.checks import QUALITY_RESULTS, source_quality_checks
from funnelmill.sources.schemas import EVENT_TIME, FUNNEL_TABLES
from tests.comparison import assert_same_rows, query, rows_of
from tests.tables import make_df


@pytest.mark.parametrize("tables", ["odd_crm", "empty_crm"])
def test_load_events_are_appended_with_unique_ids(spark, request, tables, warehouse):
    source = request.getfixturevalue(tables)
    loads_sql = " UNION ALL ".join(
        f"""SELECT '{table}', loaded_at::DATE, if(count(*) > count({EVENT_TIME[table]}), 'WARN', 'INFO'),
            'load checked', count(*), count(*) - count({EVENT_TIME[table]}) FROM {table} GROUP BY 2"""
        for table in FUNNEL_TABLES
    )
    assert_same_rows(
        system_log_append(spark, source, warehouse).drop("log_id").collect(),
        query(source, loads_sql),
    )

    source_rows = query(source, "FROM system_log ORDER BY log_id")
    stored_rows = rows_of(warehouse.read(SYSTEM_LOG))
    assert stored_rows[: len(source_rows)] == source_rows
    assert len({log_id for log_id, *_ in stored_rows}) == len(stored_rows)
    assert all(
        event_time is not None for _, event_time, *_ in stored_rows[len(source_rows) :]
    )


@pytest.mark.parametrize(
    "event",
    [(None, "done", None), ("INFO", None, None), ("INFO", "done", "{job: load}")],
)
def test_invalid_event_rejects_entire_batch(spark, warehouse, event):
    events_df = make_df(
        spark,
        dict.fromkeys(("log_level", "message", "extra_json"), "string"),
        [("INFO", "", "[]"), event],
    )
    with pytest.raises(
        WriteRejected, match="invalid values: 1"
    ), warehouse.transaction() as transaction:
        log_events(transaction, events_df)
    assert warehouse.read(SYSTEM_LOG).isEmpty()


def test_each_failed_quality_check_logs_warning(spark, crm_of, warehouse):
    source = crm_of(
        reps=[{}], leads=[{"rep_id": 2, "created_at": "2024-01-01"}, {"rep_id": 1}]
    )
    source_quality_checks(spark, source, warehouse)
    events = rows_of(warehouse.read(SYSTEM_LOG), "log_level", "extra_json")
    assert [
        (level, json.loads(details)["check_name"]) for level, details in events
    ] == [
        ("WARN", "no_rep"),
        ("WARN", "null_time"),
    ]
    assert warehouse.read(QUALITY_RESULTS).count() == 15
