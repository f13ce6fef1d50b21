import json
from datetime import UTC, date, datetime

import pytest

from funnelmill.cli import main
from funnelmill.logs.run_log import RUN_LOG
from funnelmill.metrics.exec_funnel import EXEC_FUNNEL_DAILY
from funnelmill.metrics.lead_status import LEAD_STAGE_SNAPSHOT
from funnelmill.streaming.activity_dedup import UNIQUE_ACTIVITIES
from tests.comparison import rows_of


@pytest.fixture(autouse=True)
def settings(spark, monkeypatch, crm_of, warehouse):
    activities = [
        {"activity_ts": "2025-01-01", "loaded_at": day}
        for day in ("2025-01-01", "2025-01-02")
    ]
    monkeypatch.setenv(
        "FUNNELMILL_SOURCE", crm_of(leads=[{"status": "New"}], activities=activities)
    )
    monkeypatch.setenv("FUNNELMILL_WAREHOUSE", warehouse.root.location)


def test_run_date_defaults_to_yesterday(warehouse):
    started_on = datetime.now(UTC).date()
    assert main([]) == 0
    ((day,),) = rows_of(warehouse.read(RUN_LOG), "metric_date")
    assert 1 in {(today - day).days for today in (started_on, datetime.now(UTC).date())}


def test_numeric_argument_backfills_last_n_days(warehouse):
    assert main(["2", "--today", "2025-12-12"]) == 0
    assert rows_of(warehouse.read(RUN_LOG), "metric_date") == [
        (date(2025, 12, 10),),
        (date(2025, 12, 11),),
    ]


@pytest.mark.parametrize(
    "command",
    [["backfill"], ["backfill", "--resume-since", "2026-01-05 08:00"], ["catch-up"]],
)
def test_date_range_commands_support_executive_flag(warehouse, command):
    assert main([*command, "2025-12-11", "2025-12-11", "--executive"]) == 0
    assert rows_of(warehouse.read(EXEC_FUNNEL_DAILY), "metric_date") == [
        (date(2025, 12, 11),)
    ]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["0"], "positive whole number"),
        (["backfill", "2025-12-02", "2025-12-01"], "before it starts"),
        (["--source", ""], "set FUNNELMILL_SOURCE"),
        (["job", "analytics.teams.nothing"], "there is no job"),
        (
            ["job", "analytics.teams.rep_leaderboard", "colour=red"],
            "has no parameter colour",
        ),
        (["sql", "SELECT * FROM nothing"], "cannot be found"),
        (["source-sql", "DROP TABLE leads"], "not one reading query"),
        (["publish", "a; b"], "cannot be the name"),
        (["compact", "nothing"], "there is no table"),
    ],
)
def test_invalid_arguments_report_error_and_write_nothing(
    warehouse, capsys, arguments, complaint
):
    assert main(arguments) == 1
    assert complaint in capsys.readouterr().err
    assert warehouse.snapshot().version == 0


def test_exports_loaded_through_mirror_are_queryable_with_sql(
    spark, tmp_path, monkeypatch, warehouse
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    record = {"Id": 2, "ModifiedAt": "2026-01-02T00:00:00Z", "Status": "New"}
    (exports_dir / "lead_2026-01-02T06_00.jsonl").write_text(json.dumps(record))
    monkeypatch.setenv("FUNNELMILL_MIRROR", str(tmp_path / "mirror"))

    assert main(["load", "--exports", str(exports_dir)]) == 0
    assert (
        main(
            [
                "job",
                "metrics.lead_status.lead_stage_snapshot",
                "first_day=2026-01-02",
                "last_day=2026-01-02",
            ]
        )
        == 0
    )
    assert main(["compact", LEAD_STAGE_SNAPSHOT.name]) == 0
    count_sql = "SELECT leads_in_status FROM lead_stage_snapshot WHERE status = :status"
    assert (
        main(["sql", count_sql, "status=New", "--output", str(tmp_path / "answer")])
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [(2,)]


def test_stream_consumes_batch_delivered_to_inbox(tmp_path, monkeypatch, warehouse):
    monkeypatch.setenv("FUNNELMILL_INBOX", str(tmp_path / "inbox"))
    assert main(["deliver", "2025-01-02", "2025-01-03"]) == 0
    assert main(["stream", "activity-dedup"]) == 0
    assert rows_of(warehouse.read(UNIQUE_ACTIVITIES), "activity_id") == [(2,)]


def test_latest_export_version_is_listed_as_current_and_older_as_unused(capsys):
    for _ in range(2):
        assert main(["job", "analytics.leads.lead_interaction_export"]) == 0
    for command, expected_version in (("exports", 2), ("unused", 1)):
        capsys.readouterr()
        assert main([command]) == 0
        (line,) = capsys.readouterr().out.splitlines()
        assert int(line.rsplit("/", 1)[1]) == expected_version
