"""Command-line interface. Computes yesterday's metrics by default, or the last N days when given a number."""

import argparse
import importlib
import inspect
import os
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from funnelmill.errors import FunnelmillError, InvalidParameter, MissingSetting
from funnelmill.ingest.compaction import compact_table
from funnelmill.ingest.mirror import load_crm_mirror, with_mirror_tables
from funnelmill.plans.backfill import (
    backfill_date_range,
    catch_up_missed_runs,
    resumable_backfill,
)
from funnelmill.plans.daily_run import run_daily_metrics, scheduled_metrics
from funnelmill.plans.setup import create_metrics_schema, publish_tables
from funnelmill.session import build_session
from funnelmill.sources import Crm, open_crm
from funnelmill.sources.query import query_source
from funnelmill.streaming.activity_dedup import ACTIVITY_DEDUP_STREAM
from funnelmill.streaming.daily_totals import EXEC_FUNNEL_STREAM, rep_activity_stream
from funnelmill.streaming.error_alerts import ERROR_ALERT_STREAM
from funnelmill.streaming.export_records import EXPORT_RECORD_STREAM
from funnelmill.streaming.inbox import Inbox
from funnelmill.streaming.lead_stage import LEAD_STAGE_STREAM
from funnelmill.streaming.response_alerts import RESPONSE_ALERT_STREAM
from funnelmill.streaming.sessions import SESSION_STREAM
from funnelmill.warehouse import Warehouse
from funnelmill.warehouse.csv_export import (
    get_latest_export_path,
    list_export_names,
    list_stale_export_paths,
)
from funnelmill.warehouse.views import run_sql

# Each location is a CLI option that defaults to the environment variable FUNNELMILL_<NAME>.
LOCATIONS = {
    "source": "the CRM tables: a folder of <table>.parquet, catalog:<database> or a jdbc: URL",
    "warehouse": "the folder of the metric and log tables",
    "mirror": "the folder of the CRM mirror; tables that it holds are read in place of the source's",
    "exports": "a folder of JSON-lines exports, read in place of the source's crm_exports table",
    "inbox": "the folder in which rows arrive for the streams",
}

MAX_DISPLAY_WIDTH = 40

STREAMS = {
    "exec-funnel": EXEC_FUNNEL_STREAM,
    "lead-stage": LEAD_STAGE_STREAM,
    "export-records": EXPORT_RECORD_STREAM,
    "activity-dedup": ACTIVITY_DEDUP_STREAM,
    "response-alerts": RESPONSE_ALERT_STREAM,
    "sessions": SESSION_STREAM,
    "error-alerts": ERROR_ALERT_STREAM,
}


def main(argv: Sequence[str]) -> int:
    """Run one command and return the exit status."""
    if not argv or not (argv[0][:1].isalpha() or argv[0] in ("-h", "--help")):
        argv = ["daily", *argv]
    options = _build_parser().parse_args(argv)
    try:
        result = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(truncate=MAX_DISPLAY_WIDTH)
    except (FunnelmillError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Recompute the daily tables for yesterday or the last N days."""
    return run_daily_metrics(
        spark,
        _open_crm(spark, options),
        options.days_back,
        options.today,
        _open_store(spark, options),
        options.executive,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Recompute the daily tables for a date range."""
    crm = _open_crm(spark, options)
    warehouse = _open_store(spark, options)
    date_range = (options.first_day, options.last_day)
    metrics = scheduled_metrics(options.executive)
    if options.resume_since:
        return resumable_backfill(
            spark, crm, *date_range, options.resume_since, warehouse, metrics
        )
    return backfill_date_range(spark, crm, *date_range, warehouse, metrics)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill the missed runs in a date range."""
    crm = _open_crm(spark, options)
    warehouse = _open_store(spark, options)
    metrics = scheduled_metrics(options.executive)
    return catch_up_missed_runs(
        spark, crm, options.first_day, options.last_day, warehouse, metrics
    )


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the metric and log tables if they do not exist."""
    create_metrics_schema(_open_store(spark, options))


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the JSON exports into the mirror."""
    return load_crm_mirror(
        spark, _open_crm(spark, options), _open_store(spark, options, "mirror")
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run any job, such as analytics.teams.rep_leaderboard, with name=value parameters."""
    module_name, _, function_name = options.name.rpartition(".")
    try:
        job = getattr(
            importlib.import_module(f"funnelmill.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise InvalidParameter(f"there is no job {options.name}") from None
    job_params = inspect.signature(job).parameters
    if unknown_params := [
        name for name, _ in options.parameters if name not in job_params
    ]:
        raise InvalidParameter(
            f"{options.name} has no parameter {', '.join(unknown_params)}"
        )
    stores = {
        name: _open_store(spark, options, name)
        for name in ("warehouse", "mirror")
        if name in job_params
    }
    return job(spark, _open_crm(spark, options), **stores, **dict(options.parameters))


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy source rows loaded in the UTC interval [since, until) to the streaming inbox."""
    Inbox(spark, _get_location(options, "inbox")).deliver_loads(
        _open_crm(spark, options), options.since, options.until
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process new data in the inbox, once or at an interval."""
    job = STREAMS.get(options.name) or rep_activity_stream(_open_crm(spark, options))
    job.start(
        Inbox(spark, _get_location(options, "inbox")),
        _open_store(spark, options),
        options.every,
    ).awaitTermination()


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query the stored tables, binding name=value parameters to :name markers."""
    return run_sql(_open_store(spark, options), options.query, dict(options.parameters))


def _source_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query the source tables, binding name=value parameters to :name markers."""
    return query_source(
        spark, _open_crm(spark, options), options.query, dict(options.parameters)
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the stored tables in a catalog namespace and refresh them after every write."""
    publish_tables(_open_store(spark, options), options.namespace)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a warehouse or mirror table fragmented by small writes, and list the replaced paths."""
    for store in _open_stores(spark, options):
        if table := next(
            (
                table
                for table in store.snapshot().tables()
                if table.name == options.table
            ),
            None,
        ):
            print(*compact_table(store, table), sep="\n")
            return
    raise InvalidParameter(f"there is no table {options.table}")


def _exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the path to the latest version of each CSV export."""
    warehouse = _open_store(spark, options)
    for name in list_export_names(warehouse):
        print(name, get_latest_export_path(warehouse, name))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List table folders that the current snapshot no longer references, and stale CSV export versions."""
    for store in _open_stores(spark, options):
        for folder in store.snapshot().unused_folders() + list_stale_export_paths(
            store
        ):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        for location, help_text in LOCATIONS.items():
            subparser.add_argument(
                f"--{location}",
                default=os.environ.get(_env_var_name(location)),
                help=help_text,
            )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; otherwise its first rows are shown",
        )
        return subparser

    daily = add_command("daily", _daily)
    daily.add_argument("days_back", nargs="?", type=int, default=1)
    daily.add_argument("--today", help="by default the date in UTC")
    backfill = add_command("backfill", _backfill, "first_day", "last_day")
    backfill.add_argument(
        "--resume-since",
        metavar="UTC_TIME",
        help="go by month, and skip the days run since then",
    )
    for command_parser in (
        daily,
        backfill,
        add_command("catch-up", _catch_up, "first_day", "last_day"),
    ):
        command_parser.add_argument(
            "--executive",
            action="store_true",
            help="also upsert the three executive tables",
        )
    add_command("setup", _setup)
    add_command("load", _load)
    add_command("job", _job, "name").add_argument(
        "parameters", nargs="*", type=_parse_parameter
    )
    add_command("deliver", _deliver, "since", "until")
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=["rep-activity", *STREAMS])
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    add_command("sql", _sql, "query").add_argument(
        "parameters", nargs="*", type=_parse_parameter
    )
    add_command("source-sql", _source_sql, "query").add_argument(
        "parameters", nargs="*", type=_parse_parameter
    )
    add_command("publish", _publish, "namespace")
    add_command("compact", _compact, "table")
    add_command("exports", _exports)
    add_command("unused", _unused)
    return parser


def _parse_parameter(text: str) -> tuple[str, int | str]:
    name, value = text.split("=", 1)
    return name, int(value) if value.isdecimal() else value


def _env_var_name(location: str) -> str:
    return f"FUNNELMILL_{location.upper()}"


def _get_location(options: argparse.Namespace, name: str) -> str:
    if not getattr(options, name):
        raise MissingSetting(
            f"no {name} location is given: pass --{name} or set {_env_var_name(name)}"
        )
    return getattr(options, name)


def _open_store(
    spark: SparkSession, options: argparse.Namespace, name: str = "warehouse"
) -> Warehouse:
    return Warehouse(spark, _get_location(options, name))


def _open_stores(spark: SparkSession, options: argparse.Namespace) -> list[Warehouse]:
    """Open whichever of the warehouse and mirror are configured. At least one is required."""
    configured = [name for name in ("warehouse", "mirror") if getattr(options, name)]
    return [_open_store(spark, options, name) for name in configured or ["warehouse"]]


def _open_crm(spark: SparkSession, options: argparse.Namespace) -> Crm:
    crm = open_crm(spark, _get_location(options, "source"))
    if options.mirror:
        crm = with_mirror_tables(crm, _open_store(spark, options, "mirror"))
    return crm.with_export_files(options.exports) if options.exports else crm
