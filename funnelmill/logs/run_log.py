"""The run log: one row for each day of each successful run."""

from datetime import datetime

from pyspark.sql.functions import col, datediff, lit

from funnelmill.days import Days
from funnelmill.functions.times import time_literal, utc_now
from funnelmill.logs.ids import get_max_id
from funnelmill.warehouse import Field, Snapshot, Table, Transaction

RUN_LOG = Table(
    "run_log",
    [
        Field("run_id", "bigint", required=True),
        Field("metric_date", "date"),
        Field("finished_at", "timestamp_ntz", default=utc_now),
    ],
    key=["run_id"],
    day="metric_date",
)


def log_run(transaction: Transaction, days: Days) -> None:
    """Record a successful run for each day. The rows are committed atomically with the transaction's metrics."""
    first_id = lit(get_max_id(transaction, RUN_LOG) + 1).cast("bigint")
    run_id = first_id + datediff("metric_date", lit(days.first))
    transaction.append(
        RUN_LOG, days.as_frame(transaction.spark).withColumn("run_id", run_id)
    )


def find_unlogged_days(
    snapshot: Snapshot, days: Days, since: datetime | None = None
) -> Days:
    """Return the days with no logged run, ignoring runs that finished before ``since`` (UTC) if it is given."""
    runs = snapshot.read(RUN_LOG, days)
    if since is not None:
        runs = runs.where(col("finished_at") >= time_literal(since))
    return days - Days.found_in(runs)
