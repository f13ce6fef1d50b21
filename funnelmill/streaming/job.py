"""Exactly-once streaming into warehouse tables, from live data or a replay of the CRM mirror's history."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelmill.errors import InvalidParameter, StreamClosed
from funnelmill.session import scratch_folder, settings_changed
from funnelmill.sources import Source, open_crm
from funnelmill.streaming.inbox import HEARTBEATS, Inbox
from funnelmill.warehouse import Table, Target, Transaction, Warehouse, open_warehouse

DEFAULT_DELIVERIES = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that keeps a table up to date.

    ``inputs`` lists the source tables and columns, whose rows arrive ordered by the ``arrival`` column.
    ``plan`` takes the input streams by table name and returns the output stream, and ``store`` writes
    each micro-batch. With ``holds_back``, results are buffered until the input is known to be complete,
    and ``plan`` also receives the heartbeat stream.
    """

    table: Table
    inputs: Mapping[str, Sequence[str]]
    plan: Callable[..., DataFrame]
    store: Callable[[Transaction, DataFrame], None]
    output_mode: str = "append"
    arrival: str = "loaded_at"
    holds_back: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"stream_{self.table.name}"

    def start(
        self, inbox: Inbox, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream. It stops once caught up, unless ``trigger_interval`` is set.

        The batch ID is committed atomically with the batch's rows. This makes writes idempotent: a
        batch that Spark retries after a crash is detected and not counted twice.

        Once a ``holds_back`` stream has read a closed inbox, new rows would be dropped or evaluated
        prematurely, so ``StreamClosed`` is raised if it receives any.
        """
        final_state = inbox.final_state(self.inputs) if self.holds_back else None
        if warehouse.snapshot().bookmark(f"{self.name}_closed") not in (
            None,
            final_state,
        ):
            raise StreamClosed(
                f"the stream into {self.table.name} was closed; start it in another warehouse"
            )

        def write_batch_once(batch: DataFrame, batch_id: int) -> None:
            with warehouse.transaction() as transaction:
                if batch_id > transaction.bookmark(self.name, -1):
                    self.store(transaction, batch)
                    transaction.set_bookmark(self.name, batch_id)
                    transaction.set_bookmark(f"{self.name}_closed", final_state)
                else:
                    # Stateful operators commit their state only when the batch is computed.
                    batch.write.format("noop").mode("append").save()

        # Add heartbeats first, so their files are listed before the deliveries they mark as complete.
        streams = {HEARTBEATS: inbox.stream(HEARTBEATS)} if self.holds_back else {}
        streams |= {
            table: inbox.stream(table).select(*columns)
            for table, columns in self.inputs.items()
        }
        writer = (
            self.plan(**streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", warehouse.root.path(f"_streams/{self.name}"))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(write_batch_once)
        )
        # A query copies the session config when it starts, so the overrides can be reverted afterwards.
        with settings_changed(inbox.spark, self.settings):
            return writer.start()

    def catch_up(self, inbox: Inbox, warehouse: Warehouse) -> None:
        """Process all available data, then stop."""
        self.start(inbox, warehouse).awaitTermination()

    def replay(
        self,
        spark: SparkSession,
        source: Source,
        deliveries: int,
        warehouse: Target,
        close: bool = False,
    ) -> DataFrame:
        """Backfill the table from the source's full history and return it.

        The history is delivered in arrival order, in roughly equal parts. The stream stops after
        each part and resumes from its checkpoint, as it would on an hourly schedule.

        The stream stays open so that ``start`` can continue with live data. With ``close``, or in a trial run
        without a warehouse, the history is treated as the complete input and pending results are flushed.
        """
        close = close or warehouse is None
        crm = open_crm(spark, source)
        warehouse = open_warehouse(spark, warehouse)
        if warehouse.snapshot().bookmark(self.name) is not None:
            raise InvalidParameter(
                f"{self.table.name} is already fed by a stream; replay into another warehouse"
            )
        history = {
            name: crm.read(name, *dict.fromkeys((*cols, self.arrival)))
            for name, cols in self.inputs.items()
        }
        with scratch_folder(spark, "inbox") as inbox_dir:
            inbox = Inbox(spark, inbox_dir)
            parts = inbox.prepare(history, self.arrival, deliveries)
            for staging_dirs in parts:
                for table, staging_dir in staging_dirs.items():
                    inbox.release(table, staging_dir)
                if close and self.holds_back and staging_dirs is parts[-1]:
                    inbox.close()
                self.catch_up(inbox, warehouse)
        return warehouse.read(self.table)
