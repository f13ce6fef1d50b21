"""Create the warehouse and its tables before the first run, and register them in the catalog."""

from funnelmill.errors import InvalidParameter
from funnelmill.logs.run_log import RUN_LOG
from funnelmill.logs.system_log import SYSTEM_LOG
from funnelmill.metrics.daily_leads import LEAD_METRICS
from funnelmill.metrics.lead_stages import STAGE_HISTORY
from funnelmill.metrics.rep_work import REP_METRICS
from funnelmill.plans.daily_run import DAILY_METRICS, EXECUTIVE_METRICS
from funnelmill.warehouse import Warehouse
from funnelmill.warehouse.catalog import NAMESPACE_KEY

ALL_METRICS = (
    *DAILY_METRICS,
    *EXECUTIVE_METRICS,
    LEAD_METRICS,
    REP_METRICS,
    STAGE_HISTORY,
)
METRICS_SCHEMA = (*[metric.table for metric in ALL_METRICS], RUN_LOG, SYSTEM_LOG)


def create_metrics_schema(warehouse: Warehouse) -> None:
    """Create the namespace and any missing metric and log tables. Existing tables keep their rows.

    Raises ``TableSchemaMismatch`` if an existing table's columns differ from its definition, leaving it unchanged.
    """
    with warehouse.transaction() as transaction:
        for table in METRICS_SCHEMA:
            transaction.create(table)


def publish_tables(warehouse: Warehouse, namespace: str = "metrics") -> None:
    """Register every stored table as ``<namespace>.<table>`` for all sessions that share the catalog.

    The namespace is persisted in the warehouse, and every successful write refreshes the catalog entries.
    A failed write does not affect the published tables, and republishing does not modify any rows.
    """
    if not namespace.isidentifier():
        raise InvalidParameter(f"{namespace!r} cannot be the name of a namespace")
    with warehouse.transaction() as transaction:
        transaction.set_bookmark(NAMESPACE_KEY, namespace)
        transaction.changed_tables.update(table.name for table in transaction.tables())
