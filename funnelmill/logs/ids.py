"""Id allocation for log tables."""

from pyspark.sql import functions as F

from funnelmill.warehouse import Snapshot, Table


def get_max_id(snapshot: Snapshot, log_table: Table) -> int:
    """Return the maximum id in the log table, or 0 if it is empty.

    Higher ids are safe to allocate: if two concurrent transactions append to the same log, only one commits.
    """
    if snapshot.is_empty(log_table):
        return 0
    return snapshot.read(log_table).agg(F.max(log_table.key[0])).first()[0]
