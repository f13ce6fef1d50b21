"""Common abstraction for fact tables: a table definition, a build function and a write mode."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from funnelmill.days import Days
from funnelmill.session import written
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Table, Target, Transaction, open_warehouse
from funnelmill.warehouse.table import CREATED_AT, UPDATED_AT


@dataclass(frozen=True)
class Metric:
    """A fact table that can be recomputed for any set of days.

    With ``upserts``, existing rows whose keys are absent from the new result are retained. Otherwise
    the days are overwritten, which removes those rows.

    ``basis`` computes an expensive intermediate result shared with other tables. ``build`` accepts that
    result as an optional third argument and computes it itself if it is omitted.
    """

    table: Table
    build: Callable[..., DataFrame]
    upserts: bool = False
    basis: Callable[[Crm, Days], DataFrame] | None = None

    def refresh(self, transaction: Transaction, crm: Crm, days: Days | None) -> None:
        """Recompute the given days, or all history if ``days`` is None, within a transaction."""
        df = self.build(crm, days)
        if self.upserts:
            transaction.upsert(self.table, df)
        elif days is None:
            transaction.overwrite(self.table, df)
        else:
            transaction.replace_days(self.table, df, days)

    def run(
        self, spark: SparkSession, source: Source, days: Days | None, warehouse: Target
    ) -> DataFrame:
        """Refresh only this table and return the stored rows for ``days``, without the audit timestamps."""
        crm = open_crm(spark, source)
        warehouse = open_warehouse(spark, warehouse)
        with warehouse.transaction() as transaction:
            self.refresh(transaction, crm, days)
        return warehouse.read(self.table, days).drop(CREATED_AT.name, UPDATED_AT.name)


def share_common_bases(metrics: Sequence[Metric], crm: Crm, days: Days) -> list[Metric]:
    """Compute each ``basis`` used by multiple metrics once, and return the metrics set up to reuse the results."""
    usage_counts = Counter(metric.basis for metric in metrics if metric.basis)
    shared_results = {
        basis: written(basis(crm, days))
        for basis, count in usage_counts.items()
        if count > 1
    }

    def bind_shared_basis(metric: Metric) -> Metric:
        return replace(
            metric,
            build=lambda crm, days: metric.build(
                crm, days, shared_results[metric.basis]
            ),
        )

    return [
        bind_shared_basis(metric) if metric.basis in shared_results else metric
        for metric in metrics
    ]
