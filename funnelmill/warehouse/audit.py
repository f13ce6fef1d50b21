"""Write a batch to a new directory and validate it against the table's constraints in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr

from funnelmill.errors import TableSchemaMismatch, WriteRejected
from funnelmill.warehouse.table import Table

DAY_PARTITION_COLUMN = "day"
UNDATED_PARTITION = "undated"

_AUDIT_AGGREGATES = (
    "coalesce(sum(_rows), 0) AS rows",
    "count_if(_rows > 1) AS repeated_keys",
    "coalesce(sum(_overflows), 0) AS overflows",
    "coalesce(sum(_invalid), 0) AS invalid_values",
    "CAST(sort_array(collect_set(_day)) AS ARRAY<STRING>) AS dates",
    "count(_day) < count(*) AS has_undated_rows",
)


@dataclass(frozen=True)
class BatchAudit:
    """Audit metrics collected while writing a batch."""

    rows: int
    repeated_keys: int
    overflows: int
    invalid_values: int
    dates: list[str]
    has_undated_rows: bool

    @property
    def days(self) -> list[str]:
        """The ISO dates present in the batch, plus 'undated' if any row has a null date."""
        return [*self.dates, UNDATED_PARTITION] if self.has_undated_rows else self.dates

    @property
    def faults(self) -> list[str]:
        counts = {
            "repeated keys": self.repeated_keys,
            "values too large for their column": self.overflows,
            "missing or invalid values": self.invalid_values,
        }
        return [f"{violation}: {count}" for violation, count in counts.items() if count]


def day_partition_value(time_col: str) -> Column:
    """Return a row's day partition value, as used in directory names and manifests."""
    return expr(f"nvl(string(date({time_col})), '{UNDATED_PARTITION}')")


def write_audited(
    df: DataFrame, table: Table, output_path: str, file_bucket: Column | None = None
) -> BatchAudit:
    """Cast ``df`` to the table's schema and write it to a path that must not exist. Raise on constraint violations.

    Duplicate keys are counted by grouping, which adds no shuffle if the input was just aggregated by the
    same key. Metrics are observed in the write stage, where a retried task is counted only once.
    ``file_bucket`` assigns each row to a file within its day partition; if omitted, Spark decides.
    """
    batch = _cast_and_count_violations(df, table)
    if table.key and table.check_key:
        value_aggs = [
            f"first({name}) AS {name}"
            for name in table.columns
            if name not in table.key
        ]
        count_aggs = [
            f"sum({name}) AS {name}" for name in ("_rows", "_overflows", "_invalid")
        ]
        batch = batch.groupBy(*table.key).agg(*map(expr, value_aggs + count_aggs))

    batch = batch.selectExpr("*", f"date({table.day or 'NULL'}) AS _day")
    if table.day_folders:
        # Rebalancing avoids small files, while still splitting a day that is too large for one task.
        batch = (
            batch.hint("rebalance", "_day")
            if file_bucket is None
            else batch.repartition("_day", file_bucket)
        )
        batch = batch.withColumn(DAY_PARTITION_COLUMN, day_partition_value("_day"))
    elif table.day:
        batch = batch.sortWithinPartitions(table.day)

    observation = Observation()
    partition_cols = [DAY_PARTITION_COLUMN] if table.day_folders else []
    batch = batch.observe(observation, *map(expr, _AUDIT_AGGREGATES)).selectExpr(
        *table.columns, *partition_cols
    )
    batch.write.partitionBy(*partition_cols).parquet(output_path)

    audit = BatchAudit(**observation.get)
    if audit.faults:
        raise WriteRejected(
            f"{audit.rows} rows were refused by {table.name} ({'; '.join(audit.faults)})",
            audit,
        )
    return audit


def _cast_and_count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the table's schema and add per-row counts of overflowing and invalid values."""
    input_types = dict(df.dtypes)
    if unexpected_cols := sorted(set(input_types) - set(table.columns)):
        raise TableSchemaMismatch(
            f"table {table.name} has no column {', '.join(unexpected_cols)}"
        )

    defaults = {
        field.name: field.default_value()
        for field in table.fields
        if field.name not in input_types
    }
    failed_checks = {
        f"_bad_{field.name}": ~field.check(col(field.name))
        for field in table.fields
        if field.check
    }
    casts = {
        field.name: f"try_cast({field.name} AS {field.type})"
        for field in table.fields
        if input_types.get(field.name, field.type) != field.type
    }
    overflow_checks = [
        f"{name} IS NOT NULL AND {cast} IS NULL" for name, cast in casts.items()
    ]
    null_checks = [f"{field.name} IS NULL" for field in table.fields if field.required]
    return (
        df.withColumns(defaults)
        .withColumns(failed_checks)
        .selectExpr(
            *[f"{casts.get(name, name)} AS {name}" for name in table.columns],
            "1 AS _rows",
            f"{_count_true_sql(overflow_checks)} AS _overflows",
            f"{_count_true_sql([*null_checks, *failed_checks])} AS _invalid",
        )
    )


def _count_true_sql(conditions: list[str]) -> str:
    return " + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0"
