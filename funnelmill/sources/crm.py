"""Common interface to the CRM tables that validates every read against the declared schema."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType

from funnelmill.days import Days
from funnelmill.errors import MissingSetting, SourceError
from funnelmill.files import Folder
from funnelmill.functions import ColumnOrName, as_column
from funnelmill.functions.times import from_instant, time_literal
from funnelmill.operators.skew import HotKeys, find_hot_keys
from funnelmill.sources.export_files import read_export_files
from funnelmill.sources.jdbc import read_jdbc_table
from funnelmill.sources.parquet import parquet_table_bytes, read_parquet_table
from funnelmill.sources.schemas import (
    AMOUNT,
    EVENT_DAY_PARTITION,
    EVENT_TIME,
    ID,
    SCHEMAS,
    TIME,
    id_column,
)

SOURCE_SETTING = "spark.funnelmill.source"

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20

# Source types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    ID: {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    TIME: {"date"},
}


class Crm:
    """Read-only access to the source tables, each opened lazily on first use.

    ``stored_bytes`` returns an upper bound on a table's size, if the backend can provide one cheaply.
    ``touch_changes`` is the change log for sources whose activities can be updated as well as appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        stored_bytes: Callable[[str], float] = lambda table: math.inf,
        touch_changes: DataFrame | None = None,
    ):
        self.spark = spark
        self.touch_changes = touch_changes
        self._open_table = cache(open_table)
        self._stored_bytes = cache(stored_bytes)
        self._row_count = cache(lambda table: self._open(table).count())
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}
        self._probing = Lock()

    def has(self, table: str) -> bool:
        try:
            self._open(table)
        except SourceError:
            return False
        return True

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns (all declared columns by default), cast to their declared types."""
        return _select_validated_columns(
            table, self._open(table), columns or tuple(SCHEMAS[table])
        )

    def dated(self, table: str, *columns: str, days: Days | None = None) -> DataFrame:
        """Read rows whose event date is in ``days`` (any non-null date if None), adding it as ``metric_date``."""
        df = self._open(table)
        time_column = EVENT_TIME[table]
        if days is not None and EVENT_DAY_PARTITION in df.columns:
            df = df.where(days.hold(EVENT_DAY_PARTITION))
        df = _select_validated_columns(
            table, df, tuple(dict.fromkeys((time_column, *columns)))
        )
        date_filter = (
            col(time_column).isNotNull() if days is None else days.hold(time_column)
        )
        return df.where(date_filter).selectExpr(
            f"date({time_column}) AS metric_date", *columns
        )

    def spread(self, table: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if it is too small for one split per core."""
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        has_enough_splits = self._stored_bytes(table) >= parallelism * ROW_GROUP_BYTES
        return (
            df if has_enough_splits else df.repartition(parallelism, id_column(table))
        )

    def hot_keys(self, table: str, column: str) -> HotKeys:
        """Return the column values frequent enough to cause skew. Cached across jobs that share this source."""
        with self._probing:
            if (table, column) not in self._hot_keys:
                self._hot_keys[table, column] = find_hot_keys(
                    self.read(table, column), column, self._row_count(table)
                )
        return self._hot_keys[table, column]

    def loaded_between(self, start: date | str | None, end: date | str | None) -> Crm:
        """Return this source filtered to ``start <= loaded_at < end``; None leaves that side unbounded.

        Full-load tables have no ``loaded_at`` column and are not filtered.
        """

        def open_table(table: str) -> DataFrame:
            df = self._open(table)
            if "loaded_at" not in SCHEMAS[table]:
                return df
            loaded_at = as_column(_cast_to_declared_type(table, df, "loaded_at"))
            if start:
                df = df.where(loaded_at >= time_literal(start))
            if end:
                df = df.where(loaded_at < time_literal(end))
            return df

        return Crm(self.spark, open_table, self._stored_bytes)

    def loaded_before(self, cutoff: date | str) -> Crm:
        """Return a point-in-time view of this source with the rows loaded before ``cutoff``."""
        return self.loaded_between(None, cutoff)

    def with_tables(self, **tables: DataFrame) -> Crm:
        """Return a copy of this source with the given tables overridden."""
        return self.overlaid(tables, tables.get)

    def overlaid(
        self,
        tables: Collection[str],
        open_table: Callable[[str], DataFrame],
        touch_changes: DataFrame | None = None,
    ) -> Crm:
        """Like ``with_tables``, but open the overrides lazily. Overriding activities also replaces the change log."""
        return Crm(
            self.spark,
            lambda table: open_table(table) if table in tables else self._open(table),
            lambda table: math.inf if table in tables else self._stored_bytes(table),
            touch_changes if "activities" in tables else self.touch_changes,
        )

    def with_export_files(self, folder: str) -> Crm:
        """Return a copy of this source that reads ``crm_exports`` from a directory of JSON Lines files."""
        return self.with_tables(crm_exports=read_export_files(self.spark, folder))

    def _open(self, table: str) -> DataFrame:
        try:
            return self._open_table(table)
        except AnalysisException as error:
            raise SourceError(
                f"cannot read source table {table}: {error.getMessage()}"
            ) from error
        except Py4JJavaError as error:
            raise SourceError(
                f"cannot read source table {table}: {error.java_exception.getMessage()}"
            ) from error


Source = Crm | str | None


def open_crm(spark: SparkSession, source: Source = None) -> Crm:
    """Open the CRM tables at the given location, defaulting to the ``spark.funnelmill.source`` setting.

    The location is a directory containing ``<table>.parquet``, ``catalog:<database>`` or a ``jdbc:`` URL.
    An existing ``Crm`` instance is returned unchanged.
    """
    if isinstance(source, Crm):
        return source
    location = str(source or spark.conf.get(SOURCE_SETTING, "")).strip()
    if not location:
        raise MissingSetting(
            f"no source location is given: pass one or set {SOURCE_SETTING}"
        )
    if location.startswith("jdbc:"):
        return Crm(spark, partial(read_jdbc_table, spark, location))
    if location.startswith("catalog:"):
        return Crm(
            spark,
            lambda table: spark.table(f"{location.removeprefix('catalog:')}.{table}"),
        )
    folder = Folder(spark, location)
    return Crm(
        spark,
        partial(read_parquet_table, spark, folder),
        partial(parquet_table_bytes, folder),
    )


def _select_validated_columns(
    table: str, df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    return df.select(*[_cast_to_declared_type(table, df, column) for column in columns])


def _cast_to_declared_type(table: str, df: DataFrame, column: str) -> ColumnOrName:
    actual = {field.name.lower(): field.dataType for field in df.schema}.get(column)
    if actual is None:
        raise SourceError(f"source table {table} has no column {column}")
    declared = SCHEMAS[table][column]
    if actual.simpleString() == declared:
        return column
    if (actual.simpleString(), declared) == ("timestamp", TIME):
        return from_instant(column).alias(column)
    if not _can_upcast(actual, declared):
        raise SourceError(
            f"source column {table}.{column} is {actual.simpleString()}, but must be {declared}"
        )
    return col(column).cast(declared).alias(column)


def _can_upcast(actual: DataType, declared: str) -> bool:
    if isinstance(actual, DecimalType):
        return (
            declared == AMOUNT
            and actual.scale <= 2
            and actual.precision - actual.scale <= 12
        )
    return actual.simpleString() in _NARROWER_TYPES.get(declared, ())
