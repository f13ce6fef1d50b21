"""Table definitions: column types, defaults and constraints, and the table's primary key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, lit

from funnelmill.errors import TableSchemaMismatch


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` (a literal, or a callable returning a Column) is used if a write omits it."""

    name: str
    type: str
    default: object = None
    required: bool = False
    check: Callable[[Column], Column] | None = None

    def default_value(self) -> Column:
        return (self.default() if callable(self.default) else lit(self.default)).cast(
            self.type
        )


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``key`` is the primary key. With ``check_key``, writes containing duplicate keys are rejected; a
    table that is only loaded from an aggregation on its key can skip the check.
    ``day`` names the date or timestamp column whose calendar day is used to overwrite and look up rows.
    ``day_folders`` partitions the table by day, which suits event data; tables with few rows per day
    are better left unpartitioned.
    """

    name: str
    fields: Sequence[Field]
    key: Sequence[str] = ()
    day: str | None = None
    day_folders: bool = False
    check_key: bool = True

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def layout(self) -> dict:
        """The metadata needed to read the table, as JSON-serializable values."""
        return {
            "name": self.name,
            "fields": [[field.name, field.type] for field in self.fields],
            "key": list(self.key),
            "day": self.day,
            "day_folders": self.day_folders,
        }

    @classmethod
    def from_layout(cls, layout: dict) -> Table:
        return cls(
            **layout
            | {
                "fields": [
                    Field(name, data_type) for name, data_type in layout["fields"]
                ]
            }
        )

    def of_changes(self) -> Table:
        """Return the definition of this table's change records: its columns plus a delete flag."""
        if self.day in self.key or not self.key:
            raise TableSchemaMismatch(
                f"changes can only be merged into a table whose key is not by day: {self.name}"
            )
        return replace(
            self, fields=[*self.fields, DELETED], day=None, day_folders=False
        )

    def unchecked(self) -> Table:
        """Return a copy without constraints or defaults, for writing rows that are already stored."""
        return replace(
            self,
            fields=[Field(field.name, field.type) for field in self.fields],
            check_key=False,
        )


def fields(**column_types: str) -> list[Field]:
    """Create nullable fields with no defaults or constraints."""
    return [Field(name, data_type) for name, data_type in column_types.items()]


def measure_fields(data_type: str, *names: str) -> list[Field]:
    """Create fields of one numeric type that default to 0."""
    return [Field(name, data_type, default=0) for name in names]


METRIC_DATE = Field("metric_date", "date", required=True)
REP_ID = Field("rep_id", "bigint", required=True)
LEAD_ID = Field("lead_id", "bigint", required=True)
DELETED = Field("_deleted", "boolean", required=True)
CREATED_AT = Field("created_at", "timestamp", default=current_timestamp)
UPDATED_AT = Field("updated_at", "timestamp", default=current_timestamp)
