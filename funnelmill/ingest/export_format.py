"""The CRM export format: object types, field-to-column mappings and line validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from funnelmill.functions.json_text import (
    parse_amount,
    parse_digits,
    parse_midnight,
    parse_utc_time,
    with_json_fields,
)
from funnelmill.operators.checkpoints import checkpoint
from funnelmill.operators.combine import latest_by
from funnelmill.sources import Crm
from funnelmill.sources.schemas import AMOUNT, ID, SCHEMAS, TIME
from funnelmill.warehouse import Snapshot, Table

COMMON_FIELDS = ("Id", "ModifiedAt", "IsDeleted")

# A record's current version is the valid line that sorts last by these columns.
VERSION_ORDER = ("modified_at", "line_id")

_PARSERS_BY_TYPE = {ID: parse_digits, TIME: parse_utc_time, AMOUNT: parse_amount}
_PARSERS_BY_FIELD = {"CloseDate": parse_midnight}


@dataclass(frozen=True)
class ExportObject:
    """An exported object type, with its mirror table and the column mapping for its object-specific fields."""

    name: str
    table: str
    columns: Mapping[str, str]

    def value(self, field: str) -> Column:
        """Parse a field of a validated line into its typed target column; null if missing or malformed."""
        column = self.columns[field]
        raw_value = col("fields")[field]
        parser = _PARSERS_BY_FIELD.get(field) or _PARSERS_BY_TYPE.get(
            SCHEMAS[self.table][column]
        )
        return (parser(raw_value) if parser else raw_value).alias(column)

    def values(self) -> list[Column]:
        return [self.value(field) for field in self.columns]


LEAD = ExportObject(
    "Lead",
    "leads",
    {
        "OwnerId": "rep_id",
        "CreatedDate": "created_at",
        "LeadSource": "lead_source",
        "Status": "status",
    },
)
OPPORTUNITY = ExportObject(
    "Opportunity",
    "opportunities",
    {
        "LeadId": "lead_id",
        "Amount": "amount",
        "CloseDate": "close_date",
        "StageName": "stage_name",
    },
)
ACTIVITY = ExportObject(
    "Activity",
    "activities",
    {
        "LeadId": "lead_id",
        "OwnerId": "rep_id",
        "ActivityTime": "activity_ts",
        "Type": "activity_type",
    },
)
INTERACTION = ExportObject(
    "Interaction",
    "interactions",
    {"LeadId": "lead_id", "InteractionTime": "interaction_ts", "Channel": "channel"},
)
REP = ExportObject(
    "Rep",
    "reps",
    {"Name": "rep_name", "ManagerId": "manager_id", "Team": "team"},
)
ACCOUNT = ExportObject(
    "Account",
    "accounts",
    {"Name": "account_name", "ParentId": "parent_account_id", "Industry": "industry"},
)
EXPORT_OBJECTS = (LEAD, OPPORTUNITY, ACTIVITY, INTERACTION, REP, ACCOUNT)


def matches_export_objects(*objects: ExportObject) -> Column:
    """Return whether ``object_name`` exactly matches one of the given objects; false for null."""
    return col("object_name").isNotNull() & col("object_name").isin(
        [kind.name for kind in objects]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``record_id``, ``modified_at`` (UTC), ``is_deleted`` and ``reason`` to export lines.

    ``reason`` identifies the first failed check and is null for valid lines.
    Fields other than ``Id`` and ``ModifiedAt`` never cause a line to be rejected.
    """
    fields = col("fields")
    reason = (
        when(~matches_export_objects(*EXPORT_OBJECTS), "unknown_object")
        .when(fields.isNull(), "not_json")
        .when(col("record_id").isNull(), "bad_id")
        .when(col("modified_at").isNull(), "bad_time")
    )
    common_columns = {
        "record_id": parse_digits(fields["Id"]),
        "modified_at": parse_utc_time(fields["ModifiedAt"]),
        "is_deleted": fields["IsDeleted"].eqNullSafe("true"),
    }
    return (
        with_json_fields(lines, "payload")
        .withColumns(common_columns)
        .withColumn("reason", reason)
    )


def read_validated_exports(crm: Crm, *objects: ExportObject) -> DataFrame:
    """Read the export lines for the given objects (all lines by default) and apply ``validate_lines``."""
    lines = crm.spread("crm_exports")
    return validate_lines(
        lines.where(matches_export_objects(*objects)) if objects else lines
    )


def filter_valid_lines(checked: DataFrame) -> DataFrame:
    return checked.where(col("reason").isNull())


def get_newer_versions(
    versions: DataFrame, snapshot: Snapshot, table: Table
) -> DataFrame:
    """Return each record's latest version if it is new or newer than the stored one. Assumes one stored row per key."""
    latest_versions = checkpoint(latest_by(versions, table.key, VERSION_ORDER))
    version = struct(*VERSION_ORDER)
    stored_versions = snapshot.look_up(table, latest_versions).select(
        *table.key, version.alias("stored_version")
    )
    return (
        latest_versions.rows.join(stored_versions, list(table.key), "left")
        .where(col("stored_version").isNull() | (version > col("stored_version")))
        .drop("stored_version")
    )
