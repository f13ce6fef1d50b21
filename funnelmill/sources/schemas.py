"""Declared schemas for the source tables. The first column of each table is its ID."""

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
AMOUNT = "decimal(14,2)"

SCHEMAS = {
    "leads": {
        "lead_id": ID,
        "rep_id": ID,
        "created_at": TIME,
        "lead_source": TEXT,
        "status": TEXT,
        "account_id": ID,
        "email": TEXT,
        "phone": TEXT,
        "loaded_at": TIME,
    },
    "opportunities": {
        "opp_id": ID,
        "lead_id": ID,
        "amount": AMOUNT,
        "close_date": TIME,
        "stage": TEXT,
        "stage_name": TEXT,
        "status": TEXT,
        "account_id": ID,
        "loaded_at": TIME,
    },
    "activities": {
        "activity_id": ID,
        "lead_id": ID,
        "rep_id": ID,
        "activity_ts": TIME,
        "activity_type": TEXT,
        "notes": TEXT,
        "loaded_at": TIME,
    },
    "interactions": {
        "interaction_id": ID,
        "lead_id": ID,
        "interaction_ts": TIME,
        "channel": TEXT,
        "loaded_at": TIME,
    },
    "reps": {
        "rep_id": ID,
        "rep_name": TEXT,
        "manager_id": ID,
        "team": TEXT,
        "left_on": "date",
    },
    "accounts": {
        "account_id": ID,
        "account_name": TEXT,
        "parent_account_id": ID,
        "industry": TEXT,
        "employees": "int",
    },
    "lead_status_changes": {
        "change_id": ID,
        "lead_id": ID,
        "changed_at": TIME,
        "new_status": TEXT,
    },
    "crm_exports": {
        "line_id": ID,
        "file_name": TEXT,
        "object_name": TEXT,
        "exported_at": TIME,
        "payload": TEXT,
    },
    "system_log": {
        "log_id": ID,
        "event_time": TIME,
        "log_level": TEXT,
        "message": TEXT,
        "extra_json": TEXT,
    },
    "run_log": {"run_id": ID, "metric_date": "date", "finished_at": TIME},
}

MIRROR_TABLES = (
    "leads",
    "opportunities",
    "activities",
    "interactions",
    "reps",
    "accounts",
)

# Source tables for the funnel metrics.
FUNNEL_TABLES = ("leads", "activities", "opportunities")

# Event time column for each table. Opportunities have no creation time, so the close date is used instead.
EVENT_TIME = {
    "leads": "created_at",
    "activities": "activity_ts",
    "opportunities": "close_date",
    "interactions": "interaction_ts",
}

# Optional partition column holding a source table's event date.
EVENT_DAY_PARTITION = "event_day"


def id_column(table: str) -> str:
    return next(iter(SCHEMAS[table]))


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
