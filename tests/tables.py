"""Small CRM tables for tests. All people, companies, addresses and malformed strings are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from funnelmill.ingest.export_format import EXPORT_OBJECTS
from funnelmill.sources.schemas import (
    AMOUNT,
    EVENT_TIME,
    ID,
    SCHEMAS,
    TEXT,
    TIME,
    id_column,
)

HOT_LEAD_ID = 7

ARROW_TYPES = {
    ID: pa.int64(),
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
    AMOUNT: pa.decimal128(14, 2),
    "int": pa.int32(),
    "date": pa.date32(),
}
STRING_PARSERS = {
    TIME: datetime.fromisoformat,
    AMOUNT: Decimal,
    "date": date.fromisoformat,
}

EDGE_CASE_TIMESTAMPS = [
    None,
    "1969-12-31 23:59:59.999999",
    "1970-01-01",
    "2025-03-09 02:30",
    "2025-06-30 23:59:59.999999",
    "2025-07-01",
    "2025-10-01",
    "2025-11-02 01:30",
    "2025-12-11",
    "2025-12-11 23:59:59.999999",
    "2025-12-12",
    "2025-12-31 23:59:59.999999",
    "2026-01-01",
    "2027-02-28",
]
STATUSES = ["New", "New", "Contacted", "Qualified", "Converted", "Disqualified"]
STATUSES += ["QUALIFIED", "New ", "Unknown", "", None]
SOURCES = [
    "Web Form",
    "Web Form",
    "web form",
    "Referral",
    "Unknown",
    "",
    "Empfehlung 紹介",
    None,
]
STAGES = [
    "Closed Won",
    "CLOSED WON",
    "Closed Lost",
    "Won back / Lost",
    "Won't Renew",
    "Proposal",
    "Gagné",
    "",
    None,
]
ACTIVITY_TYPES = [
    "Call",
    "call",
    "Call ",
    "Email",
    "EMAIL",
    "Meeting",
    "Task",
    "Demo",
    "",
    None,
]
CHANNELS = ["web_visit", "chat", "Chat", "Unknown", "Unattributed", "", None]
NAMES = ["Ada Quill", "Ada Quill", 'Zoë "Zed", Jr.', "Two\nLines", " padded ", "", None]
AMOUNTS = ["0.00", "0.01", "-250.50", "999.99", "12000.00", "7654321.09", None]
LOAD_DELAYS_IN_HOURS = [-30, 0, 1, 1, 1, 1, 48, 72, 73, 168, 169, 900]


def make_df(
    spark: SparkSession, columns: dict[str, str], rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the given column types. Timestamps, dates and amounts may be passed as strings."""
    return spark.createDataFrame(
        _make_arrow_table(columns, [dict(zip(columns, row)) for row in rows]),
        _schema_ddl(columns),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet. Rows default to a sequential ID and an early load timestamp."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        numbered_rows = enumerate(tables.get(name, []), start=1)
        rows = [
            {id_column(name): row_id, "loaded_at": "2025-01-01", **row}
            for row_id, row in numbered_rows
        ]
        pq.write_table(_make_arrow_table(columns, rows), folder / f"{name}.parquet")
    return str(folder)


def make_export_line(
    object_name: str, record_id, modified_at: str = "2026-01-05T10:00:00Z", **fields
) -> dict:
    return {
        "object_name": object_name,
        "payload": json.dumps({"Id": record_id, "ModifiedAt": modified_at, **fields}),
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with many nulls, ties, duplicates, orphans, cycles and boundary values, skewed to one lead ID."""
    rng = Random(seed)
    pick = rng.choice

    def random_lead_id() -> int | None:
        return (
            HOT_LEAD_ID
            if rng.random() < 1 / 3
            else pick([None, None, -5, 2**62, *range(1, 45)])
        )

    def random_rep_id() -> int | None:
        return pick([None, -1, 99, 1, 1, 1, *range(1, 15)])

    def random_account_id() -> int | None:
        return pick([None, 99, 1, 1, 1, 1, *range(1, 21)])

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.2:
            return (text := pick(EDGE_CASE_TIMESTAMPS)) and datetime.fromisoformat(text)
        days_back = pick([0, 0, 1, 2, 3, 7, 29, 30, 89, 90, rng.randrange(100)])
        return datetime(2025, 12, 11, 9) - timedelta(
            days=days_back, minutes=30 * rng.randrange(6)
        )

    generators = {
        "lead_id": random_lead_id,
        "rep_id": random_rep_id,
        "manager_id": random_rep_id,
        "account_id": random_account_id,
        "parent_account_id": random_account_id,
        **dict.fromkeys(
            (*EVENT_TIME.values(), "changed_at", "finished_at"), random_timestamp
        ),
        "metric_date": lambda: (timestamp := random_timestamp()) and timestamp.date(),
    }
    choices = {
        "lead_source": SOURCES,
        "status": STATUSES,
        "new_status": STATUSES,
        "stage_name": STAGES,
        "activity_type": ACTIVITY_TYPES,
        "channel": CHANNELS,
        "amount": AMOUNTS,
        "rep_name": NAMES,
        "account_name": NAMES,
        "notes": [None, None, "", "first line\nsecond line"],
        "team": ["North", "South", None],
        "left_on": [None, None, "2025-10-15"],
        "industry": ["Retail", "retail", "Unknown", "", None],
        "employees": [None, 0, 12, 40_000],
        "email": [None] * 20
        + [
            "a@x.example",
            " A@X.example ",
            "É@x.example",
            "é@x.example",
            "no address",
            "",
        ],
        "phone": [None] * 20
        + ["+999 00 12345", "(999) 0012345", "9990077777", "123456", ""],
    }

    def make_rows(table: str, size: int) -> list[dict]:
        def make_value(column: str):
            return (
                generators[column]()
                if column in generators
                else pick(choices.get(column, [None]))
            )

        rows = [
            {column: make_value(column) for column in SCHEMAS[table]}
            for _ in range(size)
        ]
        return (
            rows
            if table == "leads"
            else [row | {id_column(table): n} for n, row in enumerate(rows, start=1)]
        )

    def make_loaded_rows(table: str, size: int) -> list[dict]:
        rows = make_rows(table, size) + make_rows(table, size // 20)
        rows += [
            dict(row)
            for row in rng.choices(rows, k=size // 10) + [rows[0]] * (size // 8)
        ]
        for row in rows:
            event_time = row[EVENT_TIME[table]] or datetime(2025, 12, 1)
            row["loaded_at"] = event_time + timedelta(hours=pick(LOAD_DELAYS_IN_HOURS))
        return rows

    changes = make_rows("lead_status_changes", 400)
    return {
        "leads": [
            row
            for row in make_loaded_rows("leads", 120)
            if row["lead_id"] not in range(38, 45)
        ],
        "activities": [
            row
            for row in make_loaded_rows("activities", 400)
            if row["lead_id"] not in range(30, 38)
        ],
        "opportunities": make_loaded_rows("opportunities", 120),
        "interactions": [
            *make_loaded_rows("interactions", 300),
            *[
                row | {"interaction_id": None}
                for row in make_loaded_rows("interactions", 20)
            ],
        ],
        "reps": make_rows("reps", 14),
        "accounts": make_rows("accounts", 20),
        "lead_status_changes": changes + rng.choices(changes, k=30),
        "run_log": make_rows("run_log", 60),
        "crm_exports": [_make_edge_case_export_line(rng) for _ in range(300)],
        "system_log": [_make_edge_case_event(rng) for _ in range(200)],
    }


def _make_edge_case_export_line(rng: Random) -> dict:
    pick = rng.choice
    export_object = rng.choice(EXPORT_OBJECTS)
    times = [
        "2025-12-11T23:30:00-01:00",
        "2025-12-12T00:30:00Z",
        "2026-01-03T05:45:00+05:45",
        "2026-01-03T08:00:00Z",
    ]
    values = {
        ID: [
            *range(1, 9),
            "3",
            "0012",
            "900",
            "901",
            "9" * 18,
            "9" * 19,
            "",
            " 4",
            "-2",
            "x1",
            None,
        ],
        TIME: [
            *times,
            *times,
            *times,
            "2025-02-30T00:00:00Z",
            "2026-01-03 08:00:00",
            "",
            None,
        ],
        AMOUNT: ["12.5", 300, -7.25, "1.234", "1,000", "", None],
        TEXT: [*STAGES, "North", 'a "quoted" \\ text'],
    }
    fields = {
        field: pick(values[SCHEMAS[export_object.table][column]])
        for field, column in export_object.columns.items()
    }
    fields["CloseDate"] = pick(["2025-12-11", "2026-01-02", "2025-13-01", None])
    fields["IsDeleted"] = pick([True, False, False])
    fields = {field: value for field, value in fields.items() if rng.random() < 0.9}
    payload = make_export_line(
        export_object.name,
        pick(values[ID]),
        pick(values[TIME]),
        **fields,
        Extra={"Id": 5},
    )["payload"]
    edge_case_payloads = [
        None,
        "",
        "null",
        payload[:-4],
        f"[{payload}]",
        f"{payload} trailing",
        f" {payload}\n",
    ]
    return {
        "object_name": pick(
            [export_object.name] * 20 + [export_object.name.lower(), "Campaign", None]
        ),
        "payload": pick([payload] * 50 + edge_case_payloads),
        "file_name": pick(["first.jsonl", "second.jsonl", None]),
        "exported_at": pick(["2026-01-04", "2026-01-09 06:00", None]),
    }


def _make_edge_case_event(rng: Random) -> dict:
    pick = rng.choice
    details = {
        "job": pick(["load", "load", "Load", "Unknown", None]),
        "duration_ms": pick([5, "120", "9" * 15, "9" * 16, -1, 1.5, "slow", None]),
        "error": pick(
            [
                {"code": "timeout"},
                {"code": "Timeout"},
                {"code": None},
                {},
                "failed",
                None,
            ]
        ),
    }
    return {
        "event_time": pick(
            [
                None,
                *[
                    datetime(2025, 11, 2, 1, 30) + timedelta(seconds=150 * n)
                    for n in range(25)
                ],
            ]
        ),
        "log_level": pick(["ERROR", "ERROR", "error", "ERROR ", "WARN", "INFO"]),
        "message": "step ended",
        "extra_json": pick(
            [json.dumps(details)] * 10
            + [None, "[1]", '{"job": "load"', '{"Job": "load"}']
        ),
    }


def _make_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    def coerce(value, dtype: str):
        return (
            STRING_PARSERS[dtype](value)
            if dtype in STRING_PARSERS and isinstance(value, str)
            else value
        )

    values = {
        name: [coerce(row.get(name), dtype) for row in rows]
        for name, dtype in columns.items()
    }
    return pa.table(
        values,
        schema=pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def _schema_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
