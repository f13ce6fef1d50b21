import csv
import re
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from funnelmill.analytics.leads import INTERACTION_EXPORT, lead_interaction_export
from funnelmill.days import Days
from funnelmill.errors import TableSchemaMismatch, WriteConflict, WriteRejected
from funnelmill.files import Folder
from funnelmill.operators.checkpoints import checkpoint
from funnelmill.plans.setup import publish_tables
from funnelmill.warehouse import Field, Table
from funnelmill.warehouse.csv_export import get_latest_export_path
from funnelmill.warehouse.table import METRIC_DATE, fields
from funnelmill.warehouse.views import run_sql
from tests.comparison import rows_of
from tests.scale import get_physical_plan
from tests.tables import NAMES, make_df

FIRST, SECOND, THIRD = Days.between("2025-01-01", "2025-01-03")
SALES = Table(
    "sales",
    [METRIC_DATE, Field("shop", "string"), Field("amount", "decimal(6,2)", default=0)],
    key=["metric_date", "shop"],
    day="metric_date",
)
SHOPS = Table("shops", fields(shop="string", staff="int"), key=["shop"])


@pytest.fixture
def sales(spark):
    return lambda *rows: make_df(
        spark,
        {"metric_date": "date", "shop": "string", "amount": "decimal(14,2)"},
        rows,
    )


@pytest.fixture
def shops(spark):
    return lambda *rows: make_df(spark, {"shop": "string", "staff": "int"}, rows)


@pytest.fixture
def stocked(warehouse, sales):
    warehouse.rebuild(
        SALES, sales((FIRST, "a", 1), (SECOND, "a", 2), (SECOND, None, 3))
    )
    return warehouse


def test_upsert_updates_matches_inserts_new_keys_and_preserves_other_rows(
    stocked, sales
):
    with stocked.transaction() as transaction:
        transaction.upsert(SALES, sales((SECOND, None, 30), (THIRD, "b", 4)))
    assert rows_of(stocked.read(SALES)) == [
        (FIRST, "a", 1),
        (SECOND, "a", 2),
        (SECOND, None, 30),
        (THIRD, "b", 4),
    ]


def test_replace_days_drops_missing_keys_and_allows_empty_partitions(stocked, sales):
    with stocked.transaction() as transaction:
        transaction.replace_days(SALES, sales((SECOND, "b", 5)), Days([SECOND]))
    assert rows_of(stocked.read(SALES)) == [(FIRST, "a", 1), (SECOND, "b", 5)]
    with stocked.transaction() as transaction:
        transaction.replace_days(SALES, sales(), Days([SECOND]))
    assert rows_of(stocked.read(SALES)) == [(FIRST, "a", 1)]


def test_read_prunes_files_by_day(stocked, sales):
    older_files = set(stocked.read(SALES).inputFiles())
    with stocked.transaction() as transaction:
        transaction.upsert(SALES, sales((THIRD, "b", 4)))
    assert older_files < set(stocked.read(SALES).inputFiles())
    assert older_files.isdisjoint(stocked.read(SALES, Days([THIRD])).inputFiles())


@pytest.mark.parametrize(
    "rows, cause",
    [
        ([(THIRD, None, 1), (THIRD, None, 1)], "repeated keys: 1"),
        (
            [(THIRD, "a", "9999.99"), (THIRD, "b", 10_000), (THIRD, "c", -10_000)],
            "too large for their column: 2",
        ),
        ([(None, "a", 1)], "missing or invalid values: 1"),
        ([(FIRST, "a", 1)], "outside the days"),
    ],
)
def test_invalid_batch_is_rejected_atomically_without_orphan_files(
    stocked, sales, rows, cause
):
    before = rows_of(stocked.read(SALES))
    with pytest.raises(
        WriteRejected, match=cause
    ), stocked.transaction() as transaction:
        transaction.replace_days(SALES, sales(*rows), Days([SECOND, THIRD]))
    assert rows_of(stocked.read(SALES)) == before
    assert stocked.snapshot().unused_folders() == []


def test_omitted_columns_get_their_defaults(warehouse, sales):
    stored_df = warehouse.rebuild(SALES, sales((FIRST, "a", 1)).select("metric_date"))
    assert rows_of(stored_df) == [(FIRST, None, Decimal("0.00"))]


def test_unknown_columns_and_schema_changes_are_rejected(stocked, shops):
    with pytest.raises(TableSchemaMismatch, match="no column staff"):
        stocked.rebuild(SALES, shops(("a", 1)))
    with pytest.raises(TableSchemaMismatch, match="is stored as"):
        stocked.read(replace(SALES, fields=SALES.fields[:2]))


def test_transaction_becomes_visible_to_readers_atomically(stocked, sales, shops):
    before = stocked.snapshot()
    with stocked.transaction() as transaction:
        transaction.overwrite(SALES, sales())
        transaction.append(SHOPS, shops(("a", 1)))
        during = stocked.snapshot()
    snapshots = (before, during, stocked.snapshot())
    assert [
        (snap.read(SALES).count(), snap.read(SHOPS).count()) for snap in snapshots
    ] == [(3, 0), (3, 0), (0, 1)]


def test_concurrent_transactions_conflict_only_when_writing_same_table(
    stocked, sales, shops
):
    with stocked.transaction() as outer_transaction:
        outer_transaction.overwrite(SALES, sales())
        stocked.rebuild(SHOPS, shops(("a", 1)))
    with pytest.raises(WriteConflict), stocked.transaction() as outer_transaction:
        outer_transaction.append(SHOPS, shops(("late", 2)))
        stocked.rebuild(SHOPS, stocked.read(SHOPS).union(shops(("early", 3))))
    assert stocked.read(SALES).isEmpty()
    assert rows_of(stocked.read(SHOPS)) == [("a", 1), ("early", 3)]


def test_merges_apply_in_order_across_compaction(warehouse, shops, monkeypatch):
    monkeypatch.setattr("funnelmill.warehouse.transaction.MOST_LOOSE_PARTS", 2)
    batches = [
        {"a": 1, "b": 2, "z": 0},
        {"a": 0, None: 3},
        {"a": 4, "b": 0},
        {None: 5},
        {"c": 6, None: 0},
    ]
    expected = {}
    for batch in batches:
        with warehouse.transaction() as transaction:
            transaction.merge(SHOPS, shops(*batch.items()), deleted=col("staff") == 0)
        expected = {shop: staff for shop, staff in (expected | batch).items() if staff}
        stored = rows_of(warehouse.read(SHOPS))
        assert dict(stored) == expected and len(stored) == len(expected)


def test_repeated_upserts_preserve_base_files_and_keep_scan_count_bounded(
    warehouse, shops, at_scale
):
    base_files = set(
        warehouse.rebuild(SHOPS, shops(("base", 1), ("0", 1))).inputFiles()
    )
    scan_counts = []
    for i in range(40):
        with warehouse.transaction() as transaction:
            transaction.upsert(SHOPS, shops((str(i % 3), i)))
        scan_counts.append(get_physical_plan(warehouse.read(SHOPS)).count("FileScan"))
    assert (
        base_files < set(warehouse.read(SHOPS).inputFiles())
        and max(scan_counts) == scan_counts[1]
    )
    assert rows_of(warehouse.read(SHOPS)) == [
        ("0", 39),
        ("1", 37),
        ("2", 38),
        ("base", 1),
    ]

    matched_df = warehouse.snapshot().look_up(
        SHOPS, checkpoint(shops(("1", 0), ("base", 0)))
    )
    semi_join_scan_pattern = (
        r"BroadcastHashJoin .*LeftSemi.*\n(?:.*- (?:Project|Filter) .*\n)*.*FileScan"
    )
    assert (
        len(re.findall(semi_join_scan_pattern, get_physical_plan(matched_df)))
        == scan_counts[1]
    )
    assert rows_of(matched_df) == [("1", 37), ("base", 1)]


def test_day_with_multiple_appends_is_read_in_single_scan(warehouse, sales):
    with warehouse.transaction() as transaction:
        for shop in "abcd":
            transaction.append(SALES, sales((FIRST, shop, 1), (SECOND, shop, 2)))
    day_df = warehouse.read(SALES, Days([SECOND]))
    assert (
        get_physical_plan(day_df).count("FileScan") == 1
        and rows_of(day_df, "amount") == [(2,)] * 4
    )


def test_append_rejects_existing_key(stocked, sales):
    with pytest.raises(
        WriteRejected, match="already holds"
    ), stocked.transaction() as transaction:
        transaction.append(SALES, sales((SECOND, None, 9), (THIRD, "a", 9)))
    assert stocked.read(SALES).count() == 3


def test_overlapping_backfills_keep_latest_rows_per_day(warehouse, sales, monkeypatch):
    monkeypatch.setattr("funnelmill.warehouse.transaction.MOST_LOOSE_PARTS", 2)
    for run in range(1, 6):
        days = Days.between(date(2025, 1, run), date(2025, 1, run + 1))
        with warehouse.transaction() as transaction:
            transaction.replace_days(
                SALES, sales(*[(day, "a", run) for day in days]), days
            )
    assert [amount for _, _, amount in rows_of(warehouse.read(SALES))] == [
        1,
        2,
        3,
        4,
        5,
        5,
    ]


def test_published_tables_return_current_rows_in_another_session(
    spark, stocked, sales, shops
):
    def assert_published_matches_stored() -> None:
        for table in stocked.snapshot().tables():
            published_df = reader_session.table(f"published.{table.name}")
            stored_df = stocked.read(table)
            assert (published_df.dtypes, rows_of(published_df)) == (
                stored_df.dtypes,
                rows_of(stored_df),
            )

    reader_session = spark.newSession()
    partitioned_sales = replace(SALES, name="sales_by_day", day_folders=True)
    publish_tables(stocked, "published")
    assert_published_matches_stored()
    for staff, days in enumerate([[], [FIRST, SECOND], [SECOND, THIRD], [THIRD]]):
        with stocked.transaction() as transaction:
            transaction.merge(
                SHOPS,
                shops(("a", staff), (None, staff % 3), (str(staff), staff)),
                col("staff") == 0,
            )
            for table in (SALES, partitioned_sales):
                transaction.replace_days(
                    table, sales(*[(day, "b", staff) for day in days]), Days(days)
                )
        assert_published_matches_stored()
    with pytest.raises(WriteRejected):
        stocked.rebuild(SALES, sales((None, "a", 1)))
    publish_tables(stocked, "published")
    assert_published_matches_stored()


def test_run_sql_binds_parameters(stocked):
    query = "SELECT count(*) FROM sales WHERE shop = :shop"
    assert [
        run_sql(stocked, query, {"shop": shop}).first()[0]
        for shop in ("a", "' OR ''='")
    ] == [2, 0]


def test_discard_rejects_folders_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, str(tmp_path)).discard("precious")
    assert (tmp_path / "precious").exists()


def test_csv_export_is_sorted_preserves_special_characters_and_replaces_previous(
    spark, crm_of, warehouse, capsys
):
    lead_interaction_export(spark, crm_of(leads=[{"lead_id": 1000}]), warehouse)
    source = crm_of(
        reps=[{"rep_name": name} for name in NAMES],
        leads=[
            {"lead_id": None},
            *[{"lead_id": 20 - rep, "rep_id": rep} for rep in range(1, len(NAMES) + 1)],
        ],
        interactions=[
            {"lead_id": 19},
            {"lead_id": 19},
            {"lead_id": 19, "interaction_id": None},
            {"lead_id": None},
        ],
    )
    lead_interaction_export(spark, source, warehouse)

    exported = []
    for path in sorted(
        Path(get_latest_export_path(warehouse, INTERACTION_EXPORT)).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            exported += csv.DictReader(csv_file)
    assert [row["lead_id"] for row in exported] == [*map(str, range(13, 20)), ""]
    assert [row["rep_name"] for row in exported] == [
        name or "" for name in (*reversed(NAMES), None)
    ]
    assert [row["interaction_count"] for row in exported] == ["0"] * 6 + ["2", "0"]
    assert "only showing top 5 rows" in capsys.readouterr().out
