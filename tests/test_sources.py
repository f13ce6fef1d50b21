import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest

from funnelmill.days import Days
from funnelmill.errors import InvalidParameter, MissingSetting, SourceError
from funnelmill.session import settings_changed
from funnelmill.sources import open_crm
from funnelmill.sources.crm import SOURCE_SETTING
from funnelmill.sources.export_files import read_export_files
from funnelmill.sources.jdbc import build_partition_options
from funnelmill.sources.query import query_source
from tests.comparison import rows_of
from tests.scale import get_physical_plan
from tests.tables import HOT_LEAD_ID


@pytest.mark.parametrize("location", [None, "", "  "])
def test_missing_location_error_includes_config_key(spark, location):
    with pytest.raises(MissingSetting, match=SOURCE_SETTING):
        open_crm(spark, location)


def test_location_defaults_to_session_config(spark, crm_of):
    session = spark.newSession()
    session.conf.set(SOURCE_SETTING, crm_of(reps=[{}, {}]))
    assert open_crm(session).read("reps").count() == 2


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="source table leads"):
        open_crm(spark, str(tmp_path)).read("leads")


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ("1L AS opp_id", "has no column amount"),
        ("1L AS opp_id, 1.5D AS amount", "amount is double"),
        ("1L AS opp_id, 1.505 AS amount", r"amount is decimal\(4,3\)"),
        ("'1' AS opp_id, 1.50 AS amount", "opp_id is string"),
    ],
)
def test_rejects_missing_columns_and_lossy_casts(spark, empty_crm, columns, complaint):
    crm = open_crm(spark, empty_crm).with_tables(
        opportunities=spark.sql(f"SELECT {columns}")
    )
    with pytest.raises(SourceError, match=complaint):
        crm.read("opportunities", "opp_id", "amount")


def test_widens_narrow_types_and_converts_timestamps_to_utc(spark, empty_crm):
    source_df = spark.sql(
        "SELECT 1 AS OPP_ID, 1.5 AS amount, DATE'2025-12-11' AS close_date, TIMESTAMP'2025-12-11 01:00:00+02' loaded_at"
    )
    crm = open_crm(spark, empty_crm).with_tables(opportunities=source_df)
    result_df = crm.read("opportunities", "opp_id", "amount", "close_date", "loaded_at")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "decimal(14,2)",
        "timestamp_ntz",
        "timestamp_ntz",
    ]
    assert rows_of(result_df) == [
        (1, Decimal("1.50"), datetime(2025, 12, 11), datetime(2025, 12, 10, 23))
    ]


def test_schema_is_revalidated_after_table_overwrite(spark, tmp_path):
    spark.sql("SELECT 1L AS rep_id").write.parquet(f"{tmp_path}/reps.parquet")
    open_crm(spark, str(tmp_path)).read("reps", "rep_id")
    spark.sql("SELECT 'one' AS rep_id").write.mode("overwrite").parquet(
        f"{tmp_path}/reps.parquet"
    )
    with pytest.raises(SourceError):
        open_crm(spark, str(tmp_path)).read("reps", "rep_id")


def test_catalog_read_prunes_date_partitions(spark, crm_of):
    source = crm_of(
        leads=[{"created_at": "2025-12-10"}, {"created_at": "2025-12-11 08:00"}]
    )
    leads_df = (
        open_crm(spark, source)
        .read("leads")
        .selectExpr("*", "date(created_at) AS event_day")
    )
    spark.sql("CREATE DATABASE by_day")
    leads_df.write.saveAsTable("by_day.leads", partitionBy="event_day")
    one_day_df = open_crm(spark, "catalog:by_day").dated(
        "leads", "lead_id", days=Days(["2025-12-11"])
    )
    assert rows_of(one_day_df) == [(date(2025, 12, 11), 2)]
    assert "PartitionFilters: [isnotnull(event_day" in get_physical_plan(one_day_df)


def test_loaded_between_includes_start_and_excludes_end(spark, crm_of):
    load_times = ["2025-01-01 23:59:59.999999", "2025-01-02", "2025-01-03"]
    crm = open_crm(
        spark, crm_of(leads=[{"loaded_at": ts} for ts in load_times], reps=[{}])
    )
    filtered_crm = crm.loaded_between("2025-01-02", "2025-01-03")
    assert rows_of(filtered_crm.read("leads", "lead_id")) == [(2,)]
    assert filtered_crm.read("reps").count() == 1


def test_catch_all_lead_is_detected_as_hot_key(spark, odd_crm, at_scale):
    hot_keys = open_crm(spark, odd_crm).hot_keys("activities", "lead_id")
    assert max(hot_keys, key=hot_keys.get) == HOT_LEAD_ID


def test_export_line_ids_are_ordered_by_export_time_and_position(
    spark, empty_crm, tmp_path
):
    earlier_lines = [f'{{"Id": {record_id}}}' for record_id in range(300)]
    later_lines = ["not json", "", '{"Id": 1}']
    (tmp_path / "rep_2026-01-02T06_30.jsonl").write_text("\n".join(earlier_lines))
    (tmp_path / "lead_2026-01-03T00_00.jsonl.gz").write_bytes(
        gzip.compress("\n".join(later_lines).encode())
    )
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = (
            open_crm(spark, empty_crm)
            .with_export_files(str(tmp_path))
            .read("crm_exports")
        )
    assert (
        list(dict(rows_of(lines_df, "line_id", "payload")).values())
        == earlier_lines + later_lines
    )
    assert set(rows_of(lines_df, "object_name", "exported_at")) == {
        ("Rep", datetime(2026, 1, 2, 6, 30)),
        ("Lead", datetime(2026, 1, 3)),
    }


def test_export_line_ids_are_independent_of_other_input_files(spark, tmp_path):
    for day in ("2026-01-02", "2026-01-03"):
        (tmp_path / day).mkdir()
        (tmp_path / day / f"lead_{day}T06_00.jsonl").write_text("{}\n{}")
    folders = (tmp_path / "2026-01-02", tmp_path / "2026-01-03", tmp_path)
    first, second, both = (
        rows_of(read_export_files(spark, str(folder)), "line_id", "file_name")
        for folder in folders
    )
    assert first + second == both and len(dict(both)) == 4


def test_query_parameters_prevent_sql_injection(spark, crm_of):
    source = crm_of(reps=[{"rep_name": "O'Neil"}, {"rep_name": "{Ada}"}])
    query = "WITH r AS (SELECT * FROM Reps WHERE rep_name IN (:name, '{Ada}')) SELECT rep_id FROM r ORDER BY 1 DESC;"
    results = [
        query_source(spark, source, query, {"name": name}).collect()
        for name in ("O'Neil", "') OR true --")
    ]
    assert results == [[(2,), (1,)], [(2,)]]


@pytest.mark.parametrize(
    "query, complaint",
    [
        ("SELECT * FROM leads WHERE status = :status", "status"),
        ("SELECT * FROM prospects", "prospects"),
        ("SELECT colour FROM leads", "colour"),
        ("INSERT INTO leads SELECT * FROM leads", "not one reading query"),
        ("SELECT 1); DELETE FROM leads WHERE (true", "not one reading query"),
    ],
)
def test_rejects_queries_with_writes_or_unresolved_references(
    spark, empty_crm, query, complaint
):
    with pytest.raises(InvalidParameter, match=complaint):
        query_source(spark, empty_crm, query)


def test_unreachable_database_raises_source_error(spark):
    with pytest.raises(SourceError, match="source table reps"):
        open_crm(spark, "jdbc:nothing:here").read("reps")


def test_jdbc_read_is_partitioned_by_id_only_when_bounds_exist():
    expected = {
        "partitionColumn": "lead_id",
        "lowerBound": 0,
        "upperBound": 90,
        "numPartitions": 8,
    }
    assert build_partition_options("lead_id", 0, 90, 8) == expected
    assert build_partition_options("lead_id", None, None, 8) == {}
