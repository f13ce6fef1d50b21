import os
from itertools import count

import pytest

from funnelmill.session import build_session
from funnelmill.warehouse import Warehouse
from tests.scale import as_if_huge
from tests.tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "4g",
    # The suite's thousands of short queries run faster with only the C1 JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.showConsoleProgress": "false",
    # A time zone with daylight saving time exposes results that incorrectly depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", TEST_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_crm():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_crm():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_crm():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_crm(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_crm(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def crm_of(tmp_path):
    """Return a factory that writes the given tables to a new source folder; all other tables are empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"crm{next(counter)}", **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def at_scale(spark):
    with as_if_huge(spark):
        yield
