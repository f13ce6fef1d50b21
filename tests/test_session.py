import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from funnelmill.errors import MissingSetting
from funnelmill.session import (
    materialize,
    scratch_folder,
    get_shared_dir,
    run_concurrently,
    transient_tables,
    written,
)


@pytest.mark.parametrize("cut_lineage", [materialize, written])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, cut_lineage):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    df = cut_lineage(spark.range(5))
    assert set(checkpoint_dir.glob("*/*")) - existing_paths
    assert df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSetting, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "trial") as location:
        scratch_dir = Path(urlparse(location).path)
        scratch_dir.mkdir()
    assert not scratch_dir.exists()


def test_transient_tables_deletes_only_tables_written_in_its_scope(spark):
    def write_temp_table() -> Path:
        return Path(urlparse(written(spark.range(5)).inputFiles()[0]).path)

    existing = write_temp_table()
    with transient_tables(spark):
        with transient_tables(spark):
            inner = write_temp_table()
        outer = write_temp_table()
        assert outer.exists() and not inner.exists()
    assert (
        existing.exists()
        and not outer.exists()
        and write_temp_table().parents[1] == existing.parents[1]
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def run_slow_action() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert completed == ["slow"]
