import logging
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gleanery import session
from gleanery.retries import run_with_retries
from tests.support import get_physical_plan


def make_unconfigured_session(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


def test_checkpoint_dir_uses_configured_value(spark):
    assert session.get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_unconfigured_session("yarn")[0])


def test_local_mode_falls_back_to_scratch_or_warehouse_dir(monkeypatch):
    local_spark, checkpoint_dirs = make_unconfigured_session("local[2]")
    local_spark.conf["spark.sql.warehouse.dir"] = "file:/warehouse"
    monkeypatch.delenv("GLEANERY_SCRATCH_DIR", raising=False)
    assert (
        [session.get_checkpoint_dir(local_spark)]
        == checkpoint_dirs
        == ["file:/warehouse/scratch"]
    )
    monkeypatch.setenv("GLEANERY_SCRATCH_DIR", "/scratch")
    assert session.get_checkpoint_dir(local_spark) == "/scratch"


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    def compute():
        intermediate_dfs.append(
            session.materialize_with_cleanup(spark, lambda: source_df.filter("id > 0"))
        )
        return intermediate_dfs[0].filter("id < 2")

    source_df = session.materialize_parquet(spark.range(3))
    intermediate_dfs = []
    result_df = session.materialize_with_cleanup(spark, compute)
    assert (
        result_df.collect() == [(1,)]
        and input_files_exist(source_df)
        and not input_files_exist(intermediate_dfs[0])
    )


def test_broadcasts_only_when_row_count_is_small(spark):
    large_df = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        large_df.join(session.broadcast_if_small(large_df, 10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(session.broadcast_if_small(large_df, 10**9), "id")
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(5).count, spark.range(3).count
    ) == [5, 3]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_run_with_retries_logs_each_failure_and_returns_error(caplog):
    with caplog.at_level(logging.WARNING):
        assert isinstance(
            run_with_retries("a stage", lambda: 1 / 0, tries=3), ZeroDivisionError
        )
    assert len(caplog.messages) == 3
    assert run_with_retries("a stage", lambda: None) is None
