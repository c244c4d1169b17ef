"""Tests for the shared directory and other session-level runtime utilities."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from waybill import runtime


def make_stub_session(master: str):
    """Return a stub session with no shared directory configured."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_stub_session(master))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert all(
        runtime.get_shared_dir(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )
    assert runtime.new_work_dir(spark, "job") != runtime.new_work_dir(spark, "job")


def test_release_deletes_files_only_for_materialized_dataframes(spark):
    materialized_df = runtime.materialize(spark.range(3))
    files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
    runtime.release_materialized(spark.read.parquet(str(files[0].parent)))
    assert materialized_df.count() == 3
    runtime.release_materialized(materialized_df)
    assert not any(file.exists() for file in files)


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda n: results.append(12 // n), [0, 3, 4])
    assert sorted(results) == [3, 4]


def test_settings_are_restored(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.waybill.example": "x"}
    with runtime.session_settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]
