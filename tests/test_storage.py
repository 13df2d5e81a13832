"""Tests for scratch storage, which must be accessible to every executor."""

from __future__ import annotations

from unittest import mock

import pytest

from pawledger import storage


def make_mock_session(master: str, conf: dict[str, str]) -> mock.Mock:
    spark_context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    return mock.Mock(conf=conf, sparkContext=spark_context)


@pytest.fixture(autouse=True)
def own_run_folders(monkeypatch):
    monkeypatch.setattr(storage, "_run_folders", {})
    monkeypatch.setattr(storage, "_checkpoints", [])


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        storage.new_scratch_path(session, "probe") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/pawledger-")
    assert first_path != second_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(make_mock_session(master, {}), "probe")


def test_materialize_truncates_lineage_by_reading_from_files(spark):
    materialized_df = storage.materialize(spark.range(5), "probe")
    assert materialized_df.count() == 5
    assert all("/probe-" in path for path in materialized_df.inputFiles())
    storage.release_scratch(spark)


def test_release_scratch_deletes_only_checkpoints_of_current_run(spark):
    storage.checkpoint_and_clean_shuffle(spark.range(5))
    unrelated_df = spark.range(3).checkpoint()
    checkpoint_glob = f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
    checkpoints_before = set(storage.find(spark, checkpoint_glob))
    storage.release_scratch(spark)
    assert len(checkpoints_before - set(storage.find(spark, checkpoint_glob))) == 1
    assert unrelated_df.count() == 3
