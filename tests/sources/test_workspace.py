"""Tests that intermediate data is written to the shared folder and cleaned up."""

from types import SimpleNamespace

import pytest

from roadwatch.sources import files
from roadwatch.sources.workspace import (
    IterationCheckpointer,
    checkpoint_to_table,
    resolve_output_folder,
    get_shared_folder,
    short_lived_checkpoints,
)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_checkpoint_is_written_to_shared_folder(spark):
    df = checkpoint_to_table(spark.range(10))
    folder = files.qualify_path(spark, get_shared_folder(spark))
    assert all(
        files.qualify_path(spark, path).startswith(folder) for path in df.inputFiles()
    )
    assert df.count() == 10


def test_short_lived_checkpoints_are_deleted_on_context_exit(spark):
    retained_df = checkpoint_to_table(spark.range(3))
    with short_lived_checkpoints(spark):
        temp_file = checkpoint_to_table(retained_df).inputFiles()[0]
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert retained_df.count() == 3


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.union(first_df))
    assert not files.exists(spark, first_df.inputFiles()[0])
    assert second_df.count() == 6


def test_blank_output_folder_is_rejected(spark):
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)
    with pytest.raises(ValueError, match="blank"):
        resolve_output_folder(spark, " ")
