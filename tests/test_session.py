"""Tests for shared directory resolution and session settings."""

from types import SimpleNamespace

import pytest

from tickwright import session


def fake_cluster_session(**settings: str) -> SimpleNamespace:
    """Return a minimal cluster session stub for resolving the shared directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    spark = fake_cluster_session(**{session.CHECKPOINT_DIR: "hdfs:///shared/"})
    first_dir = session.scratch_dir(spark, "bars")
    second_dir = session.scratch_dir(spark, "bars")
    assert first_dir.startswith("hdfs:///shared/bars-")
    assert first_dir != second_dir


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(fake_cluster_session())


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    spark = fake_cluster_session()
    spark.sparkContext = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    assert (
        session.get_shared_dir(spark)
        == session.get_shared_dir(spark)
        == checkpoint_dirs[1]
    )
    # The checkpoint directory setting cannot be modified on a running session.
    assert spark.conf == {}


def test_session_settings_are_restored_after_error(spark):
    original_partitions = session.get_shuffle_partitions(spark)
    overrides = {"spark.sql.shuffle.partitions": 3, session.SLICE_ROWS.key: 0}
    with pytest.raises(ValueError, match="positive"), session.session_settings(
        spark, overrides
    ):
        assert session.get_shuffle_partitions(spark) == 3
        session.SLICE_ROWS.get(spark)
    assert session.get_shuffle_partitions(spark) == original_partitions
    assert session.SLICE_ROWS.get(spark) == session.SLICE_ROWS.default


def test_only_outermost_cached_context_unpersists_dataframe(spark):
    with session.cached(spark.range(3)) as df:
        with session.cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached
