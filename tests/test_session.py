"""Test the scratch directory, session configuration and concurrent actions."""

import pytest

from stallbook import session


@pytest.fixture
def own_session(spark):
    """Return a session whose config, including the checkpoint directory, is isolated from other tests."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    return isolated_session


def test_scratch_tables_use_configured_checkpoint_dir(own_session, tmp_path):
    own_session.conf.set(session.CHECKPOINT_SETTING, str(tmp_path))
    assert session.materialize_as_parquet(own_session.range(3)).count() == 3
    assert list(tmp_path.glob("stallbook-*/*.parquet"))


def test_cluster_without_checkpoint_dir_raises(own_session, monkeypatch):
    own_session.conf.unset(session.CHECKPOINT_SETTING)
    monkeypatch.setattr(own_session.sparkContext, "master", "yarn")
    monkeypatch.setattr(own_session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.new_scratch_path(own_session)


def test_tune_session_preserves_user_config(own_session):
    overridden_key, unset_key = session.RUNTIME_SETTINGS
    own_session.conf.set(overridden_key, "false")
    session.tune_session(own_session)
    assert own_session.conf.get(overridden_key) == "false"
    assert own_session.conf.get(unset_key) == session.RUNTIME_SETTINGS[unset_key]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("7k", False), ("8000b", True), ("1MB", True)],
)
def test_fits_broadcast_compares_estimated_size_to_threshold(
    own_session, threshold, fits
):
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert session.fits_broadcast(own_session.range(1000)) == fits
    assert not session.fits_broadcast(
        own_session.range(2**62).join(own_session.range(2**62), "id")
    )


def test_fits_broadcast_keeps_dataframe_cached(spark):
    cached_df = spark.range(77).cache()
    session.fits_broadcast(cached_df)
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
