"""Tests for session configuration, the shared directory, caching and concurrent jobs."""

from threading import Barrier
from types import SimpleNamespace

import pytest

from tallyhouse import session
from tallyhouse.sources.warehouse import Warehouse


def test_scratch_tables_and_checkpoints_use_shared_dir(spark):
    shared_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert shared_dir in Warehouse.scratch(spark, "test").root.path
    assert session.checkpoint_dataframe(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_user_config(spark):
    key = next(iter(session.OPTIMIZER_CONFIG))
    with session.session_settings(spark, {key: "false"}):
        session.apply_defaults(spark)
        assert spark.conf.get(key) == "false"
    assert spark.conf.get(key) == "true"


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(5)
    with session.cached(df):
        with session.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_jobs_run_concurrently_with_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_job(name):
        context.setLocalProperty("name", name)
        barrier.wait()
        return context.getLocalProperty("name")

    assert session.side_by_side(
        spark, [lambda: run_job("a"), lambda: run_job("b")]
    ) == ["a", "b"]


def test_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        session.side_by_side(spark, [lambda: 1, lambda: 1 / 0])
