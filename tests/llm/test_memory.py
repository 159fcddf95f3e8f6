"""Tests for releasing query planning memory between the stages of a long-running job."""

from types import SimpleNamespace

from py4j.protocol import Py4JError

from tripclock.llm.memory import release_planning_memory


def test_release_preserves_cached_dataframes_and_broadcasts(spark):
    cached_df = spark.range(100).cache()
    broadcast_var = spark.sparkContext.broadcast(7)
    assert cached_df.count() == 100
    release_planning_memory(spark)
    assert (
        cached_df.selectExpr("sum(id)").first()[0] == 4950 and broadcast_var.value == 7
    )
    cached_df.unpersist()


def test_release_returns_false_when_jvm_command_is_unsupported(spark):
    def raise_py4j_error(*_):
        raise Py4JError("no such command")

    # Stub a session whose JVM call fails.
    context = SimpleNamespace(_gateway=SimpleNamespace(new_array=raise_py4j_error))
    assert (
        release_planning_memory(SimpleNamespace(_jvm=spark._jvm, sparkContext=context))
        is False
    )
