"""Test concurrent execution of Spark actions."""

from __future__ import annotations

from threading import Barrier, Event

import pytest

from snowloom.parallel import map_concurrently, run_concurrently


def test_each_action_inherits_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def extend_label(suffix):
        sc.setLocalProperty("label", sc.getLocalProperty("label") + suffix)
        barrier.wait()
        return sc.getLocalProperty("label")

    sc.setLocalProperty("label", "caller")
    assert map_concurrently(spark, extend_label, "ab") == {
        "a": "callera",
        "b": "callerb",
    }


def test_error_is_raised_only_after_other_actions_finish(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(spark, fail, lambda: failed.wait(60) and finished.set())
    assert finished.is_set()
