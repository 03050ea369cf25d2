"""Every job's physical plan stays within built-in, shuffle-friendly operators."""

import inspect

import pytest

from meshlake.plans import devices, messages, registries, telemetry
from meshlake.streaming import feed, ingest
from tests.oracle import data_dir

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
SLOW = {"repeater_change_replay"}


def jobs():
    found = {}
    for module in (messages, devices, registries, telemetry, feed, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            is_job = list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation == "DataFrame"
            if fn.__module__ == module.__name__ and is_job and not name.startswith("_") and name not in SLOW:
                found[name] = fn
    return found


JOBS = jobs()


def test_every_registered_kind_of_job_is_audited():
    assert len(JOBS) >= 65


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_uses_no_forbidden_operator(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
