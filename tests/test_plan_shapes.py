"""Plan checks over every (spark, folder) query: no cartesian products."""

import os

import pytest
from pyspark.sql import DataFrame

from dfelake.plans import acquisition, answers, documents

WRITES = {
    "build_item_table", "register_items_table", "refresh_month_partitions", "incremental_item_refresh",
    "write_rejects", "land_documents", "advance_ledger", "append_history", "current_answers",
    "snapshot_roundtrip", "replay_answer_snapshot", "replay_refinement_snapshot", "return_chains",
}


def query_functions():
    out = []
    for module in (acquisition, answers, documents):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "folder"):
                continue
            out.append((name, fn))
    return out


@pytest.mark.parametrize("name, fn", query_functions(), ids=[n for n, _ in query_functions()])
def test_no_cartesian_joins(spark, data_root, name, fn):
    if name in WRITES:
        pytest.skip("writes; its plans are checked by the job tests")
    result = fn(spark, os.path.join(data_root, "sf0.001"))
    if not isinstance(result, DataFrame):
        pytest.skip("not a DataFrame query")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_flatten_scan_reads_only_path_and_content(spark, data_root):
    df = documents.flatten_documents(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("[path#" in s and "content#" in s and "length#" not in s for s in scans)
