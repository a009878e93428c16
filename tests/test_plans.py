"""Physical plans: the row-level jobs stay in the JVM, prune columns and keep windows partitioned."""

from __future__ import annotations

import re

from fleetcost.operators import features, history
from fleetcost.operators.work_orders import current_versions
from fleetcost.plans import work_orders as jobs
from fleetcost.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prepared_table_and_features_run_without_python(spark, small_dir):
    prepared = jobs.prepared(spark, small_dir)
    feats = features.build_features(history.dated_series(history.load_cost_history(read_table(spark, small_dir, "cost_series"))))
    for df in (prepared, feats):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_windows_over_rows_are_partitioned(spark, small_dir):
    feats = features.build_features(history.dated_series(history.load_cost_history(read_table(spark, small_dir, "cost_series"))))
    for df in (feats, features.sequence_samples(feats), features.train_test_split(feats)):
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", _plan(df)):
            assert spec.strip(), "a window without partition keys"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.top_units_by_cost(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("job_description" not in s and "truncated_job_code" not in s for s in scans), plan


def test_keyword_labels_do_not_shuffle_rules_against_rows(spark, small_dir):
    plan = _plan(jobs.keyword_classify(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_newest_versions_are_sorted_only_after_the_shuffle(spark, small_dir):
    plan = _plan(current_versions(read_table(spark, small_dir, "work_orders")))
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1], plan
