"""Model jobs on small series built here: size routing, metadata, resume, forecast summaries."""

from __future__ import annotations

import datetime as dt
import math
import threading

import pytest
from pyspark.sql import functions as F
from fleetcost.plans.models import TRAINED_TABLE, SeriesInputs, _fingerprint, train_series
from fleetcost.sources.snapshots import read_current


def _series_rows(spark, sizes: dict[str, int]):
    # made-up history: one row a month per subsystem, cost rising with age, a cost spike every fifth month
    rows, row_id = [], 0
    for name, n in sizes.items():
        for k in range(n):
            row_id += 1
            ts = dt.datetime(2020, 1, 1) + dt.timedelta(days=30 * k)
            cost = 100.0 + 5 * k + (80.0 if k % 5 == 0 else 0.0)
            rows.append((row_id, name, ts, cost, 20.0, cost / 4, None if k == 3 else 10.0, float(12 + k), 50_000.0 + 1_000 * k))
    schema = ("row_id long, subsystem string, event_ts timestamp_ntz, pm_labour_cost double, pm_parts_cost double, "
              "cm_labour_cost double, cm_parts_cost double, age_months double, mileage_km double")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def trained(spark):
    rows = _series_rows(spark, {"Single": 1, "Short": 5, "Long": 30})
    meta = train_series(rows, "test_train", buckets=2, sequence_options={"epochs": 3})
    return rows, {r.subsystem: r for r in meta.collect()}


def test_series_are_routed_by_length(trained):
    _, meta = trained
    assert meta["Single"].status == "too_short" and meta["Single"].model_type is None
    assert meta["Short"].model_type == "ML_ONLY" and meta["Short"].ml_comparison is not None
    assert meta["Short"].ml_comparison.ml_train_samples == 4 and meta["Short"].ml_comparison.ml_test_samples == 1
    long = meta["Long"]
    assert long.model_type == "LSTM" and long.status == "ok"
    assert (long.train_samples, long.test_samples) == (19, 5)
    assert long.original_records == 30 and 1 <= long.total_epochs <= 3
    assert long.ml_comparison.ml_train_samples == 24 and long.ml_comparison.ml_test_samples == 6
    assert all(math.isfinite(v) for v in (long.train_mae, long.test_mae, long.ml_comparison.rf_mae, long.ml_comparison.xgb_mae))


def test_a_bad_cost_leaves_splits_and_windows_whole(spark):
    rows = _series_rows(spark, {"First": 30, "Middle": 30, "Last": 30})
    bad = F.when((F.col("subsystem") == "First") & (F.col("row_id") == 1), float("inf"))
    bad = bad.when((F.col("subsystem") == "Middle") & (F.col("row_id") == 45), float("nan")).when(F.col("row_id") == 90, float("-inf"))
    inputs = SeriesInputs(rows.withColumn("pm_labour_cost", F.coalesce(bad, "pm_labour_cost")), "test_bad_features")
    plan = {r.subsystem: r for r in inputs.plan.collect()}
    sizes = {(r.subsystem, r.split): r["count"] for r in inputs.split.groupBy("subsystem", "split").count().collect()}
    for name, kept in plan.items():
        assert (sizes[name, "train"], sizes[name, "test"]) == (kept.tree_train, kept.tree_test)
    assert {r[0] for r in inputs.samples.select(F.size("inputs")).distinct().collect()} == {6}
    assert {r.subsystem: r["count"] for r in inputs.samples.groupBy("subsystem").count().collect()} == {r.subsystem: r.n - 6 for r in plan.values()}


def test_training_resumes_from_published_buckets(spark, trained):
    rows, meta = trained
    again = {r.subsystem: r for r in train_series(rows, "test_train", buckets=2, sequence_options={"epochs": 3}).collect()}
    assert again == meta


def test_retraining_keeps_other_models_and_notices_every_changed_column(spark, trained):
    rows, _ = trained
    train_series(rows, "test_train", buckets=2, sequence_options={"epochs": 3})
    def saved():
        return {r.subsystem: (r.sequence is not None, sorted(r.trees or [])) for r in read_current(spark, TRAINED_TABLE).collect()}

    before = saved()
    assert before == {"Long": (True, ["boosted", "forest"]), "Short": (False, ["boosted", "forest"]), "Single": (False, [])}
    short = rows.filter("subsystem = 'Short'")
    train_series(short, "test_retrain", buckets=1, keep_others=True)
    assert saved() == before
    prints = {_fingerprint(short), *(_fingerprint(short.withColumn(c, F.col(c) + 1)) for c in ("pm_parts_cost", "cm_labour_cost", "age_months", "mileage_km"))}
    assert len(prints) == 5 and _fingerprint(short.orderBy(F.desc("row_id"))) == _fingerprint(short)
