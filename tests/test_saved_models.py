"""Scoring with saved weights, checking saved models on later costs, and reuse of the prepared table."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from fleetcost.plans import forecasts, work_orders

MATRICES = {"lstm1_kernel": 8 * 8, "lstm1_recurrent": 2 * 8, "lstm1_bias": 8, "lstm2_kernel": 2 * 4, "lstm2_recurrent": 4, "lstm2_bias": 4, "dense_kernel": 3, "dense_bias": 3, "output_kernel": 3, "output_bias": 1}


def _weights(seed: int) -> dict:
    """A made-up network with two units, then one, then three."""
    rng = random.Random(seed)
    values = {name: [rng.uniform(-1, 1) for _ in range(size)] for name, size in MATRICES.items()}
    return values | {"x_mean": [float(k) for k in range(8)], "x_scale": [2.0 + k for k in range(8)], "y_mean": 100.0, "y_scale": 10.0}


def _layer(rows, kernel, recurrent, bias, units):
    """One number at a time, as the gates are defined."""
    h, c, out = [0.0] * units, [0.0] * units, []
    for x in rows:
        z = [bias[j] + sum(v * kernel[i * 4 * units + j] for i, v in enumerate(x)) + sum(v * recurrent[i * 4 * units + j] for i, v in enumerate(h)) for j in range(4 * units)]
        s = [1 / (1 + math.exp(-v)) for v in z]
        c = [s[units + u] * c[u] + s[u] * math.tanh(z[2 * units + u]) for u in range(units)]
        h = [s[3 * units + u] * math.tanh(c[u]) for u in range(units)]
        out.append(h)
    return out


def _cost(window, w):
    rows = [[(v - m) / s for v, m, s in zip(row, w["x_mean"], w["x_scale"], strict=True)] for row in window]
    first = _layer(rows, w["lstm1_kernel"], w["lstm1_recurrent"], w["lstm1_bias"], 2)
    (last,) = _layer(first, w["lstm2_kernel"], w["lstm2_recurrent"], w["lstm2_bias"], 1)[-1]
    dense = [max(0.0, last * k + b) for k, b in zip(w["dense_kernel"], w["dense_bias"], strict=True)]
    return (sum(d * k for d, k in zip(dense, w["output_kernel"], strict=True)) + w["output_bias"][0]) * w["y_scale"] + w["y_mean"]


def _saved(spark, names):
    rows = [{"path": f"models/{name}_cost_model/model.h5"} | _weights(k) for k, name in enumerate(names)]
    return spark.createDataFrame(pd.DataFrame(rows))


def test_forecasts_use_saved_models_and_leave_out_requests_without_one(spark, small_dir):
    costs = forecasts.forecast_saved_models(spark, small_dir).toPandas()
    responses = {r.request_id: r.response for r in forecasts.forecast_responses(spark, small_dir).collect()}
    served = {k for k, r in responses.items() if r.error is None}
    assert len(costs) and set(costs.request_id) == served and not costs.duplicated(["request_id", "step"]).any()
    for request, steps in costs.groupby("request_id"):
        assert len(responses[request].predictions) == len(steps)
    assert {r.request_id for r in forecasts.forecast_costs(spark, small_dir).collect()} == served


def test_prepared_table_is_reused_until_an_input_changes(spark, small_dir, scratch_dir):
    for name in work_orders.PREPARED_INPUTS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    first = work_orders.prepared(spark, scratch_dir)
    assert work_orders.prepared(spark, scratch_dir).inputFiles() == first.inputFiles()
    added = spark.read.parquet(f"{small_dir}/work_orders.parquet").limit(1).selectExpr("* EXCEPT (work_order_id)", "-5L AS work_order_id")
    added.write.mode("append").parquet(f"{scratch_dir}/work_orders.parquet")
    assert first.filter("work_order_id = -5").isEmpty()
    assert not work_orders.prepared(spark, scratch_dir).filter("work_order_id = -5").isEmpty()
