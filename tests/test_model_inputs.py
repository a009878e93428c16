"""What reaches the models: strict metadata files and finite feature rows."""

from __future__ import annotations

from fleetcost.operators import features
from fleetcost.operators.registry import model_metadata


def test_metadata_files_hold_exactly_one_object(spark):
    contents = ['{"subsystem":"A","test_mae":NaN}', '{\n "subsystem": "B"\n}\n', '{"subsystem":"C"} trailing', '{"subsystem":"D"},{"x":1}', '{"subsystem":"E"', "", "null"]
    files = spark.createDataFrame([(f"models/m{k}_cost_model/metadata.json", c) for k, c in enumerate(contents)], "path string, content string")
    assert sorted(r["subsystem"] for r in model_metadata(files).collect()) == ["A", "B"]


def test_one_infinite_cost_keeps_the_rest_of_its_series(spark):
    row = {c: 1.0 for c in features.TREE_FEATURES} | {"total_cost": 5.0}
    rows = spark.createDataFrame([row] * 9 + [row | {"pm_labour_cost": float("inf"), "total_cost": float("inf")}])
    assert features.finite_rows(rows).count() == 9


def test_scalers_of_inputs_and_label_are_one_aggregation(spark):
    windows = [(f"S{k % 5}", [[float(k + i * j) for j in range(8)] for i in range(6)], float(k), "train" if k < 40 else "test") for k in range(50)]
    scalers = features.sequence_scalers(spark.createDataFrame(windows, "subsystem string, inputs array<array<double>>, label double, split string"))
    assert "Union" not in scalers._jdf.queryExecution().toString()
    label = scalers.where("subsystem = 'S1' and feature = 'label'").first()
    assert (label["feature_index"], label["mean"]) == (8, 18.5)
