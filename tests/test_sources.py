"""Sources and sinks: CSV exports, first existing input, model folders and metadata JSON."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from fleetcost.operators import registry
from fleetcost.sources.model_store import model_files_from_folder, write_model_metadata
from fleetcost.sources.tables import WORK_ORDERS, first_existing, read_csv_table, read_first_source, read_table
from tests.oracle import assert_same_rows


def test_csv_export_reads_back_with_declared_types(spark, odd_dir, scratch_dir):
    orders = read_table(spark, odd_dir, "work_orders")
    def plain(c, t):
        if t == "double":
            return F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c)
        if t == "string":
            return F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
        return F.col(c)

    finite = orders.select(*[plain(c, t) for c, t in orders.dtypes])
    path = f"{scratch_dir}/orders_csv"
    (
        finite.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
    back = read_csv_table(spark, path, "work_orders")
    assert back.schema == WORK_ORDERS
    assert_same_rows(back, finite.toPandas())


def test_first_existing_input_wins_in_order(spark, small_dir, scratch_dir):
    missing = f"{scratch_dir}/nothing_here.csv"
    parquet = f"{small_dir}/work_orders.parquet"
    assert first_existing(spark, [missing, parquet]) == parquet
    assert read_first_source(spark, [missing, parquet]).count() == read_table(spark, small_dir, "work_orders").count()
    with pytest.raises(FileNotFoundError):
        first_existing(spark, [missing])
    legacy = f"{scratch_dir}/orders.xls"
    with open(legacy, "wb") as f:
        f.write(b"\xd0\xcf\x11\xe0")  # made up: the first bytes of a legacy binary workbook
    with pytest.raises(ValueError):
        read_first_source(spark, [legacy])


def test_model_folder_listing_and_metadata_json_round_trip(spark, scratch_dir):
    # made-up model folders: one sequence model with weights, one trees-only model, one cut-off file
    root = f"{scratch_dir}/models"
    folders = {
        "Brakes_cost_model": {"subsystem": "Brakes", "model_type": "LSTM", "original_records": 40, "train_samples": 27, "test_r2": float("nan")},
        "Doors_cost_model": {"subsystem": "Doors", "model_type": "ML_ONLY", "original_records": 7, "ml_comparison": {"rf_mae": 1.5, "rf_r2": 0.2}},
    }
    for name, meta in folders.items():
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/metadata.json", "w") as f:
            f.write(json.dumps(meta, indent=2))
    with open(f"{root}/Brakes_cost_model/model.h5", "wb") as f:
        f.write(b"\x89HDF")
    os.makedirs(f"{root}/Cut_cost_model")
    with open(f"{root}/Cut_cost_model/metadata.json", "w") as f:
        f.write('{"subsystem": "Cut", "model_ty')
    listing = model_files_from_folder(spark, root)
    paths = {r.path for r in listing.collect()}
    assert "models/Brakes_cost_model/model.h5" in paths and "models/Doors_cost_model/metadata.json" in paths
    meta = {r.subsystem: r for r in registry.model_metadata(listing).collect()}
    assert set(meta) == {"Brakes", "Doors"}
    assert meta["Brakes"].has_weights and meta["Brakes"].test_r2 is None and meta["Brakes"].train_samples == 27
    assert not meta["Doors"].has_weights and meta["Doors"].rf_mae == 1.5
    catalog = registry.model_catalog(registry.model_metadata(listing)).collect()
    assert [(r.id, r.reliability, r.sample_count) for r in catalog] == [("Brakes", "reliable", 40)]

    out = f"{scratch_dir}/written"
    rows = spark.createDataFrame([("Air Dryer", "LSTM", 90, 0.5)], "subsystem string, model_type string, original_records long, test_r2 double")
    write_model_metadata(rows, out)
    written = spark.read.json(f"{out}/model_folder=Air Dryer_cost_model")
    assert written.first().asDict() == {"model_type": "LSTM", "original_records": 90, "subsystem": "Air Dryer", "test_r2": 0.5}


def test_an_uncommitted_version_never_becomes_current(spark, scratch_dir):
    from fleetcost.sources.snapshots import publish, read_current, table_folder

    first = spark.createDataFrame([(1,)], "v int")
    publish(first, "versions_probe", root=scratch_dir)
    # made-up leftovers of a failed write: data files of a newer version without its commit marker
    broken = f"{table_folder(spark, 'versions_probe', scratch_dir)}/version=99999999999999999999-00000000"
    spark.createDataFrame([(2,)], "v int").write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert [r.v for r in read_current(spark, "versions_probe", root=scratch_dir).collect()] == [1]
