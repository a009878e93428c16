"""The saved-model registry: metadata, the forecast catalog and training reports.

Training leaves one folder per subsystem, ``models/<subsystem>_cost_model/``,
with a ``metadata.json`` and model files. The registry reads a listing of
those files (path, size, time and the text of text files) as a table, so
the catalog, leaderboards and audits are joins and aggregations over it.

Metadata text is parsed by Spark's JSON reader into a string map: an
unreadable file (cut off, empty, not an object) yields no map and is skipped
without failing the job, and numbers are cast afterwards so that one odd
value, such as NaN, blanks only its own field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import data_note, reliability, sequence_adequacy, subsystem_slug

METADATA_FILE = "metadata.json"
WEIGHTS_FILE = "model.h5"
_MAP = "map<string,string>"


def _num(m: Column, key: str) -> Column:
    return F.nanvl(m[key].try_cast("double"), F.lit(None).cast("double"))


def parsed_metadata(model_files: DataFrame) -> DataFrame:
    """Metadata files with their folder and parsed key map (null map when unreadable).

    A file holds exactly one JSON object. Parsed as the only element of a
    list, text after the object makes the file unreadable.
    """
    parsed = F.from_json(F.concat(F.lit("["), "content", F.lit("]")), f"array<{_MAP}>")
    meta = model_files.where(F.col("path").endswith("/" + METADATA_FILE)).select(
        "path",
        F.expr(f"substring(path, 1, length(path) - {len(METADATA_FILE) + 1})").alias("folder"),
        F.when(F.size(parsed) == 1, parsed[0]).alias("_m"),
    )
    return meta


def model_metadata(model_files: DataFrame) -> DataFrame:
    """One row per readable metadata file, with the registry's defaults applied.

    The subsystem defaults to the folder name without 'models/' and
    '_cost_model', the model type to 'LSTM' and the record count to 0.
    has_weights tells whether the folder holds the sequence-model weights.
    """
    meta = parsed_metadata(model_files).where(F.col("_m").isNotNull())
    m = F.col("_m")
    ml = F.from_json(m["ml_comparison"], _MAP)
    default_name = F.regexp_replace(F.regexp_replace("folder", r"^models/", ""), r"_cost_model$", "")
    weights = model_files.select(F.col("path").alias("_weights_path")).where(F.col("path").endswith("/" + WEIGHTS_FILE))
    out = meta.select(
        "path",
        "folder",
        F.coalesce(m["subsystem"], default_name).alias("subsystem"),
        F.coalesce(m["model_type"], F.lit("LSTM")).alias("model_type"),
        F.coalesce(_num(m, "original_records"), F.lit(0.0)).cast("bigint").alias("original_records"),
        _num(m, "sequence_length").cast("int").alias("sequence_length"),
        _num(m, "train_mae").alias("train_mae"),
        _num(m, "test_mae").alias("test_mae"),
        _num(m, "test_r2").alias("test_r2"),
        _num(m, "train_samples").cast("bigint").alias("train_samples"),
        _num(m, "test_samples").cast("bigint").alias("test_samples"),
        _num(m, "avg_cost").alias("avg_cost"),
        _num(m, "mae_pct_of_avg").alias("mae_pct_of_avg"),
        _num(m, "total_epochs").cast("int").alias("total_epochs"),
        _num(ml, "rf_mae").alias("rf_mae"),
        _num(ml, "rf_r2").alias("rf_r2"),
        _num(ml, "ml_train_samples").cast("bigint").alias("ml_train_samples"),
        _num(ml, "ml_test_samples").cast("bigint").alias("ml_test_samples"),
        _num(ml, "xgb_mae").alias("xgb_mae"),
        _num(ml, "xgb_r2").alias("xgb_r2"),
    )
    with_weights = out.join(
        weights, F.concat(out["folder"], F.lit("/" + WEIGHTS_FILE)) == weights["_weights_path"], "left"
    )
    return with_weights.withColumn("has_weights", F.col("_weights_path").isNotNull()).drop("_weights_path")


def model_catalog(metadata: DataFrame) -> DataFrame:
    """Subsystems that can be forecast: sequence models with weights, by name, with public id and grade."""
    servable = metadata.where((F.col("model_type") == "LSTM") & F.col("has_weights"))
    return servable.select(
        subsystem_slug("subsystem").alias("id"),
        F.col("subsystem").alias("name"),
        reliability("original_records").alias("reliability"),
        F.col("original_records").alias("sample_count"),
    ).orderBy("name")


def best_model(metadata: DataFrame) -> DataFrame:
    """The winning model of each metadata file by test R², with its error and a low-data note.

    Candidates are the sequence model, then the forest and the boosted trees
    when they have an R²; the highest R² wins, ties go to the earlier
    candidate and a null R² ranks below every other. A trees-only folder
    picks the boosted trees only when they beat the forest.
    """

    def candidate(priority: int, name: str, r2: str, mae: str) -> Column:
        return F.struct(
            F.col(r2).isNotNull().alias("has_r2"),
            F.col(r2).alias("r2"),
            F.lit(-priority).alias("rank"),
            F.lit(name).alias("model"),
            F.col(mae).alias("mae"),
        )

    pool = F.array(
        candidate(0, "LSTM", "test_r2", "test_mae"),
        F.when(F.col("rf_r2").isNotNull(), candidate(1, "Random Forest", "rf_r2", "rf_mae")),
        F.when(F.col("xgb_r2").isNotNull(), candidate(2, "XGBoost", "xgb_r2", "xgb_mae")),
    )
    winner = F.array_max(pool)
    xgb_wins = F.coalesce(F.col("xgb_r2"), F.lit(-1.0)) > F.coalesce(F.col("rf_r2"), F.lit(-1.0))
    trees_only = F.col("model_type") == "ML_ONLY"
    return metadata.select(
        "path",
        "subsystem",
        F.when(trees_only, F.when(xgb_wins, "XGBoost").otherwise("Random Forest"))
        .otherwise(winner["model"])
        .alias("best_model"),
        F.when(trees_only, F.when(xgb_wins, F.col("xgb_mae")).otherwise(F.col("rf_mae")))
        .otherwise(winner["mae"])
        .alias("mae"),
        F.when(trees_only, F.when(xgb_wins, F.col("xgb_r2")).otherwise(F.col("rf_r2")))
        .otherwise(winner["r2"])
        .alias("r2"),
        F.when(trees_only, F.lit("tiny")).otherwise(data_note("ml_train_samples")).alias("data_note"),
    )


def metadata_path_of(subsystem: Column) -> Column:
    return F.concat(F.lit("models/"), subsystem, F.lit("_cost_model/" + METADATA_FILE))


def leaderboard(subsystems: DataFrame, best: DataFrame) -> DataFrame:
    """Winning model, error, R² and data note of each current subsystem with saved metadata, by name."""
    joined = subsystems.select("subsystem").join(
        best.select(F.col("path"), F.col("best_model").alias("model"), "mae", "r2", "data_note"),
        metadata_path_of(F.col("subsystem")) == F.col("path"),
    )
    return joined.select("subsystem", "model", "mae", "r2", "data_note").orderBy("subsystem")


def leaderboard_averages(board: DataFrame, subsystems: DataFrame) -> DataFrame:
    """Trained against all subsystems; unweighted mean R² and MAE over winners with an R².

    Both inputs are stacked into one relation and reduced by a single
    aggregation, so the two counts need no join.
    """
    none = F.lit(None).cast("double")
    stacked = board.select(F.lit(1).alias("_board"), F.lit(0).alias("_all"), "r2", "mae").unionByName(
        subsystems.select(F.lit(0).alias("_board"), F.lit(1).alias("_all"), none.alias("r2"), none.alias("mae"))
    )
    with_r2 = F.col("r2").isNotNull() & (F.col("_board") == 1)
    return stacked.agg(
        F.sum("_board").cast("bigint").alias("trained"),
        F.sum("_all").cast("bigint").alias("total"),
        F.avg(F.when(with_r2, F.col("r2"))).alias("avg_r2"),
        F.avg(F.when(with_r2, F.col("mae"))).alias("avg_mae"),
    )


def low_data_lists(board: DataFrame) -> DataFrame:
    """The subsystems whose winner rests on tiny or low training data; always two rows."""
    notes = board.sparkSession.createDataFrame([("tiny", 0), ("low", 1)], "data_note string, _order int")
    lists = board.where(F.col("data_note").isin("tiny", "low")).groupBy("data_note").agg(
        F.array_sort(F.collect_list("subsystem")).alias("subsystems")
    )
    out = notes.join(F.broadcast(lists), "data_note", "left").select(
        "data_note", F.coalesce("subsystems", F.array().cast("array<string>")).alias("subsystems"), "_order"
    )
    return out.select("data_note", "subsystems", F.size("subsystems").cast("int").alias("count"))


def sequence_adequacy_report(metadata: DataFrame) -> DataFrame:
    """Sequence-model grade by training sequences beside the catalog grade by all records."""
    rows = metadata.where(F.col("train_samples").isNotNull())
    return rows.select(
        "path",
        "subsystem",
        "train_samples",
        sequence_adequacy("train_samples").alias("adequacy"),
        "original_records",
        reliability("original_records").alias("reliability"),
    )


def incomplete_model_folders(metadata: DataFrame, model_files: DataFrame) -> DataFrame:
    """Model folders missing a file that their metadata says should exist."""
    has_rf = F.col("rf_mae").isNotNull() | F.col("rf_r2").isNotNull()
    has_xgb = F.col("xgb_mae").isNotNull() | F.col("xgb_r2").isNotNull()
    expected = F.array_compact(
        F.array(
            F.lit("scaler_X.pkl"),
            F.lit("scaler_y.pkl"),
            F.when(F.col("model_type") == "LSTM", F.lit(WEIGHTS_FILE)),
            F.when(has_rf, F.lit("rf_model.pkl")),
            F.when(has_rf, F.lit("ml_scaler.pkl")),
            F.when(has_xgb, F.lit("xgb_model.pkl")),
        )
    )
    wanted = metadata.select("folder", "subsystem", F.explode(expected).alias("name"))
    files = model_files.select(F.col("path").alias("_file"))
    missing = wanted.join(files, F.concat_ws("/", "folder", "name") == F.col("_file"), "left_anti")
    return missing.groupBy("folder", "subsystem").agg(F.array_sort(F.collect_list("name")).alias("missing"))


def subsystems_without_model(subsystems: DataFrame, model_files: DataFrame) -> DataFrame:
    """Current subsystems that cannot be forecast, with the first reason that applies."""
    meta = parsed_metadata(model_files).select("path", "folder", "_m")
    weights = model_files.select(F.col("path").alias("_weights_path"))
    joined = subsystems.select("subsystem", "rows").join(meta, metadata_path_of(F.col("subsystem")) == F.col("path"), "left")
    joined = joined.join(
        weights, F.concat(F.col("folder"), F.lit("/" + WEIGHTS_FILE)) == F.col("_weights_path"), "left"
    )
    model_type = F.coalesce(F.col("_m")["model_type"], F.lit("LSTM"))
    reason = (
        F.when(F.col("path").isNull(), "no_model")
        .when(F.col("_m").isNull(), "unreadable")
        .when(model_type != "LSTM", "not_lstm")
        .when(F.col("_weights_path").isNull(), "no_weights")
    )
    return joined.select("subsystem", "rows", reason.alias("reason")).where(F.col("reason").isNotNull())


def stale_models(catalog: DataFrame, subsystems: DataFrame) -> DataFrame:
    """Servable models trained on a different number of rows than their subsystem now has."""
    joined = catalog.join(subsystems, catalog["name"] == subsystems["subsystem"])
    return joined.where(F.col("sample_count") != F.col("rows")).select(
        "subsystem",
        F.col("sample_count").alias("trained_records"),
        F.col("rows").alias("current_records"),
        (F.col("rows") - F.col("sample_count")).alias("change"),
    )


def catalog_names_by_id(catalog: DataFrame) -> DataFrame:
    """One name per public id: the greatest by code point when ids collide."""
    return catalog.groupBy("id").agg(F.max("name").alias("name"))


__all__ = [
    "best_model",
    "catalog_names_by_id",
    "incomplete_model_folders",
    "leaderboard",
    "leaderboard_averages",
    "low_data_lists",
    "model_catalog",
    "model_metadata",
    "sequence_adequacy_report",
    "stale_models",
    "subsystems_without_model",
]
