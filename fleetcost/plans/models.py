"""Model jobs: fit, save, score and report per-subsystem cost models.

Training reads prepared series, builds features and scalers in Spark, and
fits every series in grouped jobs. ``train_all`` works through the
subsystems in hash buckets and publishes each bucket's models and metadata
as soon as it is done; a rerun over the same data skips the buckets already
published, so a stopped run resumes where it ended.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost import STORAGE_LAYOUT
from fleetcost.operators import features, history, models, registry, reports
from fleetcost.operators.features import SEQUENCE_FEATURES, SEQUENCE_LENGTH, TREE_FEATURES
from fleetcost.operators.trained_models import trained_models
from fleetcost.operators.series import SERIES_TASK_ROWS, framed_series, largest_series, position
from fleetcost.plans.work_orders import prepared
from fleetcost.sources.snapshots import cut_lineage, publish, read_current
from fleetcost.sources.tables import Tables

#: Weights, scalers and metadata of every trained subsystem.
TRAINED_TABLE = "trained_models"


class SeriesInputs:
    """Features, split, standardised rows, training plan and sequence samples of a set of series.

    The feature table is published once and read back, so the fits, scoring
    and reports that follow do not recompute the windows.
    """

    def __init__(self, series_rows: DataFrame, name: str):
        chunked = largest_series(series_rows) > SERIES_TASK_ROWS
        finite = features.finite_rows(features.build_features(series_rows, chunked))
        self.features = publish(features.renumber_steps(finite, chunked), name)
        self.split = features.train_test_split(self.features)
        self.standardized = features.drop_non_finite(features.standardized_features(self.split))
        self.plan = features.training_plan(self.features)
        self.samples = features.sequence_samples(self.features)
        self.scalers = features.sequence_scalers(self.samples)
        self.scaled = models.scale_samples(self.samples, self.scalers)


def _history_inputs(spark: SparkSession, data_dir: str) -> SeriesInputs:
    cost_series = Tables(spark, data_dir).cost_series
    return SeriesInputs(history.dated_series(history.load_cost_history(cost_series)), "history_features")


def _tree_fit(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    inputs = _history_inputs(spark, data_dir)
    fitted = publish(models.fit_tree_models(inputs.standardized, inputs.plan, [kind]), f"{kind}_models")
    scored = models.score_tree_models(inputs.standardized, fitted)
    return models.tree_report(fitted, scored, inputs.plan).withColumn("model", F.lit(models.MODEL_NAMES[kind]))


def fit_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One random forest per cost-history series, with its test error."""
    return _tree_fit(spark, data_dir, "forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model per cost-history series, with its test error."""
    return _tree_fit(spark, data_dir, "boosted")


def fit_sequence_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sequence model per cost-history series with windows, with train and test error."""
    inputs = _history_inputs(spark, data_dir)
    fitted = publish(models.fit_sequence_models(inputs.scaled), "sequence_models")
    scored = models.score_samples(inputs.scaled, fitted)
    return models.sequence_report(fitted, scored)


def score_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows of every series scored by its saved forest and boosted trees."""
    inputs = _history_inputs(spark, data_dir)
    publish(models.fit_tree_models(inputs.standardized, inputs.plan), "tree_models")
    saved = read_current(spark, "tree_models")
    scored = models.score_tree_models(inputs.standardized.where(F.col("split") == "test"), saved)
    names = F.create_map(*[x for k, v in models.MODEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return scored.select("row_id", "subsystem", F.element_at(names, F.col("kind")).alias("model"), "label", "prediction")


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out windows of every series scored by its saved sequence model, in currency."""
    inputs = _history_inputs(spark, data_dir)
    publish(models.fit_sequence_models(inputs.scaled), "sequence_models")
    saved = read_current(spark, "sequence_models")
    test = inputs.scaled.where(F.col("split") == "test")
    scored = models.score_samples(test, saved)
    return scored.join(inputs.samples.select("subsystem", "sample_index", "label_row_id"), ["subsystem", "sample_index"]).select(
        "subsystem", "sample_index", "label_row_id", "label", "prediction"
    )


def metadata_rows(inputs: SeriesInputs, fitted: DataFrame) -> DataFrame:
    """One metadata row per series: model type, sizes, errors and the tree comparison."""
    tree_scores = models.score_tree_models(inputs.standardized, fitted)
    trees = models.tree_report(fitted.where(F.col("kind").isin(*models.TREE_KINDS)), tree_scores, inputs.plan)
    seq_scores = models.score_samples(inputs.scaled, fitted)
    seq = models.sequence_report(fitted, seq_scores)
    rf = trees.where(F.col("kind") == "forest").select(
        "subsystem", F.col("mae").alias("rf_mae"), F.col("r2").alias("rf_r2"),
        F.col("train_rows").alias("ml_train_samples"), F.col("test_rows").alias("ml_test_samples"),
        F.col("status").alias("rf_status"),
    )
    xgb = trees.where(F.col("kind") == "boosted").select("subsystem", F.col("mae").alias("xgb_mae"), F.col("r2").alias("xgb_r2"))
    avg = inputs.features.groupBy("subsystem").agg(F.avg("total_cost").alias("avg_cost"))
    plan = inputs.plan.select("subsystem", "n", F.col("model_type").alias("_planned"), F.col("status").alias("_plan_status"))
    joined = plan.join(rf, "subsystem", "left").join(xgb, "subsystem", "left").join(seq, "subsystem", "left").join(avg, "subsystem", "left")
    has_lstm = (F.col("_planned") == "LSTM") & (F.col("status") == "ok")
    model_type = F.when(has_lstm, "LSTM").when(F.col("_planned").isNotNull(), "ML_ONLY")
    status = (
        F.when(F.col("_plan_status") == "too_short", "too_short")
        .when((F.col("_planned") == "LSTM") & (F.coalesce(F.col("status"), F.lit("failed")) != "ok"), "failed")
        .when(F.coalesce(F.col("rf_status"), F.lit("ok")) != "ok", "failed")
        .otherwise("ok")
    )
    def lstm(c):
        return F.when(has_lstm, c)

    return joined.select(
        "subsystem",
        model_type.alias("model_type"),
        status.alias("status"),
        F.col("error"),
        F.col("n").alias("original_records"),
        lstm(F.lit(SEQUENCE_LENGTH)).alias("sequence_length"),
        lstm(F.lit(len(SEQUENCE_FEATURES))).alias("n_features"),
        lstm(F.array(*[F.lit(c) for c in SEQUENCE_FEATURES])).alias("feature_cols"),
        lstm(F.col("train_mae")).alias("train_mae"),
        lstm(F.col("test_mae")).alias("test_mae"),
        lstm(F.col("test_r2")).alias("test_r2"),
        lstm(F.col("train_samples")).alias("train_samples"),
        lstm(F.col("test_samples")).alias("test_samples"),
        lstm(F.col("avg_cost")).alias("avg_cost"),
        lstm(F.when(F.col("avg_cost") > 0, F.col("train_mae") / F.col("avg_cost") * 100).otherwise(F.lit(0.0))).alias("mae_pct_of_avg"),
        lstm(F.col("epochs")).alias("total_epochs"),
        F.when(
            F.col("rf_mae").isNotNull() | F.col("xgb_mae").isNotNull(),
            F.struct(
                "rf_mae", "rf_r2", "ml_train_samples", "ml_test_samples",
                F.lit(len(TREE_FEATURES)).alias("ml_features"), "xgb_mae", "xgb_r2",
            ),
        ).alias("ml_comparison"),
    )


def _fingerprint(series_rows: DataFrame, *options) -> str:
    """A digest of every column of the training data and of the options, from one aggregation.

    Row hashes are added as whole numbers, so the order of the rows does not matter.
    """
    columns = sorted(series_rows.columns)
    sums = [F.sum(F.xxhash64(*order).cast("decimal(38,0)")) for order in (columns, columns[::-1])]
    facts = series_rows.agg(F.count("*"), *sums).first()
    return hashlib.sha1(repr((tuple(facts), options)).encode()).hexdigest()[:16]


def _publish_trained(table: DataFrame, name: str, keep_others: bool) -> None:
    """Publish newly trained rows, with the current rows of all other subsystems if ``keep_others``."""
    current = read_current(table.sparkSession, name) if keep_others else None
    if current is not None:
        others = current.join(table.select("subsystem").distinct(), "subsystem", "left_anti")
        table = table.unionByName(others, allowMissingColumns=True)
    publish(table, name)


def train_series(series_rows: DataFrame, name: str, buckets: int = 2, sequence_options: dict | None = None, keep_others: bool = False) -> DataFrame:
    """Train, evaluate and save every series, bucket by bucket; return the metadata of all series.

    The series rows are published first, so every bucket reads them instead
    of recomputing the prepared table. Each bucket's models and metadata are
    published under a run folder keyed by a fingerprint of the data; a bucket
    already published is skipped. With ``keep_others``, saved models and metadata
    of subsystems that are not in ``series_rows`` stay current.
    """
    spark = series_rows.sparkSession
    series_rows = publish(series_rows, f"{name}_series")
    run = f"{name}-layout{STORAGE_LAYOUT}-{_fingerprint(series_rows, buckets, sorted((sequence_options or {}).items()))}"
    bucket_of = F.pmod(F.xxhash64("subsystem"), F.lit(buckets))
    for b in range(buckets):
        done = read_current(spark, f"{run}/trained_{b}")
        if done is not None:
            continue
        rows = series_rows.where(bucket_of == b)
        inputs = SeriesInputs(rows, f"{run}/features_{b}")
        trees = models.fit_tree_models(inputs.standardized, inputs.plan)
        seq = models.fit_sequence_models(inputs.scaled.join(inputs.plan.where(F.col("model_type") == "LSTM").select("subsystem"), "subsystem", "left_semi"), sequence_options)
        fitted = publish(trees.unionByName(seq), f"{run}/models_{b}")
        described = publish(metadata_rows(inputs, fitted), f"{run}/metadata_{b}")
        scalers = features.feature_scalers(inputs.split)
        publish(trained_models(described, fitted, scalers, inputs.scalers), f"{run}/trained_{b}")
    metadata = reduce(DataFrame.unionByName, [read_current(spark, f"{run}/metadata_{b}") for b in range(buckets)])
    trained = reduce(DataFrame.unionByName, [read_current(spark, f"{run}/trained_{b}") for b in range(buckets)])
    _publish_trained(trained, TRAINED_TABLE, keep_others)
    return metadata


def work_order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated, labelled prepared work orders as series rows with a stable row id per series."""
    rows = history.dated_series(prepared(spark, data_dir))
    order = ("event_ts", "work_order_id", "mileage_km")
    framed = framed_series(rows, halo=0, order=order, chunked=True)
    return framed.select(
        (position(order=order) + 1).cast("long").alias("row_id"),
        "subsystem", "event_ts", "pm_labour_cost", "pm_parts_cost", "cm_labour_cost", "cm_parts_cost",
        F.col("age_months").cast("double").alias("age_months"), "mileage_km",
    )


def train_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save forest, boosted-tree and sequence models for every prepared subsystem."""
    return train_series(work_order_series(spark, data_dir), "train_all")


def train_all_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every subsystem and report its winning model, with the errors of all its models.

    One row per subsystem with at least two dated work orders, by name. The
    run's averages and its lists of subsystems with little data are published
    as ``train_all_averages`` and ``train_all_low_data``.
    """
    metadata = train_all(spark, data_dir)
    counted = read_current(spark, "train_all_series").groupBy("subsystem").agg(F.count("*").alias("records")).where("records >= 2")
    trees = ["rf_mae", "rf_r2", "xgb_mae", "xgb_r2", "ml_train_samples"]
    flat = metadata.select("subsystem", "test_mae", "test_r2", *[F.col(f"ml_comparison.{c}").alias(c) for c in trees])
    kind = F.when(F.col("records") > SEQUENCE_LENGTH + 1, "LSTM").otherwise("ML_ONLY")
    rows = cut_lineage(counted.join(flat, "subsystem", "left").withColumn("model_type", kind).withColumn("path", registry.metadata_path_of(F.col("subsystem"))))
    best = registry.best_model(rows).select("subsystem", F.col("best_model").alias("model"), "mae", "r2", "data_note")
    publish(registry.leaderboard_averages(best, counted), "train_all_averages")
    publish(registry.low_data_lists(best), "train_all_low_data")
    return rows.join(best, "subsystem").select(
        "subsystem", "records", "model_type", "model", "mae", "r2", "data_note", "ml_train_samples",
        F.col("test_mae").alias("lstm_mae"), F.col("test_r2").alias("lstm_r2"), "rf_mae", "rf_r2", "xgb_mae", "xgb_r2",
    ).orderBy("subsystem")


def retrain_stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only subsystems whose saved model is missing or stale; keep the others' metadata.

    Missing or unservable models come from the saved-model listing; stale
    ones are servable models trained on a different number of rows than the
    subsystem has now. The combined registry (old metadata of untouched
    subsystems, new metadata of retrained ones) is published.
    """
    t = Tables(spark, data_dir)
    subsystems = reports.distinct_subsystems(prepared(spark, data_dir))
    catalog = registry.model_catalog(registry.model_metadata(t.model_files))
    missing = registry.subsystems_without_model(subsystems, t.model_files).select("subsystem", "reason")
    stale = registry.stale_models(catalog, subsystems).select("subsystem", F.lit("stale").alias("reason"))
    todo = publish(missing.unionByName(stale), "retrain_targets")
    series = work_order_series(spark, data_dir).join(todo.select("subsystem"), "subsystem", "left_semi")
    retrained = train_series(series, "retrain", keep_others=True)
    kept = registry.model_metadata(t.model_files).join(todo, "subsystem", "left_anti").select(
        "subsystem", "model_type", F.lit("kept").alias("status"), "original_records"
    )
    publish(
        retrained.select("subsystem", "model_type", "status", "original_records").unionByName(kept),
        "model_registry",
    )
    return retrained.join(todo, "subsystem")


__all__ = [
    "fit_boosted_trees",
    "fit_forests",
    "fit_sequence_models",
    "retrain_stale_models",
    "score_sequences",
    "score_trees",
    "train_all",
    "train_all_report",
]
