"""Jobs over the cost history: loading, audits, features and training inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import features, history, reports
from fleetcost.sources.snapshots import publish
from fleetcost.sources.tables import Tables

HISTORY_TABLE = "cost_history"


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated cost history with recomputed totals (not published)."""
    return history.load_cost_history(Tables(spark, data_dir).cost_series)


def load_cost_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the history with its declared schema and publish it as the table forecasts fall back to."""
    return publish(cost_history(spark, data_dir), HISTORY_TABLE, root)


def cost_history_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines whose stored total is missing or disagrees with its parts."""
    return history.cost_history_mismatch(Tables(spark, data_dir).cost_series)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, date range, mean cost and reliability grade per subsystem."""
    return history.series_profile(Tables(spark, data_dir).cost_series)


def cost_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance cost by bus age band."""
    return reports.cost_by_age_group(cost_history(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 tree inputs and label of every series row."""
    return features.history_features(Tables(spark, data_dir).cost_series)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.train_test_split(build_features(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows of every series, holding out the latest rows."""
    return _split(spark, data_dir).select("row_id", "subsystem", "step", "split")


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-row windows labelled with the next row's total."""
    return features.sequence_samples(build_features(spark, data_dir))


def feature_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subsystem standardisation statistics of the tree inputs over train rows."""
    return features.feature_scalers(_split(spark, data_dir))


def sequence_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subsystem standardisation statistics of the sequence inputs and label over train samples."""
    return features.sequence_scalers(sequence_samples(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised tree-input vectors of every row."""
    return features.standardized_features(_split(spark, data_dir))


def training_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models, split sizes and tree settings per series, before fitting."""
    return features.training_plan(build_features(spark, data_dir))


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and R² of the mean-of-previous-six forecaster on each series' test rows."""
    return features.naive_baseline_metrics(build_features(spark, data_dir))
