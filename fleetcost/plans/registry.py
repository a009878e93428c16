"""Jobs over the saved-model listing: metadata, catalog and training reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators import registry, reports
from fleetcost.plans.work_orders import prepared
from fleetcost.sources.snapshots import cut_lineage
from fleetcost.sources.tables import Tables


def model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable model metadata file as one row, with defaults applied."""
    return registry.model_metadata(Tables(spark, data_dir).model_files)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsystems that can be forecast, with public id, reliability grade and sample count."""
    return registry.model_catalog(model_metadata(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning model of each saved subsystem by test R²."""
    return registry.best_model(model_metadata(spark, data_dir))


def current_subsystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subsystems of the prepared table with their rows, materialised once per job."""
    return cut_lineage(reports.distinct_subsystems(prepared(spark, data_dir)))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning model, error, R² and data note of each current subsystem, by name."""
    return registry.leaderboard(current_subsystems(spark, data_dir), best_model(spark, data_dir))


def leaderboard_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained against all subsystems, and the mean R² and error of the winners."""
    subsystems = current_subsystems(spark, data_dir)
    board = registry.leaderboard(subsystems, best_model(spark, data_dir))
    return registry.leaderboard_averages(board, subsystems)


def low_data_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsystems whose winning model rests on tiny or low training data."""
    return registry.low_data_lists(leaderboard(spark, data_dir))


def sequence_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved sequence model graded by its training sequences and by its records."""
    return registry.sequence_adequacy_report(model_metadata(spark, data_dir))


def incomplete_model_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model folders missing files their metadata says should exist."""
    files = Tables(spark, data_dir).model_files
    return registry.incomplete_model_folders(registry.model_metadata(files), files)


def subsystems_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current subsystems that cannot be forecast, and why."""
    files = Tables(spark, data_dir).model_files
    return registry.subsystems_without_model(current_subsystems(spark, data_dir), files)


def stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servable models trained on a different number of rows than their subsystem now has."""
    return registry.stale_models(model_catalog(spark, data_dir), current_subsystems(spark, data_dir))
