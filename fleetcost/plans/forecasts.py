"""Forecast jobs: requests checked, resolved, projected, windowed, scored and summarised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators import forecast, history, registry, saved_models, trained_models
from fleetcost.plans.models import TRAINED_TABLE, train_all
from fleetcost.plans.registry import model_catalog, model_metadata
from fleetcost.plans.work_orders import prepared
from fleetcost.sources.snapshots import cut_lineage, read_current
from fleetcost.sources.tables import Tables


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's first error, span in months and parsed dates."""
    return forecast.validate_forecast_requests(Tables(spark, data_dir).forecast_requests)


def resolve_request_subsystem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested subsystem ids turned into catalog names."""
    return forecast.resolve_request_subsystem(Tables(spark, data_dir).forecast_requests, model_catalog(spark, data_dir))


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subsystem's history, from prepared work orders or else from the cost history."""
    t = Tables(spark, data_dir)
    return history.forecast_history(prepared(spark, data_dir), history.load_cost_history(t.cost_series))


def latest_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last six history rows of each subsystem, with its first date and size."""
    return history.latest_history_rows(forecast_history(spark, data_dir))


def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its history summary and final error."""
    t = Tables(spark, data_dir)
    attached = forecast.attach_history(t.forecast_requests, model_catalog(spark, data_dir), forecast_history(spark, data_dir))
    return attached.select("request_id", "subsystem_name", "source", "history_rows", "first_ts", "last_ts", "error")


class ForecastInputs:
    """The shared inputs of one forecast run, built once per job.

    Models come from the saved-model listing unless a ``catalog`` is given.
    """

    def __init__(self, spark: SparkSession, data_dir: str, catalog: DataFrame | None = None):
        t = Tables(spark, data_dir)
        self.requests = t.forecast_requests
        self.catalog = model_catalog(spark, data_dir) if catalog is None else catalog
        self.history = cut_lineage(forecast_history(spark, data_dir))
        self.latest = history.latest_history_rows(self.history)
        self.attached = forecast.attach_history(self.requests, self.catalog, self.history)
        self.steps = forecast.forecast_step_inputs(self.attached, self.latest)
        self.windows = forecast.forecast_windows(self.attached, self.steps, self.latest)


def forecast_step_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected dates, age, mileage and cost parts of every step of every valid request."""
    return ForecastInputs(spark, data_dir).steps.drop("subsystem_name")


def forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-row model input of every step of every valid request."""
    return ForecastInputs(spark, data_dir).windows


def request_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per resolved subsystem and month, and how many could be served."""
    t = Tables(spark, data_dir)
    attached = forecast.attach_history(t.forecast_requests, model_catalog(spark, data_dir), forecast_history(spark, data_dir))
    return forecast.request_demand(t.forecast_requests, attached)


def window_mean_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast summaries of every valid request with a transparent stand-in scorer.

    Each step's cost is the mean total of its six-row input window, so the
    whole path from requests to summaries (validation, name resolution,
    history, projection, windows, rounding, trend) can be checked exactly,
    independently of any fitted model.
    """
    fi = ForecastInputs(spark, data_dir)
    summary = forecast.forecast_summary(forecast.window_mean_scorer(fi.windows))
    valid = fi.attached.where(F.col("error").isNull()).select("request_id", "subsystem_name")
    return valid.join(summary, "request_id")


def _saved_model_costs(spark: SparkSession, data_dir: str, trained: DataFrame | None = None) -> tuple[ForecastInputs, DataFrame]:
    """Costs by the models of ``trained``, or by the saved weights table without it."""
    if trained is None:
        catalog, weights = None, Tables(spark, data_dir).model_weights
    else:
        catalog = cut_lineage(registry.model_catalog(registry.model_metadata(trained_models.model_files(trained))))
        weights = trained_models.model_weights(trained)
    fi = ForecastInputs(spark, data_dir, catalog)
    inputs = cut_lineage(saved_models.forecast_inputs(fi.attached, fi.steps, fi.windows))
    keys = ["request_id", "step", "date", "age_months", "mileage_km"]
    return fi, saved_models.score_windows(inputs, weights, keys)


def forecast_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every step of every valid request, by the weights and scalers that training saved."""
    _, costs = _saved_model_costs(spark, data_dir)
    return costs.select("request_id", "step", "date", "cost", "age_months", "mileage_km")


def forecast_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every step of every valid request, by the models that the last training run here saved.

    Fits nothing; fails when no run has saved any.
    """
    trained = read_current(spark, TRAINED_TABLE)
    if trained is None:
        raise ValueError("no trained models are saved; run train_all first")
    _, costs = _saved_model_costs(spark, data_dir, trained)
    return costs.select("request_id", "step", "date", "cost", "age_months", "mileage_km")


def train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the current work orders, save the models, then answer every valid request from what was saved."""
    train_all(spark, data_dir)
    return forecast_trained_models(spark, data_dir)


def forecast_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request that a saved model can serve: its subsystem, steps and the summary of its forecast costs."""
    _, costs = _saved_model_costs(spark, data_dir)
    costs = cut_lineage(costs)
    steps = costs.groupBy("request_id", F.col("subsystem").alias("subsystem_name")).agg(F.count("*").alias("steps"))
    return steps.join(forecast.forecast_summary(costs), "request_id")


def forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested response per request, with its JSON text; errors carry only the error."""
    fi, costs = _saved_model_costs(spark, data_dir)
    costs = cut_lineage(costs)
    served = costs.select("request_id", F.lit(True).alias("_served")).distinct()
    error = F.coalesce("error", F.when(F.col("_served").isNull(), "short_history"))
    attached = fi.attached.join(served, "request_id", "left").withColumn("error", error)
    return forecast.forecast_responses(attached, fi.steps, costs.select("request_id", "step", "cost"), fi.catalog)


def monitor_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each saved sequence model on costs recorded after its training, beside the error reported then."""
    t = Tables(spark, data_dir)
    saved = saved_models.saved_sequence_models(t.model_weights, t.model_files)
    samples = cut_lineage(saved_models.later_windows(forecast_history(spark, data_dir), saved))
    return saved_models.monitor_saved_models(saved, samples, t.model_weights, model_metadata(spark, data_dir))
