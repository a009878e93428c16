"""Cost history: loading, audits, profiles and the forecast history.

A series is every history row of one exact subsystem value (case and spaces
count), ordered by event time and then by a stable row id, so equal dates
never leave the order undefined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import reliability
from fleetcost.operators.series import framed_series, own_rows, position
from fleetcost.operators.work_orders import COST_PARTS

HISTORY_COLUMNS = [
    "row_id",
    "event_ts",
    "subsystem",
    *COST_PARTS,
    "total_cost",
    "stored_total",
    "age_months",
    "mileage_km",
    "make",
    "model",
]


def parts_total():
    """Sum of the four cost parts with null as 0."""
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in COST_PARTS]
    return parts[0] + parts[1] + parts[2] + parts[3]


def load_cost_history(cost_series: DataFrame) -> DataFrame:
    """One row per loaded line with its total recomputed from the parts.

    A batch loaded twice repeats its lines with the same row_id, so lines are
    de-duplicated on row_id (a partial aggregation before the shuffle). The
    stored total is kept beside the recomputed one.
    """
    lines = cost_series.dropDuplicates(["row_id"])
    return lines.withColumn("stored_total", F.col("total_cost")).withColumn("total_cost", parts_total()).select(
        *HISTORY_COLUMNS
    )


def cost_history_mismatch(cost_series: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """History lines whose stored total is missing or off the sum of parts by more than ``tolerance``."""
    history = load_cost_history(cost_series)
    diff = F.col("stored_total") - F.col("total_cost")
    return history.where(F.col("stored_total").isNull() | (F.abs(diff) > tolerance)).select(
        "row_id",
        "subsystem",
        "event_ts",
        "stored_total",
        F.col("total_cost").alias("recomputed_total"),
        diff.alias("difference"),
    )


def dated_series(history: DataFrame) -> DataFrame:
    """History rows that belong to a series: non-null subsystem and event time."""
    return history.where(F.col("subsystem").isNotNull() & F.col("event_ts").isNotNull())


def series_profile(cost_series: DataFrame) -> DataFrame:
    """Records, date range, mean total and forecast reliability grade per subsystem."""
    series = dated_series(load_cost_history(cost_series))
    return (
        series.groupBy("subsystem")
        .agg(
            F.count("*").alias("records"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.avg("total_cost").alias("avg_total_cost"),
        )
        .withColumn("reliability", reliability("records"))
    )


HISTORY_VALUES = [*COST_PARTS, "age_months", "mileage_km"]


def forecast_history(prepared: DataFrame, history: DataFrame, chunked: bool = True) -> DataFrame:
    """Each subsystem's forecast history, from one source only.

    A subsystem with dated rows in the prepared work orders takes those;
    any other subsystem takes its dated cost-history lines. The fallback is an
    anti-join on the subsystem key, so no subsystem mixes both sources.
    Positions count from 0 by event time, then order or line id, then
    mileage with nulls first. Rows are numbered in time chunks (see
    ``series.framed_series``): without a halo that costs one partial
    aggregation and a small join, and no series ever lands in one task.
    """
    primary = dated_series(prepared).select(
        "subsystem",
        F.lit("work_orders").alias("source"),
        "event_ts",
        F.col("work_order_id").alias("_seq"),
        F.col("mileage_km").alias("_raw_mileage"),
        *[F.col(c).cast("double").alias(c) for c in HISTORY_VALUES],
    )
    fallback = dated_series(history).select(
        "subsystem",
        F.lit("cost_series").alias("source"),
        "event_ts",
        F.col("row_id").alias("_seq"),
        F.col("mileage_km").alias("_raw_mileage"),
        *[F.col(c).cast("double").alias(c) for c in HISTORY_VALUES],
    )
    covered = primary.select("subsystem").distinct()
    rows = primary.unionByName(fallback.join(covered, "subsystem", "left_anti"))
    order = ("event_ts", "_seq", "_raw_mileage")
    framed = framed_series(rows, halo=0, order=order, chunked=chunked)
    return own_rows(
        framed.select(
            "subsystem",
            "source",
            position(order=order).cast("int").alias("position"),
            "event_ts",
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in HISTORY_VALUES],
            "_part", "_own", "_base", "_start", "_series_rows",
        )
    )


def latest_history_rows(history: DataFrame, keep: int = 6) -> DataFrame:
    """The ``keep`` last rows of each subsystem's forecast history, with its first date and size.

    The per-subsystem count and first date are a partial aggregation (one
    small row per subsystem) joined back, so no task ever holds a whole series.
    """
    sizes = history.groupBy("subsystem").agg(F.min("event_ts").alias("first_ts"), F.count("*").alias("history_rows"))
    last = history.join(sizes, "subsystem").where(F.col("position") >= F.col("history_rows") - keep)
    return last.select(
        "subsystem",
        (F.col("history_rows") - F.col("position")).cast("int").alias("back"),
        "position",
        "event_ts",
        *HISTORY_VALUES,
        "first_ts",
        "history_rows",
    )
