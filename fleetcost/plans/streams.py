"""Streaming jobs over the export folders: current orders, monthly costs, request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.sources.tables import Tables
from fleetcost.streaming import requests, work_orders


def _table_path(data_dir: str, name: str) -> str:
    """The table as a glob, which a stream reads alike whether the table is one file or a folder of part files."""
    return f"{data_dir}/{{{name}.parquet}}"


def ingest_work_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the work-order exports of ``data_dir`` into the current-orders table."""
    return work_orders.ingest_work_orders_stream(spark, _table_path(data_dir, "work_orders"))


def stream_monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports and keep monthly preventive/corrective cost per subsystem current."""
    rules = Tables(spark, data_dir).keyword_rules
    return work_orders.stream_monthly_costs(spark, _table_path(data_dir, "work_orders"), rules)


def stream_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forecast requests of ``data_dir`` as a stream, each outcome written once."""
    return requests.stream_request_validation(spark, _table_path(data_dir, "forecast_requests"))
