"""Forecast requests validated as they arrive.

The check of a request needs nothing but the request, so the stream is a
stateless projection written by Spark's Parquet file sink. The sink records
each committed micro-batch in its own log, and readers of the output folder
see committed files only; with the checkpoint, a restart neither repeats
nor skips a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcost.operators.forecast import validate_forecast_requests
from fleetcost.sources.tables import FORECAST_REQUESTS
from fleetcost.streaming.work_orders import stream_folder


def read_requests(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FORECAST_REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_request_validation(requests: DataFrame, folder: str, available_now: bool = True):
    writer = (
        validate_forecast_requests(requests)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .option("path", f"{folder}/outcomes")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_request_validation(
    spark: SparkSession, source_folder: str, file_glob: str | None = None, files_per_batch: int | None = None, folder: str | None = None
) -> DataFrame:
    """Validate every request available, writing each outcome once, and return all outcomes so far."""
    folder = folder or stream_folder(spark, "request_validation", f"{source_folder}|{file_glob}")
    query = start_request_validation(read_requests(spark, source_folder, file_glob, files_per_batch), folder)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/outcomes")
