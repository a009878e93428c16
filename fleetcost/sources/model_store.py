"""Saved-model folders: listing them as a table and writing metadata as JSON.

A model folder tree (``models/<subsystem>_cost_model/...``) is read with
Spark's ``binaryFile`` source into the same listing table the registry jobs
use: path relative to the tree's parent, size, modification time, and the
text of JSON files (binary files carry no text). Metadata is written as one
JSON object per subsystem, keyed by its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_SUFFIXES = (".json", ".txt")


def model_files_from_folder(spark: SparkSession, models_folder: str) -> DataFrame:
    """List every file under ``models_folder`` as (path, length, modification_time, content)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(models_folder)
    parent = models_folder.rstrip("/").rsplit("/", 1)[0]
    relative = F.regexp_replace(F.col("path"), "^(file:)?" + _quote(parent.removeprefix("file:")) + "/", "")
    is_text = F.lower(F.col("path")).endswith(TEXT_SUFFIXES[0]) | F.lower(F.col("path")).endswith(TEXT_SUFFIXES[1])
    return files.select(
        relative.alias("path"),
        F.col("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.when(is_text, F.decode(F.col("content"), "UTF-8")).alias("content"),
    )


def _quote(text: str) -> str:
    import re

    return re.escape(text)


def write_model_metadata(metadata: DataFrame, folder: str) -> None:
    """Write every metadata row as a JSON object, partitioned into one folder per subsystem.

    Fields of a trees-only model that do not apply stay absent, as JSON omits nulls.
    """
    keyed = metadata.withColumn("model_folder", F.concat(F.col("subsystem"), F.lit("_cost_model")))
    keyed.write.mode("errorifexists").partitionBy("model_folder").json(folder)
