"""Published tables under the shared working folder.

A job publishes a table by writing a new ``version=...`` folder and never
deletes an older one; readers take the newest version, so a publish replaces
the table for every later reader while a crashed write leaves the previous
version current. Version names sort by time of writing.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetcost.session import work_root

#: What Spark reports for a missing folder, and for one without any data file.
NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_VERSION = re.compile(r"/version=([0-9]{20}-[0-9a-f]{8})/")


def table_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or work_root(spark)).rstrip('/')}/fleetcost/tables/{name}"


def publish(df: DataFrame, name: str, root: str | None = None, sequence: int | None = None) -> DataFrame:
    """Write ``df`` as the newest version of table ``name`` and return it read back.

    Reading the written files back cuts the lineage, so later steps neither
    recompute the plan nor depend on executors that held its shuffle files.
    ``sequence`` numbers the version explicitly (a stream's batch id), so a
    replayed batch can find the version it already wrote. Every attempt has a
    folder of its own, so one left by a killed write is no obstacle.
    """
    spark = df.sparkSession
    version = version_name(sequence)
    path = f"{table_folder(spark, name, root)}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def version_name(sequence: int | None = None) -> str:
    if sequence is not None:
        return f"{sequence:020d}-{uuid.uuid4().hex[:8]}"
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def has_version(spark: SparkSession, name: str, sequence: int, root: str | None = None) -> bool:
    """Whether version ``sequence`` of ``name``, or a later one, was written completely."""
    path = latest_version_path(spark, name, root)
    return path is not None and int(path.rsplit("version=", 1)[1].split("-")[0]) >= sequence


def latest_version_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the newest version of ``name`` whose write committed, or None.

    The version folders are found from the table's file listing; a version
    folder left by a failed write has no commit marker and is passed over, so
    the previous complete version stays current.
    """
    folder = table_folder(spark, name, root)
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException as error:
        if error.getCondition() in NOTHING_THERE:
            return None
        raise
    versions = sorted({m.group(1) for f in files if (m := _VERSION.search(f))}, reverse=True)
    for version in versions:
        path = f"{folder}/version={version}"
        if _committed(spark, path):
            return path
    return None


def _committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() in NOTHING_THERE:
            return False
        raise


def read_current(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest published version of ``name``, or None when none exists."""
    path = latest_version_path(spark, name, root)
    return spark.read.parquet(path) if path else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one derived table feeds several branches of a job: the branches
    read the written table instead of each recomputing the plan, and a lost
    executor does not force a recomputation from the raw tables. Writing the
    table is one pass over the plan; a reliable RDD checkpoint of an
    unpersisted plan would compute it twice.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/fleetcost/cuts/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
