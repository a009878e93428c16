"""Large intermediate tables that are only needed for a step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetcost.session import run_folder


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the driver's garbage collector finds a shuffle unused, which
    without a request may be long after the step, while the files pile up.
    """
    spark._jvm.System.gc()


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a new folder in the shared working folder and read back.

    The folder is deleted when the block ends, so whatever is derived from the
    table has to be written inside the block.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "scratch")
    df.write.mode("errorifexists").parquet(folder)
    _release_shuffles(spark)
    try:
        yield spark.read.parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _release_shuffles(spark)
