"""Declared schemas and readers for the maintenance tables.

Every table is read with its schema declared up front, so a file with a
drifted type fails at the scan instead of silently changing a result, and no
job pays for schema inference. Readers return lazy DataFrames: filters and
column choices made later reach the Parquet scan as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.sources.snapshots import NOTHING_THERE

WORK_ORDERS = T.StructType(
    [
        T.StructField("work_order_id", T.LongType()),
        T.StructField("unit_number", T.StringType()),
        T.StructField("job_code", T.StringType()),
        T.StructField("truncated_job_code", T.StringType()),
        T.StructField("job_open_date", T.TimestampNTZType()),
        T.StructField("job_description", T.StringType()),
        T.StructField("job_reason", T.StringType()),
        T.StructField("labor_cost", T.DoubleType()),
        T.StructField("part_cost", T.DoubleType()),
        T.StructField("other_cost", T.DoubleType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

KEYWORD_RULES = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("subsystem", T.StringType()),
        T.StructField("system", T.StringType()),
    ]
)

SUBSYSTEM_LOOKUP = T.StructType(
    [
        T.StructField("job_code", T.StringType()),
        T.StructField("subsystem", T.StringType()),
        T.StructField("system", T.StringType()),
    ]
)

COST_SERIES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("subsystem", T.StringType()),
        T.StructField("pm_labour_cost", T.DoubleType()),
        T.StructField("pm_parts_cost", T.DoubleType()),
        T.StructField("cm_labour_cost", T.DoubleType()),
        T.StructField("cm_parts_cost", T.DoubleType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("age_months", T.IntegerType()),
        T.StructField("mileage_km", T.DoubleType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("subsystem", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("age_months", T.IntegerType()),
        T.StructField("mileage_km", T.LongType()),
        T.StructField("bus_make", T.StringType()),
        T.StructField("bus_model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("length_ft", T.IntegerType()),
        T.StructField("propulsion_type", T.StringType()),
    ]
)

MODEL_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS = {
    "work_orders": WORK_ORDERS,
    "keyword_rules": KEYWORD_RULES,
    "subsystem_lookup": SUBSYSTEM_LOOKUP,
    "cost_series": COST_SERIES,
    "forecast_requests": FORECAST_REQUESTS,
    "model_files": MODEL_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``; tables with a fixed layout get their schema declared.

    ``distance_driven`` has one column per year, so its columns are taken from
    the file and the year column is chosen from the schema at plan time.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def inputs_version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A name for the present state of some tables, from the path, size and time of all their files.

    Spark lists the files and adds up their hashes; no file is opened.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = listing.load([table_path(data_dir, name) for name in names]).select("path", "length", "modificationTime")
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    other = F.xxhash64("modificationTime", "length", "path").cast("decimal(38,0)")
    return hashlib.sha1(repr(tuple(files.agg(F.count("*"), F.sum(one), F.sum(other)).first())).encode()).hexdigest()[:16]


class Tables:
    """Lazy access to the tables of one data folder, read once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def read_csv_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a CSV export with a header; columns of a known table are cast to its declared types by name.

    Text that does not parse as the declared type becomes null instead of
    failing the job. Unknown columns are kept as text. CSV cannot tell empty
    text from a missing value, so both read as null.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    schema = SCHEMAS.get(name) if name else None
    if schema is None:
        return raw
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])


def first_existing(spark: SparkSession, paths: list[str]) -> str:
    """The first of ``paths`` that exists, in the order given; fails naming them all when none does."""
    for path in paths:
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return path
        except AnalysisException as error:
            if error.getCondition() not in NOTHING_THERE:
                raise
    raise FileNotFoundError(f"none of these inputs exists: {', '.join(paths)}")


def read_first_source(spark: SparkSession, paths: list[str], name: str = "work_orders") -> DataFrame:
    """Read the first existing input: a workbook, a CSV, or Parquet, chosen by extension.

    Legacy binary ``.xls`` workbooks are refused with a message; save them as ``.xlsx``.
    """
    path = first_existing(spark, paths)
    lower = path.lower()
    if lower.endswith(".xls"):
        raise ValueError(f"{path}: legacy .xls workbooks cannot be read; save it as .xlsx")
    if lower.endswith(".xlsx"):
        from fleetcost.sources.workbooks import read_workbook_cells, work_orders_from_workbooks

        return work_orders_from_workbooks(read_workbook_cells(spark, path)).drop("file", "row_pos")
    if lower.endswith(".csv"):
        return read_csv_table(spark, path, name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)
