"""Work-order exports as a stream: a current-orders table and monthly costs kept up to date.

Exports land as Parquet files. The stream reads them with a declared schema
and keeps, in Spark's checkpointed state store, the newest version of every
order (a max-by-``updated_at`` aggregation keyed by the order). The state is
the current-orders table: a repeated export or an older version never
replaces what is stored, and late exports are applied like any other, since
nothing is dropped by a watermark.

Each micro-batch appends the orders it changed to a change log under the
working folder. Merging the log by the same max-by rule gives the current
table; because that merge is idempotent, a micro-batch replayed after a
failure (same offsets, same state version) only appends rows that change
nothing. Restarting from the checkpoint resumes at the first unprocessed
file, so a stop at any point ends with the same table as one uninterrupted run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost import STORAGE_LAYOUT
from fleetcost.functions.columns import month_start
from fleetcost.operators.labels import KeywordRules, apply_keyword_rules
from fleetcost.operators.work_orders import ORDER_KEY, VERSION_TS, current_versions, split_costs
from fleetcost.session import work_root
from fleetcost.sources.snapshots import cut_lineage, has_version, publish, read_current
from fleetcost.sources.tables import WORK_ORDERS

STREAM_ROOT = "fleetcost/streams"


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and output folder of one stream over one source, under the working folder."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{STREAM_ROOT}/{name}-layout{STORAGE_LAYOUT}-{tag}"


def read_exports(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Work-order export files of ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(WORK_ORDERS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def newest_versions(exports: DataFrame) -> DataFrame:
    """Streaming max-by per order: the state holds each order's newest version."""
    cols = [c for c in exports.columns if c not in (ORDER_KEY, VERSION_TS)]
    carried = F.struct(*[F.col(c) for c in cols + [VERSION_TS]])
    newest = exports.groupBy(ORDER_KEY).agg(F.max_by(carried, F.col(VERSION_TS)).alias("_v"))
    return newest.select(ORDER_KEY, *[F.col(f"_v.{c}").alias(c) for c in cols + [VERSION_TS]])


def _append_changes(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_path)

    return write


def start_current_orders(exports: DataFrame, folder: str, available_now: bool = True, processing_time: str | None = None):
    """Start the stream that merges exports into the current-orders state and its change log."""
    writer = (
        newest_versions(exports)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(_append_changes(f"{folder}/changes"))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current-orders table: the change log merged by newest version per order."""
    log_schema = T.StructType([*WORK_ORDERS.fields, T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(log_schema).parquet(f"{folder}/changes")
    return current_versions(log.drop("batch_id")).select(*WORK_ORDERS.fieldNames())


def ingest_work_orders_stream(
    spark: SparkSession, source_folder: str, file_glob: str | None = None, files_per_batch: int | None = None, folder: str | None = None
) -> DataFrame:
    """Run the current-orders stream over everything available and return the current table.

    Calling it again with the same folder resumes from the checkpoint and
    applies only files that arrived since.
    """
    folder = folder or stream_folder(spark, "current_orders", f"{source_folder}|{file_glob}")
    query = start_current_orders(read_exports(spark, source_folder, file_glob, files_per_batch), folder)
    query.awaitTermination()
    return current_orders_table(spark, folder)


MONTHLY_COLUMNS = ["pm_labour_cost", "pm_parts_cost", "cm_labour_cost", "cm_parts_cost"]
MONTHLY_LOG = f"subsystem string, month_start timestamp_ntz, {ORDER_KEY} bigint, {VERSION_TS} timestamp_ntz, counts boolean, " + "".join(
    f"{c} double, " for c in MONTHLY_COLUMNS
) + "batch_id bigint, month int"


def order_contributions(exports: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Each exported version with its label, cost split and whether it counts in a month."""
    labelled = split_costs(apply_keyword_rules(exports, KeywordRules(keyword_rules)))
    return labelled.select(
        ORDER_KEY,
        VERSION_TS,
        (F.col("job_open_date").isNotNull() & F.col("subsystem").isNotNull()).alias("counted"),
        "subsystem",
        month_start("job_open_date").alias("month_start"),
        *MONTHLY_COLUMNS,
    )


def order_places(contributions: DataFrame) -> DataFrame:
    """Streaming state per order: its newest contribution, and every month and subsystem it has counted in."""
    newest = F.max_by(F.struct("counted", "subsystem", "month_start", *MONTHLY_COLUMNS), VERSION_TS)
    place = F.when(F.col("counted"), F.struct("subsystem", "month_start"))
    return contributions.groupBy(ORDER_KEY).agg(F.max(VERSION_TS).alias(VERSION_TS), newest.alias("newest"), F.collect_set(place).alias("places"))


def _revise_months(name: str, root: str):
    """Write what a batch changed, then add up the months it touched from the orders that count in them now."""
    log_path = f"{root}/{name}-orders"

    def revise(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if has_version(spark, name, batch_id, root):
            return
        rows = batch.select(ORDER_KEY, VERSION_TS, "newest", F.explode("places").alias("place"))
        here = F.col("newest.counted") & (F.col("place") == F.struct("newest.subsystem", "newest.month_start"))
        changed = rows.select(
            "place.*", ORDER_KEY, VERSION_TS, F.coalesce(here, F.lit(False)).alias("counts"), *[f"newest.{c}" for c in MONTHLY_COLUMNS],
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.date_format("place.month_start", "yyyyMM").cast("int").alias("month"),
        )
        changed.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(log_path)
        log = spark.read.schema(MONTHLY_LOG).parquet(log_path)
        places = ["month", "subsystem", "month_start"]
        touched = cut_lineage(log.where(F.col("batch_id") == batch_id).select(places).distinct())
        latest = F.max_by(F.struct("counts", *MONTHLY_COLUMNS), VERSION_TS).alias("_latest")
        now = log.join(touched, places, "left_semi").groupBy("subsystem", "month_start", ORDER_KEY).agg(latest)
        counting = now.where("_latest.counts").select("subsystem", "month_start", "_latest.*")
        monthly = counting.groupBy("subsystem", "month_start").agg(*[F.sum(c).alias(c) for c in MONTHLY_COLUMNS], F.count("*").alias("orders"))
        current = read_current(spark, name, root)
        if current is not None:
            monthly = monthly.unionByName(current.join(touched, ["subsystem", "month_start"], "left_anti"))
        publish(monthly, name, root, sequence=batch_id)

    return revise


def stream_monthly_costs(
    spark: SparkSession,
    source_folder: str,
    keyword_rules: DataFrame,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Keep monthly preventive/corrective cost per subsystem current as versions stream in.

    Every micro-batch adds up the months it touched again, from the orders
    that count in them now, so no cost is ever subtracted. A revised order leaves its old month and
    subsystem, an exact repeat or older version changes nothing, and a batch replayed
    after a failure finds its version already written and skips it.
    """
    folder = folder or stream_folder(spark, "monthly_costs", f"{source_folder}|{file_glob}")
    table = f"{folder.rsplit('/', 1)[-1]}-monthly"
    exports = read_exports(spark, source_folder, file_glob, files_per_batch)
    writer = (
        order_places(order_contributions(exports, keyword_rules))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(_revise_months(table, f"{folder}/tables"))
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    monthly = read_current(spark, table, f"{folder}/tables")
    if monthly is None:
        return spark.createDataFrame([], "subsystem string, month_start timestamp_ntz, pm_labour_cost double, pm_parts_cost double, cm_labour_cost double, cm_parts_cost double, total_cost double, orders long")
    return monthly.select(
        "subsystem", "month_start", *MONTHLY_COLUMNS,
        (F.col("pm_labour_cost") + F.col("pm_parts_cost") + F.col("cm_labour_cost") + F.col("cm_parts_cost")).alias("total_cost"),
        "orders",
    )
