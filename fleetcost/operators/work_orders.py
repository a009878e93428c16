"""Work-order versions, cost split and export profiles.

A shop exports each work order again whenever it is revised, and some
exports arrive twice. Rows equal in (work_order_id, updated_at) are copies,
so de-duplicating on that pair is exact, and the current version of an order
is its row with the greatest ``updated_at``.

Both reductions are hash aggregations keyed by the order, planned with a
partial (map-side) step, so repeated exports collapse before the shuffle and
a single order with many versions never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.columns import whole_days, zero_if_missing

ORDER_KEY = "work_order_id"
VERSION_TS = "updated_at"
RAW_COSTS = ("labor_cost", "part_cost", "other_cost")
COST_PARTS = ("pm_labour_cost", "pm_parts_cost", "cm_labour_cost", "cm_parts_cost")
REQUIRED_COLUMNS = ("job_reason",) + RAW_COSTS


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail, naming them, when the job reason or a raw cost column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"work orders lack required columns: {', '.join(missing)}")
    return df


def distinct_versions(work_orders: DataFrame) -> DataFrame:
    """One row per (work_order_id, updated_at); exact repeats count once."""
    return work_orders.dropDuplicates([ORDER_KEY, VERSION_TS])


def current_versions(work_orders: DataFrame, columns: list[str] | None = None, with_versions: bool = False) -> DataFrame:
    """The newest version of every order: per work_order_id, the row with the greatest updated_at.

    ``columns`` limits the carried columns, so the scan reads only what the
    caller needs. ``with_versions`` adds the number of distinct updated_at
    values of the order.

    Rows are dealt out by order first: Spark sorts them to find the newest, and
    would otherwise sort, and spill, every large input split as well.
    """
    cols = [c for c in (columns or work_orders.columns) if c not in (ORDER_KEY, VERSION_TS)]
    carried = F.struct(*[F.col(c) for c in cols + [VERSION_TS]])
    aggs = [F.max_by(carried, F.col(VERSION_TS)).alias("_current")]
    if with_versions:
        aggs.append(F.count_distinct(VERSION_TS).alias("versions"))
    out = work_orders.select(ORDER_KEY, VERSION_TS, *cols).repartition(ORDER_KEY).groupBy(ORDER_KEY).agg(*aggs)
    select = [F.col(ORDER_KEY)] + [F.col(f"_current.{c}").alias(c) for c in cols + [VERSION_TS]]
    if with_versions:
        select.append(F.col("versions"))
    return out.select(*select)


def is_corrective(job_reason: str = "job_reason"):
    """Corrective when the reason mentions warranty in any case; a null reason is preventive."""
    return F.coalesce(F.lower(F.col(job_reason)).contains("warranty"), F.lit(False))


def raw_total():
    """labor + part + other with null and NaN as 0."""
    labour, part, other = (zero_if_missing(c) for c in RAW_COSTS)
    return labour + part + other


def split_costs(df: DataFrame) -> DataFrame:
    """Add is_corrective, the four preventive/corrective cost parts and their total.

    Labour is labor_cost; parts is part_cost + other_cost; null and NaN count
    as 0 and negative credits are kept. Corrective rows put labour and parts in
    the cm pair and 0 in the pm pair; other rows do the reverse.
    """
    labour = zero_if_missing("labor_cost")
    parts = zero_if_missing("part_cost") + zero_if_missing("other_cost")
    cm = F.col("is_corrective")
    zero = F.lit(0.0)
    return (
        df.withColumn("is_corrective", is_corrective())
        .withColumns(
            {
                "pm_labour_cost": F.when(cm, zero).otherwise(labour),
                "pm_parts_cost": F.when(cm, zero).otherwise(parts),
                "cm_labour_cost": F.when(cm, labour).otherwise(zero),
                "cm_parts_cost": F.when(cm, parts).otherwise(zero),
            }
        )
        .withColumn("total_cost", recomputed_total())
    )


def recomputed_total():
    """Sum of the four cost parts, in their fixed order."""
    return F.col("pm_labour_cost") + F.col("pm_parts_cost") + F.col("cm_labour_cost") + F.col("cm_parts_cost")


def cost_split(work_orders: DataFrame) -> DataFrame:
    """Preventive/corrective split of every distinct work-order version."""
    versions = distinct_versions(work_orders.select(ORDER_KEY, VERSION_TS, "job_reason", *RAW_COSTS))
    return split_costs(versions).select(
        ORDER_KEY, VERSION_TS, "is_corrective", *COST_PARTS, "total_cost"
    )


def current_work_orders(work_orders: DataFrame) -> DataFrame:
    """One current row per order with all its columns and its number of versions.

    The merge is a max-by per order, which is associative and commutative, so
    applying the input in batches in any order gives the same table as one pass.
    """
    return current_versions(work_orders, with_versions=True).select(*work_orders.columns, "versions")


def upsert_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of versions into a current-orders table keyed by work_order_id.

    An older or repeated version never replaces a newer one; the version count
    is not carried because a batch may repeat versions already merged.
    """
    cols = [c for c in current.columns if c != "versions"]
    return current_versions(current.select(*cols).unionByName(batch.select(*cols)))


def work_order_revisions(work_orders: DataFrame) -> DataFrame:
    """Orders exported in two or more distinct versions, with the cost change from first to last."""
    versions = distinct_versions(work_orders.select(ORDER_KEY, VERSION_TS, *RAW_COSTS)).withColumn(
        "_total", raw_total()
    )
    return (
        versions.groupBy(ORDER_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min(VERSION_TS).alias("first_updated_at"),
            F.max(VERSION_TS).alias("last_updated_at"),
            F.min_by("_total", VERSION_TS).alias("first_total"),
            F.max_by("_total", VERSION_TS).alias("last_total"),
        )
        .where(F.col("versions") >= 2)
        .withColumn("total_change", F.col("last_total") - F.col("first_total"))
    )


LATE_BANDS = [("<0", None, -1), ("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365), (">365", 366, None)]


def late_arrival_profile(work_orders: DataFrame) -> DataFrame:
    """How many days after the job opened each version was exported, in bands."""
    versions = distinct_versions(work_orders.select(ORDER_KEY, VERSION_TS, "job_open_date")).where(
        F.col("job_open_date").isNotNull()
    )
    delay = whole_days("job_open_date", VERSION_TS)
    band = None
    for name, low, high in LATE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (delay >= low)
        if high is not None:
            cond = cond & (delay <= high)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    banded = versions.select(band.alias("band"), delay.cast("bigint").alias("delay_days"))
    per_band = banded.groupBy("band").agg(F.count("*").alias("rows"), F.max("delay_days").alias("max_delay_days"))
    return per_band.select(
        "band",
        "rows",
        (F.col("rows") / F.sum("rows").over(_whole())).alias("share"),
        "max_delay_days",
    )


def _whole():
    """A window over a handful of rows (one per band or group), never over raw data."""
    return Window.partitionBy()


def work_order_quality(work_orders: DataFrame) -> DataFrame:
    """Per-column rows, nulls, NaN, negatives and distinct values over every exported row.

    One global aggregation computes every figure: partial aggregates per task,
    one small merge. Distinct counts are exact; each column's distinct values
    are counted by Spark's distinct-aggregate plan.
    """
    dtypes = dict(work_orders.dtypes)
    aggs = [F.count("*").alias("rows")]
    for c in work_orders.columns:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        if dtypes[c] == "double":
            aggs.append(F.count_if(F.isnan(col)).alias(f"{c}__nans"))
            aggs.append(F.count_if(col < 0).alias(f"{c}__negatives"))
        aggs.append(F.count_distinct(col).alias(f"{c}__distinct"))
    wide = work_orders.agg(*aggs)
    rows = []
    for c in work_orders.columns:
        is_double = dtypes[c] == "double"
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows"),
                F.col(f"{c}__nulls").alias("nulls"),
                (F.col(f"{c}__nans") if is_double else F.lit(0).cast("bigint")).alias("nans"),
                (F.col(f"{c}__negatives") if is_double else F.lit(0).cast("bigint")).alias("negatives"),
                F.col(f"{c}__distinct").alias("distinct_values"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))
