"""Ordered per-series windows that stay parallel when one series is huge.

Features of a series row look back at most a few rows (lags up to 6,
rolling frames of 6, six-row input windows), plus its position and the
series' first date. A window partitioned by the series key alone puts a
whole series in one task, and one subsystem can hold a third of all rows.

``framed_series`` therefore cuts a large series into time chunks (event
time truncated to a unit, which keeps chunks contiguous in the series
order; the coarsest of day, hour, minute and second whose largest chunk fits
a task) and gives each chunk a halo: copies of the ``halo`` rows that precede
it in the series. Windows then partition by (series, chunk), order as the
series does, and see every row they need. Positions come from per-chunk row
counts summed in chunk order, a table of one row per chunk.

The halo is built from small pieces only: the last ``halo`` rows of every
chunk (a per-partition top-k), each copied to the next ``halo`` chunks,
since any row among the ``halo`` rows before a chunk lies in the tail of
one of the ``halo`` chunks before it. The last ``halo`` copies per target
chunk are kept.

Small series skip all of this: one window per series is then the cheaper
plan, and the choice is made once from the size of the largest series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "subsystem"
ORDER = ("event_ts", "row_id")
# Largest series, in rows, that one window task handles whole.
SERIES_TASK_ROWS = 4_000_000


def largest_series(rows: DataFrame, key: str = KEY) -> int:
    """Row count of the largest series (one partial aggregation)."""
    top = rows.groupBy(key).count().agg(F.max("count")).first()[0]
    return int(top or 0)


CHUNK_UNITS = ("day", "hour", "minute", "second")


def chunk_unit(rows: DataFrame, key: str = KEY, time_col: str = "event_ts", task_rows: int = SERIES_TASK_ROWS) -> str:
    """The coarsest time unit whose largest (series, chunk) fits one task (finest unit as a last resort)."""
    for unit in CHUNK_UNITS:
        largest = (
            rows.groupBy(key, F.date_trunc(unit, time_col).alias("_c")).count().agg(F.max("count")).first()[0] or 0
        )
        if largest <= task_rows:
            return unit
    return CHUNK_UNITS[-1]


def framed_series(
    rows: DataFrame,
    halo: int = 6,
    unit: str | None = None,
    chunked: bool | None = None,
    key: str = KEY,
    order: tuple[str, ...] = ORDER,
    task_rows: int = SERIES_TASK_ROWS,
) -> DataFrame:
    """``rows`` with framing columns for windows over (key, _part) ordered by ``order``.

    Adds ``_part`` (chunk, null when unchunked), ``_own`` (false on halo
    copies, which callers drop after their windows), ``_base`` (position of
    the partition's first row in its series, so position = _base +
    row_number - 1), ``_start`` (the series' first event time) and
    ``_series_rows`` (rows in the series).
    """
    if chunked is None:
        chunked = largest_series(rows, key) > task_rows
    if chunked and unit is None:
        unit = chunk_unit(rows, key, order[0], task_rows)
    if not chunked:
        whole = Window.partitionBy(key, "_part")
        return rows.withColumn("_part", F.lit(None).cast("timestamp_ntz")).withColumns(
            {
                "_own": F.lit(True),
                "_base": F.lit(0).cast("long"),
                "_start": F.min(order[0]).over(whole),
                "_series_rows": F.count("*").over(whole),
            }
        )
    r = rows.withColumn("_part", F.date_trunc(unit, order[0]).cast("timestamp_ntz"))
    by_chunk = Window.partitionBy(key).orderBy("_part")
    parts = (
        r.groupBy(key, "_part")
        .agg(F.count("*").alias("_n"), F.min(order[0]).alias("_first"))
        .select(
            key,
            "_part",
            F.row_number().over(by_chunk).alias("_pi"),
            F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long").alias("_before"),
            F.min("_first").over(Window.partitionBy(key)).alias("_start"),
            F.sum("_n").over(Window.partitionBy(key)).cast("long").alias("_series_rows"),
        )
    )
    if halo == 0:
        framed = r.withColumn("_own", F.lit(True))
        return framed.join(parts.select(key, "_part", "_before", "_start", "_series_rows"), [key, "_part"]).withColumnRenamed(
            "_before", "_base"
        )
    latest_first = [F.desc(c) for c in order]
    tails = r.withColumn("_back", F.row_number().over(Window.partitionBy(key, "_part").orderBy(*latest_first)))
    tails = tails.where(F.col("_back") <= halo).drop("_back").join(parts.select(key, "_part", "_pi"), [key, "_part"])
    copies = tails.withColumn("_to", F.explode(F.sequence(F.col("_pi") + 1, F.col("_pi") + halo))).join(
        parts.select(key, F.col("_pi").alias("_to"), F.col("_part").alias("_to_part")), [key, "_to"]
    )
    nearest = Window.partitionBy(key, "_to_part").orderBy(*latest_first)
    halo_rows = (
        copies.withColumn("_rank", F.row_number().over(nearest))
        .where(F.col("_rank") <= halo)
        .select(*rows.columns, F.col("_to_part").alias("_part"), F.lit(False).alias("_own"))
    )
    framed = r.withColumn("_own", F.lit(True)).unionByName(halo_rows)
    return framed.join(parts.select(key, "_part", "_before", "_start", "_series_rows"), [key, "_part"]).withColumn(
        "_base", F.col("_before") - F.least(F.col("_before"), F.lit(halo))
    ).drop("_before")


def frame_window(key: str = KEY, order: tuple[str, ...] = ORDER):
    """The ordered window over one framed partition."""
    return Window.partitionBy(key, "_part").orderBy(*order)


def position(key: str = KEY, order: tuple[str, ...] = ORDER) -> Column:
    """0-based position of a framed row in its series."""
    return F.col("_base") + F.row_number().over(frame_window(key, order)) - 1


def own_rows(framed: DataFrame) -> DataFrame:
    """Drop halo copies and framing columns."""
    return framed.where(F.col("_own")).drop("_part", "_own", "_base", "_start", "_series_rows")


def series_sizes(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Rows per series, as a partial aggregation (one small row per series)."""
    return rows.groupBy(key).agg(F.count("*").alias("_series_rows"))
