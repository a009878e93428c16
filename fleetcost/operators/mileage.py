"""Odometer readings for work orders: latest yearly reading, coverage, and a seeded stand-in."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.operators.joins import bounded_broadcast

_YEAR_COLUMN = re.compile(r"^km_([0-9]{4})$")
FIRST_USABLE_YEAR = 2020
# Stand-in odometer range in km, lower bound inclusive, upper exclusive.
IMPUTED_KM_LOW = 20_000
IMPUTED_KM_HIGH = 250_000


def latest_year_column(distance_driven: DataFrame, first_year: int = FIRST_USABLE_YEAR) -> str | None:
    """The ``km_YYYY`` column with the greatest year >= ``first_year``, chosen from the schema."""
    years = [(int(m.group(1)), c) for c in distance_driven.columns if (m := _YEAR_COLUMN.match(c))]
    years = [(y, c) for y, c in years if y >= first_year]
    return max(years)[1] if years else None


def latest_mileage(orders: DataFrame, distance_driven: DataFrame) -> DataFrame:
    """Left-join each order to its bus's reading in the latest year column.

    One year serves every bus, even where its value is null. Units are
    compared exactly; a bus listed twice gives its orders two rows. Without
    any usable year column every order keeps one row with a null mileage.
    The distance table has one row per bus, so it is broadcast within the
    checked bound and shuffled beyond it.
    """
    year_col = latest_year_column(distance_driven)
    if year_col is None:
        return orders.withColumn("mileage_km", F.lit(None).cast("double"))
    readings = distance_driven.select(
        F.col("unit_number").alias("_unit"), F.col(year_col).cast("double").alias("mileage_km")
    )
    readings = bounded_broadcast(readings)
    return orders.join(readings, orders["unit_number"] == readings["_unit"], "left").drop("_unit")


def mileage_coverage(current: DataFrame, distance_driven: DataFrame) -> DataFrame:
    """Buses whose current orders would get no mileage: not listed, or no reading in the year column."""
    year_col = latest_year_column(distance_driven)
    units = current.where(F.col("unit_number").isNotNull()).groupBy("unit_number").agg(F.count("*").alias("orders"))
    reading = F.col(year_col).isNotNull() if year_col else F.lit(False)
    listed = distance_driven.groupBy("unit_number").agg(F.max(reading).alias("has_reading"))
    joined = units.join(listed, "unit_number", "left")
    reason = F.when(F.col("has_reading").isNull(), "no_unit").when(~F.col("has_reading"), "no_reading")
    return joined.select("unit_number", reason.alias("reason"), "orders").where(F.col("reason").isNotNull())


def impute_mileage(orders: DataFrame, seed: int = 42, key: str = "work_order_id") -> DataFrame:
    """A stand-in whole-number mileage in [20000, 250000) per order.

    The value is a 64-bit hash of the seed and the order id folded into the
    range, so it depends only on those two and is identical across reruns and
    partitionings.
    """
    width = IMPUTED_KM_HIGH - IMPUTED_KM_LOW
    value = F.lit(IMPUTED_KM_LOW) + F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(key)), F.lit(width))
    return orders.withColumns({"mileage_km": value.cast("double"), "mileage_imputed": F.lit(True)})
