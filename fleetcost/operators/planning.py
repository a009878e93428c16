"""Reports for planning ahead: time between repairs and next year's budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.operators.labels import KeywordRules, apply_keyword_rules
from fleetcost.operators.work_orders import current_versions
from fleetcost.sources.snapshots import cut_lineage

#: Months of history that a budget is based on, and months that it covers.
BUDGET_HISTORY, BUDGET_MONTHS = 36, 12
#: A month counts with at most this many times its subsystem's mean month, so one spike does not set a year's budget.
SPIKE = 2.0
#: Bounds of the ratio between last year's monthly orders and those of the whole budget history.
GROWTH = (0.8, 1.25)


def repair_days(work_orders: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """The distinct days on which each bus had work on each subsystem."""
    current = current_versions(work_orders, ["unit_number", "job_open_date", "job_description"])
    dated = current.where(F.col("unit_number").isNotNull() & F.col("job_open_date").isNotNull())
    labelled = apply_keyword_rules(dated, KeywordRules(keyword_rules)).where(F.col("subsystem").isNotNull())
    return labelled.select("subsystem", "unit_number", F.to_date("job_open_date").alias("day")).distinct()


def time_to_next_repair(days: DataFrame) -> DataFrame:
    """Share of buses that run longer than so many days until a subsystem needs work again.

    Each of the ``repair_days`` starts a wait that ends on the bus's next one for the
    subsystem. The last wait is still open on the latest day of all, and counts
    as at risk up to then (the Kaplan-Meier estimate). One row per subsystem
    and length at which a wait ended. Windows see distinct days of one bus, or
    distinct lengths of one subsystem, so the number of orders does not matter.
    """
    days = cut_lineage(days)
    latest = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    following = F.lead("day").over(Window.partitionBy("subsystem", "unit_number").orderBy("day"))
    waits = days.withColumn("next", following).select(
        "subsystem", F.date_diff(F.coalesce("next", latest), "day").alias("days"), F.col("next").isNotNull().alias("ended")
    )
    lengths = waits.groupBy("subsystem", "days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("repairs"))
    at_least = Window.partitionBy("subsystem").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.partitionBy("subsystem").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ended = lengths.withColumn("at_risk", F.sum("waits").over(at_least)).where("repairs > 0")
    survival = F.product(1 - F.col("repairs") / F.col("at_risk")).over(up_to)
    return ended.select("subsystem", "days", "at_risk", "repairs", survival.alias("survival"))


def _month_number(c: str):
    return F.year(c) * 12 + F.month(c) - 1


def fleet_budget(monthly: DataFrame) -> DataFrame:
    """Forecast cost of each subsystem for the 12 months after the last one, and for the last 12 as a check.

    ``monthly`` has ``subsystem``, ``month_start``, ``total_cost`` and ``orders``.
    A forecast is the subsystem's mean month of the three years before, with
    spikes cut to ``SPIKE`` times that mean, times the growth of the fleet's
    monthly orders carried on to the month in question. The last 12 months are forecast from
    earlier months only. Months without orders cost 0, months whose cost is not
    finite are left out of the mean, and a subsystem without earlier months is
    forecast to cost 0.
    """
    months = cut_lineage(monthly.select("subsystem", _month_number("month_start").alias("month"), "total_cost", "orders"))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    if last is None:
        first = last = 0
    cuts = F.array(F.lit(last - BUDGET_MONTHS), F.lit(last))
    span = F.greatest(F.lit(1), F.least(F.lit(BUDGET_HISTORY), F.col("cut") - first + 1))
    known = (
        months.withColumn("cut", F.explode(cuts)).withColumn("span", span)
        .where((F.col("month") <= F.col("cut")) & (F.col("month") > F.col("cut") - F.col("span")))
        .withColumn("cost", F.when(F.abs("total_cost") < float("inf"), F.col("total_cost")))
    )
    series = Window.partitionBy("subsystem", "cut")
    usable = F.greatest(F.lit(1), F.col("span") - F.count_if(F.col("cost").isNull()).over(series))
    shares = known.withColumn("usable", usable).withColumn("share", F.col("cost") / F.col("usable"))
    mean = F.greatest(F.lit(0.0), F.sum("share").over(series))
    # A month's share of the mean is at most SPIKE means over the number of months.
    shares = shares.withColumn("most", SPIKE * mean / F.col("usable"))
    capped = shares.where(F.col("share").isNotNull()).withColumn("share", F.least("share", "most"))
    levels = capped.groupBy("subsystem", "cut").agg(F.greatest(F.lit(0.0), F.sum("share")).alias("level"))
    lately = F.sum(F.when(F.col("month") > F.col("cut") - BUDGET_MONTHS, F.col("orders")).otherwise(0)) / BUDGET_MONTHS
    ratio = F.greatest(F.lit(GROWTH[0]), F.least(F.lit(GROWTH[1]), lately / (F.sum("orders") / BUDGET_HISTORY)))
    growth = known.groupBy("cut").agg(F.when(F.first("span") == BUDGET_HISTORY, ratio).otherwise(1.0).alias("growth"))

    grid = months.select("subsystem").distinct().withColumn("cut", F.explode(cuts))
    grid = grid.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(BUDGET_MONTHS)))).withColumn("month", F.col("cut") + F.col("ahead"))
    joined = grid.join(levels, ["subsystem", "cut"], "left").join(growth, "cut", "left").join(months, ["subsystem", "month"], "left")
    # The two means are (history - 12) / 2 months apart; the month forecast lies this many such steps after the middle of the history.
    steps = ((BUDGET_HISTORY - 1) / 2 + F.col("ahead")) / ((BUDGET_HISTORY - BUDGET_MONTHS) / 2)
    held_out = F.col("cut") < last
    start = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return joined.select(
        "subsystem",
        start.cast("timestamp_ntz").alias("month_start"),
        held_out.alias("held_out"),
        F.coalesce(F.col("level") * F.pow("growth", steps), F.lit(0.0)).alias("forecast_cost"),
        F.when(held_out, F.coalesce("total_cost", F.lit(0.0))).alias("actual_cost"),
    )
