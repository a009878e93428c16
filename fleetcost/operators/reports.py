"""Cost reports over current work orders and the prepared table.

Every report is a grouped aggregation with a partial step per task, so the
shuffle carries one partial row per group and task whatever the skew of the
grouping key; a subsystem holding a third of all orders costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.columns import age_group, month_start, zero_if_missing
from fleetcost.operators.labels import KeywordRules, apply_keyword_rules
from fleetcost.operators.work_orders import (
    ORDER_KEY,
    RAW_COSTS,
    VERSION_TS,
    current_versions,
    distinct_versions,
    split_costs,
)



def _pm():
    return F.col("pm_labour_cost") + F.col("pm_parts_cost")


def _cm():
    return F.col("cm_labour_cost") + F.col("cm_parts_cost")


def labelled_current_costs(work_orders: DataFrame, keyword_rules: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Current orders with their keyword label and cost split."""
    current = current_versions(work_orders, ["job_description", "job_reason", *RAW_COSTS, *(extra or [])])
    return split_costs(apply_keyword_rules(current, KeywordRules(keyword_rules)))


def subsystem_cost_split(work_orders: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """What each subsystem cost, preventive against corrective; unlabelled orders form one group."""
    costs = labelled_current_costs(work_orders, keyword_rules)
    return (
        costs.groupBy("subsystem")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_corrective").alias("corrective_orders"),
            F.sum(_pm()).alias("pm_cost"),
            F.sum(_cm()).alias("cm_cost"),
        )
        .withColumn("total_cost", F.col("pm_cost") + F.col("cm_cost"))
    )


def system_cost_rollup(work_orders: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Order counts and cost by subsystem, by coarse system, and for the fleet, in one rollup."""
    costs = labelled_current_costs(work_orders, keyword_rules).where(F.col("subsystem").isNotNull())
    rolled = costs.rollup("system", "subsystem").agg(
        F.count("*").alias("orders"),
        F.sum("total_cost").alias("total_cost"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "subsystem").when(F.col("_gid") == 1, "system").otherwise("all")
    return rolled.select(level.alias("level"), "system", "subsystem", "orders", "total_cost")


def monthly_cost_history(work_orders: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Monthly preventive/corrective cost per subsystem, the shape forecasts read as history."""
    costs = labelled_current_costs(work_orders, keyword_rules, ["job_open_date"]).where(
        F.col("job_open_date").isNotNull() & F.col("subsystem").isNotNull()
    )
    return monthly_totals(costs)


def monthly_totals(costs: DataFrame) -> DataFrame:
    """Sum the cost parts of labelled, split orders per (subsystem, month of job_open_date)."""
    return (
        costs.groupBy("subsystem", month_start("job_open_date").alias("month_start"))
        .agg(
            F.sum("pm_labour_cost").alias("pm_labour_cost"),
            F.sum("pm_parts_cost").alias("pm_parts_cost"),
            F.sum("cm_labour_cost").alias("cm_labour_cost"),
            F.sum("cm_parts_cost").alias("cm_parts_cost"),
            F.count("*").alias("orders"),
        )
        .withColumn(
            "total_cost",
            F.col("pm_labour_cost") + F.col("pm_parts_cost") + F.col("cm_labour_cost") + F.col("cm_parts_cost"),
        )
        .select("subsystem", "month_start", "pm_labour_cost", "pm_parts_cost", "cm_labour_cost", "cm_parts_cost", "total_cost", "orders")
    )


def top_units_by_cost(work_orders: DataFrame, top: int = 10) -> DataFrame:
    """For each calendar year, the ``top`` buses by maintenance cost.

    Buses are first summed per (year, unit), so the ranking window sees one
    row per bus and year, never raw orders.
    """
    current = current_versions(work_orders, ["unit_number", "job_open_date", "job_reason", *RAW_COSTS])
    costs = split_costs(current.where(F.col("job_open_date").isNotNull() & F.col("unit_number").isNotNull()))
    per_unit = costs.groupBy(F.year("job_open_date").alias("year"), "unit_number").agg(
        F.count("*").alias("orders"), F.sum("total_cost").alias("total_cost"), F.sum(_cm()).alias("cm_cost")
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_cost"), F.asc("unit_number")))
    return per_unit.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "year", "rank", "unit_number", "orders", "total_cost", "cm_cost"
    )


def approx_cost_quantiles(work_orders: DataFrame, keyword_rules: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order cost per subsystem from a mergeable sketch.

    ``percentile_approx`` keeps a bounded quantile summary per group and task
    and merges summaries, with rank error at most 1/accuracy of the group.
    """
    costs = labelled_current_costs(work_orders, keyword_rules)
    q = F.percentile_approx("total_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        costs.groupBy("subsystem")
        .agg(F.count("*").alias("orders"), q.alias("_q"))
        .select(
            "subsystem",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_units(work_orders: DataFrame, keyword_rules: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct buses per subsystem from a HyperLogLog++ sketch, plus exact order counts.

    With relative standard deviation 0.005 the 2% bound is four deviations wide.
    """
    current = current_versions(work_orders, ["job_description", "unit_number"])
    labelled = apply_keyword_rules(current, KeywordRules(keyword_rules))
    return labelled.groupBy("subsystem").agg(
        F.count("*").alias("orders"), F.approx_count_distinct("unit_number", rsd).alias("units")
    )


def pm_cm_distribution(prepared: DataFrame) -> DataFrame:
    """Prepared rows with preventive cost, with corrective cost, and their shares of all rows."""
    counts = prepared.agg(
        F.count_if(_pm() > 0).alias("pm_records"),
        F.count_if(_cm() > 0).alias("cm_records"),
        F.count("*").alias("total_records"),
    )
    def pct(c):
        return F.try_divide(F.col(c) * 100.0, F.col("total_records"))

    return counts.select(
        "pm_records", pct("pm_records").alias("pm_pct"), "cm_records", pct("cm_records").alias("cm_pct"), "total_records"
    )


def distinct_subsystems(prepared: DataFrame) -> DataFrame:
    """Distinct non-null subsystems in code-point order, as training visits them, with their rows.

    Positions come from a window over the aggregated rows, one per
    subsystem, never over work orders.
    """
    per = prepared.where(F.col("subsystem").isNotNull()).groupBy("subsystem").agg(F.count("*").alias("rows"))
    position = F.row_number().over(Window.orderBy("subsystem")).cast("int")
    return per.select("subsystem", position.alias("position"), "rows")


QUARANTINE_REASONS = ("no_date", "non_finite_cost", "no_subsystem")


def quarantine_reasons(work_orders: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Every distinct version with the first problem that keeps it out of training, or null."""
    versions = distinct_versions(
        work_orders.select(ORDER_KEY, VERSION_TS, "job_open_date", "job_description", *RAW_COSTS)
    )
    labelled = apply_keyword_rules(versions, KeywordRules(keyword_rules))
    non_finite = None
    for c in RAW_COSTS:
        bad = F.coalesce(F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf"))), F.lit(False))
        non_finite = bad if non_finite is None else non_finite | bad
    reason = (
        F.when(F.col("job_open_date").isNull(), "no_date")
        .when(non_finite, "non_finite_cost")
        .when(F.col("subsystem").isNull(), "no_subsystem")
    )
    return labelled.withColumn("reason", reason)


def cost_by_age_group(history: DataFrame) -> DataFrame:
    """Records, total and mean cost, and corrective share per bus age band."""
    cm = zero_if_missing("cm_labour_cost") + zero_if_missing("cm_parts_cost")
    per = history.groupBy(age_group("age_months").alias("age_group")).agg(
        F.count("*").alias("records"),
        F.sum("total_cost").alias("total_cost"),
        F.avg("total_cost").alias("avg_total_cost"),
        F.sum(cm).alias("_cm"),
    )
    share = F.when(F.col("total_cost") == 0, F.lit(None).cast("double")).otherwise(F.col("_cm") / F.col("total_cost"))
    return per.select("age_group", "records", "total_cost", "avg_total_cost", share.alias("cm_share"))


__all__ = [
    "approx_cost_quantiles",
    "approx_distinct_units",
    "cost_by_age_group",
    "distinct_subsystems",
    "monthly_cost_history",
    "monthly_totals",
    "pm_cm_distribution",
    "quarantine_reasons",
    "subsystem_cost_split",
    "system_cost_rollup",
    "top_units_by_cost",
]
