"""Jobs over the work-order exports and the mapping sheets.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it, except the few
small probes a job documents (the rule sheet is compiled into the plan, the
label source is chosen once per table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost import STORAGE_LAYOUT
from fleetcost.operators import labels, mileage, planning, reports, work_orders
from fleetcost.operators.prepare import prepare_work_orders as prepare
from fleetcost.sources.snapshots import publish, read_current
from fleetcost.sources.tables import Tables, inputs_version

PREPARED_TABLE = "prepared_work_orders"
PREPARED_INPUTS = ["work_orders", "keyword_rules", "subsystem_lookup", "distance_driven"]
CLEAN_TABLE = "clean_work_orders"
QUARANTINE_TABLE = "quarantined_work_orders"


def current_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per work order (its newest export) with its number of versions."""
    return work_orders.current_work_orders(Tables(spark, data_dir).work_orders)


def cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preventive/corrective labour and parts of every work-order version, with its total."""
    return work_orders.cost_split(Tables(spark, data_dir).work_orders)


def keyword_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsystem of every work-order version by the first matching keyword rule."""
    t = Tables(spark, data_dir)
    return labels.keyword_classify(t.work_orders, t.keyword_rules)


def lookup_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsystem of every work-order version by job-code lookup (duplicated codes multiply rows)."""
    t = Tables(spark, data_dir)
    return labels.lookup_classify(t.work_orders, t.subsystem_lookup)


def label_subsystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelling source for the whole table: keyword rules, else job-code lookup."""
    t = Tables(spark, data_dir)
    return labels.label_subsystems(t.work_orders, t.keyword_rules, t.subsystem_lookup)


def keyword_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders matched and labelled by each keyword rule; rules shadowed by earlier rules."""
    t = Tables(spark, data_dir)
    return labels.keyword_rule_coverage(t.work_orders, t.keyword_rules)


def unmatched_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent descriptions no keyword rule matches."""
    t = Tables(spark, data_dir)
    return labels.unmatched_descriptions(t.work_orders, t.keyword_rules)


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job codes listed more than once in the lookup and the orders they would multiply."""
    t = Tables(spark, data_dir)
    return labels.lookup_conflicts(t.subsystem_lookup, t.work_orders)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword labels against job-code lookup labels on current orders."""
    t = Tables(spark, data_dir)
    return labels.label_agreement(t.work_orders, t.keyword_rules, t.subsystem_lookup)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subsystem names whose public ids collide."""
    t = Tables(spark, data_dir)
    return labels.slug_collisions(t.keyword_rules, t.subsystem_lookup, t.cost_series)


def latest_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order with its bus's reading in the latest yearly odometer column."""
    t = Tables(spark, data_dir)
    current = work_orders.current_versions(t.work_orders, ["unit_number"])
    return mileage.latest_mileage(current, t.distance_driven).select("work_order_id", "unit_number", "mileage_km")


def mileage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buses whose current orders would get no mileage, and why."""
    t = Tables(spark, data_dir)
    current = work_orders.current_versions(t.work_orders, ["unit_number"])
    return mileage.mileage_coverage(current, t.distance_driven)


def impute_mileage(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded stand-in mileage for every current order, for data without odometer readings."""
    t = Tables(spark, data_dir)
    current = work_orders.current_versions(t.work_orders, [])
    return mileage.impute_mileage(current, seed).select("work_order_id", "mileage_km", "mileage_imputed")


def work_order_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, NaN, negatives and distinct values of every work-order column."""
    return work_orders.work_order_quality(Tables(spark, data_dir).work_orders)


def work_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders exported in several versions and their cost change from first to last."""
    return work_orders.work_order_revisions(Tables(spark, data_dir).work_orders)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export delay after the job opened, in bands, to size watermarks."""
    return work_orders.late_arrival_profile(Tables(spark, data_dir).work_orders)


def quarantine_work_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split work-order versions into a clean table and a quarantine table with reasons.

    Both tables are published under the working folder; the quarantined rows
    are returned.
    """
    t = Tables(spark, data_dir)
    reasons = reports.quarantine_reasons(t.work_orders, t.keyword_rules)
    versions = work_orders.distinct_versions(t.work_orders)
    flagged = versions.join(reasons.select("work_order_id", "updated_at", "reason"), ["work_order_id", "updated_at"])
    publish(flagged.where(F.col("reason").isNull()).drop("reason"), CLEAN_TABLE, root)
    quarantined = publish(
        flagged.where(F.col("reason").isNotNull()).select("work_order_id", "updated_at", "reason"), QUARANTINE_TABLE, root
    )
    return quarantined


def _prepared_name(spark: SparkSession, data_dir: str) -> str:
    return f"{PREPARED_TABLE}-layout{STORAGE_LAYOUT}-{inputs_version(spark, data_dir, PREPARED_INPUTS)}"


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared work-order table: the written one while its input files are unchanged, else a new one."""
    written = read_current(spark, _prepared_name(spark, data_dir))
    return prepare_work_orders(spark, data_dir) if written is None else written


def prepare_work_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the prepared table and publish it as the current version for training, forecasts and reports."""
    t = Tables(spark, data_dir)
    table = prepare(t.work_orders, t.keyword_rules, t.subsystem_lookup, t.distance_driven)
    return publish(table, _prepared_name(spark, data_dir), root)


def pm_cm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows carrying preventive and corrective cost, with their shares."""
    return reports.pm_cm_distribution(prepared(spark, data_dir))


def distinct_subsystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subsystems of the prepared table in the order training visits them."""
    return reports.distinct_subsystems(prepared(spark, data_dir))


def subsystem_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each subsystem cost, preventive against corrective, over current orders."""
    t = Tables(spark, data_dir)
    return reports.subsystem_cost_split(t.work_orders, t.keyword_rules)


def system_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cost rolled up from subsystem to system to fleet."""
    t = Tables(spark, data_dir)
    return reports.system_cost_rollup(t.work_orders, t.keyword_rules)


def monthly_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost history per subsystem from current orders."""
    t = Tables(spark, data_dir)
    return reports.monthly_cost_history(t.work_orders, t.keyword_rules)


def top_units_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten costliest buses of each year."""
    return reports.top_units_by_cost(Tables(spark, data_dir).work_orders)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order cost per subsystem."""
    t = Tables(spark, data_dir)
    return reports.approx_cost_quantiles(t.work_orders, t.keyword_rules)


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buses per subsystem."""
    t = Tables(spark, data_dir)
    return reports.approx_distinct_units(t.work_orders, t.keyword_rules)


def time_to_next_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long buses run until the same subsystem needs work again."""
    t = Tables(spark, data_dir)
    return planning.time_to_next_repair(planning.repair_days(t.work_orders, t.keyword_rules))


def forecast_fleet_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost of each subsystem over the next 12 months, with the last 12 forecast as a check."""
    return planning.fleet_budget(monthly_cost_history(spark, data_dir))
