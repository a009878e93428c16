"""The prepared work-order table that training and forecasts read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import whole_days
from fleetcost.operators.labels import KeywordRules, apply_keyword_rules, lookup_join
from fleetcost.operators.mileage import impute_mileage, latest_mileage, latest_year_column
from fleetcost.operators.work_orders import COST_PARTS, current_versions, require_columns, split_costs
from fleetcost.sources.snapshots import cut_lineage

DAYS_PER_MONTH = 30.44

PREPARED_COLUMNS = [
    "work_order_id",
    "unit_number",
    "job_code",
    "event_ts",
    "job_description",
    "job_reason",
    "subsystem",
    "system",
    "is_corrective",
    *COST_PARTS,
    "total_cost",
    "mileage_km",
    "age_months",
]


def prepare_work_orders(
    work_orders: DataFrame,
    keyword_rules: DataFrame,
    subsystem_lookup: DataFrame,
    distance_driven: DataFrame,
    mileage_seed: int = 42,
) -> DataFrame:
    """Current versions, subsystem labels, cost split, event date, mileage and age.

    Labels come from keyword rules, or from the job-code lookup for the whole
    table when the rules label nothing. Mileage is the bus's latest yearly
    reading; without any usable year column it is a seeded stand-in per order. Age is the whole days since the earliest event date of the table,
    divided by 30.44 and floored; it measures time since the data began.

    The labelled, split and mileage-joined table is computed once and
    checkpointed; whether any row got a keyword label and the earliest event
    date are then read from the checkpoint in one small aggregation, so the
    heavy pass never runs twice and no row is paired with a global value
    through a join. Only the rare fallback to the lookup computes a second
    table. Rows without a subsystem stay.
    """
    require_columns(work_orders)
    current = current_versions(work_orders)

    def staged(labelled: DataFrame) -> DataFrame:
        split = split_costs(labelled).withColumn("event_ts", F.col("job_open_date"))
        columns = [c for c in PREPARED_COLUMNS if c != "age_months"]
        if latest_year_column(distance_driven) is None:
            with_km = impute_mileage(split, seed=mileage_seed)
        else:
            with_km = latest_mileage(split, distance_driven)
        return cut_lineage(with_km.select(*columns))

    def facts(table: DataFrame):
        return table.agg(F.bool_or(F.col("subsystem").isNotNull()).alias("labelled"), F.min("event_ts").alias("first_ts")).first()

    table = staged(apply_keyword_rules(current, KeywordRules(keyword_rules)).drop("rule_order"))
    found = facts(table)
    if not found.labelled:
        table = staged(lookup_join(current, subsystem_lookup))
        found = facts(table)
        if not found.labelled:
            raise ValueError("no work order got a subsystem from keyword rules or the job-code lookup")
    if found.first_ts is None:
        age = F.lit(None).cast("int")
    else:
        start = F.lit(found.first_ts.isoformat(sep=" ")).cast("timestamp_ntz")
        age = F.floor(whole_days(start, F.col("event_ts")) / DAYS_PER_MONTH).cast("int")
    return table.withColumn("age_months", age).select(*PREPARED_COLUMNS)
