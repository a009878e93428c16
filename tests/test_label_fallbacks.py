"""Labelling and preparation when the usual inputs are missing or useless."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcost.operators.labels import label_subsystems
from fleetcost.operators.prepare import prepare_work_orders
from fleetcost.sources.tables import KEYWORD_RULES, SUBSYSTEM_LOOKUP, read_table


@pytest.fixture(scope="module")
def orders(spark, small_dir):
    return read_table(spark, small_dir, "work_orders")


def _rules(spark, rows):
    # made-up mapping sheet rows
    return spark.createDataFrame(rows, KEYWORD_RULES)


def test_lookup_labels_every_row_when_rules_match_nothing(spark, small_dir, orders):
    rules = _rules(spark, [(1, "no such component anywhere", "Nowhere", "None"), (2, None, "Other", None), (3, "   ", "Blank", None)])
    lookup = read_table(spark, small_dir, "subsystem_lookup")
    labelled = label_subsystems(orders, rules, lookup)
    sources = {r.source for r in labelled.select("source").distinct().collect()}
    assert sources == {"lookup"}
    versions = orders.dropDuplicates(["work_order_id", "updated_at"])
    assert labelled.count() >= versions.count()
    assert labelled.where(F.col("subsystem").isNotNull()).count() > 0


def test_labelling_fails_when_no_source_labels_a_row(spark, orders):
    rules = _rules(spark, [(1, "no such component anywhere", "Nowhere", "None")])
    lookup = spark.createDataFrame([("000-000-00", "Unused", None)], SUBSYSTEM_LOOKUP)  # made-up code no order uses
    with pytest.raises(ValueError):
        label_subsystems(orders, rules, lookup)


def test_prepared_table_names_missing_columns(spark, small_dir, orders):
    t = {n: read_table(spark, small_dir, n) for n in ("keyword_rules", "subsystem_lookup", "distance_driven")}
    with pytest.raises(ValueError, match="job_reason.*other_cost|other_cost.*job_reason"):
        prepare_work_orders(orders.drop("job_reason", "other_cost"), t["keyword_rules"], t["subsystem_lookup"], t["distance_driven"])


def test_prepared_table_imputes_mileage_without_year_columns(spark, small_dir, orders):
    t = {n: read_table(spark, small_dir, n) for n in ("keyword_rules", "subsystem_lookup", "distance_driven")}
    no_years = t["distance_driven"].select("unit_number")
    prepared = prepare_work_orders(orders, t["keyword_rules"], t["subsystem_lookup"], no_years)
    stats = prepared.agg(F.count("*"), F.count("mileage_km"), F.min("mileage_km"), F.max("mileage_km")).first()
    assert stats[0] == stats[1] and stats[2] >= 20_000 and stats[3] < 250_000
    assert prepared.count() == orders.select("work_order_id").distinct().count()
