"""Approximate reports within their stated error, and the seeded stand-in mileage."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetcost.operators import mileage, reports
from fleetcost.operators.labels import KeywordRules, apply_keyword_rules
from fleetcost.operators.work_orders import current_versions
from fleetcost.sources.tables import read_table


@pytest.fixture(params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return read_table(spark, d, "work_orders"), read_table(spark, d, "keyword_rules")


def test_quantiles_within_rank_error(tables):
    orders, rules = tables
    approx = {r.subsystem: r for r in reports.approx_cost_quantiles(orders, rules).collect()}
    costs = reports.labelled_current_costs(orders, rules).select("subsystem", "total_cost").collect()
    by_group: dict = {}
    for r in costs:
        by_group.setdefault(r.subsystem, []).append(r.total_cost)
    for name, values in by_group.items():
        values.sort()
        n = len(values)
        row = approx[name]
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (name, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_units_within_two_percent(tables):
    orders, rules = tables
    approx = {r.subsystem: r for r in reports.approx_distinct_units(orders, rules).collect()}
    current = apply_keyword_rules(current_versions(orders, ["job_description", "unit_number"]), KeywordRules(rules))
    exact = current.groupBy("subsystem").agg(F.count("*").alias("orders"), F.count_distinct("unit_number").alias("units"))
    for r in exact.collect():
        got = approx[r.subsystem]
        assert got.orders == r.orders
        assert math.floor(r.units * 0.98) <= got.units <= math.ceil(r.units * 1.02)


def test_imputed_mileage_is_seeded_ranged_and_spread(spark, small_dir):
    orders = current_versions(read_table(spark, small_dir, "work_orders"), [])
    a = mileage.impute_mileage(orders, seed=7)
    b = mileage.impute_mileage(orders.repartition(5, "work_order_id"), seed=7)
    c = mileage.impute_mileage(orders, seed=8)
    assert a.exceptAll(b).count() == 0
    assert a.join(c, "work_order_id").where(a.mileage_km != c.mileage_km).count() > 0
    stats = a.agg(F.min("mileage_km"), F.max("mileage_km"), F.count_if(F.col("mileage_km") != F.floor("mileage_km"))).first()
    assert stats[0] >= 20_000 and stats[1] < 250_000 and stats[2] == 0
    deciles = a.select(F.floor((F.col("mileage_km") - 20_000) / 23_000).alias("d")).groupBy("d").count().collect()
    assert len(deciles) == 10 and min(r["count"] for r in deciles) > 0.5 * a.count() / 10
