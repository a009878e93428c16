"""Planning reports on hand-worked histories, and the budget's error against a naive forecast."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fleetcost.operators import planning
from fleetcost.plans import work_orders as jobs


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_waits_end_at_the_next_repair_or_stay_open(spark):
    days = [("Brakes", "1", _day(0)), ("Brakes", "1", _day(10)), ("Brakes", "2", _day(5)), ("Brakes", "2", _day(25)), ("Doors", "1", _day(30))]
    got = planning.time_to_next_repair(spark.createDataFrame(days, "subsystem string, unit_number string, day date"))
    # Waits for brakes: 10 and 20 days ended, 20 and 5 days still open on day 30. Doors never came back.
    assert sorted(map(tuple, got.collect())) == [("Brakes", 10, 3, 1, pytest.approx(2 / 3)), ("Brakes", 20, 2, 1, pytest.approx(1 / 3))]


def test_no_days_give_no_rows(spark):
    assert planning.time_to_next_repair(spark.createDataFrame([], "subsystem string, unit_number string, day date")).count() == 0


def _months(costs: dict[str, list[float | None]]) -> list[tuple]:
    return [(name, dt.datetime(2020 + k // 12, k % 12 + 1, 1), cost, 10) for name, line in costs.items() for k, cost in enumerate(line) if cost is not None]


MONTHLY = "subsystem string, month_start timestamp_ntz, total_cost double, orders long"


def test_steady_costs_are_carried_on_and_spikes_are_not(spark):
    spiked = [100.0] * 60
    spiked[40] = 1e6
    costs = {"steady": [100.0] * 60, "spiked": spiked, "new": [None] * 59 + [50.0], "broken": [100.0] * 30 + [math.inf, math.nan] + [100.0] * 28}
    rows = planning.fleet_budget(spark.createDataFrame(_months(costs), MONTHLY)).collect()
    assert len(rows) == 4 * 24 and all(math.isfinite(r.forecast_cost) for r in rows)
    assert {r.month_start for r in rows if r.held_out} == {dt.datetime(2024, m, 1) for m in range(1, 13)}
    assert {r.month_start for r in rows if not r.held_out} == {dt.datetime(2025, m, 1) for m in range(1, 13)}
    for r in rows:
        assert (r.actual_cost is None) == (not r.held_out)
        if r.subsystem in ("steady", "broken"):
            assert r.forecast_cost == pytest.approx(100, rel=0.05)  # the new subsystem's orders count as growth
        if r.subsystem == "new" and r.held_out:
            assert r.forecast_cost == 0 and r.actual_cost == (50 if r.month_start.month == 12 else 0)
        if r.subsystem == "spiked":
            assert r.forecast_cost < 1e6 / 12


def test_held_out_costs_do_not_change_their_forecast(spark):
    def held_out(late: float) -> dict:
        costs = {"a": [float(k % 7) for k in range(48)] + [late] * 12}
        return {r.month_start: r.forecast_cost for r in planning.fleet_budget(spark.createDataFrame(_months(costs), MONTHLY)).collect() if r.held_out}

    assert held_out(5.0) == held_out(1e9)


def test_no_history_gives_no_budget(spark):
    assert planning.fleet_budget(spark.createDataFrame([], MONTHLY)).count() == 0


def test_budget_beats_last_years_mean(spark, medium_dir):
    budget = [r for r in jobs.forecast_fleet_budget(spark, medium_dir).collect() if r.held_out]
    first = min(r.month_start for r in budget)
    before = first.replace(year=first.year - 1)
    naive: dict = {}
    for r in jobs.monthly_cost_history(spark, medium_dir).collect():
        if before <= r.month_start < first:
            naive[r.subsystem] = naive.get(r.subsystem, 0.0) + r.total_cost / 12
    assert sum(abs(r.forecast_cost - r.actual_cost) for r in budget) < sum(abs(naive.get(r.subsystem, 0.0) - r.actual_cost) for r in budget)
    assert sum(r.forecast_cost for r in budget) == pytest.approx(sum(r.actual_cost for r in budget), rel=0.2)
