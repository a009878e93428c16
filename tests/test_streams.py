"""Streaming jobs: exports arrive in batches, the job stops and restarts, results equal one batch pass."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fleetcost.operators.reports import monthly_cost_history
from fleetcost.operators.work_orders import current_work_orders
from fleetcost.plans import streams
from fleetcost.sources.snapshots import has_version, publish, read_current, table_folder, version_name
from fleetcost.sources.tables import read_table
from fleetcost.streaming import work_orders as order_stream
from tests.oracle import assert_same_rows


def _land(table_path: str, out_dir: str, order_by: str, parts: int, start: int, stop: int, stem: str) -> None:
    """Write slices start..stop-1 of the table, sorted by ``order_by``, as separate export files."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    size = -(-table.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), f"{out_dir}/{stem}-{i:03d}.parquet")


@pytest.mark.parametrize("split_at", [2, 4])
def test_current_orders_stream_survives_restart(spark, odd_dir, scratch_dir, split_at):
    source = f"{odd_dir}/work_orders.parquet"
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    import os

    os.makedirs(landing)
    _land(source, landing, "updated_at", 6, 0, split_at, "orders")
    order_stream.ingest_work_orders_stream(spark, landing, files_per_batch=1, folder=state)
    _land(source, landing, "updated_at", 6, split_at, 6, "orders")
    streamed = order_stream.ingest_work_orders_stream(spark, landing, files_per_batch=1, folder=state)
    expected = current_work_orders(read_table(spark, odd_dir, "work_orders")).drop("versions")
    assert_same_rows(streamed, expected.toPandas())
    replayed = order_stream.ingest_work_orders_stream(spark, landing, files_per_batch=1, folder=state)
    assert_same_rows(replayed, expected.toPandas())


def test_monthly_costs_stream_matches_batch(spark, odd_dir, scratch_dir):
    import os

    source = f"{odd_dir}/work_orders.parquet"
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    os.makedirs(landing)
    rules = read_table(spark, odd_dir, "keyword_rules")
    _land(source, landing, "updated_at", 5, 0, 3, "orders")
    order_stream.stream_monthly_costs(spark, landing, rules, files_per_batch=2, folder=state)
    _land(source, landing, "updated_at", 5, 3, 5, "orders")
    streamed = order_stream.stream_monthly_costs(spark, landing, rules, files_per_batch=2, folder=state)
    expected = monthly_cost_history(read_table(spark, odd_dir, "work_orders"), rules).toPandas()
    assert_same_rows(streamed, expected, rel=1e-9, abs_=1e-6)
    replayed = order_stream.stream_monthly_costs(spark, landing, rules, files_per_batch=2, folder=state)
    assert_same_rows(replayed, expected, rel=1e-9, abs_=1e-6)


def test_a_corrected_infinite_cost_leaves_its_month(spark, scratch_dir):
    # made-up exports: an order whose first version has an infinite cost and another month, and one beside it
    import os

    from fleetcost.sources.tables import WORK_ORDERS

    rules = spark.createDataFrame([(1, "brake", "Brakes", "Chassis")], "rule_order int, keyword string, subsystem string, system string")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    os.makedirs(landing)

    def export(name, rows):
        typed = spark.createDataFrame(rows, "work_order_id long, opened string, labor_cost double, exported string")
        columns = {"job_open_date": "CAST(opened AS timestamp_ntz)", "updated_at": "CAST(exported AS timestamp_ntz)", "job_description": "'brake'"}
        known = {"work_order_id", "labor_cost"}
        selected = typed.selectExpr(*[f if f in known else f"CAST({columns.get(f, 'NULL')} AS {WORK_ORDERS[f].dataType.simpleString()}) AS {f}" for f in WORK_ORDERS.fieldNames()])
        selected.coalesce(1).write.parquet(f"{landing}/{name}")
        return selected

    first = export("a", [(1, "2024-01-05", float("inf"), "2024-02-01"), (2, "2024-01-09", 9.0, "2024-02-01"), (3, "2024-03-09", 1.0, "2024-02-01")])
    order_stream.stream_monthly_costs(spark, f"{landing}/*", rules, folder=state)
    second = export("b", [(1, "2024-01-05", 10.0, "2024-02-02"), (3, "2024-04-09", 2.0, "2024-02-02")])
    streamed = order_stream.stream_monthly_costs(spark, f"{landing}/*", rules, folder=state)
    assert_same_rows(streamed, monthly_cost_history(first.union(second), rules).toPandas())
    assert sorted(r["total_cost"] for r in streamed.collect()) == [2.0, 19.0]


def test_upserting_batches_in_any_order_equals_one_pass(spark, odd_dir):
    from pyspark.sql import functions as F

    from fleetcost.operators.work_orders import current_versions, upsert_current

    orders = read_table(spark, odd_dir, "work_orders")
    batches = [orders.where(F.pmod(F.xxhash64("updated_at", "labor_cost"), F.lit(3)) == k) for k in (2, 0, 1)]
    table = current_versions(batches[0])
    for batch in batches[1:]:
        table = upsert_current(table, batch)
    expected = current_versions(orders).toPandas()
    assert_same_rows(table.select(*expected.columns), expected)


def test_streams_read_tables_of_many_files(spark, odd_dir, scratch_dir):
    """A table stored as a folder of part files gives the same result as one file."""
    for table in ("work_orders", "forecast_requests", "keyword_rules"):
        read_table(spark, odd_dir, table).repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    orders = current_work_orders(read_table(spark, odd_dir, "work_orders")).drop("versions")
    assert_same_rows(streams.ingest_work_orders_stream(spark, scratch_dir), orders.toPandas())
    assert streams.stream_monthly_costs(spark, scratch_dir).count() == streams.stream_monthly_costs(spark, odd_dir).count() > 0
    assert streams.stream_request_validation(spark, scratch_dir).count() == read_table(spark, odd_dir, "forecast_requests").count()


def test_a_half_written_version_does_not_stop_the_next_attempt(spark, scratch_dir):
    rows = spark.range(3)
    publish(rows, "monthly", scratch_dir, sequence=0)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table_folder(spark, 'monthly', scratch_dir)}/version={version_name(1)}")
    assert not has_version(spark, "monthly", 1, scratch_dir)
    publish(spark.range(5), "monthly", scratch_dir, sequence=1)
    assert has_version(spark, "monthly", 1, scratch_dir) and read_current(spark, "monthly", scratch_dir).count() == 5
