"""Chunked series windows give exactly the rows of one window per series."""

from __future__ import annotations

import pytest

from fleetcost.operators import features, history
from fleetcost.operators.series import framed_series, own_rows, position
from fleetcost.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def series_rows(spark, odd_dir):
    return history.dated_series(history.load_cost_history(read_table(spark, odd_dir, "cost_series"))).cache()


def test_features_are_the_same_in_chunks(series_rows):
    whole = features.build_features(series_rows, chunked=False)
    chunked = features.build_features(series_rows, chunked=True)
    assert_same_rows(chunked, whole.toPandas(), rel=1e-9, abs_=1e-9)


def test_sequence_windows_and_baseline_are_the_same_in_chunks(series_rows):
    feats = features.build_features(series_rows, chunked=False).cache()
    assert_same_rows(features.sequence_samples(feats, chunked=True), features.sequence_samples(feats, chunked=False).toPandas())
    assert_same_rows(features.naive_baseline(feats, chunked=True), features.naive_baseline(feats, chunked=False).toPandas())


def test_positions_without_halo(series_rows):
    for chunked in (False, True):
        framed = framed_series(series_rows, halo=0, chunked=chunked)
        numbered = own_rows(framed.withColumn("pos", position()))
        got = sorted((r.subsystem, r.pos, r.row_id) for r in numbered.collect())
        by_series: dict = {}
        for r in sorted(series_rows.collect(), key=lambda r: (r.subsystem, r.event_ts, r.row_id)):
            by_series.setdefault(r.subsystem, []).append(r.row_id)
        expected = sorted((s, i, rid) for s, ids in by_series.items() for i, rid in enumerate(ids))
        assert got == expected


def test_chunk_unit_gets_finer_until_chunks_fit(series_rows):
    from fleetcost.operators.series import chunk_unit

    assert chunk_unit(series_rows, task_rows=10_000_000) == "day"
    # no unit can hold every chunk to one row, so the finest unit is the answer
    assert chunk_unit(series_rows, task_rows=1) == "second"
    finer = features.build_features(series_rows, chunked=True)
    assert finer.count() == series_rows.count()
