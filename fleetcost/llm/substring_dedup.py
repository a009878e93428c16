"""Removing byte strings that an earlier document already holds, by refining buckets of text positions.

As in suffix sorting by bucket-pointer refinement, positions are first put in
buckets of short strings, and a bucket is refined by looking at the buckets of
later offsets: two positions start with the same 50 bytes when they are in the
same 25-byte bucket and so are the positions 25 bytes on. Every length reuses
the buckets of the length before. Buckets are named by 64-bit hashes, so names
agree between machines without sorting all positions together.

Whole copied passages are settled first. Every text is cut into segments at
positions that its bytes choose, so copies are cut alike. A segment whose
strings a text with a smaller id also has in one segment is repeated as a
whole, and only the first text with a segment takes it further.

Most of the other positions are in no shared bucket. To find those that are,
each 50-byte string is represented by the smallest of the 25-byte bucket names
inside it; only strings whose representative occurs twice are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.scratch import scratch_table
from fleetcost.llm.words import byte_batches, mix, text_buffer
from fleetcost.sources.snapshots import cut_lineage

LENGTH = 50
_HALF = LENGTH // 2
#: One position in 32 begins a segment.
_SEGMENT_BITS = 5
#: Positions whose buckets are made at a time, few enough for the arrays to stay in a processor's cache.
_STRETCH = 1 << 15
#: Names are compared in so many slices, one after another, and only one slice's shuffle files are on disk.
_SLICES = 4
_BYTES = np.random.default_rng(41).integers(1, 1 << 63, 256, dtype=np.uint64)


def refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Names of finer buckets: positions that share a bucket, and also share the bucket ``offset`` bytes on."""
    later = np.append(buckets[offset:], np.zeros(min(offset, len(buckets)), np.uint64))
    named = buckets * np.uint64(0x9E3779B97F4A7C15) + later * np.uint64(0xC2B2AE3D27D4EB4F)
    return named ^ (named >> np.uint64(29))


def position_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position, the name of the bucket of its next 50 bytes, and that string's representative.

    Each stretch is read with the 49 bytes after it, which is all that its buckets depend on.
    """
    strings, least = np.empty(len(data), np.uint64), np.empty(len(data), np.uint64)
    for lo in range(0, len(data), _STRETCH):
        hi = min(lo + _STRETCH, len(data))
        strings[lo:hi], least[lo:hi] = (found[: hi - lo] for found in _stretch_buckets(data[lo : hi + LENGTH - 1]))
    return strings, least


def _stretch_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half, length = _BYTES[data], 1
    while length < _HALF:
        offset = min(length, _HALF - length)
        half, length = refine(half, offset), length + offset
    least, span = half * np.uint64(0xD6E8FEB86659FD93), 1
    while span < LENGTH - _HALF + 1:
        offset = min(span, LENGTH - _HALF + 1 - span)
        least, span = np.minimum(least, np.append(least[offset:], np.full(min(offset, len(least)), np.uint64(2**64 - 1)))), span + offset
    return refine(half, _HALF), least


def _per_text(measure: Callable, names: list[str], types: list) -> Callable:
    """An Arrow function that gives each text's position buckets to ``measure`` and emits the columns it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in byte_batches(batch.column(1)):
                data, at = text_buffer(batch.column(1).slice(lo, hi - lo))
                strings, least = position_buckets(data)
                found = [measure(batch, lo + k, strings[a : b - LENGTH + 1], least[a : b - LENGTH + 1]) if b - a >= LENGTH else None for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True))]
                rows = np.repeat(np.arange(lo, hi), [len(f[0]) if f else 0 for f in found])
                if len(rows):
                    columns = [np.concatenate(c) for c in zip(*(f for f in found if f), strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    return run


def _segments(batch: pa.RecordBatch, row: int, strings: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first position and length of each segment. The name depends on which strings start in it, in any order."""
    begins = strings >> np.uint64(64 - _SEGMENT_BITS) == 0
    begins[1:] &= strings[1:] != strings[:-1]
    begins[0] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(strings)))
    return mix(np.add.reduceat(mix(strings), starts) + lengths.astype(np.uint64)).view(np.int64), starts, lengths


def _inside(count: int, ranges: pa.StructArray | None) -> np.ndarray:
    """Which of ``count`` positions lie in one of the ranges (``start``, ``length``)."""
    edges = np.zeros(count + 1, np.int64)
    if ranges is not None:
        start, length = (ranges.field(k).to_numpy() for k in range(2))
        np.add.at(edges, start, 1)
        np.subtract.at(edges, start + length, 1)
    return np.cumsum(edges[:-1]) > 0


def _representatives(batch: pa.RecordBatch, row: int, strings: np.ndarray, least: np.ndarray) -> tuple[np.ndarray]:
    return (np.unique(least[~_inside(len(least), batch.column(2)[row].values)]).view(np.int64),)


def _shared_strings(batch: pa.RecordBatch, row: int, strings: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shared = batch.column(3)[row].values.to_numpy().view(np.uint64)
    at = np.flatnonzero(np.isin(least, shared) & ~_inside(len(least), batch.column(2)[row].values))
    return strings[at].view(np.int64), at


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        for lo, hi in byte_batches(batch.column(1)):
            data, at = text_buffer(batch.column(1).slice(lo, hi - lo))
            out = []
            for row, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True), lo):
                repeated = _inside(b - a, batch.column(2)[row].values)
                starts = batch.column(3)[row].values
                if starts is not None:
                    repeated[starts.to_numpy()] = True
                found = np.flatnonzero(repeated)
                change = np.zeros(b - a + 1, np.int32)
                change[found] += 1
                change[found + LENGTH] -= 1
                covered = np.cumsum(change[:-1]) > 0
                spans = int((covered & ~np.append(False, covered[:-1])).sum())
                out.append((b - a, int(covered.sum()), spans, data[a:b][~covered].tobytes()))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True))], names)


def _held_earlier(found: DataFrame, name: str, collected: Column) -> DataFrame:
    """Per ``id``, what ``collected`` gathers over the rows of ``found`` whose ``name`` also occurs under a smaller ``id``."""
    with ExitStack() as until_gathered:
        repeated = []
        for k in range(_SLICES):
            part = found.filter(F.pmod(name, F.lit(_SLICES)) == k)
            ids = part.groupBy(name).agg(F.min("id").alias("low"), F.max("id").alias("high"))
            with scratch_table(ids.filter("low < high").select(name, "low")) as first:
                repeated.append(until_gathered.enter_context(scratch_table(part.join(first, name).filter("low < id").drop(name, "low"))))
        return cut_lineage(reduce(DataFrame.unionByName, repeated).groupBy("id").agg(collected))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the bytes of 50-byte strings that also start in a text with a smaller id.

    Strings are judged on the input, overlaps count, and matches never cross
    texts. Returns ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the remaining UTF-8 bytes. Null counts as empty, and texts under
    50 bytes stay whole.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    number = pa.int64()

    segments = texts.mapInArrow(_per_text(_segments, ["id", "segment", "start", "length"], [number] * 3), "id long, segment long, start long, length long")
    with scratch_table(segments) as found:
        copied = _held_earlier(found, "segment", F.collect_list(F.struct("start", "length")).alias("copied"))
    texts = texts.join(copied, "id", "left")

    names = texts.mapInArrow(_per_text(_representatives, ["id", "name"], [number]), "id long, name long")
    with ExitStack() as last, ExitStack() as until_strings:
        with scratch_table(names) as found, scratch_table(found.groupBy("name").count().filter("count > 1").select("name")) as common:
            listed = until_strings.enter_context(scratch_table(found.join(common, "name").groupBy("id").agg(F.collect_list("name").alias("names"))))
        strings = texts.join(listed, "id").select("id", "text", "copied", "names").mapInArrow(_per_text(_shared_strings, ["id", "string", "start"], [number] * 2), "id long, string long, start long")
        found = last.enter_context(scratch_table(strings))
        until_strings.close()
        repeats = _held_earlier(found, "string", F.collect_list("start").alias("starts"))

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(repeats, "id", "left").select("id", "text", "copied", "starts").mapInArrow(_remove, schema).withColumnRenamed("id", id_column)
