"""Near-duplicate texts: MinHash candidates, confirmed on full sets, grouped into components.

One hash of every five-word shingle gives the whole signature: the hash range
is divided into bins, each bin keeps its smallest hash, and an empty bin takes
the value of a filled one chosen by hashing. Bands of the signature are bucket
keys. In each bucket only the links from one centre to the other members are
compared first, so a bucket of n texts costs n comparisons and not n squared.
Keys of two lengths give every text centres in wide and in narrow buckets. Pairs
that those comparisons leave open are few, and are settled afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.components import connected_components
from fleetcost.llm.words import mix, shingle_sets
from fleetcost.sources.snapshots import cut_lineage

BIN_BITS = 7
BAND_ROWS = 4
#: Bits of the parity map by which most pairs are ruled out without their texts.
PARITY_BITS = 1024
_BINS = 1 << BIN_BITS
_PROBES = np.random.default_rng(23).integers(0, _BINS, (_BINS, 64 * _BINS))
_ROW = np.random.default_rng(29).integers(1, 1 << 63, (BAND_ROWS, 1), dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation MinHash of a sorted, non-empty set of hashes."""
    bins = (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    values = np.zeros(_BINS, np.uint64)
    filled = np.zeros(_BINS, bool)
    filled[bins[first]] = True
    values[bins[first]] = shingles[first]
    source = np.arange(_BINS)
    empty, step = np.flatnonzero(~filled), 0
    while len(empty) and step < _PROBES.shape[1]:
        tried = _PROBES[empty, step : step + 32]
        hits = filled[tried]
        hit, at = hits.any(axis=1), hits.argmax(axis=1)
        source[empty[hit]] = tried[hit, at[hit]]
        empty, step = empty[~hit], step + 32
    source[empty] = bins[0]
    return values[source]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys: one per band of four rows, and one per pair of neighbouring bands.

    Two sets of similarity s share a key of the 32 bands with probability
    1 - (1 - s^4)^32. The longer keys gather only the most similar texts.
    """
    rows = signature(shingles).reshape(-1, BAND_ROWS).T
    bands = mix((rows * _ROW).sum(axis=0, dtype=np.uint64) + np.arange(rows.shape[1], dtype=np.uint64))
    return np.append(bands, mix(bands[::2] * _ROW[0] + bands[1::2])).view(np.int64)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``PARITY_BITS`` places, as 64-bit words.

    Shingles that two sets share cancel out, so their maps never differ in more
    places than the sets differ in shingles.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fingerprints(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the whole set, and the ``bands`` and parity ``map`` of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1))
            place = np.random.default_rng(31).integers(1, 1 << 63, 2, dtype=np.uint64) | np.uint64(1)
            digests = [np.array([mix(s * c).sum(dtype=np.uint64) for c in place]).tobytes() if len(s) else None for s in sets]
            bands, maps = (pa.array([of(s) if len(s) else None for s in sets], pa.list_(pa.int64())) for of in (band_keys, parity_map))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), bands, maps], ["id", "n_shingles", "digest", "bands", "map"])

    return documents.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(scan, "id long, n_shingles long, digest binary, bands array<long>, map array<long>")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``shared`` and ``joint`` shingle counts of each pair (``a``, ``b``), from the full sets of both texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.zeros(0, np.uint64)
        for batch in batches:
            rights = shingle_sets(batch.column(3))
            shared, joint = np.zeros(len(rights), np.int64), np.zeros(len(rights), np.int64)
            for k, (a, right) in enumerate(zip(batch.column(0).to_pylist(), rights, strict=True)):
                if a != last:
                    last, left = a, shingle_sets(batch.column(2).slice(k, 1))[0]
                at = np.searchsorted(left, right)
                shared[k] = (left[np.minimum(at, len(left) - 1)] == right).sum()
                joint[k] = len(left) + len(right) - shared[k]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared), pa.array(joint)], ["a", "b", "shared", "joint"])

    left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(count, "a long, b long, shared long, joint long")


def near_duplicates(documents: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every text.

    Texts are linked when 100 * shared >= ``percent`` * joint shingles, and
    components follow links; the smallest id of a component is kept. Texts
    without words, and null, have no shingles and are linked with nothing.
    """
    prints = cut_lineage(fingerprints(documents, id_column, text_column))
    # Equal sets are one node from here on, however many copies there are.
    nodes = cut_lineage(prints.filter("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands"), F.min_by("map", "id").alias("map"), F.first("n_shingles").alias("size")))
    members = nodes.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    centres = cut_lineage(members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).filter("n > 1").select("bucket", "centre"))
    held = cut_lineage(members.join(centres, "bucket").filter("centre <> node"))
    stars = cut_lineage(held.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct())
    involved = stars.select(F.col("a").alias("id")).union(stars.select(F.col("b").alias("id"))).distinct()
    # Merged at every size: the list of ids grows with the texts.
    texts = cut_lineage(documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).join(involved.hint("merge"), "id", "left_semi"))
    compared = cut_lineage(compare(stars, texts))
    linked = F.col("shared") * 100 >= F.col("joint") * percent
    groups = cut_lineage(connected_components(compared.filter(linked)))
    # Texts that share a long key share both of its bands, so the bands hold every pair.
    rest = cut_lineage(open_pairs(held.filter(F.col("band") < _BINS // BAND_ROWS), compared, groups, nodes.select("node", "map", "bands"), percent).distinct())
    if not rest.isEmpty():
        groups = connected_components(compared.filter(linked).union(compare(rest, texts).filter(linked)))
    classes = nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    classes = cut_lineage(classes)
    component = F.coalesce("component", "id")
    return prints.select("id", "n_shingles", "digest").join(classes, "digest", "left").select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def open_pairs(held: DataFrame, compared: DataFrame, groups: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that may be linked although the links to its centre did not join them.

    Jaccard distance is a metric, so two texts whose distances to the centre
    differ by more than the allowed distance cannot be linked, and neither can
    texts whose sizes or parity maps differ too much. Only members outside the
    centre's component start a pair. Very similar texts share most of their
    buckets, and every bucket would settle a pair alike, so only the first one
    that two texts share names it.
    """
    known = compared.select(F.col("a").alias("centre"), F.col("b").alias("node"), (1 - F.col("shared") / F.col("joint")).alias("far"))
    placed = held.join(known, ["centre", "node"]).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.join(groups.select(F.col("node").alias("centre"), F.col("component").alias("centre_component")), "centre", "left")
    placed = cut_lineage(placed.withColumn("outside", F.col("component") != F.coalesce("centre_component", "centre")))
    started = placed.filter("outside").select("bucket").distinct()
    placed = cut_lineage(placed.join(started, "bucket", "left_semi").join(prints, "node").withColumn("earlier", F.slice("bands", F.lit(1), F.col("band"))).drop("bands"))
    room = 1 - percent / 100 + 1e-9
    x, y = placed.filter("outside").alias("x"), placed.alias("y")
    near = F.abs(F.col("x.far") - F.col("y.far")) <= room
    sizes = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent
    differing = reduce(add, [F.bit_count(F.col("x.map")[k].bitwiseXOR(F.col("y.map")[k])) for k in range(PARITY_BITS // 64)])
    alike = differing * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)
    once = ~F.col("y.outside") | (F.col("x.node") < F.col("y.node"))
    first = ~F.arrays_overlap("x.earlier", "y.earlier")
    pairs = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")) & near & sizes & once & alike & first)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
