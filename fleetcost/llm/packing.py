"""Packing token sequences: documents are cut only when over-long and then placed into as few sequences as possible.

Pieces are dealt into shards of a few thousand. On each shard several islands
run a grouping genetic algorithm: a child takes whole well-filled sequences
from one parent, drops the other parent's sequences that share a piece with
them, and puts the displaced pieces back by best fit. After every epoch each
island's best solution migrates to the next island of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.token_counts import id_encoder
from fleetcost.llm.token_counts import pieces as text_pieces
from fleetcost.llm.words import byte_batches
from fleetcost.sources.snapshots import cut_lineage

SHARD_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
CHILDREN = 6
SURVIVORS = 3


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, followed by ``end_id``, in pieces of at most ``capacity`` tokens.

    Only longer texts are cut; an empty or null text is one piece holding just
    ``end_id``. ``ids`` are little-endian unsigned 32-bit numbers, ``start``
    is the number of the text's tokens before the piece.
    """
    schema = f"{id_column} {documents.schema[id_column].dataType.simpleString()}, piece int, start long, length long, ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer_file)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).fill_null("")
            for lo, hi in byte_batches(texts):
                rows, piece, start, ids = [], [], [], []
                parts = [list(text_pieces(text)) for text in texts.slice(lo, hi - lo).to_pylist()]
                encoded = iter(encoder.encode([part for text in parts for part in text]))
                for row, text in enumerate(parts, lo):
                    tokens = b"".join(islice(encoded, len(text))) + end
                    for k in range(0, len(tokens), 4 * capacity):
                        rows.append(row)
                        piece.append(k // (4 * capacity))
                        start.append(k // 4)
                        ids.append(tokens[k : k + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [id_column, "piece", "start", "length", "ids"],
                )

    return documents.select(id_column, text_column).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, free: list[int], capacity: int) -> None:
    """Place ``items``, longest first, each into the fullest bin that still takes it; opens new bins as needed.

    ``free`` holds the room left in each bin and grows with new ones.
    """
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room r
    for b, room in enumerate(free):
        by_room.setdefault(room, []).append(b)
        rooms |= 1 << room
    for i in items[np.argsort(-lengths[items], kind="stable")].tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i] = b
        free[b] = room - length
        by_room.setdefault(free[b], []).append(b)
        rooms |= 1 << free[b]


def crossover(lengths: np.ndarray, host: np.ndarray, donor: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child holding well-filled bins of ``donor``, the bins of ``host`` untouched by them, and the rest by best fit."""
    fill = np.bincount(donor, lengths)
    chosen = (fill >= np.quantile(fill, 0.3)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[donor]
    broken = np.zeros(host.max() + 1, bool)
    broken[host[injected]] = True
    # The emptiest bins of the host are broken up as well, so their pieces can fill gaps elsewhere.
    broken |= np.bincount(host, lengths) < 0.97 * capacity
    kept = ~injected & ~broken[host]
    child = np.full(len(lengths), -1, np.int64)
    _, child[injected] = np.unique(donor[injected], return_inverse=True)
    base = child.max() + 1
    _, renumbered = np.unique(host[kept], return_inverse=True)
    child[kept] = renumbered + base
    placed = child >= 0
    free = (capacity - np.bincount(child[placed], lengths[placed])).astype(int).tolist() if placed.any() else []
    best_fit(lengths, np.flatnonzero(~placed), child, free, capacity)
    return child


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; then unevenly filled ones, which leave larger gaps to use."""
    fill = np.bincount(bins, lengths) / capacity
    return len(fill), -float((fill**2).sum())


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, rng: np.random.Generator) -> list[np.ndarray]:
    """One epoch on one island: the survivors, best first."""

    def rank(solutions):
        return sorted(solutions, key=lambda s: fitness(lengths, s, capacity))

    least = -(-int(lengths.sum()) // capacity)
    while len(population) < 2:
        start = np.full(len(lengths), -1, np.int64)
        free: list[int] = []
        # Later solutions place a random part of the pieces first, so parents differ.
        first = rng.random(len(lengths)) < 0.5 * len(population)
        best_fit(lengths, np.flatnonzero(first), start, free, capacity)
        best_fit(lengths, np.flatnonzero(~first), start, free, capacity)
        population.append(start)
    population = rank(population)
    for _ in range(CHILDREN):
        if population[0].max() + 1 <= least:
            break
        host, donor = rng.choice(len(population), 2, replace=False)
        population = rank([*population, crossover(lengths, population[host], population[donor], capacity, rng)])[:SURVIVORS]
    return population


def pack(items: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place rows with a ``length`` of 1 to ``capacity`` into sequences; adds ``sequence_id`` and ``offset``.

    Every row, repeated ones included, is placed once, and the rows of a
    sequence follow one another without gaps. Sequence ids are arbitrary.
    """
    columns = items.columns
    numbered = cut_lineage(items.withColumn("_row", F.monotonically_increasing_id()))
    part = F.col("length") < capacity
    shards = max(1, -(-numbered.filter(part).count() // SHARD_PIECES))
    full = numbered.filter(~part).select(*columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    dealt = cut_lineage(
        numbered.filter(part)
        .groupBy(F.pmod(F.xxhash64("_row"), F.lit(shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("_row", *columns))).alias("items"))
    )

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard, island = key
        lengths = np.asarray(rows["lengths"].iloc[0])
        known = {np.asarray(b, np.int64).tobytes(): np.asarray(b, np.int64) for b in rows["bins"] if b is not None}
        solutions = evolve(lengths, list(known.values()), capacity, np.random.default_rng([int(shard), int(island), len(known)]))
        return pd.DataFrame(
            {"shard": shard, "island": island, "lengths": [lengths] * len(solutions), "bins": solutions, "elite": [k == 0 for k in range(len(solutions))], "size": [int(s.max()) + 1 for s in solutions]}
        )

    schema = "shard long, island int, lengths array<long>, bins array<long>, elite boolean, size long"
    population = dealt.select("shard", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), F.col("items.length").alias("lengths"), F.lit(None).cast("array<long>").alias("bins"))
    for k in range(EPOCHS):
        population = cut_lineage(population.groupBy("shard", "island").applyInPandas(epoch, schema))
        if k + 1 < EPOCHS:
            migrants = population.filter("elite").withColumn("island", (F.col("island") + 1) % ISLANDS)
            population = population.union(migrants).select("shard", "island", "lengths", "bins")
    best = population.groupBy("shard").agg(F.min_by("bins", F.struct("size", "island")).alias("bins"))

    @F.arrow_udf("array<long>")
    def offsets(lengths: pa.Array, bins: pa.Array) -> pa.Array:
        out = []
        for size, b in zip(lengths, bins, strict=True):
            size, b = np.array(size.as_py(), np.int64), np.array(b.as_py(), np.int64)
            order = np.argsort(b, kind="stable")
            before = np.cumsum(size[order]) - size[order]
            first = np.searchsorted(b[order], b[order])
            at = np.empty_like(before)
            at[order] = before - before[first]
            out.append(at)
        return pa.array(out, pa.list_(pa.int64()))

    placed = dealt.join(best, "shard").withColumn("offsets", offsets(F.col("items.length"), "bins"))
    return (
        placed.select("shard", F.explode(F.arrays_zip("items", "bins", "offsets")).alias("p"))
        .select(*[F.col(f"p.items.{c}").alias(c) for c in columns], (F.col("shard") * (1 << 32) + F.col("p.bins")).alias("sequence_id"), F.col("p.offsets").alias("offset"))
        .unionByName(full)
    )
