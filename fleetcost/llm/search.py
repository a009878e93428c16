"""Ranked lexical search: the best documents for each query text, exactly.

A document's score for a query is an inner product: per query term, a weight
that falls with the number of documents holding the term, times a value that
grows with the term's occurrences and is damped in long documents. All values
are whole numbers, so results do not depend on the order of addition.

Queries come in blocks of a bounded number of different terms. For each block
the documents are read once and reduced to those terms. Every task then builds
ball trees over its documents: a node's centre and radius, and the highest
value of each term below it, bound every score in its subtree. Subtrees are
visited best-first until no bound reaches the scores already found; bounds are
rounded up, and only the leaves' exact scores decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.scratch import scratch_table
from fleetcost.llm.words import ALPHANUMERIC, byte_batches, text_buffer, word_hashes
from fleetcost.sources.snapshots import cut_lineage

#: Different terms in a block of queries; a block's terms are held by every task.
BLOCK_TERMS = 1 << 14
#: Documents in a tree, and in a leaf.
TREE, LEAF = 4096, 64
#: More than any rounding error of a bound, as a share of it.
SLACK = 1e-9


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's terms start (and the last text's end)."""
    hashes, _, first = word_hashes(*text_buffer(texts), ALPHANUMERIC)
    return hashes, first


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and distinct term hashes of the queries, in blocks of at most ``BLOCK_TERMS`` terms or of one query."""
    ids, terms, size = [], [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        found = np.unique(_words(pa.array([row[1]], pa.string()))[0])
        if ids and size + len(found) > BLOCK_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row[0])
        terms.append(found)
        size += len(found)
    if ids:
        yield ids, terms


def _occurrences(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document its number of terms ``n``, and which of ``terms`` it holds (as places in that list) how often."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in byte_batches(batch["text"]):
                part = batch.slice(lo, hi - lo)
                hashes, first = _words(part["text"])
                places = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                document = np.repeat(np.arange(hi - lo), np.diff(first))
                held, counts = np.unique((document * len(terms) + places)[terms[places] == hashes], return_counts=True)
                ends = pa.array(np.searchsorted(held, np.arange(hi - lo + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int64())) for values in (held % len(terms), counts)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(first), pa.int64()), *lists], ["id", "n", "places", "counts"])

    return documents.mapInArrow(rows, "id long, n long, places array<long>, counts array<long>")


class _Vectors:
    """Sparse document vectors: entry ``k`` is ``values[k]`` at ``places[k]`` of document ``rows[k]``."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, places: np.ndarray, values: np.ndarray):
        self.ids, self.rows, self.places, self.values = ids, rows, places, values

    def __len__(self) -> int:
        return len(self.ids)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.places], len(self))

    def one(self, row: int, size: int) -> np.ndarray:
        mine = self.rows == row
        return np.bincount(self.places[mine], self.values[mine], size)

    def take(self, chosen: np.ndarray) -> _Vectors:
        renamed = np.full(len(self), -1)
        renamed[chosen] = np.arange(len(chosen))
        rows = renamed[self.rows]
        kept = rows >= 0
        return _Vectors(self.ids[chosen], rows[kept], self.places[kept], self.values[kept])


class BallTree:
    """Nodes with a centre, a radius and per-term maxima; leaves hold their documents' exact values."""

    def __init__(self, vectors: _Vectors, size: int):
        self.size = size
        self.centres, self.highest, self.radii, self.children, self.leaves = [], [], [], [], []
        self._grow(vectors)
        self.centres, self.highest, self.radii = np.array(self.centres), np.array(self.highest), np.array(self.radii)

    def _grow(self, vectors: _Vectors) -> int:
        node = len(self.radii)
        centre = np.bincount(vectors.places, vectors.values, self.size) / len(vectors)
        squares = np.bincount(vectors.rows, vectors.values.astype(float) ** 2, len(vectors)) + centre @ centre
        distances = squares - 2 * vectors.dot(centre)
        self.centres.append(centre)
        self.radii.append(np.sqrt(np.max(distances + SLACK * squares)))
        for column in (self.highest, self.children, self.leaves):
            column.append(None)
        highest = np.zeros(self.size)
        if len(vectors) <= LEAF:
            held, rows = np.unique(vectors.places, return_inverse=True)
            values = np.zeros((len(held), len(vectors)), np.int64)
            values[rows, vectors.rows] = vectors.values
            highest[held] = values.max(axis=1)
            self.leaves[node] = held, values, vectors.ids
        else:
            # Split across the line from an outlying document to the one least like it.
            one = vectors.one(int(np.argmax(distances)), self.size)
            other = vectors.one(int(np.argmax(squares - 2 * vectors.dot(one))), self.size)
            order = np.argsort(vectors.dot(other - one), kind="stable")
            half = len(order) // 2
            self.children[node] = [self._grow(vectors.take(part)) for part in (order[:half], order[half:])]
            highest = np.maximum(*(self.highest[child] for child in self.children[node]))
        self.highest[node] = highest
        return node

    def search(self, places: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that can be among the best for a query."""
        by_ball = self.centres[:, places] @ weights + self.radii * np.linalg.norm(weights)
        by_term = self.highest[:, places] @ weights
        bounds = np.minimum(by_ball, by_term) * (1 + SLACK)
        agenda = [(-bounds[0], 0)]
        while agenda and -agenda[0][0] >= best.needed:
            _, node = heappop(agenda)
            if self.leaves[node] is None:
                for child in self.children[node]:
                    heappush(agenda, (-bounds[child], child))
                continue
            held, values, ids = self.leaves[node]
            at = np.searchsorted(held, places)
            found = at < len(held)
            found[found] = held[at[found]] == places[found]
            best.offer(ids, weights[found] @ values[at[found]])


class Best:
    """The ``k`` best documents so far: highest score first, equal ones by ascending id. Scores of 0 do not count."""

    def __init__(self, k: int):
        self.k, self.needed = k, 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.needed = int(self.scores[-1])


def _best_in_tasks(vectors: DataFrame, queries: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """The best documents of each task for each query (by its place in the list)."""

    def trees(batch: pa.RecordBatch) -> Iterator[BallTree]:
        for lo in range(0, len(batch), TREE):
            part = batch.slice(lo, TREE)
            lists = [part["places"], part["counts"]]
            rows = np.repeat(np.arange(len(part)), lists[0].value_lengths().to_numpy(zero_copy_only=False))
            places, counts = (values.flatten().to_numpy() for values in lists)
            damping = part["damping"].to_numpy()[rows]
            yield BallTree(_Vectors(part["id"].to_numpy(), rows, places, 1_000_000_000 * counts // (1000 * counts + 8 * damping)), len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for tree in chain.from_iterable(map(trees, batches)):
            for places, found in zip(queries, best, strict=True):
                if len(places):
                    tree.search(places, weights[places], found)
        for query, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), query)), pa.array(found.ids), pa.array(found.scores)], ["query", "doc_id", "score"])

    return vectors.select("id", "damping", "places", "counts").mapInArrow(search, "query long, doc_id long, score long")


def _search_block(documents: DataFrame, ids: list, queries: list[np.ndarray], k: int, id_type: str) -> DataFrame:
    spark = documents.sparkSession
    terms = np.unique(np.concatenate(queries))
    if not len(terms):
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    with scratch_table(_occurrences(documents, terms)) as held:
        texts, words = held.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
        holders = np.zeros(len(terms), np.int64)
        for place, n in held.select(F.explode("places").alias("place")).groupBy("place").count().toLocalIterator():
            holders[place] = n
        weights = np.array([floor(1000 * log((2 * texts + 2) / (2 * int(df) + 1))) for df in holders])
        # A document of average length has a damping of 100. Decimals, as the product can pass 64 bits.
        damping = F.expr(f"10 + CAST((90BD * n * {texts}BD) div {words or 1}BD AS BIGINT)")
        found = _best_in_tasks(held.filter("size(places) > 0").withColumn("damping", damping), [np.searchsorted(terms, q) for q in queries], weights, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {id_type}")
        return cut_lineage(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest scores above 0 for each query (``item_id``, ``text``).

    Terms are runs of ASCII letters and digits and of all other characters
    outside ASCII, with A to Z in lower case; a query's repeated terms count
    once. Null texts have no terms, and queries without terms, or whose terms no
    document has, no result. A repeated query row gets its results again; of
    equal scores the smaller ``doc_id`` comes first.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = None
    for ids, terms in _query_blocks(queries):
        block = _search_block(texts, ids, terms, k, id_type)
        found = block if found is None else found.union(block)
    return found if found is not None else documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
