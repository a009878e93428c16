"""Document quality: boosted trees over statistics of the text.

MLlib fits the histogram-based gradient-boosted trees on all labelled rows.
The fitted trees are flattened into arrays, so texts are scored by NumPy
steps that move a whole batch of texts one level down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.words import byte_batches, text_buffer, word_hashes
from fleetcost.session import run_folder

_CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": b"0123456789",
    "blank": b" \t",
    "newline": b"\n\r",
    "sentence_end": b".?",
    "comma": b",;:",
    "marks": b"!#$%&*+/<=>@\\^_`|~",
    "wide": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.array([[byte in members for members in _CLASSES.values()] for byte in range(256)], float)
_MARK = _CLASS_OF_BYTE[:, list(_CLASSES).index("marks")].astype(np.uint8)
STATISTICS = ["log_bytes", *_CLASSES, "word_bytes", "distinct_words", "top_word", "marked_words", "distinct_pairs"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per whole text; null and empty texts have zeros."""
    tables = []
    for lo, hi in byte_batches(texts):
        data, at = text_buffer(texts.slice(lo, hi - lo))
        words, starts, first = word_hashes(data, at)
        n_words = np.diff(first)
        out = np.zeros((hi - lo, len(STATISTICS)))
        out[:, 0] = np.log1p(np.diff(at))
        histograms = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(at[:-1], at[1:], strict=True)])
        out[:, 1 : 1 + len(_CLASSES)] = histograms @ _CLASS_OF_BYTE / np.maximum(np.diff(at), 1)[:, None]
        out[:, -5] = np.diff(at) / np.maximum(n_words, 1)
        marked = np.append(0, np.cumsum(np.maximum.reduceat(_MARK[data], starts))) if len(starts) else np.zeros(1)
        out[:, -2] = (marked[first[1:]] - marked[first[:-1]]) / np.maximum(n_words, 1)
        pairs = words[:-1] * np.uint64(3) + words[1:]
        for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if b > a:
                ordered = np.sort(words[a:b])
                heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                out[row, -4] = len(heads) / (b - a)
                out[row, -3] = np.diff(np.append(heads, b - a)).max() / (b - a)
                out[row, -1] = len(np.unique(pairs[a : b - 1])) / (b - a - 1) if b - a > 1 else 1
        tables.append(out)
    return np.concatenate(tables) if tables else np.zeros((0, len(STATISTICS)))


@dataclass(frozen=True)
class FlatTrees:
    """All trees as arrays of (tree, node): a leaf points to itself, so extra steps change nothing."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray
    depth: int

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        node = np.zeros((len(statistics), len(self.weights)), np.int64)
        tree, row = np.arange(len(self.weights))[None, :], np.arange(len(statistics))[:, None]
        for _ in range(self.depth):
            goes_left = statistics[row, self.feature[tree, node]] <= self.threshold[tree, node]
            node = np.where(goes_left, self.left[tree, node], self.right[tree, node])
        return 1 / (1 + np.exp(-2 * (self.value[tree, node] * self.weights).sum(axis=1)))


def constant_trees(share: float) -> FlatTrees:
    """A model for labels of one kind (or none): every text gets ``share``."""
    zero = np.zeros((1, 1), np.int64)
    share = min(max(share, 0.001), 0.999)
    return FlatTrees(zero, np.zeros((1, 1)), zero, zero, np.full((1, 1), 0.5 * np.log(share / (1 - share))), np.ones(1), 0)


def fit_quality(labelled: DataFrame, rounds: int = 30, depth: int = 4, seed: int = 5) -> FlatTrees:
    """Fit boosted trees on all rows of ``statistics`` (array) and ``label`` (0 or 1)."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return constant_trees(next(iter(counts), 0.5))
    learner = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.25, maxBins=64, minInstancesPerNode=8, subsamplingRate=0.8, seed=seed)
    model = learner.fit(labelled.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double")))
    return flatten(model, labelled.sparkSession)


def flatten(model, spark) -> FlatTrees:
    """Read a fitted ensemble's saved node table (a few hundred rows) into arrays."""
    folder = run_folder(spark, "quality-model")
    model.save(folder)
    rows = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    nodes = {(r["treeID"], r["id"]): r for r in rows}
    trees, width = len(model.treeWeights), max(r["id"] for r in rows) + 1
    feature, left, right = (np.zeros((trees, width), np.int64) for _ in range(3))
    threshold, value = np.zeros((trees, width)), np.zeros((trees, width))
    for (tree, node), r in nodes.items():
        leaf = r["leftChild"] < 0
        left[tree, node], right[tree, node] = (node, node) if leaf else (r["leftChild"], r["rightChild"])
        value[tree, node] = r["prediction"]
        if not leaf:
            feature[tree, node] = r["split"]["featureIndex"]
            threshold[tree, node] = r["split"]["leftCategoriesOrThreshold"][0]
    return FlatTrees(feature, threshold, left, right, value, np.array(model.treeWeights), model.getMaxDepth())


def with_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``statistics`` of every whole text."""
    schema = f"{id_column} {documents.schema[id_column].dataType.simpleString()}, statistics array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.float64()))], [id_column, "statistics"])

    return documents.select(id_column, text_column).mapInArrow(measure, schema)


def quality_score(statistics: str, trees: FlatTrees):
    """Column with the score of each row of ``statistics``."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))
        return pa.array(trees.score(rows), pa.float64())

    return score(statistics)
