"""Spelling variants: words one edit away from each other, and the usual form of each.

Comparing all words with each other is out of reach, and so is listing every
string one edit away over a whole alphabet. Letters are therefore hashed to a
few symbols. A reduced word has a small neighbourhood, which is generated in
full and joined with the reduced vocabulary; the words behind each match are
then compared letter by letter.

How many symbols there are depends on the length of the shorter word: just
enough for about as many reduced words as there are words. Short words get
many symbols, long ones two or three. Letters are dealt to the symbols by
frequency, so that all symbols are about equally common, and few unrelated
words share a reduced form at any vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.hashing import mix
from fleetcost.llm.scratch import scratch_table
from fleetcost.sources.snapshots import cut_lineage

LETTERS = "A-Za-z\\u00C0-\\u00FF"
SHORTEST = 5
SEEN = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
#: Keys made at a time, 8 bytes each.
_KEYS = 1 << 21


def letter_runs(text: Column | str, shortest: int = SHORTEST) -> Column:
    """The runs of at least ``shortest`` Latin letters in a text."""
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{int(shortest)},}}"), F.lit(0))


def lower_ascii(word: Column | str) -> Column:
    """A word with A to Z in lower case. Only ASCII words go through lower(), which would change accented capitals too."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def symbols(length: int, words: int) -> int:
    """The fewest symbols, two at least, that give ``words`` different strings of ``length``."""
    count = max(2, int(words ** (1 / length)))
    while count**length < words:
        count += 1
    return count


def _lettered(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as a matrix of code points, with their places in the column."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, _KEYS // (int(length) * 32))
        for k in range(0, len(rows), step):
            part = rows[k : k + step]
            yield part, codes[starts[part, None] + np.arange(length)]


class _Reduced:
    """Words over ``count`` symbols, as polynomials whose values are their keys."""

    def __init__(self, ranks: np.ndarray, count: int):
        """``ranks`` are the words' letters, the most common one being 0."""
        self.count = count
        self.power = np.full(ranks.shape[1] + 1, _BASE, np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        turn, place = np.divmod(ranks, np.uint64(count))
        self.symbols = np.where(turn % np.uint64(2) == 0, place, np.uint64(count - 1) - place) + np.uint64(1)
        self.before = np.zeros((len(ranks), ranks.shape[1] + 1), np.uint64)
        np.cumsum(self.symbols * self.power[:-1], axis=1, out=self.before[:, 1:])
        self.whole = self.before[:, -1:]

    def keys(self, values: np.ndarray) -> np.ndarray:
        return mix(values + mix(np.full(1, self.count, np.uint64)))

    def own(self) -> np.ndarray:
        return self.keys(self.whole)

    def deletions(self) -> np.ndarray:
        return self.keys(self.before[:, :-1] + (self.whole - self.before[:, 1:]) * _INVERSE)

    def replacements_and_insertions(self) -> np.ndarray:
        """A replaced letter may keep its symbol, so the word itself is among them."""
        shifted = self.before + (self.whole - self.before) * np.uint64(_BASE)
        found = []
        for symbol in np.arange(1, self.count + 1, dtype=np.uint64):
            found.append(self.whole + (symbol - self.symbols) * self.power[:-1])
            found.append(shifted + symbol * self.power)
        return self.keys(np.concatenate(found, axis=1))


def _own_keys(ranks: np.ndarray, words: int) -> np.ndarray:
    """A word's keys beside words of its own length or longer, and beside shorter ones."""
    length = ranks.shape[1]
    return np.concatenate([_Reduced(ranks, symbols(n, words)).own() for n in {length, max(1, length - 1)}], axis=1)


def _neighbour_keys(ranks: np.ndarray, words: int) -> np.ndarray:
    length = ranks.shape[1]
    shorter = _Reduced(ranks, symbols(max(1, length - 1), words)).deletions()
    return np.concatenate([shorter, _Reduced(ranks, symbols(length, words)).replacements_and_insertions()], axis=1)


def _common_letters(vocabulary: DataFrame) -> np.ndarray:
    """All letters (at most as many as Unicode has), the most common first."""

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.unique(np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), "<i4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["letter", "n"])

    counted = vocabulary.select("word").mapInArrow(letters, "letter int, n long").groupBy("letter").agg(F.sum("n").alias("n"))
    return np.array([r["letter"] for r in counted.orderBy(F.desc("n"), "letter").collect()], np.uint64)


def _keyed(vocabulary: DataFrame, keys_of, words: int, common: np.ndarray) -> DataFrame:
    """One row for every different key of every word."""
    alphabet, rank = np.sort(common), np.argsort(common).astype(np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for part, letters in _lettered(batch["word"]):
                keys = np.sort(keys_of(rank[np.searchsorted(alphabet, letters)], words), axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[part], new.sum(axis=1))), pa.array(keys[new].view(np.int64))], ["id", "key"])

    return vocabulary.select("id", "word").mapInArrow(rows, "id long, key long")


def count_words(words: DataFrame, shortest: int = SHORTEST, seen: int = SEEN) -> DataFrame:
    """Each different ``word`` of at least ``shortest`` letters with its occurrences ``n``, from ``seen`` upwards."""
    return words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= seen)


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For every word its usual form, the end of the chain of forms, and its number of near words.

    ``counts`` has one row per ``word`` with its occurrences ``n``. Words are
    near when exactly one letter is inserted, deleted or replaced. ``form`` is
    the near word with the most occurrences, of equal ones the first in code
    point order, if it occurs at least twice as often as the word; otherwise
    it is null and the word is its own ``root``. ``form_n`` are the form's
    occurrences. Empty and null words are left out.

    All joins are by merging: every side grows with the vocabulary, and Spark
    would build a broadcast side of up to ten times its file size in the driver.
    """
    chosen = counts.filter(F.length("word") > 0).select("word", "n", F.monotonically_increasing_id().alias("id"))
    with scratch_table(chosen) as vocabulary:
        words, common = vocabulary.count(), _common_letters(vocabulary)
        near = vocabulary.select(F.col("id").alias("other"), F.col("word").alias("other_word"), F.col("n").alias("other_n"))
        reduced = _keyed(vocabulary, _own_keys, words, common).withColumnRenamed("id", "other").join(near.hint("merge"), "other")
        candidates = _keyed(vocabulary, _neighbour_keys, words, common).join(reduced.hint("merge"), "key").filter("id <> other").select("id", "other_word", "other_n")
        pairs = vocabulary.hint("merge").join(candidates, "id").filter(F.levenshtein("word", "other_word", 1) == 1)
        best = pairs.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other_word").alias("form"))).alias("best"))
        usual = F.when(-F.col("best.rank") >= 2 * F.col("n"), F.col("best"))
        found = cut_lineage(
            vocabulary.join(best.hint("merge"), "id", "left").select(
                "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual["form"].alias("form"), (-usual["rank"]).alias("form_n")
            )
        )
    roots = _ends(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(links: DataFrame) -> DataFrame:
    """The last word that each chain of links leads to.

    Every step doubles the distance covered. Occurrences at least double with
    each link, so chains have fewer than 64.
    """
    links = cut_lineage(links)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = cut_lineage(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
