"""Ranked search against scoring every document for every query, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetcost.llm import search as module
from fleetcost.llm.search import search

_RNG = random.Random(8)
_WORDS = ["".join(_RNG.choices("abcdeéß漢1", k=_RNG.randint(1, 6))) for _ in range(300)]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(documents: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    counts = {d: Counter(terms(t)) for d, t in documents}
    sizes = {d: c.total() for d, c in counts.items() if c}
    n, total = len(sizes), sum(sizes.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for d, size in sizes.items():
            m = 100 - 90 + (90 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * counts[d][t]) // (1000 * counts[d][t] + 8 * m)) for t in set(terms(text)) if t in counts[d])
            if score > 0:
                scores.append((-score, d))
        rows += [(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def _text(words: int) -> str:
    return _RNG.choice([" ", ", ", "-"]).join(_RNG.choices(_WORDS, [1 / (k + 1) for k in range(300)], k=words))


DOCUMENTS = [(d, _text(_RNG.randint(0, 60))) for d in range(900)] + [(d, f"Copy COPY {_WORDS[5]}") for d in range(900, 930)]
DOCUMENTS += [(2000, None), (2001, ""), (2002, "?!"), (-3, _text(20000)), (2003, "z" * 5000)]
ITEMS = [(f"q{k}", _text(_RNG.randint(1, 40))) for k in range(60)] + [("same", "copy"), ("none", "!"), ("null", None), ("new", "unheard"), ("all", " ".join(_WORDS))]


@pytest.mark.parametrize("block_terms", [module.BLOCK_TERMS, 200])
def test_results_equal_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(module, "BLOCK_TERMS", block_terms)
    documents = spark.createDataFrame([(d, t, "x", 1) for d, t in DOCUMENTS], "doc_id long, text string, id string, n int").repartition(3)
    found = search(documents, spark.createDataFrame(ITEMS, "item_id string, text string"))
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == ranked(DOCUMENTS, ITEMS)


def test_empty_tables(spark):
    documents = spark.createDataFrame(DOCUMENTS[:5], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:5], "item_id string, text string")
    assert search(documents.filter("false"), items).collect() == []
    assert search(documents, items.filter("false")).collect() == []
