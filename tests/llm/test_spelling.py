"""Spelling variants against a comparison of all words with each other, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetcost.llm import spelling
from fleetcost.llm.spelling import count_words, letter_runs, lower_ascii, spelling_variants, symbols
from fleetcost.sources.snapshots import cut_lineage


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        while w in forms:
            w = forms[w]
        return w

    return {w: (forms.get(w), root(w), n, len(around[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("letters,lengths", [("ab", (5, 9)), ("abcdefghijÀÉéñÿ", (5, 7)), ("xyz", (1, 4))])
def test_variants_equal_all_pairs(spark, letters, lengths):
    rng = random.Random(len(letters))
    counts = {"".join(rng.choices(letters, k=rng.randint(*lengths))): 3 * 2 ** rng.randint(0, 9) for _ in range(700)}
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == expected(counts)
    assert len(rows) == len(counts)


def test_words_come_from_whole_texts(spark):
    texts = ["Hello, hello HELLO he11o", None, "", "ÀPROPOS Àpropos naïve×naïve", "a" * 4000 + " tiny " * 3] * 3
    rows = count_words(spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text as t").select(letter_runs("t").alias("ws")).selectExpr("explode(ws) as word").select(lower_ascii("word").alias("word"))).collect()
    plain = re.findall("[A-Za-zÀ-ÿ]{5,}", " ".join(t or "" for t in texts))
    lowered = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in plain)
    assert {r["word"]: r["n"] for r in rows} == {w: n for w, n in lowered.items() if n >= 3}


def test_odd_vocabularies(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(nothing).collect() == []
    odd = spark.createDataFrame([(None, 5), ("", 5), ("b" * 3000, 3), ("b" * 2999, 9)], "word string, n long")
    rows = {len(r["word"]): r for r in spelling_variants(odd).collect()}
    assert set(rows) == {2999, 3000} and rows[3000]["root"] == "b" * 2999 and rows[2999]["form"] is None


def test_symbols_give_enough_reduced_words():
    for words in (1, 40, 10**6, 10**9):
        for length in range(1, 40):
            count = symbols(length, words)
            assert count**length >= words and (count == 2 or (count - 1) ** length < words)


def test_no_part_of_the_vocabulary_is_broadcast(spark, monkeypatch):
    plans = []

    def written(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(spelling, "cut_lineage", written)
    counts = [("letter", 40), ("leter", 9), ("lette", 3), ("unrelated", 5)]
    found = spelling_variants(spark.createDataFrame(counts, "word string, n long"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) >= 3 and not any("Broadcast" in p for p in plans)
