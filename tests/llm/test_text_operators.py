"""Corpus operators on small made-up texts, against plain Python versions of the same rule."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from fleetcost.llm import decontamination, exact_dedup, language, near_dedup, packing, quality, substring_dedup, token_counts
from fleetcost.llm.scratch import scratch_table
from fleetcost.llm.words import shingle_sets
from fleetcost.session import run_folder

_RNG = random.Random(5)
_WORDS = ["".join(_RNG.choices("abcdefghijklmnop", k=_RNG.randint(2, 9))) for _ in range(400)]


def _prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=n))


BASE, OTHER = _prose(200, 1), _prose(150, 2)
#: Made up for the tests: nulls, empty texts, copies, near copies, a very long text and one without blanks.
TEXTS = [None, "", "  \n", BASE, BASE, BASE.replace(" ", "\n", 3), BASE + " " + _prose(4, 3), OTHER, OTHER[:300] + BASE[:400], "one two", "ONE  two", "é" * 70, _prose(9000, 4), "x" * 3000, BASE[:49], BASE[:50]]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts beside columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, t, "a", "b", -k) for k, t in enumerate(TEXTS)], "doc_id long, text string, digest string, bucket string, id long")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.filter("false")


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(documents, nothing):
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = _rows(token_counts.count_tokens(documents, path))
    assert [rows[k]["n_tokens"] for k in range(len(TEXTS))] == [len(tokenizer.encode(t or "").ids) for t in TEXTS]
    assert [rows[k]["n_bytes"] for k in range(len(TEXTS))] == [len((t or "").encode()) for t in TEXTS]
    assert token_counts.count_tokens(nothing, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segments_give_the_same_ids_as_whole_texts(name):
    from tokenizers import Tokenizer

    tokenizer, encoder = Tokenizer.from_file(_tokenizer(name)), token_counts.id_encoder(_tokenizer(name))
    rng = random.Random(3)
    parts = [*"ab'st! .,<|>²ⅧéÉ9\n\t\r\x0b\x1c\x85_ẞİ", " ", " ", "́", "<|endoftext|>", "'ll", "the"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert encoder.encode([text])[0] == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_long_texts_are_cut_without_loss():
    text = _prose(2000, 9)
    cut = list(token_counts.pieces(text, 500))
    assert len(cut) > 5 and "".join(cut) == text and all(p.startswith(" ") for p in cut[1:])


def test_exact_copies_keep_the_largest_id_and_later_batches_match_the_index(spark, documents, nothing):
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digests"), buckets=4)
    rows = _rows(exact_dedup.deduplicate(documents, index))
    for k, text in enumerate(TEXTS):
        group = [j for j, t in enumerate(TEXTS) if (t or "") == (text or "")]
        assert (rows[k]["keep_id"], rows[k]["group_size"], rows[k]["kept"]) == (max(group), len(group), k == max(group))
        assert rows[k]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    later = documents.selectExpr("doc_id + 100 AS doc_id", "if(doc_id = 7, 'new', text) AS text")
    assert [k for k, r in _rows(exact_dedup.deduplicate(later, index)).items() if r["kept"]] == [107]
    assert exact_dedup.deduplicate(nothing, index).count() == 0


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(documents, nothing):
    sets = [_shingles(t) for t in TEXTS]
    label = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = _rows(near_dedup.near_duplicates(documents))
    assert [(rows[k]["n_shingles"], rows[k]["component_id"]) for k in range(len(TEXTS))] == [(len(s), c) for s, c in zip(sets, label, strict=True)]
    assert label[6] == 3 and near_dedup.near_duplicates(nothing).count() == 0


def test_links_between_texts_that_share_a_common_passage_are_found(spark):
    common = _prose(60, 20)
    texts = []
    for k in range(60):
        own = _prose(40, 100 + k)
        texts += [f"{common} {own}", f"{common} {own[: len(own) - 10 - 2 * k]} {_prose(1 + k % 9, 300 + k)}"]
    sets = [_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in range(3):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = _rows(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert 60 < len(set(label)) < 120 and [rows[k]["component_id"] for k in range(len(texts))] == label


def test_open_pairs_are_named_once_by_the_first_bucket_they_share(spark):
    bands = {2: [10, 11], 3: [10, 11], 4: [20, 21], 5: [20, 21]}
    held = [(node, 100, band, bucket, 1 - band) for node, buckets in bands.items() for band, bucket in enumerate(buckets)]
    # Texts 2 and 3 lie too far apart, which only the distances to the first bucket's centre show.
    compared = [(centre, node, 10 if (centre, node) == (1, 3) else 70, 100) for centre in (0, 1) for node in bands]
    pairs = near_dedup.open_pairs(
        spark.createDataFrame(held, "node long, size long, band int, bucket long, centre long"),
        spark.createDataFrame(compared, "a long, b long, shared long, joint long"),
        spark.createDataFrame([], "node long, component long"),
        spark.createDataFrame([(node, [0] * 16, buckets) for node, buckets in bands.items()], "node long, map array<long>, bands array<long>"),
        75,
    )
    assert [tuple(r) for r in pairs.collect()] == [(4, 5)]


def test_signature_agreement_estimates_similarity():
    a, b = _prose(1000, 1), _prose(1000, 1)[: -1500] + _prose(250, 8)
    x, y = shingle_sets(pa.array([a, b]))
    true = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
    assert abs((near_dedup.signature(x) == near_dedup.signature(y)).mean() - true) < 0.15


def test_hashing_long_columns_takes_little_memory():
    texts = pa.array(["some words that come again " * 40] * 5000)
    tracemalloc.start()
    try:
        sets = shingle_sets(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sets) == 5000 and {len(s) for s in sets} == {5}
    assert peak < 50e6


def test_repeated_strings_equal_a_direct_search(documents, nothing):
    rows, seen = _rows(substring_dedup.remove_repeats(documents)), set()
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        covered = {q for p, s in enumerate(own) if s in seen for q in range(p, p + 50)}
        seen.update(own)
        spans = sum(q - 1 not in covered for q in covered)
        assert (rows[k]["n_removed"], rows[k]["n_spans"], bytes(rows[k]["kept"])) == (len(covered), spans, bytes(c for q, c in enumerate(data) if q not in covered)), k
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_repeated_strings_are_compared_a_slice_at_a_time(spark, monkeypatch):
    slices = []

    @contextmanager
    def watched(df):
        with scratch_table(df) as table:
            if "low" in table.columns:
                slices.append({r[0] % 4 for r in table.collect()})
            yield table

    monkeypatch.setattr(substring_dedup, "scratch_table", watched)
    start, shared, end = _prose(30, 21), _prose(900, 22), _prose(30, 23)
    documents = spark.createDataFrame([(1, shared), (2, start + "#" + shared[7:-7] + "#" + end)], "doc_id long, text string")
    rows = _rows(substring_dedup.remove_repeats(documents))
    assert bytes(rows[2]["kept"]).decode() == start + "##" + end
    assert set.union(*slices) == {0, 1, 2, 3} and all(len(found) <= 1 for found in slices)


def test_packing_places_every_token_once(documents, nothing):
    cut = packing.token_pieces(documents, _tokenizer("word_bpe_49k.json"), capacity=256)
    placed = packing.pack(cut, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == cut.count() and set(placed.doc_id) == set(range(len(TEXTS)))
    for _, row in placed.groupby("sequence_id"):
        assert (row.length.cumsum() - row.length == row.offset).all() and row.length.sum() <= 256
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 256) + 1
    assert packing.pack(packing.token_pieces(nothing, _tokenizer("word_bpe_49k.json"))).count() == 0


def test_crossover_keeps_every_piece_and_the_capacity():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 90, 500)
    parents = packing.evolve(lengths, [], 100, rng)
    child = packing.crossover(lengths, parents[0], parents[-1], 100, rng)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= 100


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark, nothing):
    item = _prose(25, 50)
    changed = item.replace(item.split()[4], "changed").upper().replace(" ", ", ")
    texts = [None, "", BASE, f"{OTHER} {item} {OTHER}", f"{BASE} {changed}", item, " ".join(item.split()[:9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "the of"), (1, item)], "item_id int, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(3, 1), (4, 1), (5, 1)]
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.filter("false")).count() == 0


def _mistyped(text: str, rng: random.Random) -> str:
    """A fifth of the characters replaced, left out or doubled."""
    letters = list(text)
    for at in rng.sample(range(len(letters)), len(letters) // 5):
        letters[at] = rng.choice(["", rng.choice("qrstuvwxyz"), letters[at] * 2])
    return "".join(letters)


def _reworded(text: str, rng: random.Random) -> str:
    """Whole words replaced, with up to a fifth of the characters."""
    words, left = text.split(), len(text) // 5
    for at in rng.sample(range(len(words)), len(words)):
        if len(words[at]) <= left:
            left -= len(words[at])
            words[at] = "".join(rng.choices("qrstuvwxyz", k=len(words[at])))
    return " ".join(words)


@pytest.mark.parametrize("edit", [_mistyped, _reworded])
def test_edited_items_are_found_wherever_they_stand(spark, edit):
    """The edited passages are made up for the test."""
    rng = random.Random(8)
    items = [_prose(rng.randint(15, 60), 1000 + k) for k in range(400)]
    texts = [(k, f"{_prose(rng.randint(0, 40), 2000 + k)} {edit(item, rng)} {_prose(30, 3000 + k)}") for k, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id int, text string"), benchmark).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found)
    assert len(found) >= decontamination.RECALL * len(items)


def test_short_items_and_scripts_without_blanks(spark):
    """The benchmark items are made up for the test."""
    chinese = "水在标准大气压下加热到一百摄氏度时会沸腾并变成水蒸气"
    items = ["Capital of Peru?", "北京大学", chinese, "ที่นี่", "?!"]
    texts = ["the capital,  of PERU is", "the capital of Perugia", "他在北京大学学习", f"问题{chinese.replace('加热', '加温')}。答案", "อยู่ที่นี่ครับ", "ทานา ?!", "capital of chile"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), benchmark)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (2, 1, 0), (3, 2, 1), (4, 3, 0)]


def test_edits_inside_equals_the_textbook_recurrence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            above, row[0], corner = row[:], i, 0
            for j, y in enumerate(b, 1):
                corner = above[j - 1]
                row[j] = min(above[j] + 1, row[j - 1] + 1, corner + (x != y))
        assert decontamination.edits_inside(a, b) == min(row)


def test_language_by_compression(spark, documents, nothing):
    rng = random.Random(6)
    vocabularies = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(60)] for lang, letters in {"aa": "abcdefg", "bb": "stuvwxyz"}.items()}
    rows = [(lang, " ".join(rng.choices(words, k=40))) for lang, words in vocabularies.items() for _ in range(60)]
    labelled = spark.createDataFrame([*rows[:50], *rows[60:110], (None, "abc"), ("aa", None)], "lang string, text string")
    dictionaries = language.learn_dictionaries(labelled)
    assert set(dictionaries) == {"aa", "bb"}
    held_out = rows[50:60] + rows[110:]
    texts = spark.createDataFrame([*enumerate(t for _, t in held_out), (90, None), (91, " 12!")], "doc_id long, text string")
    found = _rows(language.identify_language(texts, dictionaries))
    assert [found[k]["lang_pred"] for k in range(len(held_out))] == [lang for lang, _ in held_out]
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify_language(documents, {}).collect()} == {"und"}
    assert language.learn_dictionaries(labelled.filter("false")) == {} and language.identify_language(nothing, dictionaries).count() == 0


def test_quality_separates_marked_up_texts(spark, documents):
    texts = [(k, _prose(60, k) if k % 2 else _prose(60, k).replace(" ", "*** ")) for k in range(200)]
    measured = quality.with_statistics(spark.createDataFrame(texts, "doc_id long, text string"))
    trees = quality.fit_quality(measured.filter("doc_id < 140").selectExpr("statistics", "doc_id % 2 AS label"), rounds=5)
    scores = _rows(measured.filter("doc_id >= 140").select("doc_id", quality.quality_score("statistics", trees).alias("score")))
    assert all((r["score"] >= 0.5) == (k % 2 == 1) for k, r in scores.items())
    odd = quality.with_statistics(documents).select(quality.quality_score("statistics", trees).alias("score")).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.fit_quality(measured.filter("false").selectExpr("statistics", "0 AS label")).score(np.zeros((1, len(quality.STATISTICS))))[0] == pytest.approx(0.5)


def test_parity_maps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 30, 300, 5000):
        left = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for kept in (0, size // 2, size - 1, size):
            right = np.append(left[:kept], rng.integers(0, 1 << 63, size // 3, dtype=np.uint64))
            maps = [near_dedup.parity_map(np.unique(s)).view(np.uint64) for s in (left, right)]
            assert np.bitwise_count(maps[0] ^ maps[1]).sum() <= len(np.setxor1d(left, right))
