"""Sentence pieces against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from fleetcost.llm import queries
from fleetcost.llm.sentence_pieces import decode, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
_RNG = random.Random(3)
TEXTS = [None, "", " ", "  ", "a", " a", "the  cat   sat ", "▁", "▁▁ the", "<s> </s> <unk> <0x41>", "naïve façade — 漢字かな交じり文 🙂", "tab\tline\n\r\x00end", "x" * 5000, "漢" * 3000, " " * 70]
TEXTS += ["".join(_RNG.choices(" \n.,'<>abcdehiorstn éß漢🙂▁", k=_RNG.randint(1, 200))) for _ in range(300)]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_library(spark, library):
    texts = spark.createDataFrame([(k, text, "other") for k, text in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = texts.select("doc_id", encode("text", MODEL).alias("found")).withColumn("back", decode("found", MODEL)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = library.encode(TEXTS[row["doc_id"]] or "")
        assert row["found"] == expected
        assert row["back"] == library.decode(expected)
    assert texts.filter("false").select(encode("text", MODEL)).collect() == []


def test_ids_that_no_text_gives_are_decoded_like_the_library(spark, library):
    byte = {b: library.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
    lists = [[], [0], [1, 2], [byte[0xE6]], [byte[0xE6], byte[0xBC]], [byte[0xFF], byte[0x41]], [byte[0xF0], byte[0x9F], 300, byte[0x99]], [_RNG.randrange(3, 32000) for _ in range(400)]]
    lists += [[byte[_RNG.randrange(100, 256)] for _ in range(60)] for _ in range(20)]
    rows = spark.createDataFrame([(k, ids) for k, ids in enumerate(lists)] + [(-1, None)], "k int, ids array<int>").select("k", decode("ids", MODEL).alias("text")).collect()
    assert {r["k"]: r["text"] for r in rows} == {-1: None} | {k: library.decode(ids) for k, ids in enumerate(lists)}


def test_registered_columns(spark, library, tmp_path):
    spark.createDataFrame([(7, "two words"), (8, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in queries.encoded_documents(spark, str(tmp_path)).collect()}
    ids = ",".join(map(str, library.encode("two words")))
    expected = spark.range(1).select(F.sha2(F.lit(ids), 256), F.sha2(F.lit("two words"), 256), F.sha2(F.lit(""), 256)).first()
    assert (rows[7]["n_tokens"], rows[7]["ids_sha256"], rows[7]["decoded_sha256"]) == (ids.count(",") + 1, expected[0], expected[1])
    assert (rows[8]["n_tokens"], rows[8]["ids_sha256"], rows[8]["decoded_sha256"]) == (0, expected[2], expected[2])
