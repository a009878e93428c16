"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm import decontamination, exact_dedup, language, near_dedup, packing, quality, search, sentence_pieces, substring_dedup, token_counts
from fleetcost.session import run_folder
from fleetcost.sources.snapshots import cut_lineage

QUALITY_THRESHOLD = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(parts: int, part: int):
    """Rows set aside for evaluation, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def language_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled rows that are not held out."""
    documents = _table(spark, sf_dir, "documents")
    dictionaries = language.learn_dictionaries(documents.filter(~_held_out(5, 0)))
    found = language.identify_language(documents, dictionaries)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "confident")


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    return score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    measured = cut_lineage(quality.with_statistics(documents))
    known = labels.filter(F.col("quality").isNotNull() & ~_held_out(4, 2)).select("doc_id", F.col("quality").alias("label"))
    trees = quality.fit_quality(measured.join(known, "doc_id"))
    score = measured.select("doc_id", _held_out(4, 2).alias("held_out"), quality.quality_score("statistics", trees).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    cut = packing.token_pieces(documents, _tokenizer("word_bpe_49k.json"))
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_counts_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte and token counts of every document, marking those over 1024 tokens."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def exact_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digests"))
    return exact_dedup.deduplicate(_table(spark, sf_dir, "documents"), index)


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its component of near-duplicates and whether it is the one kept."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents"))


def benchmark_leaks_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the number of edits."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def repeated_strings_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once 50-byte strings of earlier documents are removed."""
    left = substring_dedup.remove_repeats(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentence pieces of every document and the text read back from them, as a count and checksums."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = _table(spark, sf_dir, "documents").select("doc_id", sentence_pieces.round_trip("text", model).alias("both")).select("doc_id", "both.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_for_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
