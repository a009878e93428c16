"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of texts
is first reduced to one row per digest where it is read, so a text repeated
millions of times reaches the shuffle once per task. A sort-merge anti-join
with the index then finds the new digests, which are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.sources.snapshots import cut_lineage


class DigestIndex:
    """A digest index kept in ``folder``; an existing one is opened again by any later session."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder = spark, folder
        self.table = "digest_index_" + "".join(c if c.isalnum() else "_" for c in folder.rsplit("/", 1)[-1])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index does not hold yet."""
        fresh = digests.select("digest", "keep_id").join(self.rows(), "digest", "left_anti")
        fresh.write.insertInto(self.table)


def deduplicate(documents: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add the batch to the index and say for each row whether it stays.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    in one batch the row with the largest id stays; a text that an earlier
    batch brought keeps the id it had then, and all its new copies go.
    Returns ``keep_id``, ``group_size`` (copies in this batch), ``kept`` and
    ``text_sha256`` beside the id.
    """
    digests = documents.select(F.col(id_column).alias("id"), F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256)).alias("digest"))
    # Written before it is joined: the join then shuffles both sides itself, and can split a digest that very many rows share.
    groups = cut_lineage(digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    index.add(groups)
    known = index.rows().select("digest", F.col("keep_id").alias("known_id"))
    resolved = cut_lineage(groups.join(known, "digest").select("digest", F.col("known_id").alias("keep_id"), "group_size"))
    return digests.join(resolved, "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
