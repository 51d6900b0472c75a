"""Exact deduplication by a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.session import run_dir, write_table

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Runs that one merge step joins: each round leaves a sixteenth of them.
FAN_IN_BITS = 4

# What must agree for two texts to count as equal: a 256-bit digest, verified by
# a second, independent hash and the length.
KEY = ["digest", "check", "n_bytes"]


def digest_runs(docs: DataFrame) -> DataFrame:
    """One narrow row per document, in runs sorted by digest (one run per input partition)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    return docs.select(
        "doc_id",
        F.char_length(text).alias("n_chars"),
        F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.xxhash64(bare).alias("check"),
        F.octet_length(bare).alias("n_bytes"),
        F.spark_partition_id().alias("run"),
    ).sortWithinPartitions("digest")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merges all runs: for each distinct text its size and the row that stays.

    In every round, runs whose numbers agree but for their last bits exchange
    their rows, and each merged run keeps one row per text: the count so far
    and the best candidate.  A text that fills a third of the table is thus
    one row per run before anything is shuffled.
    """
    best = F.struct(
        (-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"
    )
    merged = runs.groupBy(*KEY, "run").agg(
        F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    last = runs.agg(F.max("run")).first()[0] or 0
    while last > 0:
        last >>= FAN_IN_BITS
        merged = (
            merged.withColumn("run", F.shiftright("run", FAN_IN_BITS))
            .groupBy(*KEY, "run")
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return merged.drop("run")


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the row that stays of its group of equal texts.

    Texts are equal when they are the same after deleting ASCII white space; a
    null text counts as empty.  The longest original text stays (in code
    points), then the smallest doc_id; a null doc_id comes last.  Rows repeated
    with the same doc_id and length are one document and share its decision.
    Other columns are ignored.  An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    runs = write_table(digest_runs(docs), run_dir(docs.sparkSession, "digest-runs"))
    copies = merge_runs(runs).filter("group_size > 1")
    joined = runs.join(copies, KEY, "left")
    alone = F.col("group_size").isNull()
    stays = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (
        F.col("n_chars") == -F.col("best.order")
    )
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | stays).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


# DuckDB: the same decisions over a table `documents`.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, each with the document that stays."""
    return mark_exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
