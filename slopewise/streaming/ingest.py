"""Streaming ingest and scoring of the listing feed.

Re-delivered lines are dropped across micro-batches by streaming
deduplication on ``(listing_id, revision)``.  It keeps one state entry per
version seen, with no watermark, because a re-delivery or a late version may
arrive any time after its first copy and must neither be dropped nor repeated.
At large scale, run it with the RocksDB state store
(:func:`slopewise.streaming.use_rocksdb_state`) so that state lives on
executor disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slopewise.sources.listings import LISTING_SCHEMA, VERSION_KEY, with_price_value


def listing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream, with the declared listing schema."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_listings(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Clean versions of arriving feed lines, appended to a Parquet table.

    Returns the configured writer; start it with an output path (or use
    :func:`slopewise.streaming.run_to_end`).
    """
    lines = listing_stream(spark, source, max_files_per_trigger)
    clean = with_price_value(lines).dropDuplicates(VERSION_KEY)
    return (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )


def score_listings(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    weights: list[float],
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """One prediction per listing version with a fixed linear price model.

    prediction = w_carat·carat + w_depth·depth + w_bias (null when carat or
    depth is null); re-delivered lines are scored once.
    """
    if len(weights) != 3:
        raise ValueError("weights must be [w_carat, w_depth, w_bias]")
    w_carat, w_depth, w_bias = (float(w) for w in weights)
    lines = listing_stream(spark, source, max_files_per_trigger)
    versions = lines.select("listing_id", "revision", "carat", "depth").dropDuplicates(VERSION_KEY)
    scored = versions.select(
        "listing_id",
        "revision",
        (F.lit(w_carat) * F.col("carat") + F.lit(w_depth) * F.col("depth") + F.lit(w_bias)).alias(
            "prediction"
        ),
    )
    return (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
