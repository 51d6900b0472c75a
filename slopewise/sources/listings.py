"""The gem listing feed: declared schema, re-delivery removal and current versions.

The feed delivers one line per listing version; a version can arrive more than
once (re-deliveries are identical copies) and later revisions re-price a
listing.  Three views of it serve the jobs:

- raw lines (:func:`read_listings`),
- distinct versions, one row per ``(listing_id, revision)``
  (:func:`listing_versions`),
- current listings, one row per ``listing_id`` holding its highest revision
  (:func:`current_listings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.functions.parsing import price_value

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("dealer_id", T.LongType()),
        T.StructField("cut", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("clarity", T.StringType()),
        T.StructField("carat", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("table_pct", T.DoubleType()),
        T.StructField("length_mm", T.DoubleType()),
        T.StructField("width_mm", T.DoubleType()),
        T.StructField("height_mm", T.DoubleType()),
        T.StructField("price", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]
VERSION_KEY = ["listing_id", "revision"]

DEALER_SCHEMA = T.StructType(
    [
        T.StructField("dealer_id", T.LongType()),
        T.StructField("dealer_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("joined_on", T.DateType()),
    ]
)

TUNING_GRID_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("elastic_net", T.DoubleType()),
    ]
)

ESTIMATE_SCHEMA = T.StructType(
    [
        T.StructField("estimate_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("model_run", T.StringType()),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines, read with the declared schema (no inference)."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def read_dealers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEALER_SCHEMA).parquet(path)


def read_tuning_grid(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TUNING_GRID_SCHEMA).parquet(path)


def read_estimates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ESTIMATE_SCHEMA).parquet(path)


def with_price_value(df: DataFrame, out: str = "price_value") -> DataFrame:
    """Adds the parsed price beside the original text, which is kept unchanged."""
    return df.withColumn(out, price_value("price"))


def listing_versions(lines: DataFrame) -> DataFrame:
    """One row per ``(listing_id, revision)``.

    Copies of a version are identical, so any one serves; the aggregation
    collapses copies map-side before the shuffle, so a heavily re-delivered
    version costs no more than its partial aggregate.
    """
    return lines.dropDuplicates(VERSION_KEY)


def current_listings(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``listing_id``: its highest revision, with ``columns`` unchanged.

    Implemented as a single aggregation keyed by ``listing_id`` that keeps the
    maximum of ``(revision, columns...)``; this both removes re-deliveries and
    picks the latest version in one shuffle, with partial aggregation on the
    map side.  Pass only the columns a job needs so the scan reads no others.
    """
    cols = [c for c in (columns or LISTING_COLUMNS) if c not in VERSION_KEY]
    latest = F.max(F.struct(F.col("revision"), *[F.col(c) for c in cols])).alias("_v")
    return lines.groupBy("listing_id").agg(latest).select(
        "listing_id", "_v.revision", *[F.col("_v")[c].alias(c) for c in cols]
    )
