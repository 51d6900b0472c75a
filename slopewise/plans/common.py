"""Shared pieces of the jobs: table paths and the listing/example views they start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.splits import holdout_side
from slopewise.functions.validation import FEATURE_WIDTH
from slopewise.sources.examples import read_examples, read_states, valid_examples
from slopewise.sources.listings import (
    VERSION_KEY,
    current_listings,
    read_dealers,
    read_estimates,
    read_listings,
    read_tuning_grid,
    with_price_value,
)

WIDTH = FEATURE_WIDTH


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_listings(spark, table_path(folder, "gem_listings"))


def dealers(spark: SparkSession, folder: str) -> DataFrame:
    return read_dealers(spark, table_path(folder, "dealers"))


def tuning_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_tuning_grid(spark, table_path(folder, "tuning_grid"))


def estimates(spark: SparkSession, folder: str) -> DataFrame:
    return read_estimates(spark, table_path(folder, "price_estimates"))


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_examples(spark, table_path(folder, "training_examples"))


def states(spark: SparkSession, folder: str) -> DataFrame:
    return read_states(spark, table_path(folder, "model_states"))


def valid(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Valid training examples (finite label, 4 finite features)."""
    return valid_examples(examples(spark, folder), WIDTH, columns)


def version_columns(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Distinct listing versions projected to ``columns`` (plus the version key).

    Copies of a version are identical in every column, so ``distinct`` over
    the projection yields exactly one row per version; it runs as a hash
    aggregate with map-side combining and reads only the projected columns.
    """
    cols = VERSION_KEY + [c for c in columns if c not in VERSION_KEY]
    return listings(spark, folder).select(*cols).distinct()


def current(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Current listings (highest revision per listing) with ``columns``."""
    return current_listings(listings(spark, folder).select("listing_id", "revision", *columns), columns)


def model_rows(spark: SparkSession, folder: str, with_side: bool = True) -> DataFrame:
    """Current listings usable by the encoded price model, with label and split side.

    Non-null price value, cut, color, clarity, carat and depth; ``label`` is
    the price value and ``side`` the keyed 75/25 split.
    """
    cur = with_price_value(
        current(spark, folder, ["dealer_id", "cut", "color", "clarity", "carat", "depth", "price"])
    )
    rows = cur.filter(
        F.col("price_value").isNotNull()
        & F.col("cut").isNotNull()
        & F.col("color").isNotNull()
        & F.col("clarity").isNotNull()
        & F.col("carat").isNotNull()
        & F.col("depth").isNotNull()
    ).select(
        "listing_id",
        "dealer_id",
        "cut",
        "color",
        "clarity",
        "carat",
        "depth",
        F.col("price_value").alias("label"),
    )
    if with_side:
        rows = rows.withColumn("side", holdout_side("listing_id"))
    return rows
