"""Training examples and saved optimizer state for the descent trainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.functions.validation import FEATURE_WIDTH, example_reasons, is_valid_example

EXAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("velocity", T.ArrayType(T.DoubleType())),
        T.StructField("last_seq", T.LongType()),
        T.StructField("examples_seen", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

EXAMPLE_COLUMNS = ["example_id", "series", "seq", "label", "features"]


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Raw training examples with the declared schema."""
    return spark.read.schema(EXAMPLE_SCHEMA).parquet(path)


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Saved optimizer state, one row per series."""
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def valid_examples(
    examples: DataFrame, width: int = FEATURE_WIDTH, columns: list[str] | None = None
) -> DataFrame:
    """Rows the trainers may use: finite label, ``width`` finite features."""
    return examples.filter(is_valid_example(width=width)).select(*(columns or EXAMPLE_COLUMNS))


def quarantined_examples(examples: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Rows the trainers must not use, each with every failed check."""
    return (
        examples.select("example_id", "series", example_reasons(width=width).alias("reasons"))
        .filter(F.size("reasons") > 0)
    )
