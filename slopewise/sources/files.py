"""File sources and generated example tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Text is quoted and a quote doubled, so backslashes, commas and line breaks stay as
# they are; a null is told from an empty text by its own mark, \N.  A text that is the mark,
# or the mark after more backslashes, is written with one backslash more.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _change_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


def write_csv(df: DataFrame, path: str) -> None:
    """Writes CSV files with a header row that :func:`read_csv` reads back without loss."""
    df = _change_texts(df, r"\A(\\+N)\z", r"\\$1")
    df.write.options(**CSV_FORMAT, quoteAll=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV scan with a header row.

    With ``schema`` the columns are read as declared, in the format of
    :func:`write_csv` (preferred at scale: inference costs an extra pass over the
    files); without it the types are inferred.
    """
    if schema is not None:
        return _change_texts(spark.read.options(**CSV_FORMAT).schema(schema).csv(path), r"\A\\(\\+N)\z", "$1")
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def linear_dataset(
    spark: SparkSession,
    start: int = 1,
    stop: int = 10_000,
    step: int = 2,
    slope: float = 5.0,
    intercept: float = 2.0,
) -> DataFrame:
    """An ordered ramp ``y = slope·x + intercept`` with features ``[x, 1.0]``.

    Rows are generated on the executors by ``spark.range``; ``seq`` (= x) is
    the training order.
    """
    x = F.col("id").cast("double")
    return spark.range(start, stop, step).select(
        F.col("id").alias("seq"),
        (F.lit(float(slope)) * x + F.lit(float(intercept))).alias("label"),
        F.array(x, F.lit(1.0)).alias("features"),
    )


def to_examples(df: DataFrame, label: str, features: list[str], bias: bool = True) -> DataFrame:
    """Shape columns into ``(label, features)`` with a trailing 1.0 bias when asked."""
    cols = [F.col(c).cast("double") for c in features]
    if bias:
        cols.append(F.lit(1.0))
    return df.select(F.col(label).cast("double").alias("label"), F.array(*cols).alias("features"))
