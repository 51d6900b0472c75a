"""Quality rules: is a text more like trusted documents than like the raw corpus?"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.llm.batches import in_small_batches
from slopewise.llm.ngrams import hashed_trigrams

# Hashed trigram buckets of both multinomials.
BITS = 16

# Least mean log-likelihood ratio per n-gram (in nats) of a document that is kept.
# Prose scores about 0; symbol noise, shouting and tables score below -1.
LEAST_RATIO = -0.5

LEAST_WORDS = 50

COUNTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = [*COUNTED, "base_failed", "ratio", "kept"]

# Kinds of bytes: 0 starts a character, 1 continues one, 2 white space, 3 symbol.
_KIND = np.zeros(256, np.uint8)
_KIND[0x80:0xC0] = 1
_KIND[list(b" \t\n\x0b\x0c\r")] = 2
_KIND[list(b"#*$%&|<>")] = 3


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    covered, first = bytearray(len(words)), {}
    for i, window in enumerate(windows):
        seen = first.setdefault(window, i)
        if seen != i:
            covered[i : i + 3] = covered[seen : seen + 3] = b"\1\1\1"
    return sum(covered)


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a UTF-8 text."""
    words = text.split()
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=4).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        kinds[0] + kinds[3],
        kinds[3],
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _texts(batch: pa.RecordBatch, place: int) -> list[bytes]:
    return [t or b"" for t in batch.column(place).cast(pa.binary()).to_pylist()]


def _grams(text: bytes) -> np.ndarray:
    return hashed_trigrams(np.frombuffer(text, np.uint8), BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task's texts: one row per bucket, whatever the number of texts."""
    raw, trusted = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for batch in batches:
        for text, good in zip(_texts(batch, 0), batch.column(1).to_pylist()):
            counts = np.bincount(_grams(text), minlength=1 << BITS)
            raw += counts
            if good:
                trusted += counts
    found = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(found), pa.array(raw[found]), pa.array(trusted[found])],
        ["bucket", "raw", "trusted"],
    )


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every hashed trigram between trusted documents and all ``docs``.

    ``labels`` (doc_id, quality, toxic) names the trusted ones: quality 1 and not
    toxic.  Each bucket counts one more than was seen.  Without any trusted
    document, all ratios are 0, and only the base rules decide.
    """
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL")
    ids = good.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    # The ids grow with the corpus, so they are never broadcast.
    marked = in_small_batches(docs).select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left")
    counts = (
        marked.select("text", "trusted")
        .mapInArrow(_count_grams, "bucket long, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("trusted"))
        .toPandas()
        .to_numpy(np.int64)
        .reshape(-1, 3)
    )
    seen = np.ones((1 << BITS, 2))
    seen[counts[:, 0]] += counts[:, 1:]
    if not counts[:, 2].any():
        return np.zeros(1 << BITS, np.float32)
    seen = np.log(seen / seen.sum(axis=0))
    return (seen[:, 1] - seen[:, 0]).astype(np.float32)


def judge(ratios: np.ndarray, place: int) -> Callable:
    """Function for mapInArrow that adds the columns of ``ADDED``; the text is column ``place``."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch, place):
                counts, grams = text_counts(text), _grams(text)
                failed = counts[0] < LEAST_WORDS or 100 * counts[4] > 50 * counts[0]
                ratio = float(ratios[grams].mean()) if len(grams) else 0.0
                rows.append((*counts, failed, ratio, not failed and ratio >= LEAST_RATIO))
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            added = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 8, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *ADDED])

    return judged


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds counts and a verdict to every row of ``docs`` (doc_id, text, any others).

    A text fails the base rules with fewer than 50 words or with more than half
    of its words in repeated three-word windows.  Of the others, those are kept
    whose mean log-likelihood ratio per trigram reaches ``LEAST_RATIO``.  A null
    text has no words.  Columns of ``docs`` named like an added one are replaced;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    schema = T.StructType([*docs.schema.fields])
    for name in COUNTED:
        schema.add(name, "long")
    schema.add("base_failed", "boolean").add("ratio", "double").add("kept", "boolean")
    return docs.mapInArrow(judge(log_ratios(docs, labels), docs.columns.index("text")), schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return rate_quality(docs, labels).drop("text")
