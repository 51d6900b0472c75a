"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.llm.batches import in_small_batches
from slopewise.llm.ngrams import hashed_trigrams

UNDETERMINED = "und"

# Hashed trigram buckets of a text vector.
BITS = 13

# Labelled texts that the model is fitted on: about so many of each language,
# chosen by a hash of doc_id.  The model doesn't grow with the corpus.
SAMPLE_PER_LANGUAGE = 400

CENTROIDS_PER_LANGUAGE = 4

# A text is rejected when its cosine distance from the nearest centroid is beyond
# that of the sample's texts by this factor (1 is the farthest possible distance).
REJECT_SHARE = 0.25

# ASCII letters in lower case; every other ASCII character separates words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
_FOLD[128:] = range(128, 256)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def trigram_buckets(text: str) -> np.ndarray:
    """Trigram buckets of the whole text: lower-case letters, words apart by one space."""
    data = _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    space = data == 32
    return hashed_trigrams(data[~(space & np.roll(space, 1)) | (np.arange(len(data)) == 0)], BITS)


@dataclass
class LanguageModel:
    """Unit centroids (one row each), their languages, rejection cosines and trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        rows = np.zeros((len(texts), 1 << BITS), np.float32)
        for row, text in zip(rows, texts):
            row += np.bincount(trigram_buckets(text), minlength=1 << BITS)
        return _unit(np.log1p(rows) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine to its nearest centroid, and whether that distance is rejected."""
        langs, scores, rejected = [], [], []
        for start in range(0, len(texts), 256):
            part = texts[start : start + 256]
            lettered = [has_letter(t) for t in part]
            near = self.vectors([t if ok else "" for t, ok in zip(part, lettered)]) @ self.centroids.T
            best = near.argmax(axis=1)
            top = near[np.arange(len(part)), best]
            for ok, b, cosine in zip(lettered, best.tolist(), top.tolist()):
                langs.append(self.languages[b] if ok else UNDETERMINED)
                scores.append(min(1.0, cosine) if ok else 0.0)
                rejected.append(not ok or cosine < self.least_cosine[b])
        return langs, scores, rejected


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from farthest-first seeds; returns at most ``k`` unit centroids."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        near = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([rows[near == c].mean(axis=0) for c in np.unique(near)]))
    return centres


class NothingToLearn(ValueError):
    """No text with a language and a letter."""


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fits centroids on a bounded sample of ``labelled`` (doc_id, text, lang).

    Rows without a language or without a letter are left out.  Raises
    :class:`NothingToLearn` when no labelled text is left.
    """
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        raise NothingToLearn("no labelled text to learn languages from")
    share = F.create_map(
        *[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))]
    )
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    sample = sorted(
        (r["lang"], r["doc_id"], r["grams"], r["counts"])
        for r in in_small_batches(known)
        .filter(drawn)
        .select("lang", "doc_id", "text")
        .mapInArrow(_gram_counts, "lang string, doc_id long, grams array<int>, counts array<int>")
        .collect()
    )
    if not sample:
        raise NothingToLearn("no labelled text to learn languages from")
    rows = np.zeros((len(sample), 1 << BITS), np.float32)
    for row, (_, _, grams, counts) in zip(rows, sample):
        row[grams] = np.log1p(counts)
    idf = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(rows * idf)
    names = np.array([lang for lang, *_ in sample], object)
    languages, centroids, least = [], [], []
    for lang in sorted(set(names)):
        own = rows[names == lang]
        centres = cluster(own, CENTROIDS_PER_LANGUAGE)
        near = own @ centres.T
        for c in range(len(centres)):
            mine = near[near.argmax(axis=1) == c, c]
            languages.append(lang)
            least.append(REJECT_SHARE * float(np.median(mine)) if len(mine) else 0.0)
        centroids.append(centres)
    return LanguageModel(languages, np.vstack(centroids), np.array(least), idf)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, ids, texts = (batch.column(i).to_pylist() for i in range(3))
        rows = [
            (lang, i, *np.unique(trigram_buckets(t), return_counts=True))
            for lang, i, t in zip(langs, ids, texts)
            if has_letter(t)
        ]
        kinds = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "doc_id", "grams", "counts"]
        )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred, score and rejected to every row of ``docs``, judged by the whole text.

    ``score`` is the cosine to the nearest centroid.  A text that is null or has
    no letter gets the language "und", score 0 and is rejected.  Columns of
    ``docs`` that have one of the three names are replaced; repeated rows are
    judged alike; an empty table gives an empty result.
    """
    added = ["lang_pred", "score", "rejected"]
    docs = docs.drop(*added)
    place = docs.columns.index("text")
    schema = (
        T.StructType([*docs.schema.fields])
        .add("lang_pred", "string")
        .add("score", "double")
        .add("rejected", "boolean")
    )

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, rejected = model.predict(batch.column(place).to_pylist())
            new = [
                pa.array(langs, pa.string()),
                pa.array(scores, pa.float64()),
                pa.array(rejected, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    return in_small_batches(docs).mapInArrow(judged, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out.

    Where none of these has a language and a letter, every document is undetermined.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    try:
        model = fit_language_model(docs.filter(~held_out()))
    except NothingToLearn:
        model = LanguageModel([UNDETERMINED], np.zeros((1, 1 << BITS), np.float32), np.ones(1), np.ones(1 << BITS, np.float32))
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
