"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.jaccard_join import Similarity, jaccard_components
from slopewise.llm.language_id import fit_language_model, predict_languages
from slopewise.llm.line_dedup import drop_boilerplate_lines
from slopewise.llm.packing import pack_documents
from slopewise.llm.quality import rate_quality
from slopewise.llm.vocabulary import tokenizer_path
from slopewise.session import run_dir, write_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; the folder's labels name the trusted ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return rate_quality(docs, labels).filter("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents near enough to a language that the labelled ones are written in.

    Without a labelled text to learn from, all texts with a letter stay.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = lettered.filter("lang IS NOT NULL AND doc_id IS NOT NULL")
    if labelled.isEmpty():
        return lettered
    return predict_languages(docs, fit_language_model(labelled)).filter("NOT rejected").select(*docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across their source."""
    changed = F.col("n_dropped_lines") > 0
    length = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")
    return drop_boilerplate_lines(docs).withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies.

    Near copies share 80 % or more of their five-word shingles, or are linked by
    documents that do.  Documents without words or without a doc_id all stay.
    """
    copies = jaccard_components(docs, Similarity(words=5, percent=80)).filter("doc_id <> component_id")
    dropped = write_table(copies.select("doc_id").distinct(), run_dir(spark, "near-copies"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_known_languages),
    ("site boilerplate", drop_site_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), run_dir(spark, name.replace(" ", "-")))
    return docs
