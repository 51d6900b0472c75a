"""Boilerplate lines: dropped where they recur across a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.components import connected_components
from slopewise.session import run_dir, write_table

# A line is boilerplate on a site when more than this share of its pages has it: licence
# lines and notices often stand on one page in a hundred ...
BOILERPLATE_RATIO = 0.005
# ... and at least so many pages, so that a site of few pages keeps its texts.
LEAST_PAGES = 3

# Two pages of a site are near copies when they share this percentage of their
# five-word shingles.
NEAR_PERCENT = 70
# The similarity is first estimated from so many of a page's smallest shingle hashes.
SKETCH = 64
# Only an estimate within so many percent of NEAR_PERCENT needs the whole texts.
UNSURE = 20
# Pages meet that have one of so many smallest hashes in common.
MEETING = 16


def line_key(line: Column) -> Column:
    """64-bit hash of a line without its outer white space; null for a line without a word."""
    bare = F.btrim(line, F.lit(" \t\x0b\x0c\r"))
    return F.when(bare != "", F.xxhash64(bare))


def shingle_set(text: Column) -> Column:
    """Distinct hashes of a text's five-word shingles; a shorter text is one shingle."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def shingles(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - 5, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(5))))

    # The one-element array makes the word hashes a variable, so they are computed once.
    return F.array_distinct(F.flatten(F.transform(F.array(hashes), shingles)))


def near_copies(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page, first) for every page of ``pages`` (source, page, sketch) with near copies on its site.

    ``first`` is the same for all pages that near copies link.  Pages that share
    one of their smallest shingle hashes meet one of them, another one for each
    hash, so the work grows with the number of pages and not with its square.
    Where the sketches leave it open, the whole texts decide, which are read again
    from ``docs`` (source, text) for these pages only.
    """
    met = pages.select("source", "page", F.explode(F.slice("sketch", 1, MEETING)).alias("hash"))
    hosts = (
        met.groupBy("source", "hash")
        .agg(F.min_by("page", F.xxhash64("page", "hash")).alias("host"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    pairs = met.join(hosts, ["source", "hash"]).filter("page <> host").select("page", "host").distinct()
    host = pages.select(F.col("page").alias("host"), F.col("sketch").alias("other"))
    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(least, F.array_intersect("sketch", "other")))
    judged = (
        pairs.join(pages.select("page", "sketch"), "page")
        .join(host, "host")
        .select("page", "host", (100 * shared / F.size(least)).alias("percent"))
        .filter(F.col("percent") >= NEAR_PERCENT - UNSURE)
    )
    judged = write_table(judged, run_dir(docs.sparkSession, "page-pairs"))
    sure = F.col("percent") >= NEAR_PERCENT + UNSURE
    unsure = judged.filter(~sure)
    # Written as a table, the ids have a known size, by which Spark chooses how to join them.
    asked = unsure.select("page").union(unsure.select("host")).distinct()
    asked = write_table(asked, run_dir(docs.sparkSession, "unsure-pages"))
    texts = docs.select(page_key().alias("page"), "text").join(asked, "page", "left_semi").dropDuplicates(["page"])
    texts = write_table(texts, run_dir(docs.sparkSession, "unsure-texts"))
    both = F.size(F.array_intersect("mine", "other"))
    compared = (
        unsure.join(texts, "page")
        .join(texts.select(F.col("page").alias("host"), F.col("text").alias("host_text")), "host")
        .select("page", "host", shingle_set(F.col("text")).alias("mine"), shingle_set(F.col("host_text")).alias("other"))
        .select("page", "host", both.alias("both"), (F.size("mine") + F.size("other")).alias("sizes"))
        .filter(100 * F.col("both") >= NEAR_PERCENT * (F.col("sizes") - F.col("both")))
    )
    links = judged.filter(sure).select("page", "host").union(compared.select("page", "host")).toDF("a", "b")
    return connected_components(links).select(F.col("node").alias("page"), F.col("component").alias("first"))


def page_key() -> Column:
    """What names a page: its site and text."""
    return F.xxhash64("source", "text")


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """For each site (``source``) the keys of its boilerplate lines, as one array.

    Copies and near copies of a text count as one page, or else a page that was
    crawled often would lose all its lines.  A site has at most (lines of an
    average page) / ``BOILERPLATE_RATIO`` such lines, so the arrays stay small.

    One scan turns each text into the keys of its lines and a sketch of its shingles.
    Only these are shuffled and written.
    """
    texts = docs.filter("source IS NOT NULL AND text IS NOT NULL").select("source", "text")
    keys = F.array_compact(F.array_distinct(F.transform(F.split("text", "\n"), line_key)))
    sketch = F.slice(F.sort_array(shingle_set(F.col("text"))), 1, SKETCH)
    pages = texts.select("source", page_key().alias("page"), keys.alias("lines"), sketch.alias("sketch"))
    pages = write_table(pages.dropDuplicates(["page"]), run_dir(docs.sparkSession, "site-pages"))
    lines = pages.join(near_copies(pages.drop("lines"), texts), "page", "left").select(
        "source", F.coalesce("first", "page").alias("page"), "lines"
    )
    totals = lines.groupBy("source").agg(F.countDistinct("page").alias("total"))
    return (
        lines.select("source", "page", F.explode("lines").alias("line"))
        .groupBy("source", "line")
        .agg(F.countDistinct("page").alias("pages"))
        .filter(F.col("pages") >= LEAST_PAGES)
        .join(totals, "source")
        .filter(F.col("pages") > F.col("total") * BOILERPLATE_RATIO)
        .groupBy("source")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of its texts.

    Needs the columns text and source and keeps all others, whatever their names; adds
    n_dropped_lines, or replaces a column of that name.  A text may end up empty,
    but its row stays.  Null texts and texts without a source stay as they are,
    as do lines without a word.  Repeated rows count as one page and lose the same
    lines.  A line of one word that recurs is boilerplate like any other.  An empty
    table gives an empty result.
    """
    docs = docs.drop("n_dropped_lines")
    found = write_table(boilerplate_lines(docs), run_dir(docs.sparkSession, "boilerplate"))
    # Names that are longer than all others, so that they clash with none.
    listed, good = ("_" * max(map(len, docs.columns)) + end for end in ("listed", "good"))
    found = found.select(F.col("source").alias(f"{listed}_on"), F.col("boilerplate").alias(listed))
    lines = F.split("text", "\n")
    # The long list of the site is gone through once, not once for each line.
    bad = F.array_intersect(F.transform(lines, line_key), listed)
    kept = F.flatten(
        F.transform(F.array(bad), lambda b: F.filter(lines, lambda x: ~F.coalesce(F.array_contains(b, line_key(x)), F.lit(False))))
    )
    return (
        docs.join(found, docs["source"] == found[f"{listed}_on"], "left")
        .withColumn(good, F.when(F.col(listed).isNotNull() & F.col("text").isNotNull(), kept))
        .withColumn("n_dropped_lines", F.coalesce(F.size(lines) - F.size(good), F.lit(0)))
        .withColumn("text", F.coalesce(F.array_join(good, "\n"), F.col("text")))
        .select(*(f"`{c}`" for c in docs.columns), "n_dropped_lines")
    )


# DuckDB: the same over a table `documents` (doc_id, source, text), with the lines themselves.
# A table `near_copies` (source, text, page) names the page that each text counts as.
BOILERPLATE_SQL = r"""
WITH pages AS (
  SELECT DISTINCT source, text, page FROM documents JOIN near_copies USING (source, text)
), lines AS (
  SELECT DISTINCT source, page, trim(unnest(string_split(text, chr(10))), concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))) AS line
  FROM pages
), bad AS (
  SELECT source, list(line) AS lines FROM (
    SELECT source, line FROM lines JOIN (SELECT source, count(DISTINCT page) AS total FROM pages GROUP BY 1)
      USING (source)
    WHERE line <> '' GROUP BY source, line, total HAVING count(*) >= 3 AND count(*) > 0.005 * total
  ) GROUP BY source
)
SELECT doc_id, CASE WHEN lines IS NULL OR text IS NULL THEN text ELSE coalesce(array_to_string(
    list_filter(string_split(text, chr(10)),
                lambda l: NOT list_contains(lines, trim(l, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))))), chr(10)), '') END AS text
FROM documents LEFT JOIN bad USING (source)
"""


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across their source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs).select("doc_id", "text", "n_dropped_lines")
