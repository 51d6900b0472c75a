"""Exact Jaccard join of word n-gram sets, with skipping by position and by set relation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.llm.batches import in_small_batches
from slopewise.llm.components import connected_components
from slopewise.session import run_dir, write_table

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True

# Sets compared at once in one task; a larger group is compared block by block.
BLOCK = 4096


@dataclass(frozen=True)
class Similarity:
    """N-grams of ``words`` words; two sets link at ``percent`` % Jaccard similarity or more.

    ``percent`` must be above 50.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")

    def lacking(self, size: int) -> int:
        """How many n-grams of a set of ``size`` a linked set may lack."""
        return size - -(-self.percent * size // 100)

    def spare(self, size: int) -> int:
        """``lacking`` of the smallest set that may link to one of ``size``."""
        return self.lacking(-(-self.percent * size // 100))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX[1]
    return x ^ x >> np.uint64(29)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word: the sum of mixed values of its bytes and their places in it."""
    raw = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[raw]
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(starts, append=len(raw))
    values = np.arange(starts[0], len(raw), dtype=np.uint64)
    values -= np.repeat(starts.astype(np.uint64), sizes)
    values <<= np.uint64(8)
    values |= raw[starts[0] :]
    values *= _MIX[0]
    values += _MIX[2]
    values = _mixed(values)
    values *= inside[starts[0] :]
    return _mixed(np.add.reduceat(values, starts - starts[0]))


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams, A-Z in lower case.

    A text of fewer words is one n-gram; a null text or one without words has none.
    """
    found = word_hashes((text or "").encode().lower())
    if not len(found):
        return found
    n = min(words, len(found))
    grams = np.zeros(len(found) - n + 1, np.uint64)
    for i in range(n):
        grams = _mixed(grams * _MIX[0] + found[i : len(found) - n + 1 + i] + _MIX[2])
    return np.unique(grams)


def listed_ngrams(grams: np.ndarray, how: Similarity) -> np.ndarray:
    """The n-grams whose index lists hold a set: its first ones in order of their hashes.

    Each set lists one more than twice what a linked set may lack.  So of the
    n-grams that two linked sets share, both list at least one more than the
    smaller ``lacking`` of the two.
    """
    return grams[: 2 * how.lacking(len(grams)) + 1]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def sketch_sets(docs: DataFrame, how: Similarity) -> DataFrame:
    """doc_id, n_shingles, digest (128 bits of the whole set) and listed n-grams of every document."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t, how.words) for t in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([_signed(listed_ngrams(s, how)) for s in sets], pa.list_(pa.int64())),
                pa.array([how.spare(len(s)) for s in sets], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "listed", "spare"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, digest binary, listed array<long>, spare long"
    )


def index_lists(sets: DataFrame, how: Similarity) -> DataFrame:
    """(key, doc_id, others) for every block of an index list with two sets or more.

    First each set leaves the lists that hold most sets, as many as ``spare`` says:
    two linked sets share more listed n-grams than that, so both stay in the smallest
    list they share.  Most texts that only quote a common passage leave all lists.

    A list is then cut into blocks by how much of a set is left from the n-gram's
    position on.  Linked sets differ in few n-grams, so these rests are of similar
    size: a set meets those of its own block and of the next ones only, and all
    other blocks are skipped.
    """
    # A rest holds at least 2p - 1 of its set, and linked sets differ in (1 - p) / p of
    # the smaller one.  Slightly wider, so that rounding can't part linked sets.
    p = how.percent / 100
    width = 1.001 * math.log1p((1 - p) / (p * (2 * p - 1))) + 1e-6
    largest = Window.partitionBy("doc_id").orderBy(F.desc("sets"), "gram")
    entries = (
        sets.select("doc_id", "n_shingles", "spare", F.posexplode("listed").alias("at", "gram"))
        .select(
            "doc_id", "gram", "spare",
            F.floor(F.log(F.col("n_shingles") - F.col("at")) / width).cast("int").alias("own"),
        )
        .withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("gram")))
        .filter("sets > 1")
        .withColumn("rank", F.row_number().over(largest))
        .filter("rank > spare")
    )
    block = Window.partitionBy("gram", "block")
    return (
        entries.select("doc_id", "gram", "own", F.explode(F.array("own", F.col("own") - 1)).alias("block"))
        .withColumn("others", F.count(F.lit(1)).over(block) - 1)
        .withColumn("least", F.min("own").over(block))
        .filter("others > 0 AND least = block")  # else the next block holds the same sets
        .select(F.xxhash64("gram", "block").alias("key"), "doc_id", "others")
    )


def leaders(sets: DataFrame, how: Similarity) -> DataFrame:
    """(leader, doc_id) for every set and each leader of a list block that holds it.

    Of a block's sets, the one that meets most others over all its blocks leads.
    Two sets of one block so have a leader in common, and a family of copies
    mostly has one leader: the text they were copied from.
    """
    lists = write_table(index_lists(sets, how), run_dir(sets.sparkSession, "set-lists"))
    met = lists.groupBy("doc_id").agg(F.sum("others").alias("met"))
    first = lists.join(met, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("leader"))
    return lists.join(first, "key").select("leader", "doc_id").distinct()


def link_group(sets: list[np.ndarray], leader: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of the first set of its component within the group.

    The leader's overlaps are computed first.  Those of any other two sets follow
    from them and the few elements in which the sets differ from the leader:
    |X & Z| = |L & Z| - |(L - X) & Z| + |(X - L) & Z|.
    Sets that link to the leader are one component at once; only the others
    are compared with all sets, and skipped where sizes or distances from the
    leader rule a link out.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    lost = np.ones((n, len(leader)), np.float32)
    extra = []
    for i, s in enumerate(sets):
        at = np.minimum(np.searchsorted(leader, s), len(leader) - 1)
        known = leader[at] == s
        lost[i, at[known]] = 0
        extra.append(s[~known])
    with_leader = len(leader) - lost.sum(axis=1, dtype=np.float64)
    # An element outside the leader matters only if two sets have it.
    values, counts = np.unique(np.concatenate(extra), return_counts=True)
    values = values[counts > 1]
    added = [np.searchsorted(values, e[np.isin(e, values)]) for e in extra]

    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def links(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (a + b - overlap)

    near = links(with_leader, sizes, np.float64(len(leader)))
    if near.any():
        parent[near] = np.flatnonzero(near)[0]
    distance = 1 - with_leader / (sizes + len(leader) - with_leader)
    owners: dict[int, list[int]] = {}
    for i, columns in enumerate(added):
        for c in columns.tolist():
            owners.setdefault(c, []).append(i)
    reach = (100 - percent) / 100 + 1e-9
    for x in np.flatnonzero(~near):
        # Jaccard distance is a metric: far apart from the leader is far from each other.
        others = np.flatnonzero(np.abs(distance - distance[x]) <= reach)
        gone = np.flatnonzero(lost[x])
        overlap = with_leader[others] - (len(gone) - lost[np.ix_(others, gone)].sum(axis=1))
        if len(added[x]):
            shared = np.zeros(n)
            for c in added[x].tolist():
                shared[owners[c]] += 1
            overlap += shared[others]
        for z in others[links(overlap, sizes[others], sizes[x])].tolist():
            a, b = root(x), root(z)
            parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(n)])


def linked_sets(docs: DataFrame, groups: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) that join all linked sets of each leader's group, one per set at most.

    The group's members are dealt into blocks of about ``BLOCK`` sets, and every two
    blocks meet in one task with the leader, so no task holds more than two blocks.
    """
    spark = docs.sparkSession
    groups = write_table(groups, run_dir(spark, "set-groups"))
    blocks = groups.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = groups.select("doc_id").distinct()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t, how.words).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "grams"])

    sets = write_table(
        docs.select("doc_id", "text")
        .join(members.hint("merge"), "doc_id", "left_semi")
        .mapInArrow(full_sets, "doc_id long, grams binary"),
        run_dir(spark, "member-sets"),
    )
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (
        groups.join(blocks, "leader")
        .select("leader", "doc_id", "blocks", mine.alias("mine"), other.alias("other"))
        .withColumn("pair", F.least("mine", "other") * F.col("blocks") + F.greatest("mine", "other"))
    )
    # The leader is needed in every pair of blocks.
    pairs = dealt.select("leader", "pair").filter("leader IS NOT NULL").distinct()
    leading = pairs.select("leader", F.col("leader").alias("doc_id"), "pair")
    dealt = dealt.select("leader", "doc_id", "pair").union(leading).distinct()

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        found = [np.frombuffer(g, np.uint64) for g in group["grams"]]
        ids = group["doc_id"].to_numpy()
        roots = link_group(found, found[int(np.flatnonzero(ids == key[0])[0])], how.percent)
        apart = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[apart], "b": ids[roots[apart]]})

    return dealt.join(sets.hint("merge"), "doc_id").groupBy("leader", "pair").applyInPandas(linked, "a long, b long")


def jaccard_components(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents link when the Jaccard similarity of their word n-gram sets reaches
    the threshold; a component is all that links connect, named by its smallest
    doc_id.  Equal sets are joined first, and only one of them is compared.  Texts
    without words are linked with nothing.  Rows repeated with one doc_id are one
    document; a null doc_id is compared with nothing.  Other columns are ignored;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    sketches = write_table(sketch_sets(docs, how), run_dir(spark, "set-sketches"))
    named = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = named.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = write_table(equal.filter("n > 1").drop("n"), run_dir(spark, "equal-sets"))
    repeated = named.select("doc_id", "digest").join(copies, "digest").filter("doc_id <> first")
    repeated = write_table(repeated.select("doc_id", "first").distinct(), run_dir(spark, "set-copies"))
    # Lists of ids grow with the corpus, so they are never broadcast.
    single = named.join(repeated.select("doc_id").hint("merge"), "doc_id", "left_anti")
    links = linked_sets(docs, leaders(single, how), how)
    found = connected_components(links).withColumnRenamed("node", "first")
    copied = repeated.join(found, "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("component")
    )
    placed = copied.union(found.select(F.col("first").alias("doc_id"), "component"))
    return sketches.select("doc_id", "n_shingles").join(placed, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets are 90 % alike or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return jaccard_components(docs, Similarity(words=3, percent=90))
