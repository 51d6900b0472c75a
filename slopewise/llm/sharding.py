"""Shards of near-equal size by best-fit-decreasing bin packing of indivisible groups."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.numbering import number_rows
from slopewise.session import run_dir, write_table

# Group sizes are rounded up to this many steps per power of two before they are
# packed, so the packing plan has at most 512 rows per power of two, however
# many groups there are.
STEPS = 512

# A group larger than a whole shard is cut into pieces of this share of a shard.
PIECES_PER_SHARD = 8


class CapacityTree:
    """Open shards by remaining capacity: a binary tree of fixed depth over the capacities."""

    def __init__(self, capacity: int):
        self.depth = capacity.bit_length()
        self.below: dict[tuple[int, int], int] = defaultdict(int)
        self.shards: dict[int, list[int]] = defaultdict(list)

    def _count(self, remaining: int, by: int) -> None:
        for level in range(self.depth + 1):
            self.below[level, remaining >> level] += by

    def add(self, remaining: int, shard: int) -> None:
        self.shards[remaining].append(shard)
        self._count(remaining, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (remaining, shard) of the fullest shard that still holds ``size``."""
        level, node = 0, size
        if not self.below.get((0, size)):
            while level < self.depth and (node & 1 or not self.below.get((level, node + 1))):
                level, node = level + 1, node >> 1
            if level == self.depth:
                return None
            node += 1
            while level:
                level, node = level - 1, node * 2
                node += not self.below.get((level, node))
        self._count(node, -1)
        return node, self.shards[node].pop()


def pack(classes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Best-fit-decreasing plan for ``classes`` of (size, number of groups).

    Groups enter by falling size, each the shard with the least room that still
    holds it; a new shard opens when none does.  Groups of one size go to the
    same shard until it is full, which is what best fit does with them one by
    one.  Returns (size, shard, number of groups).
    """
    tree, opened, plan = CapacityTree(capacity), 0, []
    for size, groups in sorted(classes, reverse=True):
        if size > capacity:
            raise ValueError(f"a group of size {size} exceeds the capacity {capacity}")
        while groups:
            found = tree.take_tightest(size)
            if found is None:
                found, opened = (capacity, opened), opened + 1
            remaining, shard = found
            placed = min(groups, remaining // size)
            plan.append((size, shard, placed))
            tree.add(remaining - placed * size, shard)
            groups -= placed
    return plan


def plan_shards(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Plan for exactly ``shards`` shards: the smallest capacity that needs no more of them.

    A group as large as the fair share of what is left gets a shard of its own,
    so one giant doesn't raise the capacity of all others.
    """
    left = dict(classes)
    plan, first = [], 0
    while left and shards - first > 1:
        size, total = max(left), sum(s * n for s, n in left.items())
        if size * (shards - first) < total:
            break
        plan.append((size, first, 1))
        first += 1
        left[size] -= 1
        if not left[size]:
            del left[size]
    if left:
        rest, items = shards - first, list(left.items())
        low = max(max(left), -(-sum(s * n for s, n in items) // rest))
        high, best = 2 * low, pack(items, 2 * low)
        while low < high:
            capacity = (low + high) // 2
            tried = pack(items, capacity)
            if max(shard for _, shard, _ in tried) < rest:
                high, best = capacity, tried
            else:
                low = capacity + 1
        plan += [(size, first + shard, groups) for size, shard, groups in best]
    return plan


def rounded_up(size) -> F.Column:
    """``size`` rounded up to ``STEPS`` steps per power of two."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(size)) - F.log2(F.lit(STEPS))))
    return (F.ceil(size / step) * step).cast("long")


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Puts every row of ``docs`` (doc_id, text) into one of ``shards`` shards of near-equal bytes.

    A row's size is the UTF-8 length of its text plus one; a null text counts as
    empty.  Equal texts form a group that stays in one shard.  Only a group larger
    than a shard's fair share is cut, by a hash of doc_id, because no shard could
    hold it.  Repeated rows and null ids are ordinary rows; other columns are
    ignored; an empty table gives an empty result.

    Only the number of groups of each rounded size is gathered to plan the
    packing; groups and rows are numbered and matched to the plan in parallel.

    Returns doc_id, size, text_crc32, shard, slot (0, 1, … in each shard).
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = write_table(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        ),
        run_dir(spark, "shard-rows"),
    )
    fair = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    # Fewer groups than there are shards can exceed the fair share.
    giants = (
        rows.groupBy("digest")
        .agg(F.sum("size").alias("bytes"))
        .filter(F.col("bytes") > fair)
        .select("digest", F.ceil(F.col("bytes") * PIECES_PER_SHARD / fair).alias("pieces"))
        .collect()
    )
    cut = spark.createDataFrame(giants, "digest binary, pieces long")
    rows = rows.join(F.broadcast(cut), "digest", "left").select(
        *rows.columns,
        F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)).alias("piece"),
    )
    groups = write_table(
        rows.groupBy("digest", "piece")
        .agg(F.sum("size").alias("bytes"))
        .select("digest", "piece", rounded_up(F.col("bytes")).alias("rounded")),
        run_dir(spark, "shard-groups"),
    )
    classes = [tuple(r) for r in groups.groupBy("rounded").count().collect()]
    spans, begun = [], defaultdict(int)
    for size, shard, placed in plan_shards(classes, shards):
        spans.append((size, begun[size], begun[size] + placed, shard))
        begun[size] += placed
    plan = spark.createDataFrame(spans, "rounded long, first long, end long, shard int")
    numbered = number_rows(groups, "rounded", ["digest", "piece"], "rank")
    placed = numbered.join(F.broadcast(plan), "rounded").filter("rank >= first AND rank < end")
    located = write_table(
        rows.join(placed.select("digest", "piece", "shard"), ["digest", "piece"]).select(
            "doc_id", "size", "text_crc32", "shard"
        ),
        run_dir(spark, "shard-places"),
    )
    return number_rows(located, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
