"""Latest-version merges and keyed upserts: batch-order independence and replay."""

from slopewise.operators.tables import latest_by_key, merge_latest, upsert, write_split
from pyspark.sql import functions as F

COLS = ["id", "rev", "v"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_latest_is_independent_of_batching_and_replay(spark):
    lines = [(1, 0, "a"), (1, 2, "c"), (1, 1, "b"), (2, 0, "x"), (2, 0, "x"), (3, 1, "q")]
    df = spark.createDataFrame(lines, "id long, rev int, v string")
    at_once = latest_by_key(df, "id", "rev", COLS)
    assert _rows(at_once) == [(1, 2, "c"), (2, 0, "x"), (3, 1, "q")]
    # Batches in arrival order: the higher revision arrives before the lower one.
    b1 = df.filter("rev = 2 OR id = 2")
    b2 = df.filter("NOT (rev = 2 OR id = 2)")
    t = merge_latest(None, b1, "id", "rev", COLS)
    t = merge_latest(t, b2, "id", "rev", COLS)
    assert _rows(t) == _rows(at_once)
    # Replaying a batch changes nothing.
    assert _rows(merge_latest(t, b2, "id", "rev", COLS)) == _rows(at_once)


def test_upsert_replaces_by_key(spark):
    table = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k long, w double")
    updates = spark.createDataFrame([(2, 20.0), (3, 30.0)], "k long, w double")
    assert _rows(upsert(table, updates, "k")) == [(1, 1.0), (2, 20.0), (3, 30.0)]
    assert _rows(upsert(upsert(table, updates, "k"), updates, "k")) == [(1, 1.0), (2, 20.0), (3, 30.0)]


def test_write_split_separates_parts(spark, tmp_path):
    df = spark.createDataFrame([(1, ["bad"]), (2, [])], "id long, reasons array<string>")
    out = write_split(df, str(tmp_path / "t"), F.size("reasons") > 0)
    assert _rows(out["quarantined"]) == [(1, ["bad"])]
    assert _rows(out["clean"]) == [(2, [])]
