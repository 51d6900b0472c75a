"""Settings and inputs that must give right results or a clear error, never a silent loss."""

import numpy as np
import pytest
from pyspark.sql import Row

from slopewise import operators as ops
from slopewise import session
from slopewise.functions.parsing import price_value
from slopewise.operators.descent import descent_trace, least_squares, step_sweep
from slopewise.streaming.tables import append_batch, latest_rows


def test_fractional_order_and_int_key(spark):
    rows = [(1.9, 3.0, [1.0, 3.0]), (1.2, 5.0, [2.0, 1.0]), (1.7, 4.0, [3.0, 1.0])]
    w = np.zeros(2)
    for _, y, x in sorted(rows):
        w = w - 0.1 * 2 * (w @ np.array(x) - y) * np.array(x)
    df = spark.createDataFrame(rows, "at double, label double, features array<double>")
    assert ops.sgd(df, ["at"], 0.1).first()["weights"] == pytest.approx(w.tolist())
    keyed = ops.sgd_by_key(df.selectExpr("CAST(7 AS INT) AS k", "*"), "k", ["at"], 0.1).first()
    assert keyed["k"] == 7 and keyed["weights"] == pytest.approx(w.tolist())


def test_divergence_raises(spark):
    df = spark.range(3000).selectExpr("id", "1.0D AS label", "array(1000.0D) AS features")
    with pytest.raises(Exception, match="diverged"):
        ops.sgd(df, ["id"], 10.0).collect()


def test_holdout_shares_are_exact(spark):
    train, test = ops.holdout_split(spark.range(20_000), (0.9, 0.1), key="id")
    assert train.count() == pytest.approx(18_000, abs=200)
    assert train.count() + test.count() == 20_000


def test_prices_with_any_outer_white_space(spark):
    texts = ["\t1234\t", "1234\n", " 12.5 ", "1,234", "", None]
    df = spark.createDataFrame([Row(price=t) for t in texts], "price string")
    got = [r[0] for r in df.select(price_value()).collect()]
    assert got == [1234.0, 1234.0, 12.5, None, None, None]


def test_no_examples(spark):
    none = spark.createDataFrame([], "label double, features array<double>")
    row = least_squares(none, 2).first()
    assert row["m"] == 0 and row["weights"] is None
    for diagnosis in (descent_trace(none, 0.1, 2, 2), step_sweep(none, [0.1], 2, 2)):
        with pytest.raises(Exception, match="at least one example"):
            diagnosis.collect()


def test_log_readers_start_from_recorded_snapshots(spark, tmp_path):
    path, schema = str(tmp_path / "log"), spark.createDataFrame([], "k string, v long").schema
    for batch, (rows, whole) in enumerate(
        [([("a", 1), ("b", 1)], False), ([("a", 2)], False), ([("a", 3), ("b", 1)], True), ([("c", 4)], False)]
    ):
        append_batch(spark.createDataFrame(rows, schema), batch, path, whole)
    assert sorted(map(tuple, latest_rows(spark, path, schema, ["k"]).collect())) == [("a", 3), ("b", 1), ("c", 4)]
    before = latest_rows(spark, path, schema, ["k"], before=2)
    assert sorted(map(tuple, before.collect())) == [("a", 2), ("b", 1)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        latest_rows(spark, str(tmp_path / "missing"), schema, ["k"])


def test_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, key, default=None):
            return {"spark.master": "spark://host:7077"}.get(key, default)

    class Session:
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(Session())
