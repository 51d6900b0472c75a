"""The public operator set on small test-built tables."""

import pytest
from pyspark.sql import functions as F

from slopewise import operators as ops
from slopewise.operators.models import feature_pipeline, linear_regression


@pytest.fixture
def ramp(spark):
    return spark.createDataFrame(
        [(1, "a", 7.0, [1.0, 1.0]), (2, "a", 17.0, [3.0, 1.0]), (3, "a", 27.0, [5.0, 1.0]), (4, "b", 9.0, [2.0, 1.0])],
        "seq long, k string, label double, features array<double>",
    )


def test_trainer_names(ramp):
    a = ramp.filter("k = 'a'")
    assert ops.batch_gd(a, 0.01, 1).first()["weights"] == pytest.approx([1.286666667, 0.34])
    assert ops.sgd(a, ["seq"], 0.01).first()["weights"] == pytest.approx([3.21632, 0.886784])
    mom = ops.sgd_momentum(a, ["seq"], 0.01, 0.9).first()
    assert mom["velocity"] == pytest.approx([-3.01548, -0.812184])
    assert ops.accumulated_gd(a, ["seq"], 0.01).first()["weights"] == pytest.approx([1.634085926, 0.528488296])
    by = {r["k"]: r for r in ops.batch_gd_by_key(ramp, ["k"], 0.01, 1).collect()}
    assert by["a"]["weights"] == pytest.approx([1.286666667, 0.34]) and by["b"]["m"] == 1
    init = ramp.sparkSession.createDataFrame([("b", [1.0, 1.0])], "k string, weights array<double>")
    s = {r["k"]: r for r in ops.sgd_by_key(ramp, "k", ["seq"], 0.01, init).collect()}
    # For b: w = [1, 1] − 0.01·2·(3 − 9)·[2, 1] = [1.24, 1.12].
    assert s["b"]["weights"] == pytest.approx([1.24, 1.12])
    assert s["a"]["weights"] == pytest.approx([3.21632, 0.886784])
    sm = {r["k"]: r for r in ops.sgd_momentum_by_key(ramp, "k", ["seq"], 0.01, 0.9).collect()}
    assert sm["a"]["weights"] == pytest.approx([4.26788, 1.406984])


def test_infer_width_rejects_mixed_widths(spark):
    df = spark.createDataFrame([(1.0, [1.0, 1.0]), (2.0, [1.0])], "label double, features array<double>")
    with pytest.raises(ValueError):
        ops.infer_width(df)


def test_cast_label_and_holdout_split(spark):
    df = spark.createDataFrame([(i, str(i) if i % 7 else "n/a") for i in range(1, 2001)], "id long, price string")
    cast = ops.cast_label(df, "price", "y")
    assert cast.filter(F.col("y").isNull()).count() == 2000 // 7
    train, test = ops.holdout_split(df, (0.75, 0.25), 12345, key="id")
    a, b = {r[0] for r in train.collect()}, {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 2000 and 0.7 < len(a) / 2000 < 0.8
    train2, test2 = ops.holdout_split(df, (0.75, 0.25), 12345)
    assert train2.count() + test2.count() == 2000


def test_pipeline_predict_coefficients_and_metrics(spark):
    rows = [(c, float(x), 10.0 * x + (5.0 if c == "p" else 0.0) + 1.0) for x in range(30) for c in ("p", "q")]
    df = spark.createDataFrame(rows, "c string, x double, y double")
    model = ops.fit_pipeline(df, "y", ["c"], ["x"], reg_param=0.0)
    coefs = {r["term"]: r["value"] for r in ops.coefficients(model, ["c=p", "x"]).collect()}
    assert coefs["x"] == pytest.approx(10.0) and coefs["c=p"] == pytest.approx(5.0)
    assert coefs["intercept"] == pytest.approx(1.0)
    scored = ops.predict(model, df, "y").withColumnRenamed("y", "label")
    assert ops.rmse(scored).first()["rmse"] == pytest.approx(0.0, abs=1e-6)
    assert ops.r2(scored).first()["r2"] == pytest.approx(1.0)
    assert ops.explained_variance(scored).first()["explained_variance"] > 0
    feats = feature_pipeline(["c"], ["x"]).fit(df).transform(df).cache()
    lr = linear_regression("y", 0.1, 0.0, True)
    tvs = ops.grid_search(feats, lr, [{lr.regParam: 0.1}, {lr.regParam: 0.01}], "y", 0.75, 7, 2)
    assert len(tvs.validationMetrics) == 2


def test_coefficients_from_a_search_and_a_wrong_model(spark):
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    from slopewise.operators.tuning import regression_stage

    rows = [(float(x), 3.0 * x + 1.0) for x in range(40)]
    df = spark.createDataFrame(rows, "x double, y double")
    feats = VectorAssembler(inputCols=["x"], outputCol="features").transform(df).cache()
    lr = linear_regression("y", 0.0, 0.0, True)
    tvs = ops.grid_search(feats, lr, [{lr.regParam: 0.0}, {lr.regParam: 0.5}], "y", 0.75, 3, 2)
    coefs = {r["term"]: r["value"] for r in ops.coefficients(tvs, ["x"]).collect()}
    assert coefs["x"] == pytest.approx(3.0) and coefs["intercept"] == pytest.approx(1.0)
    indexer = StringIndexer(inputCol="c", outputCol="i").fit(spark.createDataFrame([("a",)], "c string"))
    with pytest.raises(TypeError):
        regression_stage(indexer)
