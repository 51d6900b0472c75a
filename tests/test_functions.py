"""Column functions, encoders and metrics on small hand-checked inputs, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from slopewise.functions.parsing import parse_decimal
from slopewise.functions.splits import holdout_side
from slopewise.functions.validation import example_reasons, listing_reasons
from slopewise.functions.vectors import matvec, row_gradient, vec_add, vec_dot, vec_scale, vec_sub
from slopewise.operators.aggregates import example_count, gradient_sum, vec_sum
from slopewise.operators.metrics import regression_metrics, residual_bins, residuals
from slopewise.operators.models import single_feature_fits
from slopewise.sources.files import linear_dataset, read_csv, to_examples


def test_vector_ops(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), (None, [1.0, 1.0, 1.0])], "a array<double>, b array<double>"
    )
    for width in (None, 3):
        r = df.select(
            vec_dot("a", "b", width).alias("dot"),
            vec_sub("a", "b", width).alias("sub"),
            vec_add("a", "b", width).alias("add"),
            vec_scale(2.0, "a", width).alias("scale"),
        ).collect()
        assert r[0]["dot"] == 32.0 and r[0]["sub"] == [-3.0, -3.0, -3.0]
        assert r[0]["add"] == [5.0, 7.0, 9.0] and r[0]["scale"] == [2.0, 4.0, 6.0]
        assert r[1]["dot"] is None and r[1]["sub"] is None and r[1]["scale"] is None


def test_unequal_widths_raise(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0, 2.0, 3.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        df.select(vec_dot("a", "b")).collect()
    with pytest.raises(Exception):
        df.select(vec_add("a", "b")).collect()


def test_scale_keeps_null_elements(spark):
    df = spark.createDataFrame([([1.0, None, 3.0],)], "a array<double>")
    assert df.select(vec_scale(2.0, "a")).first()[0] == [2.0, None, 6.0]


def test_gradients_and_sums_on_the_ramp(spark):
    rows = spark.createDataFrame(
        [(7.0, [1.0, 1.0]), (17.0, [3.0, 1.0]), (27.0, [5.0, 1.0])], "label double, features array<double>"
    )
    zero = F.array(F.lit(0.0), F.lit(0.0))
    grads = [r[0] for r in rows.select(row_gradient(zero, "features", "label", 2)).collect()]
    assert grads == [[-14.0, -14.0], [-102.0, -34.0], [-270.0, -54.0]]
    assert vec_sum(rows, "features", 2).first()["sums"] == [9.0, 3.0]
    assert gradient_sum(rows, zero, 2).first()["gradient_sum"] == [-386.0, -102.0]
    assert example_count(rows).first()["m"] == 3
    mat = rows.select(matvec(F.array(*[F.lit(v) for v in [1.0, 2.0, 3.0, 4.0]]), "features", 2)).first()[0]
    assert mat == [3.0, 7.0]


def test_ramp_moments(spark):
    ramp = linear_dataset(spark)
    agg = ramp.select(F.col("features")[0].alias("x"), "label").agg(
        F.count("*"), F.sum("x"), F.sum("label"), F.sum(F.col("x") * F.col("x"))
    ).first()
    assert tuple(agg) == (5000, 25_000_000.0, 125_010_000.0, 166_666_665_000.0)


def test_parse_decimal(spark):
    # Price text as typed by dealers, made up for the test.
    cases = [
        ("1234", 1234.0), ("1234.00", 1234.0), (" 1234 ", 1234.0), ("-5", -5.0), ("1e3", 1000.0),
        (".5", 0.5), ("1,234", None), ("USD 1234", None), ("n/a", None), ("", None), (None, None),
        ("12a", None),
    ]
    df = spark.createDataFrame(cases, "price string, want double")
    for r in df.select(parse_decimal("price").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_holdout_side_is_keyed_md5(spark):
    import hashlib

    ids = list(range(1, 400))
    df = spark.createDataFrame([(i,) for i in ids], "listing_id long")
    got = {r[0]: r[1] for r in df.select("listing_id", holdout_side("listing_id")).collect()}
    for i in ids:
        digit = hashlib.md5(f"12345:{i}".encode()).hexdigest()[0]
        assert got[i] == ("train" if digit <= "b" else "test")


def test_check_reasons(spark):
    rows = [
        (1, 1.0, [1.0, 2.0, 3.0, 1.0]),
        (2, None, None),
        (3, float("nan"), [1.0, None, 1.0]),
        (4, float("inf"), [1.0, float("inf"), 1.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "id long, label double, features array<double>")
    got = {r[0]: r[1] for r in df.select("id", example_reasons()).collect()}
    assert got[1] == []
    assert got[2] == ["label_null", "features_null"]
    assert got[3] == ["label_not_finite", "features_width", "features_bad_element"]
    assert got[4] == ["label_not_finite", "features_bad_element"]
    lst = spark.createDataFrame(
        [("n/a", None, "D", "IF", 1.0, None), ("100", " Ideal", "D", "IF", 1.0, 60.0)],
        "price string, cut string, color string, clarity string, carat double, depth double",
    )
    assert [r[0] for r in lst.select(listing_reasons()).collect()] == [["price", "cut", "depth"], []]


def test_metrics_small_case(spark):
    scored = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0), (5.0, 3.0)], "prediction double, label double")
    m = regression_metrics(scored).first()
    assert math.isclose(m["rmse"], 1.290994449, rel_tol=1e-9)
    assert math.isclose(m["r2"], -1.5, rel_tol=1e-12)
    assert math.isclose(m["explained_variance"], 3.0, rel_tol=1e-12)
    assert [r["residual"] for r in residuals(scored).collect()] == [-1.0, 0.0, -2.0]
    const = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "prediction double, label double")
    assert regression_metrics(const).first()["r2"] is None
    bins = residual_bins(scored.withColumn("k", F.lit(1)), ["k"], 2.0).collect()
    assert sorted((r["bin"], r["n"]) for r in bins) == [(1, 2), (2, 1)]


def test_metrics_agree_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    scored = spark.range(200).selectExpr("cast(id as double) * 1.5 + sin(id) as prediction", "cast(id as double) as label")
    m = regression_metrics(scored).first()
    for name, key in [("rmse", "rmse"), ("r2", "r2"), ("var", "explained_variance")]:
        ev = RegressionEvaluator(metricName=name, predictionCol="prediction", labelCol="label").evaluate(scored)
        assert math.isclose(ev, m[key], rel_tol=1e-9)


def test_single_feature_fits_match_spark(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df = spark.range(1, 300).selectExpr("cast(id as double) / 10 as x", "3.0 * id / 10 + 5 * cos(id) + 2 as y")
    fits = single_feature_fits(df, "x", "y").collect()
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    for r in fits:
        lr = LinearRegression(
            labelCol="y", regParam=0.1, elasticNetParam=r["elastic_net"], fitIntercept=r["fit_intercept"], tol=1e-12
        ).fit(data)
        assert math.isclose(r["slope"], lr.coefficients[0], rel_tol=1e-6)
        assert math.isclose(r["intercept"], lr.intercept, rel_tol=1e-6, abs_tol=1e-9)


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "Ideal", 1.5, "100"), (2, None, 0.3, "n/a")], "id int, cut string, carat double, price string")
    df.write.option("header", True).csv(str(tmp_path / "p"))
    back = read_csv(spark, str(tmp_path / "p")).orderBy("id").collect()
    # Inference reads the mixed price column as text.
    assert [tuple(r) for r in back] == [(1, "Ideal", 1.5, "100"), (2, None, 0.3, "n/a")]
    declared = read_csv(spark, str(tmp_path / "p"), df.schema).orderBy("id").collect()
    assert [tuple(r) for r in declared] == [(1, "Ideal", 1.5, "100"), (2, None, 0.3, "n/a")]
    ex = to_examples(spark.createDataFrame([(2.0, 1.0)], "y double, x double"), "y", ["x"]).first()
    assert ex["features"] == [1.0, 1.0] and ex["label"] == 2.0


def test_csv_keeps_every_text(spark, tmp_path):
    from slopewise.sources.files import read_csv, write_csv

    # Made-up texts, among them the mark that stands for a null.
    texts = ["\\N", "\\\\N", "\\", "N", "", None, 'a "b", c', " line\nbreak\\N ", "\\n"]
    rows = spark.createDataFrame(enumerate(texts), "id int, text string")
    write_csv(rows, f"{tmp_path}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/csv", rows.schema).collect())) == list(enumerate(texts))
