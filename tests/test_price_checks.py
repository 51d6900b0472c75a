"""Jobs around the price model, against least squares over dense matrices in numpy."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slopewise.functions.parsing import PLAIN_DECIMAL
from slopewise.operators import drift
from slopewise.operators.category_model import CategoryModel
from slopewise.plans import price_checks as checks

CATEGORIES, NUMBERS = checks.CATEGORIES, checks.NUMBERS


def price(text):
    text = text and text.strip(" \t\n\x0b\x0c\r")
    return float(text) if text and re.match(PLAIN_DECIMAL, text) else None


def versions(folder, choose):
    found = {}
    for row in pq.read_table(f"{folder}/gem_listings.parquet").to_pylist():
        kept = found.get(row["listing_id"])
        if not kept or choose(row["revision"], kept["revision"]) != kept["revision"]:
            found[row["listing_id"]] = row
    return [{**row, "label": price(row["price"])} for row in found.values()]


def usable(rows, columns=(*CATEGORIES, *NUMBERS)):
    return [r for r in rows if r["label"] is not None and all(r[c] is not None for c in columns)]


def digit(row, seed=12345):
    return hashlib.md5(f"{seed}:{row['listing_id']}".encode()).hexdigest()[0]


def ridge(rows, categories=CATEGORIES, numbers=NUMBERS, reg=0.1):
    """A function that prices a row, fitted on ``rows``; None for levels they lack."""
    levels = {}
    for c in categories:
        counts = Counter(r[c] for r in rows)
        levels[c] = sorted(counts, key=lambda level: (-counts[level], level))

    def features(row):
        return [float(row[c] == v) for c in categories for v in levels[c][:-1]] + [row[n] for n in numbers]

    x, y = np.array([features(r) for r in rows]), np.array([r["label"] for r in rows])
    centre, spread = x.mean(axis=0), x.std(axis=0)
    on = spread > 1e-9
    z = (x - centre)[:, on]
    beta = np.zeros(x.shape[1])
    beta[on] = np.linalg.solve(z.T @ z / len(y) + np.diag(reg * spread[on] ** 2 / y.std()), z.T @ (y - y.mean()) / len(y))

    def predict(row):
        if any(row[c] not in levels[c] for c in categories) or any(row[n] is None for n in numbers):
            return None
        return float(y.mean() + (np.array(features(row)) - centre) @ beta)

    return predict


def rmse(pairs):
    return math.sqrt(sum((p - y) ** 2 for p, y in pairs) / len(pairs)) if pairs else None


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_unpriced_listings(spark, folder):
    rows = versions(folder, max)
    predict = ridge(usable(rows))
    found = {r.listing_id: r for r in checks.estimate_unpriced_listings(spark, folder).collect()}
    assert found.keys() == {r["listing_id"] for r in rows if r["label"] is None}
    for row in rows:
        if row["label"] is None:
            got = found[row["listing_id"]]
            assert (got.dealer_id, got.price) == (row["dealer_id"], row["price"])
            want = predict(row)
            assert got.prediction == (want if want is None else pytest.approx(want, rel=1e-8))
    assert any(r.prediction is None for r in found.values())


def test_mispriced_listings(spark, folder):
    rows = usable(versions(folder, max))
    folds = defaultdict(list)
    for row in rows:
        folds[int(digit(row), 16) // 4].append(row)
    scored = {}
    for fold, members in folds.items():
        predict = ridge([r for other, rs in folds.items() if other != fold for r in rs])
        scored |= {r["listing_id"]: (predict(r), r["label"]) for r in members if predict(r) is not None}
    typical = rmse([*scored.values()])
    want = {i: (p, (y - p) / typical) for i, (p, y) in scored.items() if abs(y - p) > 3 * typical}
    found = {r.listing_id: (r.prediction, r.deviation) for r in checks.flag_mispriced_listings(spark, folder).collect()}
    assert want and found.keys() == want.keys()
    assert all(found[i] == pytest.approx(want[i], rel=1e-7) for i in want)


def test_backtest(spark, folder):
    months = defaultdict(list)
    for row in usable(versions(folder, min)):
        months[row["ingested_at"].date().replace(day=1)].append(row)
    found = {r.month: r for r in checks.backtest_price_model_by_month(spark, folder).collect()}
    assert sorted(found) == sorted(months)[1:]
    for month, got in found.items():
        earlier = [r for m in months if m < month for r in months[m]]
        predict = ridge(earlier)
        pairs = [(predict(r), r["label"]) for r in months[month] if predict(r) is not None]
        assert (got.n_train, got.n_test) == (len(earlier), len(pairs))
        assert got.rmse == pytest.approx(rmse(pairs), rel=1e-6)
        spread = np.var([y for _, y in pairs])
        if spread > 0:
            assert got.r2 == pytest.approx(1 - rmse(pairs) ** 2 / spread, rel=1e-6)


def test_value_of_inputs(spark, folder):
    columns = [*CATEGORIES, *NUMBERS, *checks.MEASUREMENTS]
    rows = [r for r in usable(versions(folder, max), columns) if min(r["length_mm"], r["width_mm"], r["height_mm"]) > 0]
    train = [r for r in rows if digit(r) <= "b"]
    known = ridge(train)
    test = [r for r in rows if digit(r) > "b" and known(r) is not None]
    found = {(r.change, r.input): r.rmse for r in checks.price_input_value(spark, folder).collect()}
    assert len(found) == 10
    for (change, column), error in found.items():
        kept = [n for n in NUMBERS if n != column] + [column] * (change == "add")
        predict = ridge(train, [c for c in CATEGORIES if c != column], kept)
        assert error == pytest.approx(rmse([(predict(r), r["label"]) for r in test]), rel=1e-6), column


def test_search_with_a_single_level_and_an_empty_text(spark, folder, tmp_path):
    # Made-up variant of the listings: one cut for all, and an empty text as a color.
    table = pq.read_table(f"{folder}/gem_listings.parquet")
    table = table.set_column(table.schema.get_field_index("cut"), "cut", pa.array(["Ideal"] * len(table)))
    colors = ["" if c == "D" else c for c in table["color"].to_pylist()]
    table = table.set_column(table.schema.get_field_index("color"), "color", pa.array(colors))
    pq.write_table(table, tmp_path / "gem_listings.parquet")
    pq.write_table(pq.read_table(f"{folder}/tuning_grid.parquet"), tmp_path / "tuning_grid.parquet")
    found = checks.grid_search_listings(spark, str(tmp_path)).collect()
    best = min(found, key=lambda r: (r.validation_rmse, r.candidate_id))
    assert len(found) == 8 and [r.candidate_id for r in found if r.chosen] == [best.candidate_id]
    model = CategoryModel.load(spark, best.model_path)
    assert model.effects["cut"] == {"Ideal": 0.0} and "" in model.effects["color"]


def test_search_errors(spark, folder):
    train = [r for r in usable(versions(folder, max)) if digit(r) <= "b"]
    predict = ridge([r for r in train if digit(r, 54321) <= "b"])
    pairs = [(predict(r), r["label"]) for r in train if digit(r, 54321) > "b" and predict(r) is not None]
    found = checks.grid_search_listings(spark, folder).filter("reg_param = 0.1 AND fit_intercept AND elastic_net = 0").first()
    assert found.validation_rmse == pytest.approx(rmse(pairs), rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dealer_premiums(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = usable(versions(folder, max))
    dealers = sorted({r["dealer_id"] for r in rows})
    levels = {c: Counter(r[c] for r in rows) for c in CATEGORIES}
    kept = [(c, v) for c in CATEGORIES for v in sorted(levels[c], key=lambda v: (-levels[c][v], v))[:-1]]
    x = np.array([[float(r[c] == v) for c, v in kept] + [r[n] for n in NUMBERS] for r in rows])
    own = np.array([[float(r["dealer_id"] == d) for d in dealers] for r in rows])
    y = np.array([r["label"] for r in rows])
    # A ridge penalty is least squares with one more row for each slope.
    penalty = np.diag(np.sqrt(0.1 * len(y) * x.var(axis=0) / y.std()))
    design = np.block([[x, own], [penalty, np.zeros((x.shape[1], len(dealers)))]])
    solved = np.linalg.lstsq(design, np.append(y, np.zeros(x.shape[1])), rcond=None)[0]
    effects = solved[x.shape[1] :]
    premiums = effects - (own @ effects).mean()
    found = {r.dealer_id: r for r in checks.dealer_price_premium(spark, folder).collect()}
    assert sorted(found) == dealers
    for dealer, premium, column in zip(dealers, premiums, own.T):
        assert found[dealer].n == column.sum()
        assert found[dealer].premium == pytest.approx(premium, rel=1e-6, abs=1e-6 * y.std())
        assert found[dealer].premium_share == pytest.approx(premium / y[column > 0].mean(), rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("values", [7, drift.VALUES])
def test_input_drift(spark, folder, monkeypatch, values):
    monkeypatch.setattr(drift, "VALUES", values)
    rows = [{**r, "price": r["label"]} for r in versions(folder, min)]
    want = {}
    for name in [*CATEGORIES, *NUMBERS, "price"]:
        months = defaultdict(list)
        for r in rows:
            if r[name] is not None:
                months[r["ingested_at"].date().replace(day=1)].append(r[name])
        earlier = []
        for month, found in sorted(months.items()):
            if earlier:
                every = sorted({*found, *earlier})
                if name in CATEGORIES:
                    new, old = Counter(found), Counter(earlier)
                    distance = sum(abs(new[v] / len(found) - old[v] / len(earlier)) for v in every) / 2
                else:
                    new, old = np.sort(found), np.sort(earlier)
                    shares = [np.searchsorted(side, every, "right") / len(side) for side in (new, old)]
                    distance = np.abs(shares[0] - shares[1]).max()
                want[month, name] = (len(found), len(earlier), distance)
            earlier += found
    found = {(r.month, r.input): (r.n, r.n_before, r.distance) for r in checks.input_drift_by_month(spark, folder).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], abs=1e-12) for k in want)
