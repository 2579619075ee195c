import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from pricecast.models import grouped
from pricecast.models.boosting import BoostedTrees
from pricecast.operators import evaluate


def test_trees_beat_the_mean_on_a_planted_signal():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(300, 6))
    X[:40, 2] = np.nan  # warm-up rows with missing values stay in
    y = 3 * X[:, 0] + np.where(np.isnan(X[:, 2]), 1.0, 0.0) + 0.1 * rng.normal(size=300)
    m = BoostedTrees(n_estimators=80, max_depth=3, learning_rate=0.2, subsample=0.8, colsample_bytree=0.8, reg_alpha=0.1, gamma=0.01).fit(X[:240], y[:240])
    err = np.mean((m.predict(X[240:]) - y[240:]) ** 2)
    assert err < 0.2 * np.var(y[240:])
    again = BoostedTrees.from_json(m.to_json())
    assert np.array_equal(again.predict(X), m.predict(X))
    assert np.all(np.isfinite(m.predict(np.full((3, 6), np.nan))))


def test_same_seed_same_model():
    rng = np.random.default_rng(1)
    X, y = rng.normal(size=(100, 4)), rng.normal(size=100)
    a = BoostedTrees(n_estimators=10, subsample=0.7, colsample_bytree=0.5, seed=7).fit(X, y)
    b = BoostedTrees(n_estimators=10, subsample=0.7, colsample_bytree=0.5, seed=7).fit(X, y)
    assert a.to_json() == b.to_json()


def features_frame(spark, regions=("A", "B", "National")):
    rows = []
    for g_i, g in enumerate(regions):
        for i in range(40):
            d = dt.date(2018, 1, 7) + dt.timedelta(days=7 * i)
            x = None if i < 5 else 1.0 + 0.05 * i + g_i
            rows.append((d, g, "organic", 2.0 * (x or 1.0) + 0.01 * i, x))
    return spark.createDataFrame(rows, "Date date, Region string, Type string, AveragePrice double, AveragePrice_combined_lag_4 double")


def test_grouped_ridge_equals_the_sql_baseline(spark):
    feats = features_frame(spark)
    rows = evaluate.with_holdout(feats)
    names = ["AveragePrice_combined_lag_4"]
    results = grouped.fit_regions(rows, names, {}, lambda p, s: grouped.RidgeLine(1.0, 0))
    preds = grouped.test_predictions(results)
    baseline = {r.Region: r for r in evaluate.linear_baseline_fit(feats).collect()}
    test_rows = rows.where("split = 'test'").select("Date", "Region", "AveragePrice_combined_lag_4").collect()
    xs = {(r.Date, r.Region): r.AveragePrice_combined_lag_4 for r in test_rows}
    for p in preds.collect():
        b = baseline[p.Region]
        assert math.isclose(p.prediction, b.intercept + b.slope * xs[(p.Date, p.Region)], rel_tol=1e-9)


def test_boosted_fit_per_region_keeps_null_feature_rows(spark):
    feats = features_frame(spark)
    rows = evaluate.with_holdout(feats).withColumn("n_estimators", F.lit(20)).withColumn("max_depth", F.lit(2))
    res = {r.Region: r for r in grouped.fit_regions(rows, ["AveragePrice_combined_lag_4"], {}).collect()}
    assert set(res) == {"A", "B", "National"}
    assert all(r.n_fit == 40 and r.n_train == 32 and len(r.test_pred) == 8 for r in res.values())
    assert all(math.isfinite(v) for r in res.values() for v in r.test_pred)
    model = BoostedTrees.from_json(res["A"].model)
    assert np.all(np.isfinite(model.predict(np.array([[np.nan], [1.5]]))))


def test_trees_of_any_depth_reach_a_leaf():
    import numpy as np

    from pricecast.models.boosting import BoostedTrees

    depth = 100  # a chain of inner nodes, each sending large values on to the next
    inner = list(range(depth))
    tree = {"f": [0] * depth + [-1] * (depth + 1), "t": [float(i) for i in inner], "l": [depth + i for i in inner], "r": [i + 1 for i in inner[:-1]] + [2 * depth], "d": [True] * depth, "v": [0.0] * depth + [float(i) for i in range(depth + 1)]}
    tree["t"] += [0.0] * (depth + 1)
    for key in ("l", "r", "d"):
        tree[key] += [0] * (depth + 1)
    model = BoostedTrees()
    model.base_score, model.trees = 0.0, [tree]
    assert model.predict(np.array([[-1.0], [70.5], [1000.0]])).tolist() == [0.0, 71.0, 100.0]


def test_empty_lag_list_stays_empty():
    from pricecast.config import config_from_row

    assert config_from_row({"lags": [], "calendar": "basic"}).lags == ()


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(5)
    X, y = np.round(rng.normal(size=(40, 5)), 1), rng.normal(size=40)
    X[:6, 1:3] = np.nan
    tree = BoostedTrees(n_estimators=1, max_depth=1).fit(X, y).trees[0]
    gradient = y.mean() - y

    def gain(feature, threshold, missing_left):
        left = np.where(np.isnan(X[:, feature]), missing_left, X[:, feature] < threshold)
        return sum(gradient[side].sum() ** 2 / (side.sum() + 1) for side in (left, ~left))

    best = max(gain(f, t, m) for f in range(5) for t in np.unique(X[:, f])[1:] for m in (False, True) if not np.isnan(t))
    assert math.isclose(gain(tree["f"][0], tree["t"][0], tree["d"][0]), best, rel_tol=1e-9)
