import datetime as dt
import math
from pricecast.operators import evaluate


def frame(spark, n, region="R"):
    rows = [(dt.date(2015, 1, 4) + dt.timedelta(days=7 * (i // 2)), region, ("conventional", "organic")[i % 2], float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "Date date, Region string, Type string, AveragePrice double")


def test_holdout_sizes(spark):
    for n, test_n in ((10, 2), (11, 3), (714, 143), (35, 7)):
        split = evaluate.holdout_split(frame(spark, n)).groupBy("split").count().collect()
        assert {r.split: r["count"] for r in split} == {"train": n - test_n, "test": test_n}


def test_cut_can_fall_inside_a_date(spark):
    rows = evaluate.holdout_split(frame(spark, 12)).orderBy("seq").collect()
    assert [r.split for r in rows][-3:] == ["test"] * 3 and rows[-3].Date == rows[-4].Date


def test_naive_backtest_scores_four_rows_back(spark):
    # One type, prices 1..10: the last two rows are test, forecasts are 5 and 6.
    rows = [(dt.date(2015, 1, 4) + dt.timedelta(days=7 * i), "R", "organic", float(i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "Date date, Region string, Type string, AveragePrice double")
    r = evaluate.naive_backtest(df).collect()[0]
    assert (r.test_rows, r.scored_rows) == (2, 2) and math.isclose(r.mse, 16.0)


def test_time_folds_law(spark):
    df = frame(spark, 120)
    folds = evaluate.time_folds(df).collect()
    by_fold = {}
    for r in folds:
        by_fold.setdefault(r.fold, {}).setdefault(r.role, set()).add(r.Date)
    assert sorted(by_fold) == [1, 2, 3]
    dates = sorted({r.Date for r in df.collect()})
    for f, roles in by_fold.items():
        assert len(roles["test"]) == 13
        gap = dates.index(min(roles["test"])) - dates.index(max(roles["train"]))
        assert gap > 3
    short = evaluate.time_folds(frame(spark, 60)).select("fold").distinct().collect()
    assert sorted(r.fold for r in short) == [2, 3]  # fold 1 would start before the first date


def test_linear_baseline_matches_closed_form(spark):
    rows = []
    for i in range(30):
        d = dt.date(2015, 1, 4) + dt.timedelta(days=7 * i)
        rows.append((d, "R", "organic", 2.0 + 0.5 * i, 1.0 + 0.1 * i if i % 7 else None))
    df = spark.createDataFrame(rows, "Date date, Region string, Type string, AveragePrice double, AveragePrice_combined_lag_4 double")
    r = evaluate.linear_baseline_fit(df).collect()[0]
    train = [(x, y) for (_, _, _, y, x), i in zip(rows, range(30)) if i < 24 and x is not None]
    mx = sum(x for x, _ in train) / len(train)
    my = sum(y for _, y in train) / len(train)
    sxx = sum((x - mx) ** 2 for x, _ in train)
    sxy = sum((x - mx) * (y - my) for x, y in train)
    assert r.n_fit == len(train)
    assert math.isclose(r.slope, sxy / (sxx + 1)) and math.isclose(r.intercept, my - r.slope * mx)


def test_lean_inputs_equal_the_feature_table(spark, sf001):
    from pricecast.plans import evaluation
    from pricecast.plans.features import feature_rows

    full = feature_rows(spark, sf001)
    assert sorted(evaluation.forecast_trace(spark, sf001).collect()) == sorted(evaluate.naive_forecast_trace(full).collect())
    assert sorted(evaluation.rolling_origin_naive_backtest(spark, sf001).collect()) == sorted(
        evaluate.rolling_origin_naive_backtest(full).collect()
    )
    assert sorted(evaluation.time_folds(spark, sf001).collect()) == sorted(evaluate.time_folds(full).collect())
