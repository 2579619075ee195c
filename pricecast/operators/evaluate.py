"""Splits, folds and forecast evaluation, per region and all regions at once.

Every window here is partitioned by Region, so on a feature table already
hash-partitioned by Region they add sorts but no exchange, and no window
holds more than one region's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.functions.metrics import mape, mse, scored_count
from pricecast.operators.features import series_window
from pricecast.schema import DATE, LEVELS, PRICE, REGION, TARGET, TYPE, level_column

TEST_FRACTION_DENOMINATOR = 5  # the hold-out is the last fifth of a region's rows


def naive_forecast(lag: int = 4) -> Column:
    """The row's own price ``lag`` rows earlier in its series."""
    expr = None
    for lv in LEVELS:
        src = F.col(f"{level_column(PRICE, lv)}_lag_{lag}")
        expr = F.when(F.col(TYPE) == F.lit(lv), src) if expr is None else expr.when(F.col(TYPE) == F.lit(lv), src)
    return expr


def with_holdout(features: DataFrame) -> DataFrame:
    """Adds ``seq`` (1-based place by Date, then Type) and ``split``.

    The last ceil(n / 5) rows of a region are 'test'; the cut may fall
    inside a date and no gap separates the parts.
    """
    ordered = Window.partitionBy(REGION).orderBy(F.col(DATE).asc_nulls_last(), F.col(TYPE).asc_nulls_last())
    whole = Window.partitionBy(REGION)
    n = F.count(F.lit(1)).over(whole)
    test_n = F.ceil(n / F.lit(TEST_FRACTION_DENOMINATOR))
    seq = F.row_number().over(ordered)
    return features.withColumn("seq", seq.cast("long")).withColumn(
        "split", F.when(F.col("seq") > n - test_n, F.lit("test")).otherwise(F.lit("train"))
    )


def holdout_split(features: DataFrame) -> DataFrame:
    return with_holdout(features).select(DATE, REGION, TYPE, "seq", "split")


def error_summary(actual: Column, forecast: Column, prefix: str = "") -> list[Column]:
    return [
        scored_count(actual, forecast).alias(f"{prefix}scored_rows"),
        mse(actual, forecast).alias(f"{prefix}mse"),
        mape(actual, forecast).alias(f"{prefix}mape"),
    ]


def own_price_lag(lag: int = 4) -> Column:
    """The row's own price ``lag`` rows earlier in its (Region, Type) series.

    Equal to ``AveragePrice_<Type>_lag_<lag>`` of the feature table, computed
    straight from the panel without the rest of the features.
    """
    return F.lag(TARGET, lag).over(series_window())


def naive_backtest(panel: DataFrame, lag: int = 4) -> DataFrame:
    """Hold-out error of the same-as-``lag``-rows-ago price forecast, per region.

    Takes any frame keyed by (Date, Region, Type) with the price: the clean
    panel or the feature table. One exchange on Region serves the series
    window and the hold-out windows.
    """
    framed = panel.select(DATE, REGION, TYPE, TARGET).repartition(REGION)
    scored = with_holdout(framed.withColumn("_naive", own_price_lag(lag)))
    test = scored.where(F.col("split") == "test")
    return test.groupBy(REGION).agg(
        F.count(F.lit(1)).alias("test_rows"), *error_summary(F.col(TARGET), F.col("_naive"))
    )


def with_fold_roles(features: DataFrame, folds: int = 3, test_dates: int = 13, gap_dates: int = 3) -> DataFrame:
    """Adds ``roles``: the part that each row has in every expanding time fold, 'train', 'test' or null.

    A region's distinct dates are numbered 1..N. Fold f tests positions
    N-(F-f+1)W+1 .. N-(F-f)W and trains on 1 .. (first test position - G - 1);
    both types of a date share its role. Folds that would start before
    position 1 or have no training dates are left out for that region.
    """
    pos = F.dense_rank().over(Window.partitionBy(REGION).orderBy(DATE))
    staged = features.withColumn("_pos", pos)
    staged = staged.withColumn("_n", F.max("_pos").over(Window.partitionBy(REGION)))
    p, n = F.col("_pos"), F.col("_n")
    roles = []
    for f in range(1, folds + 1):
        test_start = n - F.lit((folds - f + 1) * test_dates) + 1
        test_end = n - F.lit((folds - f) * test_dates)
        train_end = test_start - F.lit(gap_dates) - 1
        usable = (test_start >= 1) & (train_end >= 1)
        role = (
            F.when(~usable, F.lit(None).cast("string"))
            .when((p >= test_start) & (p <= test_end), F.lit("test"))
            .when(p <= train_end, F.lit("train"))
        )
        roles.append(role)
    return staged.withColumn("roles", F.array(*roles)).drop("_pos", "_n")


def with_time_folds(features: DataFrame, folds: int = 3, test_dates: int = 13, gap_dates: int = 3) -> DataFrame:
    """Explodes feature rows into (fold, role) rows of expanding time folds; see :func:`with_fold_roles`."""
    placed = with_fold_roles(features, folds, test_dates, gap_dates)
    exploded = placed.select(*features.columns, F.posexplode("roles").alias("_at", "role")).where("role is not null")
    return exploded.select((F.col("_at") + 1).cast("int").alias("fold"), *features.columns, "role")


def time_folds(features: DataFrame, folds: int = 3, test_dates: int = 13, gap_dates: int = 3) -> DataFrame:
    return with_time_folds(features.select(DATE, REGION, TYPE), folds, test_dates, gap_dates).select(
        "fold", DATE, REGION, TYPE, "role"
    )


def rolling_origin_naive_backtest(features: DataFrame, lag: int = 4, **fold_args) -> DataFrame:
    """Naive-forecast error on every validation fold of every region."""
    tests = with_time_folds(features, **fold_args).where(F.col("role") == "test")
    return tests.groupBy(REGION, "fold").agg(
        F.count(F.lit(1)).alias("test_rows"), *error_summary(F.col(TARGET), naive_forecast(lag))
    )


def forecast_trace(split_rows: DataFrame, forecast: Column, fold: Column | None = None) -> DataFrame:
    """Long table of 'Train' actuals, hold-out 'True' actuals and 'Predicted' values.

    ``split_rows`` carries ``split`` ('train' or 'test'); null values stay as
    rows. ``fold`` is null for the hold-out split.
    """
    y = F.col(TARGET)
    point = lambda name, v: F.struct(F.lit(name).alias("series"), v.cast("double").alias("value"))
    points = F.when(F.col("split") == "train", F.array(point("Train", y))).otherwise(
        F.array(point("True", y), point("Predicted", forecast))
    )
    fold_col = fold if fold is not None else F.lit(None)
    return split_rows.select(
        REGION, TYPE, DATE, fold_col.cast("int").alias("fold"), F.explode(points).alias("p")
    ).select(REGION, TYPE, DATE, "fold", F.col("p.series").alias("series"), F.col("p.value").alias("value"))


def naive_forecast_trace(features: DataFrame, lag: int = 4) -> DataFrame:
    return forecast_trace(with_holdout(features), naive_forecast(lag))


def linear_baseline_fit(features: DataFrame, ridge: float = 1.0, lag: int = 4) -> DataFrame:
    """Per region, a ridge line from the lagged combined price to the price.

    Fit on train rows with both values present: slope = Sxy / (Sxx + ridge),
    intercept = mean(y) - slope * mean(x). Scored on the hold-out rows.
    """
    x = F.col(f"{level_column(PRICE, 'combined')}_lag_{lag}")
    y = F.col(TARGET)
    rows = with_holdout(features).select(REGION, "split", x.alias("x"), y.alias("y"))
    fit = (F.col("split") == "train") & F.col("x").isNotNull() & F.col("y").isNotNull()
    region = Window.partitionBy(REGION)
    fx, fy = F.when(fit, F.col("x")), F.when(fit, F.col("y"))
    centred = rows.select(
        "*",
        F.count(F.when(fit, F.lit(1))).over(region).alias("n_fit"),
        F.avg(fx).over(region).alias("mx"),
        F.avg(fy).over(region).alias("my"),
    )
    moments = centred.select(
        "*",
        F.sum(F.when(fit, F.pow(F.col("x") - F.col("mx"), 2))).over(region).alias("sxx"),
        F.sum(F.when(fit, (F.col("x") - F.col("mx")) * (F.col("y") - F.col("my")))).over(region).alias("sxy"),
    )
    slope = F.when(F.col("n_fit") > 0, F.col("sxy") / (F.col("sxx") + F.lit(ridge)))
    coef = moments.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    pred = F.col("intercept") + F.col("slope") * F.col("x")
    is_test = F.col("split") == "test"
    return coef.groupBy(REGION).agg(
        F.max("n_fit").cast("long").alias("n_fit"),
        F.max("intercept").alias("intercept"),
        F.max("slope").alias("slope"),
        *error_summary(F.when(is_test, F.col("y")), F.when(is_test, pred)),
    )


def drift_report(scored: DataFrame, recent_weeks: int = 4, factor: float = 2.0) -> DataFrame:
    """Each model's error on its region's latest weeks beside its earlier hold-out error.

    ``scored`` are predictions for feature rows with their hold-out split.
    """
    week = F.dense_rank().over(Window.partitionBy(REGION).orderBy(F.col(DATE).desc()))
    parts = scored.withColumn("part", F.when(week <= recent_weeks, F.lit("recent")).when(F.col("split") == "test", F.lit("holdout")))
    residual = F.col(TARGET) - F.col("prediction")
    recent, holdout = (F.when(F.col("part") == part, residual) for part in ("recent", "holdout"))
    errors = parts.groupBy(REGION, "model_name", F.col("model_version").cast("int").alias("model_version")).agg(
        F.count(recent).alias("recent_rows"),
        F.avg(recent * recent).alias("recent_mse"),
        F.avg(recent).alias("recent_bias"),
        F.count(holdout).alias("holdout_rows"),
        F.avg(holdout * holdout).alias("holdout_mse"),
    )
    return errors.withColumn("needs_retraining", F.col("recent_mse") > factor * F.col("holdout_mse"))
