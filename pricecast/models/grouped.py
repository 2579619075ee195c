"""Fit and evaluate one model per group with ``groupBy().applyInPandas``.

Each group's rows arrive as one pandas frame in one task; the group is small
by construction (a region has at most one row per week and product type).
Features go in as doubles with NaN for missing, booleans as 1 and 0. Outputs
are per-group rows with arrays of hold-out predictions, so a group emits one
row however many test rows it has, and Spark explodes them afterwards.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.models.boosting import BoostedTrees
from pricecast.operators.joins import group_partitions
from pricecast.operators.params import DEFAULT_PARAMS, PARAM_ORDER
from pricecast.schema import DATE, REGION, TARGET, TYPE

FIT_RESULT_SCHEMA = (
    "Region string, n_train long, n_test long, n_fit long, n_features int, "
    "feature_names array<string>, model string, base_fit string, "
    "test_dates array<string>, test_types array<string>, test_actual array<double>, "
    "test_pred array<double>, in_sample_mse double"
)


def region_seed(region: str) -> int:
    """A stable seed per region, so refits and retried tasks draw the same samples."""
    return zlib.crc32(region.encode("utf-8"))


def make_boosted_trees(params: dict, seed: int) -> BoostedTrees:
    return BoostedTrees(
        n_estimators=int(params["n_estimators"]),
        max_depth=int(params["max_depth"]),
        learning_rate=float(params["learning_rate"]),
        subsample=float(params["subsample"]),
        colsample_bytree=float(params["colsample_bytree"]),
        reg_lambda=float(params["reg_lambda"]),
        reg_alpha=float(params["reg_alpha"]),
        gamma=float(params["gamma"]),
        seed=seed,
    )


def feature_matrix(pdf: pd.DataFrame, names: list[str]) -> np.ndarray:
    if not names:
        return np.zeros((len(pdf), 0))
    return pdf[names].astype("float64").to_numpy(dtype=float, na_value=np.nan)


def features_for_region(region: str, feature_cols: list[str], excluded: dict[str, str]) -> list[str]:
    """The region's input features: all but the columns it would lend itself."""
    return [c for c in feature_cols if excluded.get(c) != region]


HOLDOUT, REFIT = "holdout", "refit"


def fit_evaluate_refit(
    feature_cols: list[str],
    excluded: dict[str, str],
    make_model: Callable[[dict, int], object] = make_boosted_trees,
    fits: tuple[str, ...] = (HOLDOUT, REFIT),
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The per-region function: fit on train rows, predict test rows, refit on all.

    Rows with a missing target are left out of every fit; rows with missing
    features stay in. The frame carries ``split`` and the parameter columns.
    ``fits`` names the models to fit; the results of the other stay null.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        region = str(pdf[REGION].iloc[0])
        pdf = pdf.sort_values([DATE, TYPE], kind="stable")
        names = features_for_region(region, feature_cols, excluded)
        params = {k: pdf[k].iloc[0] if k in pdf else DEFAULT_PARAMS[k] for k in PARAM_ORDER}
        seed = region_seed(region)
        X = feature_matrix(pdf, names)
        y = pdf[TARGET].astype("float64").to_numpy(dtype=float, na_value=np.nan)
        has_y = ~np.isnan(y)
        is_test = (pdf["split"] == "test").to_numpy()
        train = has_y & ~is_test
        test_pred = np.full(int(is_test.sum()), np.nan)
        base_fit = None
        if HOLDOUT in fits and train.any():
            m = make_model(params, seed).fit(X[train], y[train])
            test_pred = np.asarray(m.predict(X[is_test]), dtype=float)
            base_fit = m.to_json() if hasattr(m, "to_json") else None
        model_text, in_sample = None, None
        if REFIT in fits and has_y.any():
            full = make_model(params, seed).fit(X[has_y], y[has_y])
            model_text = full.to_json() if hasattr(full, "to_json") else None
            in_sample = float(np.mean((np.asarray(full.predict(X[has_y])) - y[has_y]) ** 2))
        dates = pd.to_datetime(pdf[DATE]).dt.strftime("%Y-%m-%d")
        return pd.DataFrame(
            {
                REGION: [region],
                "n_train": [int(train.sum())],
                "n_test": [int(is_test.sum())],
                "n_fit": [int(has_y.sum())],
                "n_features": [len(names)],
                "feature_names": [names],
                "model": [model_text],
                "base_fit": [base_fit],
                "test_dates": [list(dates[is_test])],
                "test_types": [list(pdf[TYPE][is_test].astype(str))],
                "test_actual": [[None if np.isnan(v) else float(v) for v in y[is_test]]],
                "test_pred": [[None if np.isnan(v) else float(v) for v in test_pred]],
                "in_sample_mse": [in_sample],
            }
        )

    return run


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by the group keys into several partitions per task slot.

    Fitting is compute-heavy but byte-light: adaptive execution would merge
    a small shuffle into very few tasks and fit the groups one after another,
    so the count is explicit. Several partitions per slot even out the uneven
    number of groups that hashing puts in each partition; the extra
    shuffle moves only the slim fitting columns.
    """
    return df.repartition(group_partitions(df.sparkSession), *keys)


def fit_regions(
    rows: DataFrame,
    feature_cols: list[str],
    excluded: dict[str, str],
    make_model: Callable[[dict, int], object] = make_boosted_trees,
    fits: tuple[str, ...] = (HOLDOUT, REFIT),
    by_region: bool = False,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """One fit result row per region of ``rows`` (keys, split, target, features, params).

    ``by_region`` says that the rows are partitioned on Region already, as
    the feature windows leave them, so that no second exchange is needed.
    ``scope`` names columns that tell apart several panels in one frame; each
    has models of its own.
    """
    param_cols = [c for c in PARAM_ORDER if c in rows.columns]
    slim = rows.select(
        *scope, DATE, REGION, TYPE, "split", TARGET, *[F.col(f"`{c}`").cast("double").alias(c) for c in feature_cols], *param_cols
    )
    placed = slim if by_region else spread_groups(slim, *scope, REGION)
    fit = fit_evaluate_refit(feature_cols, excluded, make_model, fits)

    def fit_scoped(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit(pdf).assign(**{c: pdf[c].iloc[0] for c in scope})

    kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in scope)
    return placed.groupBy(*scope, REGION).applyInPandas(fit_scoped, kinds + FIT_RESULT_SCHEMA)


def test_predictions(results: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """(Date, Region, Type, actual, prediction) of every hold-out row."""
    z = F.arrays_zip("test_dates", "test_types", "test_actual", "test_pred")
    return results.select(*scope, REGION, F.explode(z).alias("t")).select(
        *scope,
        F.col("t.test_dates").cast("date").alias(DATE),
        REGION,
        F.col("t.test_types").alias(TYPE),
        F.col("t.test_actual").alias("actual"),
        F.col("t.test_pred").alias("prediction"),
    )


def feature_state(origin: Column, levels: tuple[str, ...]) -> Column:
    """JSON with the trend origin and level list a model was trained with."""
    return F.to_json(
        F.struct(
            F.date_format(origin, "yyyy-MM-dd").alias("time_origin"),
            F.array(*[F.lit(lv) for lv in levels]).alias("levels"),
            F.lit("learned default direction for missing values").alias("missing_values"),
        )
    )


class RidgeLine:
    """A one-feature ridge line y = a + b x, fit in closed form.

    A small estimator with ``fit`` and ``predict`` for the grouped path;
    rows with a missing x are left out of the fit and predict NaN.
    """

    def __init__(self, ridge: float = 1.0, column: int = 0):
        self.ridge = ridge
        self.column = column
        self.intercept = float("nan")
        self.slope = float("nan")

    def fit(self, X, y):
        x = np.asarray(X, dtype=float)[:, self.column]
        y = np.asarray(y, dtype=float)
        ok = ~np.isnan(x) & ~np.isnan(y)
        if ok.any():
            mx, my = x[ok].mean(), y[ok].mean()
            sxx = float(((x[ok] - mx) ** 2).sum())
            sxy = float(((x[ok] - mx) * (y[ok] - my)).sum())
            self.slope = sxy / (sxx + self.ridge)
            self.intercept = my - self.slope * mx
        return self

    def predict(self, X):
        x = np.asarray(X, dtype=float)[:, self.column]
        return self.intercept + self.slope * x

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "slope": self.slope})


SCORE_SCHEMA = "Date date, Region string, Type string, actual double, prediction double"


def score_with_trees(features: DataFrame, models: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Score feature rows with each region's stored boosted-tree model.

    ``models`` has one row per region with ``feature_names`` (the model's
    input order) and ``payload`` (the trees as JSON). The two sides are
    cogrouped by region, so a model is decoded once per region, not once
    per row; regions without a model give no rows.
    """
    slim = features.select(
        DATE, REGION, TYPE, F.col(TARGET).alias("actual"), *[F.col(f"`{c}`").cast("double").alias(c) for c in feature_cols]
    )
    model_side = models.select(REGION, "feature_names", "payload")

    def score(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or model.empty or model["payload"].iloc[0] is None:
            text, num = pd.Series([], dtype=object), pd.Series([], dtype=float)
            return pd.DataFrame({DATE: text, REGION: text, TYPE: text, "actual": num, "prediction": num})
        trees = BoostedTrees.from_json(model["payload"].iloc[0])
        names = list(model["feature_names"].iloc[0])
        X = feature_matrix(rows, names)
        return pd.DataFrame(
            {DATE: rows[DATE], REGION: rows[REGION], TYPE: rows[TYPE], "actual": rows["actual"], "prediction": trees.predict(X)}
        )

    return (
        spread_groups(slim, REGION)
        .groupBy(REGION)
        .cogroup(model_side.groupBy(REGION))
        .applyInPandas(score, SCORE_SCHEMA)
    )


RESPONSE_SCHEMA = "request_id long, pos int, region string, model_name string, model_version int, prediction double"
# Requests of one region that share a copy of its model's trees; a busy region gets more copies.
REQUESTS_PER_COPY = 20_000


def score_records_with_trees(records: DataFrame, models: DataFrame, loads: DataFrame) -> DataFrame:
    """Predictions of request records by stored tree models.

    ``records`` has the columns of the result, with ``values`` (the record's
    signature fields in order) in place of the prediction; ``models`` has
    model_name, version and payload; ``loads`` has the number of requests
    per region. Each model travels ahead of its records in the sort order,
    so a task decodes it once and then streams any number of records. The
    records of a busy region are spread over several copies of its model.
    """
    copies = F.greatest(F.ceil(F.col("load") / REQUESTS_PER_COPY), F.lit(1)).alias("copies")
    placed = records.join(loads.select("region", copies), "region", "left").withColumn(
        "copy", F.pmod(F.xxhash64("request_id", "pos"), F.coalesce("copies", F.lit(1)))
    )
    key = ["model_name", "model_version", "copy"]
    columns = ["request_id", "pos", "region", *key, "values", "payload"]
    sent = models.join(loads.select(F.col("region").alias(REGION), copies), REGION, "left").select(
        F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("int").alias("pos"),
        F.col(REGION).alias("region"),
        "model_name",
        F.col("version").cast("int").alias("model_version"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("copies", F.lit(1)) - 1)).alias("copy"),
        F.lit(None).cast("array<double>").alias("values"),
        "payload",
    )
    both = sent.unionByName(placed.withColumn("payload", F.lit(None).cast("string")).select(*columns))
    ordered = both.repartition(group_partitions(records.sparkSession), *key).sortWithinPartitions(
        *key, F.col("request_id").isNotNull()
    )

    def score(batches):
        current, trees = None, None
        for batch in batches:
            for found, part in batch.groupby(key, sort=False):
                payloads = part["payload"].dropna()
                if len(payloads):
                    current, trees = found, BoostedTrees.from_json(payloads.iloc[0])
                rows = part[part["request_id"].notna()]
                if rows.empty:
                    continue
                if found != current:
                    raise ValueError(f"no saved trees for model {found[0]} version {found[1]}")
                scored = rows[["request_id", "pos", "region", "model_name", "model_version"]].copy()
                scored["prediction"] = trees.predict(np.stack(rows["values"].to_numpy()).astype(float))
                yield scored.astype({"request_id": "int64", "pos": "int32"})

    return ordered.mapInPandas(score, RESPONSE_SCHEMA)
