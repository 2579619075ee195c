"""One boosted-tree model for the rows of all regions, fitted by many tasks at once.

The trees are MLlib's, so the rows stay spread over the cluster and no group has to
fit in one task. MLlib's trees can't read missing values. Each input has a fill for
them, a value below all that were seen in training, which a split can tell from the
rest. The fills and the order of the inputs are stored beside the trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators.params import DEFAULT_PARAMS

INPUT_SCHEMA = "pos int, name string, fill double"
_INPUTS = "common_model_inputs"


def _number(name: str) -> Column:
    """A field as a double, null where it is missing."""
    return F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None).cast("double"))


@dataclass
class CommonModel:
    """Fitted trees with the name and the fill of each input, in order."""

    trees: GBTRegressionModel
    inputs: list[tuple[str, float]]

    def predict(self, rows: DataFrame, out: str = "prediction") -> DataFrame:
        """``rows`` with a prediction, which is never null; inputs that are null or NaN count as missing."""
        filled = rows.withColumn(_INPUTS, _vector(self.inputs))
        return self.trees.copy().setFeaturesCol(_INPUTS).setPredictionCol(out).transform(filled).drop(_INPUTS)

    def save(self, path: str) -> None:
        """Write the trees and the inputs below ``path``, replacing an earlier model there."""
        self.trees.write().overwrite().save(f"{path}/trees")
        spark = SparkSession.active()
        rows = [(i, name, fill) for i, (name, fill) in enumerate(self.inputs)]
        spark.createDataFrame(rows, INPUT_SCHEMA).write.mode("overwrite").parquet(f"{path}/inputs")


def _vector(inputs: list[tuple[str, float]]) -> Column:
    return array_to_vector(F.array(*[F.coalesce(_number(name), F.lit(fill)) for name, fill in inputs]))


def load_common_model(spark: SparkSession, path: str) -> CommonModel:
    inputs = spark.read.schema(INPUT_SCHEMA).parquet(f"{path}/inputs").orderBy("pos").collect()  # one row per input
    return CommonModel(GBTRegressionModel.load(f"{path}/trees"), [(r["name"], r["fill"]) for r in inputs])


def fit_common_model(rows: DataFrame, names: list[str], target: str, params: dict | None = None, seed: int = 0) -> CommonModel | None:
    """Fit squared-error trees on all ``rows`` whose target is known; None if there are none.

    ``params`` are named as in the parameter file. MLlib has no penalties on leaf
    weights, so ``reg_lambda`` and ``reg_alpha`` don't apply.
    """
    params = {**DEFAULT_PARAMS, **(params or {})}
    known = rows.where(_number(target).isNotNull())
    least = known.agg(F.count(F.lit(1)).alias("n"), *[F.min(_number(n)).alias(f"m{i}") for i, n in enumerate(names)]).first()
    if not least["n"]:
        return None
    fills = [least[f"m{i}"] for i in range(len(names))]
    inputs = [(n, -1.0 if low is None else low - 1.0 - abs(low)) for n, low in zip(names, fills)]
    learner = GBTRegressor(
        featuresCol=_INPUTS,
        labelCol="label",
        maxIter=int(params["n_estimators"]),
        maxDepth=int(params["max_depth"]),
        stepSize=float(params["learning_rate"]),
        subsamplingRate=float(params["subsample"]),
        featureSubsetStrategy=str(float(params["colsample_bytree"])) if params["colsample_bytree"] < 1 else "all",
        minInfoGain=float(params["gamma"]),
        seed=seed,
    )
    examples = known.select(_vector(inputs).alias(_INPUTS), _number(target).alias("label"))
    return CommonModel(learner.fit(examples), inputs)
