"""The generalised linear model used for all predictions, over named features such as ``op=copy``.

Features are categorical and stored in the ``traits`` column. Null is a category of its own, and values unseen
in training are ignored. The vocabulary is uncapped, so every feature gets a coefficient. Examples with
identical features are aggregated into weighted rows, which does not change the fit. The history is therefore
scanned once, and the solver iterates over the far fewer distinct combinations until it converges.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from spark_filesets.errors import FilesetError
from spark_filesets.sources.snapshots import Location
from spark_filesets.workspace import checkpoint_measuring

_ALL_FEATURES = 2**31 - 1
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-4
# Every iteration runs a Spark job over all partitions, so avoid small partitions.
_COMBINATIONS_PER_TASK = 100_000

# The ridge penalty is this divided by the row count: rare features shrink towards zero, less so with more data.
_SHRINKAGE = 10.0


def traits(feature_exprs: Mapping[str, str]) -> Column:
    """Build the ``traits`` column from named SQL expressions."""
    values = (
        f"concat('{name}=', coalesce(string({sql}), '?'))"
        for name, sql in feature_exprs.items()
    )
    return expr(f"array({', '.join(values)})").alias("traits")


def fit(
    examples: DataFrame, family: Literal["gaussian", "binomial"], model_path: Location
) -> None:
    """Fit a model that predicts ``label`` from ``traits`` and save it to ``model_path``, which must not exist yet.

    Two low-weight examples, labelled 0 and 1, act as a prior that keeps the fit defined for empty or single-class input.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array('prior')", "double(id)", "0.01D"
    )
    group_cols = (
        ["traits", col("label").alias("outcome")]
        if family == "binomial"
        else ["traits"]
    )
    weighted = examples.groupBy(*group_cols).agg(
        expr("avg(double(label)) AS label"), expr("sum(1D) AS weight")
    )
    train_df, metrics = checkpoint_measuring(
        weighted.drop("outcome").union(prior),
        n_rows="sum(weight)",
        n_combinations="count(*)",
    )
    train_df = train_df.coalesce(
        metrics["n_combinations"] // _COMBINATIONS_PER_TASK + 1
    )
    estimator = (
        LogisticRegression(family=family)
        if family == "binomial"
        else LinearRegression(solver="l-bfgs")
    )
    estimator.setParams(
        weightCol="weight",
        regParam=_SHRINKAGE / metrics["n_rows"],
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    vectoriser = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_ALL_FEATURES
    )
    model = Pipeline(stages=[vectoriser, estimator]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise FilesetError(
            f"the fit has not converged after {_MAX_ITERATIONS} iterations, so no model was saved"
        )
    model.save(str(model_path))


def predict(df: DataFrame, model_path: Location) -> DataFrame:
    """Score each row with the saved model, replacing the ``traits`` column with ``prediction``."""
    scored = PipelineModel.load(str(model_path)).transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])
    return scored.drop("traits", "features", "rawPrediction", "probability")
