"""Extension points: user feature transforms and user estimators for the per-batch jobs.

A feature transform is any function from a feature-array column to a feature-array column,
applied left to right; built-in column expressions stay inside the JVM, and a Python function
over whole batches of rows enters as an Arrow-batched pandas UDF.

An estimator is any object with ``fit(X, y)`` returning a fitted object with ``predict(X)`` (NumPy
arrays); a batch's rows must then fit in one task. One that can summarize rows, merge summaries and fit
from a summary, as the built-in elastic net does, takes batches of any size (``operators.partial_fits``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecast.functions.scaling import zscore_array
from scorecast.layout import DEFAULT_ELASTIC_NET_PARAM, DEFAULT_REG_PARAM
from scorecast.operators import messages as M
from scorecast.operators.models import load_model
from scorecast.operators.moments import Moments
from scorecast.operators.partial_fits import Estimator, MergeableEstimator, fit_models, score_models
from scorecast.operators.regression import GROUP_KEY, metric_columns
from scorecast.plans.batches import training_records
from scorecast.session import materialize, ship_library
from scorecast.sources.tables import read_messages

FeatureTransform = Callable[[Column], Column]


def apply_transforms(records: DataFrame, transforms: Sequence[FeatureTransform], features_col: str = "features") -> DataFrame:
    """Apply the transforms to the feature column, left to right; the label is untouched.

    An empty list leaves the records as they are.
    """
    ship_library(records.sparkSession)
    col = F.col(features_col)
    for t in transforms:
        col = t(col)
    return records.withColumn(features_col, col)


def normalize(means: Sequence[float], stds: Sequence[float]) -> FeatureTransform:
    """``(x - mean) / (std + 1e-8)`` per position."""
    return lambda c: zscore_array(c, means, stds)


def python_transform(fn: Callable[[np.ndarray], np.ndarray]) -> FeatureTransform:
    """Wrap a NumPy function over a 2-D batch of feature rows as an Arrow-batched pandas UDF."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def apply(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return features
        X = np.vstack(features.to_numpy())
        return pd.Series(list(np.asarray(fn(X), dtype=np.float64)))

    return lambda c: apply(c)


def transform_chain(spark: SparkSession, data_dir: str, transforms: Sequence[FeatureTransform] | None = None, model_id: int = 1) -> DataFrame:
    """Accepted records with the transform chain applied; by default the saved model's scaling."""
    model = load_model(spark, data_dir, model_id)
    records = M.accepted(M.parse_records(read_messages(spark, data_dir), model.width))
    chain = [normalize(model.means, model.stds)] if transforms is None else list(transforms)
    return apply_transforms(records, chain).select("run_id", "seq", "record_key", "features", "label")


class ElasticNet:
    """The library's elastic net behind the estimator interface."""

    def __init__(self, reg_param: float = DEFAULT_REG_PARAM, elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM):
        self.reg_param = reg_param
        self.elastic_net_param = elastic_net_param
        self.intercept = 0.0
        self.coefficients = np.zeros(0)

    def summarize(self, X: np.ndarray, y: np.ndarray) -> Moments:
        return Moments.of_rows(np.column_stack([X, y]))

    def merge(self, a: Moments, b: Moments) -> Moments:
        return a + b

    def fit_summary(self, summary: Moments) -> "ElasticNet":
        self.intercept, self.coefficients = summary.fit(self.reg_param, self.elastic_net_param)
        return self

    def fit(self, X: np.ndarray, y: np.ndarray) -> "ElasticNet":
        return self.fit_summary(self.summarize(X, y))

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.intercept + X @ self.coefficients


def score_per_group(records: DataFrame, make_estimator: Callable[[], Estimator | MergeableEstimator]) -> DataFrame:
    """Fit a fresh estimator on each ``_gk`` group and return its in-sample predictions.

    If the estimator fails on a group, that group has no predictions but the ``error``.
    """
    stored = materialize(records.select(GROUP_KEY, "features", "label"), "estimator-records")
    return score_models(stored, fit_models(stored, make_estimator))


def custom_estimator(spark: SparkSession, data_dir: str, make_estimator: Callable[[], Estimator | MergeableEstimator] = ElasticNet) -> DataFrame:
    """Per-batch train and in-sample score with any estimator; by default the elastic net.

    A batch on which the estimator fails has null metrics and the ``error``.
    """
    records = training_records(spark, data_dir).withColumn(GROUP_KEY, F.unix_micros("batch_start"))
    scored = score_per_group(records, make_estimator)
    metrics = scored.groupBy(GROUP_KEY).agg(F.count("label").alias("rows"), *metric_columns(F.col("label"), F.col("prediction")), F.max("error").alias("error"))
    r2 = F.when(F.col("error").isNull(), F.col("r2")).alias("r2")
    return metrics.select(F.timestamp_micros(GROUP_KEY).alias("batch_start"), F.col("rows").alias("n"), "rmse", "mse", "mae", r2, "error")
