"""Fit on the train runs' records, then score the records of the test runs.

An estimator is anything whose ``fit`` takes a DataFrame of ``features`` (vectors) and ``label`` and
returns a model whose ``transform`` adds ``prediction``: estimators and pipelines of ``pyspark.ml``,
or an object of your own. It sees all rows as a DataFrame, so no task has to hold them.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions.scaling import dot
from scorecast.layout import DEFAULT_ELASTIC_NET_PARAM, DEFAULT_REG_PARAM
from scorecast.operators.moments import GROUP_KEY
from scorecast.operators.regression import metric_columns, zero_when_empty
from scorecast.operators.tablefit import part_moments
from scorecast.plans.messages import normalized_split, parse_messages
from scorecast.session import materialize
from scorecast.sources.tables import read_feed_runs


class TableModel(Protocol):
    def transform(self, dataset: DataFrame) -> DataFrame: ...


class TableEstimator(Protocol):
    def fit(self, dataset: DataFrame) -> TableModel: ...


class LinearModel:
    def __init__(self, intercept: float, coefficients: np.ndarray):
        self.intercept, self.coefficients = intercept, coefficients

    def transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(float(w)) for w in self.coefficients])
        return dataset.withColumn("prediction", F.lit(self.intercept) + dot(vector_to_array("features"), weights))


class TableElasticNet:
    """The library's elastic net, solved exactly from moments added up over the table."""

    def __init__(self, reg_param: float = DEFAULT_REG_PARAM, elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM):
        self.reg_param, self.elastic_net_param = reg_param, elastic_net_param

    def fit(self, dataset: DataFrame) -> LinearModel:
        data = dataset.select(F.lit(0).cast("long").alias(GROUP_KEY), vector_to_array("features").alias("features"), "label")
        return LinearModel(*part_moments(data)[0].fit(self.reg_param, self.elastic_net_param))


def split_records(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Accepted, scaled records of the train and test runs as vectors, written once as a work table."""
    split = normalized_split(F.col("split"))
    runs = read_feed_runs(spark, data_dir).select("run_id", split.alias("split")).filter(F.col("split").isin("train", "test"))
    records = parse_messages(spark, data_dir, model_id).join(runs, "run_id")
    return materialize(records.select("split", array_to_vector("features").alias("features"), "label"), "split-records")


def fit_train_runs(records: DataFrame, estimator: TableEstimator) -> TableModel | None:
    """The model fitted on the train runs' records; none if there are no such records."""
    train = records.filter("split = 'train'").select("features", "label")
    return None if train.isEmpty() else estimator.fit(train)


def score_test_runs(records: DataFrame, model: TableModel | None) -> DataFrame:
    """Label and prediction of each test run's record; the model does not get to see the labels' column."""
    test = records.filter("split = 'test'").select("features", F.col("label").alias("actual"))
    scored = test.withColumn("prediction", F.lit(None).cast("double")) if model is None else model.transform(test)
    return scored.select(F.col("actual").alias("label"), "prediction")


def train_then_predict(spark: SparkSession, data_dir: str, estimator: TableEstimator | None = None) -> DataFrame:
    """Row counts and test error of an estimator, by default the elastic net.

    Without test records all errors are 0, and without train records they are null.
    """
    records = split_records(spark, data_dir)
    model = fit_train_runs(records, estimator or TableElasticNet())
    metrics = score_test_runs(records, model).agg(F.count("*").alias("n_test"), *metric_columns(F.col("label"), F.col("prediction")))
    metrics = zero_when_empty(metrics.withColumn("n", F.col("n_test")))
    if model is None:
        metrics = metrics.withColumn("r2", F.when(F.col("n_test") == 0, 0.0))
    n_train = records.filter("split = 'train'").agg(F.count("*").alias("n_train"))
    return n_train.join(metrics, F.lit(True)).select("n_train", "n_test", "rmse", "mse", "mae", "r2")
