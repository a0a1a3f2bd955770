"""Saved regression models: loading, unpacking and scoring with literal coefficients.

A saved model row carries its feature names, the means and deviations its inputs are scaled
with, the coefficients (in scaled units) and the intercept. Models are few and small, so they
are brought to the driver (with a checked count) and turned into literal expressions; scoring
is then a projection that stays inside whole-stage code generation, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions.scaling import EPSILON
from scorecast.sources.tables import read_models

MAX_MODELS = 10_000


@dataclass(frozen=True)
class SavedModel:
    model_id: int
    reg_param: float
    elastic_net_param: float
    feature_names: list[str]
    means: list[float]
    stds: list[float]
    coefficients: list[float]
    intercept: float

    @property
    def width(self) -> int:
        return len(self.coefficients)

    def scaled_terms(self, values: Sequence[Column]) -> list[Column]:
        """``(x_j - mean_j) / (std_j + 1e-8)`` for each position."""
        return [(x - F.lit(float(m))) / F.lit(float(s) + EPSILON) for x, m, s in zip(values, self.means, self.stds)]

    def predict_values(self, values: Sequence[Column]) -> Column:
        """``intercept + sum(coefficient_j * scaled x_j)`` over raw feature values."""
        out = F.lit(float(self.intercept))
        for term, w in zip(self.scaled_terms(values), self.coefficients):
            out = out + F.lit(float(w)) * term
        return out

    def predict_array(self, features: Column) -> Column:
        """Prediction from a raw (unscaled) feature array of this model's width."""
        return self.predict_values([F.element_at(features, j + 1) for j in range(self.width)])


def _to_model(row) -> SavedModel:
    return SavedModel(
        int(row["model_id"]),
        float(row["reg_param"]),
        float(row["elastic_net_param"]),
        list(row["feature_names"]),
        [float(x) for x in row["means"]],
        [float(x) for x in row["stds"]],
        [float(x) for x in row["coefficients"]],
        float(row["intercept"]),
    )


_MODEL_COLUMNS = ["model_id", "reg_param", "elastic_net_param", "feature_names", "means", "stds", "coefficients", "intercept"]


def load_models(spark: SparkSession, data_dir: str) -> list[SavedModel]:
    """All saved models, ordered by id (the table is checked to be small before collecting)."""
    rows = read_models(spark, data_dir).select(*_MODEL_COLUMNS).limit(MAX_MODELS + 1).collect()
    if len(rows) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} saved models")
    return sorted((_to_model(r) for r in rows), key=lambda m: m.model_id)


def load_model(spark: SparkSession, data_dir: str, model_id: int = 1) -> SavedModel:
    rows = read_models(spark, data_dir).filter(F.col("model_id") == model_id).select(*_MODEL_COLUMNS).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"saved model {model_id} not found exactly once")
    return _to_model(rows[0])


def coefficient_table(models: DataFrame) -> DataFrame:
    """One row per (model, position) with feature name, scaling statistics and coefficient."""
    zipped = F.arrays_zip(
        F.col("feature_names").alias("feature"),
        F.col("means").alias("mean"),
        F.col("stds").alias("std"),
        F.col("coefficients").alias("coefficient"),
    )
    return models.select(
        "model_id", "reg_param", "elastic_net_param", "intercept", F.posexplode(zipped).alias("position", "z")
    ).select(
        "model_id",
        F.col("position").cast("int").alias("position"),
        F.col("z.feature").alias("feature"),
        F.col("z.mean").alias("mean"),
        F.col("z.std").alias("std"),
        F.col("z.coefficient").alias("coefficient"),
        "reg_param",
        "elastic_net_param",
        "intercept",
    )


def dot_literal(features: Column, coefficients: Sequence[float], intercept: float) -> Column:
    """``intercept + sum(w_j * x_j)`` with literal weights as one compact array expression."""
    weights = F.array(*[F.lit(float(w)) for w in coefficients])
    return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(float(intercept)), lambda a, v: a + v)
