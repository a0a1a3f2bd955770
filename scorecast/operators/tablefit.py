"""Whole-table regression: one pass for moments, a solve on the driver, one pass for errors.

A single model over a whole table is a group of unbounded size, so its moments are added up across
tasks. Only the combined moments (a width x width matrix, independent of the row count) are
collected. They hold the feature statistics too, so features need not be scaled before. Scoring
multiplies Arrow batches of rows by the weights of all models at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.functions.scaling import EPSILON, MIN_STD
from scorecast.operators.moments import GROUP_KEY, Moments, feature_matrix, partial_moments, total
from scorecast.session import ship_library

_TOTALS = f"{GROUP_KEY} long, sums array<double>"


def _one_total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({GROUP_KEY: pa.array([key[0].as_py()], pa.int64()), "sums": pa.array([total(batches).pack()], pa.list_(pa.float64()))})


def total_moments(partials: DataFrame) -> dict[int, Moments]:
    """Moments of each of a few parts from (``_gk``, sums) rows, as ``partial_moments`` gives them."""
    found = partials.groupBy(GROUP_KEY).applyInArrow(_one_total, _TOTALS).collect()
    return {row[GROUP_KEY]: Moments.unpack(np.array(row.sums)) for row in found}


def part_moments(data: DataFrame) -> dict[int, Moments]:
    """Moments of each of a few parts (``_gk``) of (``_gk``, features, label) rows."""
    return total_moments(partial_moments(data))


def no_rows(width: int) -> Moments:
    return Moments(0.0, np.zeros(width + 1), np.zeros(width + 1), np.zeros((width + 1, width + 1)))


def add_up(parts: Iterable[Moments], width: int) -> Moments:
    """Moments of all parts together; without parts, fits are NaN."""
    parts = list(parts)
    return reduce(add, parts) if parts else no_rows(width)


def feature_scaling(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Means and guarded sample deviations of the features of the rows in ``moments``."""
    moved = moments.sums[:-1] / moments.n
    squares = np.diag(moments.products)[:-1] - moments.n * moved**2
    stds = np.sqrt(np.maximum(squares, 0.0) / max(1.0, moments.n - 1))
    stds[stds < MIN_STD] = 1.0
    return moments.origin[:-1] + moved, stds


def scaled_model(moments: Moments, intercept: float, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The same model over features that are z-scored with the statistics of the rows in ``moments``."""
    if moments.n < 1:
        return intercept, weights
    means, stds = feature_scaling(moments)
    return float(intercept + weights @ means), weights * (stds + EPSILON)


#: Models of one part: an intercept for each, and their weights as the columns of a matrix.
Models = tuple[np.ndarray, np.ndarray]


def stack_models(fits: Sequence[tuple[float, np.ndarray]]) -> Models:
    return np.array([b for b, _ in fits]), np.column_stack([w for _, w in fits])


def prediction_errors(data: DataFrame, models: Mapping[int, Models]) -> np.ndarray:
    """Sums of squared and of absolute errors: two rows, and a column for each model of a part.

    Rows of (``_gk``, features, label) are scored by the models of their part; parts without models
    do not count.
    """
    ship_library(data.sparkSession)
    count = max((len(intercepts) for intercepts, _ in models.values()), default=0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, count))
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column(GROUP_KEY).to_numpy(zero_copy_only=False)
            rows, label = feature_matrix(batch.column("features")), batch.column("label").to_numpy(zero_copy_only=False)
            for part, (intercepts, weights) in models.items():
                own = parts == part
                errors = label[own, None] - intercepts - rows[own] @ weights
                sums += np.stack([(errors**2).sum(axis=0), np.abs(errors).sum(axis=0)])
        yield pa.record_batch({"model": pa.array(range(count), pa.int32()), "squared": pa.array(sums[0]), "absolute": pa.array(sums[1])})

    scored = data.select(GROUP_KEY, "features", "label").mapInArrow(score, "model int, squared double, absolute double")
    errors = np.zeros((2, count))
    for row in scored.groupBy("model").agg(F.sum("squared").alias("squared"), F.sum("absolute").alias("absolute")).collect():
        errors[:, row.model] = row.squared, row.absolute
    return errors


METRICS = "rmse double, mse double, mae double, r2 double"


def metrics_of(moments: Moments, squared: float, absolute: float) -> tuple[float | None, ...]:
    """RMSE, MSE, MAE and R2 of the rows in ``moments``: R2 is null for equal labels, all are without rows or a model."""
    if not moments.n or np.isnan(squared):
        return None, None, None, None
    n = float(moments.n)
    mse = float(squared) / n
    spread = float(moments.products[-1, -1] / n - (moments.sums[-1] / n) ** 2)
    return mse**0.5, mse, float(absolute) / n, 1.0 - mse / spread if spread > 0 else None
