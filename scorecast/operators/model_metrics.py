"""Errors of many saved models in one pass: a matrix product for each batch of rows, never a row for each model."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.functions.scaling import EPSILON
from scorecast.operators.models import SavedModel
from scorecast.operators.moments import feature_matrix
from scorecast.operators.regression import merged_variance, zero_when_empty
from scorecast.operators.tablefit import stack_models
from scorecast.session import ship_library

_SUMS = "model_id long, n long, squared double, absolute double, mean double, spread double"
#: Predictions that a task holds at once.
HELD_PREDICTIONS = 1 << 22


def unscaled(model: SavedModel) -> tuple[float, np.ndarray]:
    """The model's intercept and weights over features as they are."""
    weights = np.array(model.coefficients) / (np.array(model.stds) + EPSILON)
    return model.intercept - float(weights @ np.array(model.means)), weights


def model_metrics(rows: DataFrame, models: Sequence[SavedModel], names: Sequence[str] | None = None) -> DataFrame:
    """(model_id, n, rmse, mse, mae, r2) of each model over (features, label) rows; zeros for a model without rows.

    With ``names``, all rows have those features and a model takes its own from them; without, a model
    scores the rows of its width. A row counts for a model if none of the model's features is NaN.
    """
    spark = rows.sparkSession
    ship_library(spark)
    alike = defaultdict(list)
    for model in models:
        places = tuple(map(names.index, model.feature_names)) if names else tuple(range(model.width))
        alike[len(names) if names else model.width, places].append(model)
    stacks = [(width, list(places), [m.model_id for m in own], *stack_models([unscaled(m) for m in own])) for (width, places), own in alike.items()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[0, np.zeros(len(ids)), np.zeros(len(ids)), 0.0, 0.0] for _, _, ids, _, _ in stacks]
        for batch in batches:
            widths = pc.list_value_length(batch.column("features")).to_numpy(zero_copy_only=False)
            for sums, (width, places, ids, intercepts, weights) in zip(held, stacks):
                own = np.flatnonzero(widths == width)
                for part in np.array_split(own, len(own) * len(ids) // HELD_PREDICTIONS + 1):
                    if not len(part):
                        continue
                    taken = batch.take(pa.array(part))
                    x = feature_matrix(taken.column("features"))[:, places]
                    sound = ~np.isnan(x).any(axis=1)
                    x, y = x[sound], taken.column("label").to_numpy(zero_copy_only=False)[sound]
                    if not len(y):
                        continue
                    errors = y[:, None] - intercepts - x @ weights
                    n, apart = sums[0] + len(y), y.mean() - sums[3]
                    sums[4] += ((y - y.mean()) ** 2).sum() + apart**2 * sums[0] * len(y) / n
                    sums[3] += apart * len(y) / n
                    sums[0], sums[1], sums[2] = n, sums[1] + (errors**2).sum(axis=0), sums[2] + np.abs(errors).sum(axis=0)
        for (n, squared, absolute, mean, spread), (_, _, ids, _, _) in zip(held, stacks):
            if n:
                same = [np.full(len(ids), v) for v in (n, mean, spread)]
                yield pa.record_batch({"model_id": ids, "n": same[0], "squared": squared, "absolute": absolute, "mean": same[1], "spread": same[2]})

    sums = rows.select("features", "label").mapInArrow(score, _SUMS)
    n = F.sum("n")
    labels = F.collect_list(F.struct(F.col("n").cast("double").alias("n"), "mean", "spread"))
    found = sums.groupBy("model_id").agg(n.alias("n"), (F.sum("squared") / n).alias("mse"), (F.sum("absolute") / n).alias("mae"), merged_variance(labels).alias("variance"))
    r2 = F.when(F.col("variance") > 0, 1 - F.col("mse") / F.col("variance"))
    ids = spark.createDataFrame([(m.model_id,) for m in models], "model_id long")
    return zero_when_empty(ids.join(found, "model_id", "left").select("model_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.sqrt("mse").alias("rmse"), "mse", "mae", r2.alias("r2")))
