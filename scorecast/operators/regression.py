"""Grouped elastic-net fits, scoring and regression metrics as Spark jobs.

A fit needs the rows of a group only through their second moments. Each task adds up the moments
of the groups it meets; a group's partial sums then stream into one small solve. A hot group costs
that solve one row per task, so groups of every size take the same path.

Scoring joins the fitted coefficients back to the rows on the group key and takes a dot
product; metrics are ordinary partial aggregations, so a hot group costs one partial row per
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecast.functions.scaling import dot
from scorecast.operators.moments import GROUP_KEY, partial_moments, total

FIT_SCHEMA = T.StructType(
    [
        T.StructField(GROUP_KEY, T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("error", T.StringType()),
    ]
)
_ARROW_FIT_SCHEMA = pa.schema(
    [
        (GROUP_KEY, pa.int64()),
        ("n", pa.int64()),
        ("intercept", pa.float64()),
        ("coefficients", pa.list_(pa.float64())),
        ("error", pa.string()),
    ]
)


def _guarded_fit(fit, *args) -> tuple[float | None, list[float] | None, str | None]:
    """Run one group's solve; a failure is returned as an error text instead of failing the job."""
    try:
        intercept, w = fit(*args)
        if not np.isfinite(intercept) or not np.all(np.isfinite(w)):
            return None, None, "fit produced non-finite values"
        return float(intercept), w.tolist(), None
    except Exception as exc:  # the error is reported per group and later groups go on
        return None, None, f"{type(exc).__name__}: {exc}"


def fit_groups(records: DataFrame, reg_param: float, elastic_net_param: float) -> DataFrame:
    """Fit one model per ``_gk`` group of (``_gk``, features array, label) rows.

    Returns ``_gk, n, intercept, coefficients, error``; a group that cannot be solved has only an error.
    """

    def solve(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = total(batches)
        intercept, w, error = _guarded_fit(moments.fit, reg_param, elastic_net_param)
        columns = zip([key[0].as_py(), int(moments.n), intercept, w, error], _ARROW_FIT_SCHEMA.types)
        yield pa.record_batch([pa.array([value], kind) for value, kind in columns], schema=_ARROW_FIT_SCHEMA)

    return partial_moments(records).groupBy(GROUP_KEY).applyInArrow(solve, FIT_SCHEMA)


def predict(records: DataFrame, fits: DataFrame) -> DataFrame:
    """Join each row to its group's model on ``_gk`` and add ``prediction`` (failed fits score nothing)."""
    models = fits.filter(F.col("error").isNull()).select(GROUP_KEY, F.col("intercept").alias("_b0"), F.col("coefficients").alias("_w"))
    scored = records.join(models, GROUP_KEY)
    return scored.withColumn("prediction", F.col("_b0") + dot(F.col("features"), F.col("_w"))).drop("_b0", "_w")


def linear_prediction(features: Column, coefficients: Column, intercept: Column) -> Column:
    return intercept + dot(features, coefficients)


def metric_columns(label: Column, prediction: Column, suffix: str = "", where: Column | None = None) -> list[Column]:
    """Aggregates n, rmse, mse, mae and r2 of ``e = label - prediction`` in one pass.

    r2 is ``1 - SSE/SST`` and null when the label is constant. With ``where``, only rows
    meeting the condition count. Names get ``suffix`` appended.
    """
    keep = F.lit(True) if where is None else where
    e = F.when(keep, label - prediction)
    y = F.when(keep, label)
    mse = F.avg(e * e)
    var = F.var_pop(y)
    return [
        F.count(e).cast("bigint").alias(f"n{suffix}"),
        F.sqrt(mse).alias(f"rmse{suffix}"),
        mse.alias(f"mse{suffix}"),
        F.avg(F.abs(e)).alias(f"mae{suffix}"),
        F.when(var > 0, F.lit(1.0) - mse / var).alias(f"r2{suffix}"),
    ]


def merged_variance(parts: Column) -> Column:
    """Population variance of values from (n, mean, spread) of parts of them; a spread is a sum of squared deviations from the mean.

    Nothing large cancels out, so values that hardly differ keep their variance. It is null without values.
    """

    def merge(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        share = F.when(n > 0, b["n"] / n).otherwise(0.0)
        return F.struct(n.alias("n"), (a["mean"] + apart * share).alias("mean"), (a["spread"] + b["spread"] + apart * apart * a["n"] * share).alias("spread"))

    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "mean", "spread")])
    return F.aggregate(parts, zero, merge, lambda total: F.when(total["n"] > 0, total["spread"] / total["n"]))


def variance_of_sums(n: Column, total: Column, squares: Column) -> Column:
    """Population variance from a count, a sum and a sum of squares; 0 if it is within their rounding error."""
    mean_square = squares / n
    variance = mean_square - (total / n) * (total / n)
    return F.when(variance > 1e-12 * mean_square, variance).otherwise(0.0)


def zero_when_empty(df: DataFrame) -> DataFrame:
    """Metrics of an empty evaluation are reported as 0.0, as the training guard returns."""
    out = df
    for c in ("rmse", "mse", "mae", "r2"):
        out = out.withColumn(c, F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col(c)))
    return out
