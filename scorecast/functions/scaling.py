"""Z-score scaling of positional feature arrays.

Scaling divides by ``std + 1e-8`` after the constant-feature guard has replaced deviations
below 1e-8 by 1.0, so a constant feature maps to 0 and nothing is divided by zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-8
MIN_STD = 1e-8


def guard_std(std: Column) -> Column:
    """Deviation used for scaling: 1.0 when undefined or below 1e-8."""
    return F.when(std.isNull() | (std < MIN_STD), F.lit(1.0)).otherwise(std)


def guard_std_value(std: float | None) -> float:
    return 1.0 if std is None or std != std or std < MIN_STD else float(std)


def zscore_array(features: Column, means: Sequence[float], stds: Sequence[float]) -> Column:
    """Scale every position of an array column (of the statistics' width) by literal statistics.

    Written element by element so that it compiles into generated code.
    """
    return F.array(
        *[
            (F.get(features, j) - F.lit(float(m))) / F.lit(float(s) + EPSILON)
            for j, (m, s) in enumerate(zip(means, stds))
        ]
    )


def zscore_array_by_columns(features: Column, means: Column, stds: Column) -> Column:
    """Scale an array column by statistics held in array columns of the same row."""
    return F.transform(features, lambda x, i: (x - F.element_at(means, i + 1)) / (F.element_at(stds, i + 1) + EPSILON))


def dot(features: Column, coefficients: Column) -> Column:
    """Sum of element-wise products of two equally long double arrays."""
    return F.aggregate(F.zip_with(features, coefficients, lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v)
