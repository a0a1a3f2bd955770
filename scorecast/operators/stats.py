"""Per-position feature statistics: mean and guarded sample deviation.

All positions are aggregated in one pass with partial (map-side) aggregation, so the shuffle
carries one small row per task whatever the table size. Null and NaN values are skipped;
repeated rows count each time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.functions.missing import nan_to_null
from scorecast.functions.scaling import guard_std, guard_std_value
from scorecast.operators.encoding import FeatureLayout


def feature_statistics(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """One row per position: feature, mean, raw_std (sample), std (guarded) and n values used.

    Each row's encoded values are exploded with their position and aggregated per position:
    three small aggregates whatever the width, combined map-side before the shuffle.
    """
    values = F.array(*[nan_to_null(e) for e in layout.feature_exprs()])
    per_position = (
        df.select(F.posexplode(values).alias("position", "x"))
        .groupBy("position")
        .agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("raw_std"), F.count("x").alias("n"))
    )
    names = F.array(*[F.lit(n) for n in layout.names])
    return per_position.select(
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("feature"),
        "mean",
        guard_std(F.col("raw_std")).alias("std"),
        "raw_std",
        F.col("n").cast("bigint").alias("n"),
    )


@dataclass(frozen=True)
class FeatureStats:
    """Statistics held on the driver for building scaling expressions (one value per position)."""

    names: list[str]
    means: list[float]
    stds: list[float]

    @property
    def width(self) -> int:
        return len(self.means)


def collect_stats(stats: DataFrame) -> FeatureStats:
    """Bring the per-position statistics (one row per feature) to the driver."""
    rows = sorted(stats.select("position", "feature", "mean", "std").collect(), key=lambda r: r["position"])
    means = [float("nan") if r["mean"] is None else float(r["mean"]) for r in rows]
    return FeatureStats([r["feature"] for r in rows], means, [guard_std_value(r["std"]) for r in rows])


def identity_stats(width: int, names: list[str] | None = None) -> FeatureStats:
    """Mean 0 and deviation 1 at every position, for use when no statistics exist."""
    return FeatureStats(names or [f"feature-{j}" for j in range(width)], [0.0] * width, [1.0] * width)
