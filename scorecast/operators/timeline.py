"""Arrival-time batches: 10-second windows, running totals, gap filling and as-of lookups.

Batches are 10-second windows of arrival time aligned to the epoch. Anything ordered across
the whole timeline (running sums, the latest earlier batch, the list of all windows) is done
in two levels: a per-day summary (a table with one row per day) is scanned in order, then
each day is handled in its own task. No task ever holds more than one day of windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH_SECONDS = 10
_MICROS = 1_000_000
_DAY_MICROS = 86_400 * _MICROS


def batch_start(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned window holding ``ts``."""
    width = seconds * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / _DAY_MICROS)


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str], prefix: str = "running_") -> DataFrame:
    """Add ``<prefix><col>``: the sum of ``col`` over rows with ``order_col`` up to this row.

    ``order_col`` must be unique per row (one row per window).
    """
    with_day = df.withColumn("_day", _day(F.col(order_col)))
    per_day = with_day.groupBy("_day").agg(*[F.sum(c).alias(f"_d_{c}") for c in value_cols])
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("_day", *[F.sum(f"_d_{c}").over(earlier_days).alias(f"_c_{c}") for c in value_cols])
    in_day = Window.partitionBy("_day").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = with_day.join(carried, "_day")
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(in_day) + F.coalesce(F.col(f"_c_{c}"), F.lit(0)))
    return out.drop("_day", *[f"_c_{c}" for c in value_cols])


def latest_before(targets: DataFrame, target_col: str, sources: DataFrame, source_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the latest ``source_col`` value strictly before each target's time.

    Both inputs hold one row per window time. Targets and sources are merged on one timeline
    where, at equal times, the target comes first so that a source at the same time is not
    "before" it.
    """
    t = targets.select(F.col(target_col).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("timestamp").alias("_src"))
    s = sources.select(F.col(source_col).alias("_t"), F.lit(1).alias("_kind"), F.col(source_col).alias("_src"))
    timeline = t.unionByName(s).withColumn("_day", _day(F.col("_t")))
    per_day = timeline.groupBy("_day").agg(F.max("_src").alias("_day_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("_day", F.max("_day_max").over(earlier_days).alias("_carried"))
    in_day = Window.partitionBy("_day").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        timeline.withColumn("_in_day", F.max("_src").over(in_day))
        .filter(F.col("_kind") == 0)
        .join(carried, "_day")
        .select(F.col("_t").alias(target_col), F.coalesce("_in_day", "_carried").alias(out_col))
    )
    return targets.join(found, target_col, "left")


def all_windows(bounds: DataFrame, first_col: str, last_col: str, out_col: str = "batch_start", seconds: int = BATCH_SECONDS) -> DataFrame:
    """Every window start from ``first_col`` to ``last_col`` (one-row ``bounds``), gaps included.

    Days are listed first (one row per day), then each day's windows are generated in its own
    task.
    """
    width = seconds * _MICROS
    first = F.unix_micros(F.col(first_col))
    last = F.unix_micros(F.col(last_col))
    days = bounds.select(
        first.alias("_first"), last.alias("_last"), F.explode(F.sequence(F.floor(first / _DAY_MICROS), F.floor(last / _DAY_MICROS))).alias("_day")
    ).repartition("_day")
    lo = F.greatest(F.col("_first"), F.col("_day") * _DAY_MICROS)
    hi = F.least(F.col("_last"), (F.col("_day") + 1) * _DAY_MICROS - width)
    windows = days.select(F.explode(F.sequence(lo, hi, F.lit(width))).alias("_w"))
    return windows.select(F.timestamp_micros("_w").alias(out_col))


def ordinal_from(first: Column, start: Column, seconds: int = BATCH_SECONDS) -> Column:
    """1 for the first window, rising by one per window (gaps included)."""
    return ((F.unix_micros(start) - F.unix_micros(first)) / (seconds * _MICROS)).cast("bigint") + 1
