"""One-hot encoding of category columns into positional feature arrays.

Levels are the exact distinct values of each category column (case, spaces and Unicode form
count), excluding null and the missing tokens, sorted by code point. Spark compares strings
as UTF-8 bytes, which orders them by code point. The encoded layout is: numeric columns in
the given order, then one indicator per (column, level). A missing or unseen category value
encodes to zeros in its block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.functions.missing import is_missing_text
from scorecast.session import materialize

# Largest number of levels collected to the driver to build a dense encoding, whose rows and plan
# grow with it. ``sparse_features`` has no such limit.
MAX_LEVELS = 20_000


def category_levels(df: DataFrame, category_columns: Sequence[str]) -> DataFrame:
    """One row per (column, level): position in code-point order within the column and row count.

    The unpivot and the partial count run map-side, so a hot level costs one row per task.
    """
    long = df.select(*category_columns).unpivot([], list(category_columns), "column", "level")
    counts = long.filter(~is_missing_text(F.col("level"))).groupBy("column", "level").agg(F.count("*").alias("n"))
    by_column = Window.partitionBy("column").orderBy("level")
    return counts.select(
        "column",
        "level",
        (F.row_number().over(by_column) - 1).cast("int").alias("position"),
        "n",
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Positional layout of encoded features.

    Each spec is ``(column, None)`` for a numeric column or ``(column, level)`` for an
    indicator that is 1.0 when the column equals the level exactly.
    """

    specs: tuple[tuple[str, str | None], ...]

    @classmethod
    def of(cls, numeric_columns: Sequence[str], indicators: Sequence[tuple[str, str]]) -> FeatureLayout:
        return cls(tuple((c, None) for c in numeric_columns) + tuple((c, lvl) for c, lvl in indicators))

    @property
    def names(self) -> list[str]:
        return [c if lvl is None else f"{c}_{lvl}" for c, lvl in self.specs]

    @property
    def width(self) -> int:
        return len(self.specs)

    @property
    def numeric_columns(self) -> list[str]:
        return [c for c, lvl in self.specs if lvl is None]

    def feature_exprs(self) -> list[Column]:
        exprs = []
        for c, lvl in self.specs:
            if lvl is None:
                # A numeric column as double, with null turned into NaN.
                exprs.append(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))))
            else:
                exprs.append(F.when(F.col(c) == F.lit(lvl), F.lit(1.0)).otherwise(F.lit(0.0)))
        return exprs

    def features(self) -> Column:
        """The encoded feature array of a row."""
        return F.array(*self.feature_exprs())

    def scaled_features(self, means: Sequence[float], stds: Sequence[float], epsilon: float = 1e-8) -> Column:
        """The z-scored feature array, computed column by column inside whole-stage codegen."""
        exprs = self.feature_exprs()
        return F.array(*[(e - F.lit(float(m))) / F.lit(float(s) + epsilon) for e, m, s in zip(exprs, means, stds)])

    def complete_rows(self) -> Column:
        """True when no numeric column used by the layout is null or NaN."""
        cond = F.lit(True)
        for c in dict.fromkeys(self.numeric_columns):
            x = F.col(c).cast("double")
            cond = cond & x.isNotNull() & ~F.isnan(x)
        return cond


def complete_rows(numeric_columns: Sequence[str]) -> Column:
    """True when none of the numeric columns is null or NaN."""
    return FeatureLayout.of(numeric_columns, ()).complete_rows()


def sparse_features(df: DataFrame, numeric_columns: Sequence[str], category_columns: Sequence[str], levels: DataFrame | None = None) -> DataFrame:
    """``df`` with ``width``, ``indices`` and ``values``: the encoded features without the indicators that are 0.

    The layout is that of ``FeatureLayout``, but levels are joined from their table instead of being
    written into the plan, so a column may have any number of them. Spark broadcasts a column's levels
    only if they are few. ``indices`` ascend; every numeric column has its value, NaN if it is null.
    """
    table = materialize((category_levels(df, category_columns) if levels is None else levels).select("column", "level", "position"), "levels")
    sizes = {r["column"]: r["count"] for r in table.groupBy("column").count().collect()}
    taken, width, found, out = set(df.columns), len(numeric_columns), [], df
    for k, column in enumerate(category_columns):
        level, index = (next(name for n in range(len(taken) + 1) if (name := f"{part}_{k}{'_' * n}") not in taken) for part in ("level", "index"))
        own = table.filter(F.col("column") == column).select(F.col("level").alias(level), (F.col("position") + width).alias(index))
        out = out.join(own, F.col(f"`{column}`") == F.col(level), "left").drop(level)
        found.append(index)
        width += sizes.get(column, 0)
    numbers = FeatureLayout.of(numeric_columns, ()).feature_exprs()
    indicators = F.array_compact(F.array(*found)) if found else F.array().cast("array<int>")
    values = F.concat(F.array(*numbers).cast("array<double>"), F.transform(indicators, lambda _: F.lit(1.0)))
    indices = F.concat(F.array(*[F.lit(j) for j in range(len(numbers))]).cast("array<int>"), indicators)
    kept = [f"`{c}`" for c in df.columns if c not in ("width", "indices", "values")]
    return out.select(*kept, F.lit(width).alias("width"), indices.alias("indices"), values.alias("values"))


def collect_layout(levels: DataFrame, numeric_columns: Sequence[str], category_columns: Sequence[str]) -> FeatureLayout:
    """Bring the (bounded) level list to the driver and build the layout.

    The level count is checked before anything else is collected.
    """
    rows = levels.select("column", "level", "position").limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} category levels are too many for dense features; use sparse_features")
    order = {c: i for i, c in enumerate(category_columns)}
    rows = sorted(rows, key=lambda r: (order[r["column"]], r["position"]))
    return FeatureLayout.of(numeric_columns, [(r["column"], r["level"]) for r in rows])


def build_layout(df: DataFrame, numeric_columns: Sequence[str], category_columns: Sequence[str]) -> FeatureLayout:
    """Levels of ``df`` and the resulting layout."""
    return collect_layout(category_levels(df, category_columns), numeric_columns, category_columns)


def layout_from_names(feature_names: Sequence[str], numeric_columns: Sequence[str], category_columns: Sequence[str]) -> FeatureLayout:
    """Rebuild a layout from stored feature names such as ``age`` or ``major_Computer Science``.

    Names are matched against the longest category-column prefix, so levels may contain
    underscores.
    """
    specs: list[tuple[str, str | None]] = []
    cats = sorted(category_columns, key=len, reverse=True)
    for name in feature_names:
        if name in numeric_columns:
            specs.append((name, None))
            continue
        for c in cats:
            if name.startswith(c + "_"):
                specs.append((c, name[len(c) + 1 :]))
                break
        else:
            raise ValueError(f"feature {name!r} names neither a numeric nor a category column")
    return FeatureLayout(tuple(specs))
