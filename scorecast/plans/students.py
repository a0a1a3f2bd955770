"""Jobs over the student-habit survey table: encoding, statistics, splits and whole-table fits.

Encoding everywhere: the 17 habit columns in table order, then one 0/1 indicator per level of
each category column (listed order, levels in code-point order). Null and the missing tokens
encode to zeros. Scaling is ``(x - mean) / (std + 1e-8)`` with sample deviations guarded to 1.0
below 1e-8.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scorecast.functions.split import hash_bucket, is_train, split_label
from scorecast.layout import (
    CATEGORY_COLUMNS,
    DEFAULT_ELASTIC_NET_PARAM,
    DEFAULT_REG_PARAM,
    HABIT_COLUMNS,
    ID_COLUMN,
    LABEL_COLUMN,
    REGULARIZATION_GRID,
)
from scorecast.operators.encoding import FeatureLayout, build_layout, category_levels as level_table, sparse_features
from scorecast.operators.moments import GROUP_KEY
from scorecast.operators.stats import collect_stats, feature_statistics, identity_stats
from scorecast.operators.tablefit import METRICS, add_up, metrics_of, no_rows, part_moments, prediction_errors, scaled_model, stack_models
from scorecast.session import work_dir
from scorecast.sources.tables import read_students

#: Penalty strengths and mixes to choose from.
PENALTIES = tuple((strength, mix) for strength in (0.1, 1.0) for mix in (0.0, 0.1, 1.0))

CATEGORY_LEVELS_SQL = """
WITH long AS (
  SELECT column_name AS "column", level
  FROM student_habits
  UNPIVOT (level FOR column_name IN (gender, major, diet_quality, parental_education_level,
    internet_quality, study_environment, learning_style, part_time_job,
    extracurricular_participation, dropout_risk, access_to_tutoring, family_income_range))
)
SELECT "column", level,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY level COLLATE "C") - 1 AS INTEGER) AS position,
       count(*) AS n
FROM long
WHERE level IS NOT NULL
  AND level NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
GROUP BY "column", level
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT student_id,
       CASE WHEN ('0x' || substr(md5('42:' || student_id), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM student_habits
"""


def complete_students(df: DataFrame, with_label: bool = True) -> DataFrame:
    """Rows without null or NaN habits and, ``with_label``, with an exam score."""
    cond = FeatureLayout.of(HABIT_COLUMNS, ()).complete_rows()
    if with_label:
        y = F.col(LABEL_COLUMN).cast("double")
        cond = cond & y.isNotNull() & ~F.isnan(y)
    return df.filter(cond)


def student_layout(df: DataFrame) -> FeatureLayout:
    """Encoding layout with levels taken from ``df``."""
    return build_layout(df, HABIT_COLUMNS, CATEGORY_COLUMNS)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct levels of every category column with position and row count."""
    return level_table(read_students(spark, data_dir), CATEGORY_COLUMNS)


def feature_label_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student row as a positional feature array and the exam score as label."""
    students = read_students(spark, data_dir)
    layout = student_layout(students)
    return students.select(ID_COLUMN, layout.features().alias("features"), F.col(LABEL_COLUMN).cast("double").alias("label"))


def sparse_student_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student row as the indices and values of its features other than 0, with the exam score as label."""
    encoded = sparse_features(read_students(spark, data_dir), HABIT_COLUMNS, CATEGORY_COLUMNS)
    return encoded.select(ID_COLUMN, "width", "indices", "values", F.col(LABEL_COLUMN).cast("double").alias("label"))


def feature_stats_table(students: DataFrame, layout: FeatureLayout) -> DataFrame:
    return feature_statistics(students, layout).select("position", "feature", "mean", "std", "n")


def compute_feature_stats(
    spark: SparkSession, data_dir: str, output: str | None = None, identity_width: int | None = None
) -> DataFrame:
    """Mean and guarded sample deviation of every encoded feature, written as a table.

    The table is written to ``output`` (a fresh work folder when not given) and read back, so
    later jobs scale with exactly the stored statistics. An unreadable input fails the job,
    unless ``identity_width`` asks for the identity fallback: mean 0 and deviation 1 at that
    many positions.
    """
    try:
        students = read_students(spark, data_dir)
        stats = feature_stats_table(students, student_layout(students))
    except AnalysisException:
        if identity_width is None:
            raise
        fallback = identity_stats(identity_width)
        stats = spark.createDataFrame(
            [(j, name, 0.0, 1.0, 0) for j, name in enumerate(fallback.names)],
            "position int, feature string, mean double, std double, n bigint",
        )
    path = output or work_dir(spark, "feature-stats")
    stats.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def constant_feature_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded features whose sample deviation is undefined or below 1e-8, and the 1.0 used instead."""
    students = read_students(spark, data_dir)
    stats = feature_statistics(students, student_layout(students))
    return stats.filter(F.col("raw_std").isNull() | (F.col("raw_std") < 1e-8)).select(
        "position", "feature", "raw_std", F.lit(1.0).alias("used_std")
    )


def zscore_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student row with features scaled by the table's own statistics."""
    students = read_students(spark, data_dir)
    layout = student_layout(students)
    stats = collect_stats(feature_statistics(students, layout))
    return students.select(
        ID_COLUMN,
        layout.scaled_features(stats.means, stats.stds).alias("features"),
        F.col(LABEL_COLUMN).cast("double").alias("label"),
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model input: a dense vector of encoded (unscaled) features and a double label per complete row."""
    students = read_students(spark, data_dir)
    layout = student_layout(students)
    return complete_students(students).select(
        ID_COLUMN,
        array_to_vector(layout.features()).alias("features"),
        F.col(LABEL_COLUMN).cast("double").alias("label"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row assigned to 'train' or 'test' by a seeded hash of its student_id (80 to 20)."""
    return read_students(spark, data_dir).select(ID_COLUMN, split_label(F.col(ID_COLUMN)).alias("split"))


def train_split_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels and feature statistics from the train part only."""
    train = read_students(spark, data_dir).filter(is_train(F.col(ID_COLUMN)))
    return feature_stats_table(train, student_layout(train))


def encoded_rows(rows: DataFrame, layout: FeatureLayout, part: Column | None = None) -> DataFrame:
    """Unscaled features and label of each row, with the part of the table that it belongs to."""
    part = F.lit(0) if part is None else part
    return rows.select(part.cast("long").alias(GROUP_KEY), layout.features().alias("features"), F.col(LABEL_COLUMN).cast("double").alias("label"))


def fit_elastic_net(
    spark: SparkSession,
    data_dir: str,
    reg_param: float = DEFAULT_REG_PARAM,
    elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM,
) -> DataFrame:
    """One elastic-net model of exam score on all complete rows, with in-sample error."""
    rows = complete_students(read_students(spark, data_dir))
    layout = student_layout(rows)
    data = encoded_rows(rows, layout)
    moments = part_moments(data).get(0) or no_rows(layout.width)
    fit = moments.fit(reg_param, elastic_net_param)
    squared, absolute = prediction_errors(data, {0: stack_models([fit])})[:, 0]
    intercept, weights = scaled_model(moments, *fit)
    report = (int(moments.n), intercept, weights.tolist(), *metrics_of(moments, squared, absolute))
    return spark.createDataFrame([report], f"n long, intercept double, coefficients array<double>, {METRICS}")


def fit_ridge(spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """Pure L2 penalty."""
    return fit_elastic_net(spark, data_dir, reg_param, 0.0)


def fit_lasso(spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """Pure L1 penalty."""
    return fit_elastic_net(spark, data_dir, reg_param, 1.0)


def regularization_path(spark: SparkSession, data_dir: str, grid=REGULARIZATION_GRID) -> DataFrame:
    """In-sample error at each named penalty setting.

    The moments are computed once and every setting is solved from them; the errors of all
    settings come from a single pass over the rows.
    """
    rows = complete_students(read_students(spark, data_dir))
    layout = student_layout(rows)
    data = encoded_rows(rows, layout)
    moments = part_moments(data).get(0) or no_rows(layout.width)
    errors = prediction_errors(data, {0: stack_models([moments.fit(*penalty) for penalty in grid])})
    report = [(float(l), float(a), int(moments.n), *metrics_of(moments, *errors[:, i])) for i, (l, a) in enumerate(grid)]
    return spark.createDataFrame(report, f"reg_param double, elastic_net_param double, n long, {METRICS}")


def tune_penalties(spark: SparkSession, data_dir: str, grid: Sequence[tuple[float, float]] = PENALTIES, folds: int = 5) -> DataFrame:
    """Error of each penalty setting on rows that its fits have not seen, and the best setting.

    A student's rows share a fold. Each fold is predicted by a fit on the others, whose moments are
    added up from one pass; a level that the others lack is constant there and gets no weight.
    """
    rows = complete_students(read_students(spark, data_dir))
    layout = student_layout(rows)
    data = encoded_rows(rows, layout, hash_bucket(F.col(ID_COLUMN), buckets=folds))
    parts = part_moments(data)
    everything = add_up(parts.values(), layout.width)
    models = {}
    for fold in parts:
        others = add_up((moments for other, moments in parts.items() if other != fold), layout.width)
        models[fold] = stack_models([others.fit(*penalty) for penalty in grid])
    errors = prediction_errors(data, models) if models else np.zeros((2, len(grid)))
    report = [(float(l), float(a), int(everything.n), *metrics_of(everything, *errors[:, i])) for i, (l, a) in enumerate(grid)]
    best = min(report, key=lambda r: (math.inf if r[3] is None else r[3], r[0], r[1]))
    schema = f"reg_param double, elastic_net_param double, n long, {METRICS}, best boolean"
    return spark.createDataFrame([(*r, r is best) for r in report], schema)


def train_test_evaluation(
    spark: SparkSession,
    data_dir: str,
    reg_param: float = DEFAULT_REG_PARAM,
    elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM,
) -> DataFrame:
    """Fit on the train part (levels and scaling from train rows) and report test error."""
    rows = complete_students(read_students(spark, data_dir))
    seen = is_train(F.col(ID_COLUMN))
    layout = student_layout(rows.filter(seen))
    data = encoded_rows(rows, layout, seen.cast("int"))
    parts = part_moments(data)
    train, test = parts.get(1) or no_rows(layout.width), parts.get(0) or no_rows(layout.width)
    squared, absolute = prediction_errors(data, {0: stack_models([train.fit(reg_param, elastic_net_param)])})[:, 0]
    report = (int(train.n), int(test.n), *metrics_of(test, squared, absolute))
    return spark.createDataFrame([report], f"n_train long, n_test long, {METRICS}")
