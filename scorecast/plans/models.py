"""Jobs that apply saved models: scoring student rows and message records, holdout error, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions.missing import is_missing_number
from scorecast.layout import CATEGORY_COLUMNS, HABIT_COLUMNS, ID_COLUMN, LABEL_COLUMN
from scorecast.operators import messages as M
from scorecast.operators.encoding import layout_from_names
from scorecast.operators.model_metrics import model_metrics
from scorecast.operators.models import coefficient_table, load_model, load_models
from scorecast.plans.messages import KEYS, normalized_split
from scorecast.sources.tables import read_feed_runs, read_messages, read_models, read_students

MODEL_COEFFICIENT_SQL = """
SELECT model_id, CAST(i - 1 AS INTEGER) AS position, feature_names[i] AS feature, means[i] AS mean,
       stds[i] AS std, coefficients[i] AS coefficient, reg_param, elastic_net_param, intercept
FROM scoring_models, range(1, len(coefficients) + 1) t(i)
"""


def model_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved model unpacked into one row per feature."""
    return coefficient_table(read_models(spark, data_dir))


def student_prediction(model, students: DataFrame):
    """A saved model's prediction for each student row, null when a habit that it uses is missing."""
    layout = layout_from_names(model.feature_names, HABIT_COLUMNS, CATEGORY_COLUMNS)
    exprs = layout.feature_exprs()
    used = layout.complete_rows()
    return F.when(used, model.predict_values(exprs))


def predict_rows(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Every student row scored with a saved model, features built from the model's names."""
    model = load_model(spark, data_dir, model_id)
    students = read_students(spark, data_dir)
    return students.select(
        ID_COLUMN, F.col(LABEL_COLUMN).cast("double").alias("label"), student_prediction(model, students).alias("prediction")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE, MAE and R-squared of every saved model on the student table, in one pass.

    Each row carries the union of all models' features once.
    """
    models = load_models(spark, data_dir)
    names = list(dict.fromkeys(n for m in models for n in m.feature_names))
    layout = layout_from_names(names, HABIT_COLUMNS, CATEGORY_COLUMNS)
    students = read_students(spark, data_dir).select(F.col(LABEL_COLUMN).cast("double").alias("label"), layout.features().alias("features"))
    return model_metrics(students.filter(~is_missing_number(F.col("label"))), models, names)


def _records_without_width(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Member records with features extracted; the width check is left to each model."""
    lines = read_messages(spark, data_dir) if lines is None else lines
    # Comparing d with itself never fails, so only the width-independent checks apply here.
    return M.parse_records(lines, F.col("d"))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of every saved model on the records of test-split runs that have the model's width."""
    runs = read_feed_runs(spark, data_dir).filter(normalized_split(F.col("split")) == "test").select("run_id")
    lines = read_messages(spark, data_dir).join(runs, "run_id", "left_semi")
    records = _records_without_width(spark, data_dir, lines).filter(F.col("reason").isNull())
    return model_metrics(records, load_models(spark, data_dir))


def score_message_records(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Every accepted record of the message table with a saved model's prediction."""
    model = load_model(spark, data_dir, model_id)
    records = M.accepted(M.parse_records(read_messages(spark, data_dir), model.width))
    return records.select(*KEYS, "record_key", "label", model.predict_array(F.col("features")).alias("prediction"))


def stream_feature_drift(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Raw feature means of accepted records against the means a saved model expects."""
    model = load_model(spark, data_dir, model_id)
    records = M.accepted(M.parse_records(read_messages(spark, data_dir), model.width))
    W = model.width
    means = records.agg(
        F.count("*").alias("n"), *[F.avg(F.element_at(F.col("features"), j + 1)).alias(f"a{j}") for j in range(W)]
    )
    rows = [
        F.struct(
            F.lit(j).alias("position"),
            F.lit(model.feature_names[j]).alias("feature"),
            F.lit(model.means[j]).alias("model_mean"),
            F.lit(model.stds[j]).alias("model_std"),
            F.col(f"a{j}").alias("stream_mean"),
        )
        for j in range(W)
    ]
    out = means.filter(F.col("n") > 0).select("n", F.explode(F.array(*rows)).alias("s"))
    return out.select(
        "s.position",
        "s.feature",
        "s.model_mean",
        "s.model_std",
        "s.stream_mean",
        F.col("n").cast("bigint").alias("n"),
        ((F.col("s.stream_mean") - F.col("s.model_mean")) / (F.col("s.model_std") + F.lit(1e-8))).alias("shift"),
    )
