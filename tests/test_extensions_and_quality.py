import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecast.plans import batches, custom, quality


def test_transform_chain_left_to_right(spark):
    df = spark.createDataFrame([([1.0, 2.0], 5.0), ([3.0, -4.0], 6.0)], "features array<double>, label double")
    double_it = custom.python_transform(lambda X: 2 * X)
    shift = lambda c: F.transform(c, lambda x: x + 1)
    out = custom.apply_transforms(df, [double_it, shift]).orderBy("label").collect()
    assert [r.features for r in out] == [[3.0, 5.0], [7.0, -7.0]]
    assert [r.label for r in out] == [5.0, 6.0]
    same = custom.apply_transforms(df, []).orderBy("label").collect()
    assert [r.features for r in same] == [[1.0, 2.0], [3.0, -4.0]]


def test_custom_estimator_matches_built_in_fit(spark, sf0001):
    mine = {r.batch_start: r for r in custom.custom_estimator(spark, sf0001).collect()}
    built_in = {r.batch_start: r for r in batches.train_per_batch(spark, sf0001).collect()}
    assert mine.keys() == built_in.keys()
    for k, r in built_in.items():
        assert mine[k].n == r.n and mine[k].rmse == pytest.approx(r.rmse, abs=1e-9)


class MeanOnly:
    """An estimator that predicts the batch's mean label."""

    def fit(self, X, y):
        self.mean = float(np.mean(y))
        return self

    def predict(self, X):
        return np.full(len(X), self.mean)


def test_custom_estimator_takes_any_fit_predict_object(spark, sf0001):
    rows = custom.custom_estimator(spark, sf0001, MeanOnly).collect()
    assert rows and all(r.r2 is None or abs(r.r2) < 1e-9 for r in rows)


def test_validation_reasons(spark, sf0001):
    from scorecast.sources.tables import read_students

    base = read_students(spark, sf0001).limit(1).collect()[0].asDict()
    clean = {**base}
    for c, v in [("age", 20.0), ("exam_score", 50.0), ("attendance_percentage", 90.0), ("sleep_hours", 7.0)]:
        clean[c] = v
    clean.update({c: "No" for c in ("part_time_job", "extracurricular_participation", "dropout_risk", "access_to_tutoring")})
    clean.update({"gender": "Female", "major": "Arts", "diet_quality": "Good", "parental_education_level": "PhD",
                  "internet_quality": "Good", "study_environment": "Dorm", "learning_style": "Visual", "family_income_range": "Low"})
    for c in ("study_hours_per_day", "social_media_hours", "netflix_hours", "screen_time", "exercise_frequency",
              "mental_health_rating", "previous_gpa", "semester", "stress_level", "social_activity",
              "parental_support_level", "motivation_level", "exam_anxiety_score", "time_management_score"):
        clean[c] = 1.0
    # Made-up variants of one clean row: a missing habit, an impossible value, an odd spelling.
    rows = [
        {**clean, "student_id": "A"},
        {**clean, "student_id": "B", "age": float("nan")},
        {**clean, "student_id": "C", "sleep_hours": -1.0, "gender": "female"},
        {**clean, "student_id": "D", "major": "N/A", "attendance_percentage": 104.5},
    ]
    df = spark.createDataFrame(rows, read_students(spark, sf0001).schema)
    got = {r.student_id: r.reasons for r in df.select("student_id", quality.validation_reasons(df).alias("reasons")).collect()}
    assert got == {
        "A": [],
        "B": ["missing_value"],
        "C": ["out_of_range", "unknown_level"],
        "D": ["missing_value", "out_of_range"],
    }
    assert not math.isnan(clean["age"])


def test_a_missing_number_is_not_out_of_range(spark, sf0001):
    row = spark.read.parquet(f"{sf0001}/student_habits.parquet").withColumn("sleep_hours", F.lit(float("nan"))).limit(5)
    for r in row.select(quality.validation_reasons(row.withColumn("attendance_percentage", F.lit(50.0))).alias("reasons"), "attendance_percentage").collect():
        if 0 <= (r.attendance_percentage or 0) <= 100:
            assert "missing_value" in r.reasons and "out_of_range" not in r.reasons


def test_equal_labels_have_no_variance(spark):
    from scorecast.operators.regression import variance_of_sums

    labels = spark.createDataFrame([("same", 63.7)] * 5 + [("near", 63.7), ("near", 63.8)], "g string, y double")
    sums = labels.groupBy("g").agg(F.count("y").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q"))
    got = {r.g: r.v for r in sums.select("g", variance_of_sums(F.col("n"), F.col("s"), F.col("q")).alias("v")).collect()}
    assert got["same"] == 0.0 and abs(got["near"] - 0.0025) < 1e-9


class FailsOnFive(MeanOnly):
    def fit(self, X, y):
        if len(y) == 5:
            raise ValueError("five rows")
        return super().fit(X, y)


def test_a_failing_estimator_leaves_other_groups(spark):
    rows = [(n, [1.0], float(i)) for n in (4, 5) for i in range(n)]
    scored = custom.score_per_group(spark.createDataFrame(rows, "_gk long, features array<double>, label double"), FailsOnFive).collect()
    assert {(r["_gk"], r.prediction, r.error) for r in scored} == {(4, 1.5, None), (5, None, "ValueError: five rows")}
