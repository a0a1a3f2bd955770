"""Estimators whose fits are put together from several tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecast.operators.partial_fits import fit_models, score_models
from scorecast.plans.custom import ElasticNet, score_per_group


class MeanLabel:
    """Predicts the mean label; fails on a negative one."""

    def summarize(self, X, y):
        if (y < 0).any():
            raise ValueError("negative label")
        return len(y), float(y.sum())

    def merge(self, a, b):
        return a[0] + b[0], a[1] + b[1]

    def fit_summary(self, summary):
        self.mean = summary[1] / summary[0]
        return self

    def predict(self, X):
        return np.full(len(X), self.mean)


@pytest.fixture(scope="module")
def records(spark):
    x = [F.rand(k).alias(f"x{k}") for k in range(4)]
    rows = spark.range(6_000, numPartitions=9).select(F.when(F.col("id") % 3 > 0, 1).otherwise(2 + F.col("id") % 5).cast("long").alias("_gk"), "id", *x)
    label = F.expr("10 * x0 - 3 * x1 + x2 * x3 + 50")
    return rows.select("_gk", F.array("x0", "x1", "x2", "x3").alias("features"), label.alias("label"))


def scores(df):
    return sorted((r._gk, round(r.label, 9), round(r.prediction, 7)) for r in df.collect())


def test_a_batch_over_many_tasks_fits_as_in_one(records):
    spread = scores(score_per_group(records, ElasticNet))
    assert spread == scores(score_per_group(records.coalesce(1), ElasticNet))
    assert len(spread) == 6_000 and len({g for g, _, _ in spread}) == 6


def test_a_failing_group_reports_its_error(records):
    odd = records.withColumn("label", F.when((F.col("_gk") == 3) & (F.col("label") > 57), -1.0).otherwise(F.col("label")))
    got = score_per_group(odd, MeanLabel).groupBy("_gk").agg(F.max("error").alias("error"), F.count("prediction").alias("n"), F.max("prediction").alias("p"), F.avg("label").alias("mean"))
    for r in got.collect():
        assert (r.error, r.n) == ("ValueError: negative label", 0) if r._gk == 3 else r.error is None and r.p == pytest.approx(r["mean"])


def test_no_records(records):
    none = records.limit(0)
    assert fit_models(none, MeanLabel).count() == score_models(none, fit_models(none, MeanLabel)).count() == 0
