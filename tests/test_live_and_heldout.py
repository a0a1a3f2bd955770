import json
import os
import time

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression

from scorecast.operators.models import SavedModel, load_model
from scorecast.operators.solver import fit_from_rows
from scorecast.plans import batches, heldout, messages
from scorecast.sources.tables import read_messages
from scorecast.streaming import live
from scorecast.streaming.live import live_predictions, predict_live, text_lines, train_live


def test_live_training_keeps_every_record_over_a_restart(spark, sf0001, scratch):
    lines = [r.value for r in read_messages(spark, sf0001).select("value").collect()]
    os.makedirs(f"{scratch}/lines")

    def land(name, some):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("\n".join(some))
        os.rename(f"{scratch}/{name}", f"{scratch}/lines/{name}")

    def run():
        train_live(text_lines(spark, f"{scratch}/lines", max_files_per_trigger=1), load_model(spark, sf0001), f"{scratch}/out", available_now=True)
        return live_predictions(spark, f"{scratch}/out").collect()

    half = len(lines) // 2
    land("a.txt", lines[:half])
    first = run()
    land("b.txt", lines[half:])
    land("c.txt", ["{}", "no record"])
    both = run()
    assert {r.batch_id for r in first} == {0} and {r.batch_id for r in both} == {0, 1}
    expected = messages.parse_messages(spark, sf0001).select("label").collect()
    assert sorted(r.label for r in both) == sorted(r.label for r in expected)
    for batch in (0, 1):
        own = [r for r in both if r.batch_id == batch]
        X, y = np.array([r.features for r in own]), np.array([r.label for r in own])
        b0, w = fit_from_rows(X, y, 0.1, 0.1)
        assert np.allclose([r.prediction for r in own], b0 + X @ w, atol=1e-4)
    reports = {r.batch_id: r for r in spark.read.parquet(f"{scratch}/out/reports").collect()}
    assert reports[1].n_so_far == reports[2].n_so_far == len(both) and reports[2].n_records == 0


def test_estimators_score_unseen_runs(spark, sf0001):
    ours = heldout.train_then_predict(spark, sf0001).first()
    chain = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="scaled"),
        LinearRegression(featuresCol="scaled", regParam=0.1, elasticNetParam=0.1, maxIter=1000, tol=1e-12),
    ])
    theirs = heldout.train_then_predict(spark, sf0001, chain).first()
    assert ours.n_train > 0 and ours.n_test > 0 and (ours.n_train, ours.n_test) == (theirs.n_train, theirs.n_test)
    assert ours.rmse == pytest.approx(theirs.rmse, rel=1e-3)


def test_fit_stability_compares_with_the_latest_earlier_fit(spark, sf0001):
    fits = sorted(batches.train_per_batch(spark, sf0001).select("batch_start", "coefficients").collect())
    found = {r.batch_start: r for r in batches.batch_fit_stability(spark, sf0001).collect()}
    assert len(found) == len(fits) - 1
    for (before, v), (start, w) in zip(fits, fits[1:]):
        row, a, b = found[start], np.array(v), np.array(w)
        assert row.prev_batch == before and row.norm == pytest.approx(np.linalg.norm(b))
        if a.any() and b.any():
            assert row.cosine == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
            assert row.jump == (row.cosine < 0 or not 0.1 <= row.norm_ratio <= 10)
        else:
            assert row.cosine is None and row.norm_ratio is None and row.jump is None


def land_lines(scratch, files):
    """Each list of lines as a text file, in order of time."""
    os.makedirs(f"{scratch}/lines", exist_ok=True)
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write("\n".join(lines))
        os.rename(f"{scratch}/{name}", f"{scratch}/lines/{name}")
        time.sleep(0.02)


def test_live_prediction_goes_on_after_a_restart(spark, sf0001, scratch):
    model = load_model(spark, sf0001)
    lines = [r.value for r in read_messages(spark, sf0001).select("value").collect()]
    unlabelled = json.dumps({"0": {f"feature-{j}": 1.5 for j in range(model.width)}})
    half = len(lines) // 2
    for files in ({"a": lines[:half], "b": ["{}"]}, {"c": [*lines[half:], unlabelled]}):
        land_lines(scratch, files)
        predict_live(text_lines(spark, f"{scratch}/lines", max_files_per_trigger=1), model, f"{scratch}/out", available_now=True)
    got = live_predictions(spark, f"{scratch}/out").collect()
    for r in got:
        assert r.prediction == pytest.approx(model.intercept + np.dot(r.features, model.coefficients))
    expected = messages.parse_messages(spark, sf0001).select("label").collect()
    assert sorted(r.label for r in got if r.label is not None) == sorted(r.label for r in expected)
    scaled = (1.5 - np.array(model.means)) / (np.array(model.stds) + 1e-8)
    assert any(r.label is None and np.allclose(r.features, scaled) for r in got)
    reports = {r.batch_id: r for r in spark.read.parquet(f"{scratch}/out/reports").collect()}
    errors = {b: np.array([r.label - r.prediction for r in got if r.batch_id == b and r.label is not None]) for b in (0, 2)}
    assert reports[1].n == 0 and reports[1].mean_mae == reports[0].mae == pytest.approx(np.abs(errors[0]).mean())
    assert reports[2].mean_mse == pytest.approx(np.mean([(e**2).mean() for e in errors.values()])) and reports[2].batches == 2


class SumOfFeatures:
    """Learns the ratio of labels to sums of features; fails on its second batch. Made up for the test."""

    def fit(self, X, y):
        if y[0] == 13.0:
            raise ValueError("unlucky")
        self.ratio = float(np.sum(y) / np.sum(X))
        return self

    def predict(self, X):
        return X.sum(axis=1) * self.ratio


def test_batches_are_scored_before_they_are_learned(spark, scratch):
    scaling = SavedModel(1, 0.1, 0.1, ["a", "b"], [0.0, 0.0], [1.0, 1.0], [0.0, 0.0], 0.0)
    record = lambda a, b, label: json.dumps({"0": {"feature-0": a, "feature-1": b, "label": label}})
    batches_ = {"a": [record(1, 1, 4)], "b": [record(2, 3, 13)], "c": [record(1, 2, 9)], "d": [record(5, 5, 1)]}
    for files in ({k: batches_[k] for k in "ab"}, {k: batches_[k] for k in "cd"}):
        land_lines(scratch, files)
        live.test_then_train(text_lines(spark, f"{scratch}/lines", max_files_per_trigger=1), scaling, f"{scratch}/out", [], SumOfFeatures(), available_now=True)
    got = {r.batch_id: (r.features, r.label, r.prediction) for r in live_predictions(spark, f"{scratch}/out").collect()}
    assert got == {0: ([1.0, 1.0], 4.0, None), 1: ([2.0, 3.0], 13.0, 10.0), 2: ([1.0, 2.0], 9.0, 6.0), 3: ([5.0, 5.0], 1.0, 30.0)}
    reports = {r.batch_id: (r.fit_batch, "unlucky" in (r.error or "")) for r in spark.read.parquet(f"{scratch}/out/reports").collect()}
    assert reports == {0: (0, False), 1: (0, True), 2: (2, False), 3: (3, False)}


def test_pipelines_can_learn_live(spark, scratch):
    scaling = SavedModel(1, 0.1, 0.1, ["a"], [1.0], [2.0], [0.0], 0.0)
    lines = [json.dumps({str(k): {"feature-0": k, "label": 3 * k + 1} for k in range(20)})] * 2
    land_lines(scratch, {"a": lines[:1], "b": lines[1:]})
    pipeline = Pipeline(stages=[StandardScaler(inputCol="features", outputCol="scaled"), LinearRegression(featuresCol="scaled")])
    live.test_then_train(text_lines(spark, f"{scratch}/lines", max_files_per_trigger=1), scaling, f"{scratch}/out", None, pipeline, available_now=True)
    second = live_predictions(spark, f"{scratch}/out").filter("batch_id = 1").collect()
    assert len(second) == 20 and all(r.prediction == pytest.approx(r.label, abs=1e-3) for r in second)
