import numpy as np

from scorecast.operators import model_metrics as job
from scorecast.operators.models import SavedModel


def model(i, names, rng):
    k = len(names)
    return SavedModel(i, 0.1, 0.1, names, rng.normal(size=k).tolist(), rng.uniform(0.5, 2, k).tolist(), rng.normal(size=k).tolist(), float(rng.normal()))


def expected(m, x, y):
    sound = ~np.isnan(x).any(axis=1)
    x, y = x[sound], y[sound]
    e = y - m.intercept - (x - m.means) / (np.array(m.stds) + 1e-8) @ np.array(m.coefficients)
    return [len(y), np.sqrt((e**2).mean()), (e**2).mean(), np.abs(e).mean(), 1 - (e**2).mean() / y.var()]


def test_models_take_their_own_features_and_rows(spark, monkeypatch):
    """Few predictions are held at once, so batches are scored in parts; features have gaps."""
    monkeypatch.setattr(job, "HELD_PREDICTIONS", 16)
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(200, 3)), rng.normal(size=200) + 1000
    x[::7, 0] = np.nan
    models = [model(1, ["a", "b"], rng), model(2, ["c", "b"], rng), model(5, ["b", "a"], rng), model(6, ["a", "b"], rng)]
    rows = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "features array<double>, label double").repartition(5)
    got = {r.model_id: list(r)[1:] for r in job.model_metrics(rows, models, ["a", "b", "c"]).collect()}
    for m in models:
        np.testing.assert_allclose(got[m.model_id], expected(m, x[:, ["abc".index(n) for n in m.feature_names]], y), rtol=1e-9)


def test_models_score_rows_of_their_width(spark):
    rng = np.random.default_rng(4)
    two, three = rng.normal(size=(30, 2)), rng.normal(size=(50, 3))
    labels = rng.normal(size=80)
    rows = [(r.tolist(), float(t)) for r, t in zip([*two, *three], labels)]
    models = [model(1, ["a", "b"], rng), model(2, ["a", "b", "c"], rng), model(3, ["a"], rng)]
    got = {r.model_id: list(r)[1:] for r in job.model_metrics(spark.createDataFrame(rows, "features array<double>, label double"), models).collect()}
    np.testing.assert_allclose(got[1], expected(models[0], two, labels[:30]), rtol=1e-9)
    np.testing.assert_allclose(got[2], expected(models[1], three, labels[30:]), rtol=1e-9)
    assert got[3] == [0, 0.0, 0.0, 0.0, 0.0]
    assert job.model_metrics(spark.createDataFrame(rows, "features array<double>, label double"), []).count() == 0
