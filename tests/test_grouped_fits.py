import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorecast.operators import moments
from scorecast.operators.regression import GROUP_KEY, fit_groups, metric_columns, predict
from scorecast.operators.solver import fit_from_rows


def _records(spark, sizes, width=5, seed=0):
    rng = np.random.default_rng(seed)
    rows, blocks = [], {}
    for g, n in enumerate(sizes):
        X = rng.normal(size=(n, width))
        y = X @ rng.normal(size=width) + rng.normal(size=n) + 50
        blocks[g] = (X, y)
        rows += [(g, x.tolist(), float(t)) for x, t in zip(X, y)]
    return spark.createDataFrame(rows, f"{GROUP_KEY} long, features array<double>, label double").repartition(3), blocks


def test_group_fits_match_local_fit(spark):
    df, blocks = _records(spark, [3, 20, 60, 200])
    fits = {r[GROUP_KEY]: r for r in fit_groups(df, 0.1, 0.1).collect()}
    for g, (X, y) in blocks.items():
        b0, w = fit_from_rows(X, y, 0.1, 0.1)
        assert fits[g].n == len(y) and fits[g].error is None
        assert fits[g].intercept == pytest.approx(b0, abs=1e-7)
        assert np.allclose(fits[g].coefficients, w, atol=1e-7)


def test_in_sample_metrics(spark):
    df, blocks = _records(spark, [40])
    scored = predict(df, fit_groups(df, 0.1, 0.1))
    row = scored.agg(*metric_columns(F.col("label"), F.col("prediction"))).first()
    X, y = blocks[0]
    b0, w = fit_from_rows(X, y, 0.1, 0.1)
    e = y - (b0 + X @ w)
    assert row.n == 40
    assert row.mse == pytest.approx(np.mean(e * e), rel=1e-9)
    assert row.mae == pytest.approx(np.mean(np.abs(e)), rel=1e-9)
    assert row.r2 == pytest.approx(1 - np.mean(e * e) / np.var(y), rel=1e-9)


def test_metric_values_and_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "label double, prediction double")
    row = df.agg(*metric_columns(F.col("label"), F.col("prediction"))).first()
    assert (row.rmse, row.mse, row.mae, row.r2) == (1.0, 1.0, 1.0, 0.0)
    df = spark.createDataFrame([(2.0, 2.0), (4.0, 4.0), (6.0, 3.0)], "label double, prediction double")
    row = df.agg(*metric_columns(F.col("label"), F.col("prediction"))).first()
    assert row.rmse == pytest.approx(1.732051, abs=1e-6) and row.r2 == pytest.approx(-0.125)
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    assert const.agg(*metric_columns(F.col("label"), F.col("prediction"))).first().r2 is None


def test_equal_labels_and_failed_groups(spark):
    # Five equal labels leave nothing to fit; an infinite feature cannot be solved, and the other groups still are.
    rows = [(1, [float(i), 0.1], 63.7) for i in range(5)] + [(2, [float("inf"), 1.0], 1.0), (2, [1.0, 2.0], 2.0)]
    fits = {r[GROUP_KEY]: r for r in fit_groups(spark.createDataFrame(rows, f"{GROUP_KEY} long, features array<double>, label double").repartition(3), 0.1, 0.1).collect()}
    assert (fits[1].n, fits[1].intercept, fits[1].coefficients, fits[1].error) == (5, 63.7, [0.0, 0.0], None)
    assert fits[2].n == 2 and fits[2].error and fits[2].coefficients is None


def test_per_run_fits_match_local_fits(spark, sf0001):
    from scorecast.plans.batches import train_per_run, training_records

    fits = {r.run_id: r for r in train_per_run(spark, sf0001).collect()}
    runs = {}
    for r in training_records(spark, sf0001).select("run_id", "features", "label").collect():
        runs.setdefault(r.run_id, []).append([*r.features, r.label])
    assert fits.keys() == runs.keys()
    for run_id, rows in runs.items():
        rows = np.array(rows)
        b0, w = fit_from_rows(rows[:, :-1], rows[:, -1], 0.1, 0.1)
        e = rows[:, -1] - b0 - rows[:, :-1] @ w
        assert fits[run_id].n == len(rows) and np.allclose(fits[run_id].coefficients, w, atol=1e-6)
        assert fits[run_id].rmse == pytest.approx(np.sqrt(np.mean(e * e)), abs=1e-6)


def test_many_small_groups_take_no_more_room_than_their_rows():
    n, width = 5000, 57
    rng = np.random.default_rng(1)
    features = pa.array(list(rng.normal(size=(n, width))), pa.list_(pa.float64()))
    batch = pa.record_batch({GROUP_KEY: pa.array(range(n)), "features": features, "label": pa.array(rng.normal(size=n))})
    parts = list(moments._add_rows(iter([batch, batch])))
    assert max(part.num_rows for part in parts) <= moments.HELD_GROUPS
    assert sum(len(part["sums"].flatten()) for part in parts) <= 2 * n * (width + 2)


def test_moments_of_few_rows_equal_those_of_all_rows():
    rows = np.random.default_rng(2).normal(size=(40, 6))
    batches = [
        pa.record_batch({GROUP_KEY: pa.array([7] * len(own)), "features": pa.array(list(own[:, :-1]), pa.list_(pa.float64())), "label": pa.array(own[:, -1])})
        for own in (rows[:1], rows[1:3], rows[3:30], rows[30:])
    ]
    found = moments.total(part for batch in batches for part in moments._add_rows(iter([batch])))
    assert found.n == 40 and np.allclose(found.fit(0.1, 0.1)[1], moments.Moments.of_rows(rows).fit(0.1, 0.1)[1])
    whole = moments.Moments.of_rows(np.ones((100, 58)))
    assert len(pickle.dumps(whole)) < 0.6 * whole.products.nbytes
