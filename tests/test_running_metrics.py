import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecast.operators.models import load_model
from scorecast.plans import batches
from scorecast.plans.messages import normalized_split
from scorecast.sources.tables import read_feed_runs


def _metrics(y, p):
    e = y - p
    mse = float(np.mean(e * e))
    var = float(np.var(y))
    return math.sqrt(mse), mse, float(np.mean(np.abs(e))), (1 - mse / var) if var > 0 else None


def test_running_metrics_match_brute_force(spark, sf0001):
    model = load_model(spark, sf0001, 1)
    records = batches.training_records(spark, sf0001).collect()
    runs = read_feed_runs(spark, sf0001).select("run_id", normalized_split(F.col("split")).alias("s"))
    splits = {r.run_id: r.s for r in runs.collect()}
    w = np.array(model.coefficients)
    windows = sorted({r.batch_start for r in records})
    by_window = {b: [r for r in records if r.batch_start == b] for b in windows}
    rows, sums, pooled_y, pooled_p, n_train = [], [0.0, 0.0, 0.0, 0.0], [], [], 0
    k = k_r2 = 0
    for b in windows:
        recs = by_window[b]
        n_train += sum(1 for r in recs if splits.get(r.run_id) == "train")
        test = [r for r in recs if splits.get(r.run_id) == "test"]
        if not test:
            continue
        y = np.array([r.label for r in test])
        p = np.array([model.intercept + float(np.dot(w, r.features)) for r in test])
        rmse, mse, mae, r2 = _metrics(y, p)
        k += 1
        sums[0] += rmse
        sums[1] += mse
        sums[2] += mae
        if r2 is not None:
            sums[3] += r2
            k_r2 += 1
        pooled_y += list(y)
        pooled_p += list(p)
        prm = _metrics(np.array(pooled_y), np.array(pooled_p))
        den = max(n_train, 1)
        rows.append((b, len(test), len(pooled_y), sums[0] / k, sums[1] / k, sums[2] / k,
                     sums[3] / k_r2 if k_r2 else None, *prm, sums[0] / den, sums[1] / den, sums[2] / den, sums[3] / den))
    got = {r.batch_start: r for r in batches.running_metrics(spark, sf0001).collect()}
    assert sorted(got) == [r[0] for r in rows]
    for want in rows:
        g = got[want[0]]
        values = [g.n, g.running_n, g.mean_rmse, g.mean_mse, g.mean_mae, g.mean_r2, g.pooled_rmse, g.pooled_mse,
                  g.pooled_mae, g.pooled_r2, g.legacy_rmse, g.legacy_mse, g.legacy_mae, g.legacy_r2]
        for a, b in zip(values, want[1:]):
            if b is None:
                assert a is None
            else:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9)
