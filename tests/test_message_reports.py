"""Reports and per-batch fits over a few made-up message lines, against values worked out by hand or in numpy."""

import datetime as dt
import json

import numpy as np
import pytest

from scorecast.operators.solver import fit_from_rows
from scorecast.plans import batches, messages, models
from scorecast.sources.tables import FEED_RUN_SCHEMA, MESSAGE_SCHEMA
from scorecast.streaming import jobs

START = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
MEANS, STDS = np.array([1.0, 0.0]), np.array([2.0, 0.5])


def window(k):
    return (START + dt.timedelta(seconds=10 * k)).replace(tzinfo=None)


def line(*records):
    return json.dumps({str(i): r for i, r in enumerate(records)})


def record(a, b, label):
    return {"feature-0": a, "feature-1": b, "label": label}


TRAINED = line(record(1, 0, 3), record(3, True, 5), record(5, 0, 8))
LINES = [  # run, seq, seconds, value
    (1, 0, 1, TRAINED),
    (1, 0, 3, TRAINED),
    (2, 0, 12, line(record(2, True, 4), {"feature-0": 1, "feature-1": 1})),
    (9, 4, 21, "oops"),
    (2, 1, 45, line(record(4, 0, 6), {**record(1, 1, 1), "feature-2": 1}, 7, record("x", 1, 1))),
    (1, 2, 52, line(record(2, 0, 1), record(6, 1, 2))),
]
#: Accepted records by window: features and labels in order of arrival.
ACCEPTED = {
    0: ([[1, 0], [3, 1], [5, 0]] * 2, [3, 5, 8] * 2),
    1: ([[2, 1]], [4]),
    4: ([[4, 0]], [6]),
    5: ([[2, 0], [6, 1]], [1, 2]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lines"))
    rows = [(run, seq, START + dt.timedelta(seconds=s), value) for run, seq, s, value in LINES]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/habit_messages.parquet")
    runs = [(1, "feeder-a", "train", 3, 2, False, START, None, "a.csv"), (2, "feeder-b", " Test", 2, 2, False, START, None, "b.csv")]
    spark.createDataFrame(runs, FEED_RUN_SCHEMA).write.parquet(f"{root}/feed_runs.parquet")
    schema = "model_id long, trained_at timestamp, reg_param double, elastic_net_param double, feature_names array<string>, means array<double>, stds array<double>, coefficients array<double>, intercept double"
    model = (1, START, 0.1, 0.1, ["age", "gender_Female"], MEANS.tolist(), STDS.tolist(), [1.0, -1.0], 5.0)
    spark.createDataFrame([model], schema).write.parquet(f"{root}/scoring_models.parquet")
    return root


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def scaled(k):
    return (np.array(ACCEPTED[k][0], dtype=float) - MEANS) / (STDS + 1e-8), np.array(ACCEPTED[k][1], dtype=float)


def fitted(k, on=None):
    """Predictions for window ``on`` by a fit on window ``k``."""
    b0, w = fit_from_rows(*scaled(k), 0.1, 0.1)
    return b0 + scaled(k if on is None else on)[0] @ w


def errors(labels, predictions):
    e = labels - predictions
    spread = ((labels - labels.mean()) ** 2).sum()
    return [np.sqrt((e**2).mean()), (e**2).mean(), np.abs(e).mean(), 1 - (e**2).sum() / spread if spread else None]


def same(got, want):
    return all(w is None and g is None or g == pytest.approx(w, abs=1e-5) for g, w in zip(got, want, strict=True))


def test_feed_quality_counts_every_reason(spark, folder):
    assert rows(messages.feed_quality_report(spark, folder, width=2), "run_id") == [
        (1, "feeder-a", "train", 3, 1, 0, 8, 8, 0, 0, 0, 0),
        (2, "feeder-b", "test", 2, 0, 0, 6, 2, 1, 1, 1, 1),
        (9, None, None, 1, 0, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_widths_by_run(spark, folder):
    assert rows(messages.message_width_drift(spark, folder), "run_id", "d") == [(1, 2, "feeder-a", 8), (2, 2, "feeder-b", 4), (2, 3, "feeder-b", 1)]


def test_feature_drift(spark, folder):
    got = rows(models.stream_feature_drift(spark, folder), "position")
    features = np.array([f for k in ACCEPTED for f in ACCEPTED[k][0]])
    for j, name in enumerate(("age", "gender_Female")):
        mean = features[:, j].mean()
        assert got[j][:2] == (j, name) and got[j][5] == 10
        assert same(got[j][2:5], [MEANS[j], STDS[j], mean]) and got[j][6] == pytest.approx((mean - MEANS[j]) / STDS[j])


def test_counts_heads_and_status_of_batches(spark, folder):
    assert rows(batches.running_record_count(spark, folder, width=2).filter("n_records > 0"), "batch_start") == [
        (window(0), 6, 6, 6, 6), (window(1), 2, 1, 8, 7), (window(4), 4, 1, 12, 8), (window(5), 2, 2, 14, 10),
    ]
    assert rows(batches.empty_batch_metrics(spark, folder, width=2), "batch_start") == [(window(2), 1, 0, 0.0, 0.0, 0.0, 0.0)]
    assert rows(batches.batch_head(spark, folder, width=2), "batch_start") == [
        (window(0), 1, 0, "0", 2, 3.0), (window(1), 2, 0, "0", 2, 4.0), (window(4), 2, 1, "0", 2, 6.0), (window(5), 1, 2, "0", 2, 1.0),
    ]
    assert rows(batches.batch_error_isolation(spark, folder), "batch_start") == [
        (window(0), 2, 0, 6, "ok", None), (window(1), 1, 1, 1, "ok", None), (window(2), 1, 1, 0, "empty", None),
        (window(4), 1, 3, 1, "ok", None), (window(5), 1, 0, 2, "ok", None),
    ]
    assert rows(batches.tumbling_batches(spark, folder, width=2), "batch_start") == [
        (window(k), window(k + 1), *counts) for k, counts in {0: (2, 6, 6), 1: (1, 2, 1), 2: (1, 0, 0), 4: (1, 4, 1), 5: (1, 2, 2)}.items()
    ]


def test_in_sample_predictions_and_their_report(spark, folder):
    got = batches.batch_predictions(spark, folder).collect()
    for k in ACCEPTED:
        own = sorted((r.label, r.prediction) for r in got if r.batch_start == window(k))
        assert same(np.ravel(own), np.ravel(sorted(zip(scaled(k)[1], fitted(k)))))
    first = rows(batches.prediction_preview(spark, folder).filter(f"batch_start = '{window(0)}'"), "rank")
    assert [r[1:6] for r in first] == [(i + 1, 1, 0, str(i % 3), float(ACCEPTED[0][1][i])) for i in range(5)]
    assert same([r[6] for r in first], fitted(0)[:5])
    report = rows(batches.metrics_report(spark, folder), "batch_start")
    want = {k: [None if v is None else f"{v:.2f}" for v in errors(scaled(k)[1], fitted(k))] for k in ACCEPTED}
    assert report == [(window(k), len(ACCEPTED[k][1]), *want[k]) for k in ACCEPTED]


def test_batches_scored_by_earlier_fits(spark, folder):
    latest = rows(batches.predict_with_latest_batch_model(spark, folder), "batch_start")
    assert [r[:3] for r in latest] == [(window(1), window(0), 1), (window(4), window(0), 1)]
    for r, k in zip(latest, (1, 4)):
        assert same(r[3:], errors(scaled(k)[1], fitted(0, on=k)))
    tested = rows(batches.prequential_evaluation(spark, folder), "batch_start")
    assert [r[:3] for r in tested] == [(window(1), window(0), 1), (window(4), window(1), 1), (window(5), window(4), 2)]
    for r, (k, before) in zip(tested, ((1, 0), (4, 1), (5, 4))):
        assert same(r[3:], errors(scaled(k)[1], fitted(before, on=k)))


def test_streamed_lines_know_their_run(spark, folder, scratch):
    got = jobs.read_message_stream_job(spark, folder, output=f"{scratch}/lines", landing=f"{folder}/habit_messages.parquet")
    runs = {1: ("feeder-a", "train"), 2: ("feeder-b", "test"), 9: (None, None)}
    want = [(run, seq, (START + dt.timedelta(seconds=s)).replace(tzinfo=None), value, *runs[run]) for run, seq, s, value in LINES]
    assert rows(got, "arrived_at") == want


def test_running_count_parses_lines_once(spark, folder):
    plan = batches.running_record_count(spark, folder, width=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan


def test_running_count_of_repeated_and_missing_values(spark, scratch):
    lines = [(1, 0, START, TRAINED), (1, 0, START, TRAINED), (1, 1, START, None), (None, None, START + dt.timedelta(days=1), line(record(1, 1, None)))]
    undated = [(2, 0, None, line(record(1, 0, 3)))]
    spark.createDataFrame(lines + undated, MESSAGE_SCHEMA).write.parquet(f"{scratch}/habit_messages.parquet")
    # Records without an arrival time have no batch of their own; they count before all others.
    assert rows(batches.running_record_count(spark, scratch, width=2), "batch_start") == [(window(0), 6, 6, 7, 7), (window(8640), 1, 0, 8, 7)]
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch}/none/habit_messages.parquet")
    assert batches.running_record_count(spark, f"{scratch}/none").collect() == []
