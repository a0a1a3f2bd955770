import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecast.plans import batches
from scorecast.streaming import jobs


def _split_landing(src_dir, folder, parts):
    """Copy the message table into a landing folder as ``parts`` files, in arrival order."""
    table = pq.read_table(os.path.join(src_dir, "habit_messages.parquet")).sort_by("arrived_at")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    staging = folder + "-staging"
    os.makedirs(staging, exist_ok=True)
    paths = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(staging, name))
        paths.append((os.path.join(staging, name), os.path.join(folder, name)))
    return paths


def _publish(path):
    """Move a staged file into the landing folder in one step, as a producer would."""
    os.rename(*path)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_windows_equal_batch(spark, sf0001, scratch):
    stream = jobs.tumbling_batches_stream(spark, sf0001, output=f"{scratch}/out")
    batch = batches.tumbling_batches(spark, sf0001)
    cols = ["batch_start", "n_lines", "n_records", "n_accepted"]
    assert _rows(stream, cols) == _rows(batch, cols)


def test_records_stream_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    paths = _split_landing(sf0001, landing, 3)
    for p in paths[:2]:
        _publish(p)
    out = f"{scratch}/records"
    first = jobs.stream_records_to_table(spark, sf0001, output=out, landing=landing).count()
    _publish(paths[2])
    resumed = jobs.stream_records_to_table(spark, sf0001, output=out, landing=landing)
    once = jobs.stream_records_to_table(spark, sf0001, output=f"{scratch}/once", landing=landing)
    cols = ["run_id", "seq", "arrived_at", "record_key", "label"]
    assert first < resumed.count()
    assert _rows(resumed, cols) == _rows(once, cols)


def test_stream_training_after_restart_equals_batch_training(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    paths = _split_landing(sf0001, landing, 2)
    _publish(paths[0])
    out = f"{scratch}/train"
    jobs.stream_train_elastic_net(spark, sf0001, output=out, landing=landing)
    _publish(paths[1])
    streamed = jobs.stream_train_elastic_net(spark, sf0001, output=out, landing=landing)
    batch = batches.train_per_batch(spark, sf0001)
    got = {r.batch_start: r for r in streamed.collect()}
    want = {r.batch_start: r for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k].n == w.n
        assert got[k].rmse == pytest.approx(w.rmse, abs=1e-6)
    ordered = sorted(got.values(), key=lambda r: r.batch_start)
    running = 0
    for r in ordered:
        running += r.n
        assert r.running_records == running


def test_dedupe_keeps_copies_beyond_the_horizon(spark, scratch):
    # Made-up lines: copies of one message at +0 s, +30 s, +90 s and +100 s.
    base = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 5, base + dt.timedelta(seconds=s), "{}") for s in (0, 30, 90, 100)] + [(1, 6, base, "{}")]
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows, "run_id long, seq long, arrived_at timestamp, value string").coalesce(1).write.parquet(landing)
    kept = jobs.stream_dedupe_resends(spark, "/nonexistent", output=f"{scratch}/out", landing=landing)
    times = sorted((r.seq, r.arrived_at.replace(tzinfo=None)) for r in kept.collect())
    naive = base.replace(tzinfo=None)
    assert times == [(5, naive), (5, naive + dt.timedelta(seconds=90)), (6, naive)]


def test_predict_stream_numbers_windows_and_keeps_running_means(spark, sf0001, scratch):
    out = jobs.stream_predict_running_metrics(spark, sf0001, output=f"{scratch}/p").orderBy("ordinal").collect()
    assert [r.ordinal for r in out] == list(range(1, len(out) + 1))
    nonempty = [r for r in out if r.n > 0]
    assert nonempty and out[0].n > 0
    acc = []
    for r in out:
        if r.n > 0:
            acc.append(r.rmse)
        assert r.mean_rmse == pytest.approx(sum(acc) / len(acc))
    assert all(r.rmse == 0.0 for r in out if r.n == 0)


def test_dedupe_takes_files_in_any_order(spark, scratch):
    # Made-up lines of one message, in seconds; the second file holds older ones, read after newer ones.
    base = dt.datetime(2026, 9, 1, 12)
    landing = f"{scratch}/landing"
    for name, seconds in (("new", (7_200, 7_230, 7_300)), ("old", (0, 50, 100, 7_250, 7_400))):
        rows = [(1, 5, base.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s), "{}") for s in seconds]
        spark.createDataFrame(rows, "run_id long, seq long, arrived_at timestamp, value string").coalesce(1).write.parquet(f"{landing}/{name}")
        kept = jobs.stream_dedupe_resends(spark, "/nonexistent", output=f"{scratch}/out", landing=f"{landing}/*")
    got = sorted((r.s - int(base.replace(tzinfo=dt.timezone.utc).timestamp())) for r in kept.selectExpr("unix_seconds(arrived_at) AS s").collect())
    assert got == [0, 100, 7_200, 7_300, 7_400]


def test_dedupe_shares_state_among_neighbouring_numbers(spark, scratch):
    lines = spark.range(3_000).selectExpr("1L AS run_id", "id - 1000 AS seq", "timestamp_seconds(1788264000 + id div 100) AS arrived_at", "'{}' AS value")
    lines.union(lines).coalesce(1).write.parquet(f"{scratch}/landing")
    kept = jobs.stream_dedupe_resends(spark, "/nonexistent", output=f"{scratch}/out", landing=f"{scratch}/landing")
    assert sorted(r.seq for r in kept.collect()) == list(range(-1_000, 2_000))
    assert spark.read.format("statestore").load(f"{scratch}/out/_checkpoint").count() == 2


def test_variance_of_nearly_equal_values_over_parts(spark):
    from scorecast.operators.regression import merged_variance

    values = [63.7, 63.7, 63.7, 63.7, 63.70001]
    parts = [(float(len(v)), float(np.mean(v)), float(np.var(v) * len(v))) for v in (values[:2], values[2:4], values[4:])] + [(0.0, 0.0, 0.0)]
    df = spark.createDataFrame([(parts,), ([],), ([(3.0, 5.0, 0.0)] * 2,)], "parts array<struct<n:double,mean:double,spread:double>>")
    got = [r.v for r in df.select(merged_variance(df.parts).alias("v")).collect()]
    assert got[0] == pytest.approx(np.var(values), rel=1e-6) and got[1:] == [None, 0.0]


def _by_steps(spark, data_dir, scratch, job, **options):
    """The job's rows over all lines at once, and over four files of one micro-batch each."""
    landing = f"{scratch}/landing"
    if not os.path.exists(landing):
        for path in _split_landing(data_dir, landing, 4):
            _publish(path)
    steps = job(spark, data_dir, output=f"{scratch}/{job.__name__}", landing=landing, max_files_per_trigger=1, **options)
    assert len([f for f in os.listdir(f"{scratch}/{job.__name__}/_checkpoint/commits") if f.isdigit()]) >= 4
    return job(spark, data_dir, **options), steps


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.read_message_stream_job, ["run_id", "seq", "arrived_at", "value"]),
        (jobs.stream_records_to_table, ["run_id", "seq", "arrived_at", "record_key", "label"]),
        (jobs.stream_dedupe_resends, ["run_id", "seq", "arrived_at", "value"]),
        (jobs.stream_train_elastic_net, ["batch_start", "n", "running_records"]),
        (jobs.stream_predict_running_metrics, ["ordinal", "batch_start", "n"]),
        (jobs.tumbling_batches_stream, ["batch_start", "n_lines", "n_records", "n_accepted"]),
    ],
)
def test_bounded_steps_equal_one_run(spark, sf0001, scratch, job, columns):
    whole, steps = _by_steps(spark, sf0001, scratch, job)
    assert _rows(steps, columns) == _rows(whole, columns) != []


def test_a_live_job_takes_new_files_until_it_is_stopped(spark, sf0001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/live"
    first, second = _split_landing(sf0001, landing, 2)
    _publish(first)
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(jobs.tumbling_batches_stream, spark, sf0001, output=out, landing=landing, every="1 second")
        while not spark.streams.active and not result.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        query.processAllAvailable()
        _publish(second)
        query.processAllAvailable()
        query.stop()
        streamed = result.result(timeout=60)
    cols = ["batch_start", "n_lines", "n_records", "n_accepted"]
    assert _rows(streamed, cols) == _rows(batches.tumbling_batches(spark, sf0001), cols)
