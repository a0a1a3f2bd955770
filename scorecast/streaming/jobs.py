"""Streaming jobs over the message landing.

Each job reads message lines as a stream with the declared schema, does its per-micro-batch
work in ``foreachBatch`` (or a stateful operator) and writes replay-safe outputs under one
output folder. The returned DataFrame is the final result over everything processed so far;
running a job again with the same output folder resumes from its checkpoint. A job reads what is
present and ends; given ``every`` (such as "10 seconds") it goes on with new files until its query is
stopped, then returns. ``max_files_per_trigger`` bounds a micro-batch by files instead of bytes.

Window results that can grow across micro-batches (a 10-second window whose lines arrive in
two micro-batches) are kept as additive partial rows per micro-batch, or refitted from all of
the window's stored records, so the final result equals that of one uninterrupted run.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from scorecast.layout import DEFAULT_ELASTIC_NET_PARAM, DEFAULT_REG_PARAM
from scorecast.operators import messages as M
from scorecast.operators.models import dot_literal, load_model
from scorecast.operators.regression import GROUP_KEY, fit_groups, merged_variance, metric_columns, predict
from scorecast.operators.timeline import batch_start, running_totals
from scorecast.plans.batches import number_windows, window_counts, window_outcomes
from scorecast.plans.messages import normalized_split
from scorecast.session import ship_library, work_dir
from scorecast.sources.tables import read_feed_runs
from scorecast.streaming.runner import latest_rows, message_landing, read_batches, read_days, read_message_stream, run_stream, write_batch, write_days

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.DoubleType()),
    ]
)


def _output(spark: SparkSession, output: str | None, label: str) -> str:
    return output or work_dir(spark, label)


def read_message_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None, landing: str | None = None,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """Raw lines as a stream with each run's feed and (trimmed, lower-cased) split.

    The stream-static left join keeps every line, known run or not; the file sink's commit log
    delivers every line exactly once across stops and restarts.
    """
    out = _output(spark, output, "message-stream")
    runs = read_feed_runs(spark, data_dir).select("run_id", "feed", normalized_split(F.col("split")).alias("split"))
    lines = read_message_stream(spark, landing or message_landing(data_dir), max_files_per_trigger)
    joined = lines.join(runs, "run_id", "left").select("run_id", "seq", "arrived_at", "value", "feed", "split")
    run_stream(joined.writeStream.format("parquet").option("path", f"{out}/lines"), f"{out}/_checkpoint", every)
    return spark.read.schema(joined.schema).parquet(f"{out}/lines")


def stream_records_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None, landing: str | None = None, model_id: int = 1,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """Arriving lines parsed into scaled training records; bad input goes to a quarantine table."""
    out = _output(spark, output, "stream-records")
    model = load_model(spark, data_dir, model_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        outcomes = M.parse_outcomes(batch, model.width).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = M.scale_records(M.accepted(outcomes), model.means, model.stds)
            write_batch(good.select(*RECORD_SCHEMA.fieldNames()), out, "records", batch_id)
            write_batch(_quarantine(outcomes), out, "quarantine", batch_id)
        finally:
            outcomes.unpersist()

    run_stream(read_message_stream(spark, landing or message_landing(data_dir), max_files_per_trigger).writeStream.foreachBatch(process), f"{out}/_checkpoint", every)
    return read_batches(spark, out, "records", RECORD_SCHEMA).drop("batch_id")


def _quarantine(outcomes: DataFrame) -> DataFrame:
    """Rejected lines and records with their reason and raw text."""
    return outcomes.filter(F.col("reason").isNotNull()).select("run_id", "seq", "arrived_at", "record_key", "reason", "raw")


_DEDUP_OUT = "run_id long, seq long, arrived_at timestamp, value string"


#: A run's sequence numbers share a state by 2 ** SEQ_BITS, so that a call of Python takes many lines and yet a bounded number of them.
SEQ_BITS = 11


def _dedupe_within(horizon_us: int):
    def keep_first(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(frames), ignore_index=True).sort_values("arrived_us", kind="stable")
        oldest = state.getCurrentWatermarkMs() * 1000 - horizon_us
        kept_at: dict[int, list[int]] = {}
        for place, t in zip(*state.get) if state.exists else ():
            if t >= oldest:
                kept_at.setdefault(place, []).append(t)
        keep = []
        for place, t in zip(pdf["place"].tolist(), pdf["arrived_us"].tolist()):
            times = kept_at.setdefault(place, [])
            # A line that was read late may lie anywhere between the kept ones.
            near = bisect_left(times, t - horizon_us)
            keep.append(near == len(times) or times[near] > t + horizon_us)
            if keep[-1]:
                insort(times, t)
        places, times = zip(*[(place, t) for place, own in kept_at.items() for t in own])
        state.update((list(places), list(times)))
        state.setTimeoutTimestamp(max(max(times) // 1000 + horizon_us // 1000, state.getCurrentWatermarkMs()) + 1)
        yield pdf[keep][["run_id", "seq", "arrived_at", "value"]]

    return keep_first


def stream_dedupe_resends(
    spark: SparkSession, data_dir: str, output: str | None = None, landing: str | None = None, horizon_seconds: int = 60,
    lateness_seconds: int = 86_400, max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """Resent copies dropped from the live stream: a line is dropped when a kept line with the
    same run and sequence number arrived at most ``horizon_seconds`` earlier.

    Lines may be read up to ``lateness_seconds`` of arrival time after newer ones, as when files land out
    of order; of two copies within the horizon, the one that is read first then stays. The state of
    neighbouring sequence numbers of a run is the arrival times of their kept copies. Times drop out of it once
    the watermark on arrival time passes them by the horizon, so state stays bounded.
    """
    out = _output(spark, output, "deduped-stream")
    ship_library(spark)
    lines = read_message_stream(spark, landing or message_landing(data_dir), max_files_per_trigger).withWatermark(
        "arrived_at", f"{lateness_seconds} seconds"
    ).withColumn("arrived_us", F.unix_micros("arrived_at"))
    place = F.coalesce(F.col("seq").bitwiseAND((1 << SEQ_BITS) - 1), F.lit(0))
    lines = lines.withColumn("neighbours", F.shiftright("seq", SEQ_BITS)).withColumn("place", place)
    kept = lines.groupBy("run_id", "neighbours").applyInPandasWithState(
        _dedupe_within(horizon_seconds * 1_000_000),
        _DEDUP_OUT,
        "places array<long>, kept_at array<long>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    run_stream(kept.writeStream.format("parquet").option("path", f"{out}/lines"), f"{out}/_checkpoint", every)
    return spark.read.schema(_DEDUP_OUT).parquet(f"{out}/lines")


_FIT_REPORT = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def stream_train_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    model_id: int = 1,
    reg_param: float = DEFAULT_REG_PARAM,
    elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """A fresh elastic net per 10-second window of arrival time, fitted as lines stream in.

    Per micro-batch: rejected input goes to the quarantine table, accepted scaled records are
    appended to the records table, and every window touched by the micro-batch is refitted from
    all of its stored records. The model table is written before the metrics table. Windows
    without accepted records are skipped.
    """
    out = _output(spark, output, "stream-train")
    model = load_model(spark, data_dir, model_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("batch_start", batch_start(F.col("arrived_at")))
        outcomes = M.parse_outcomes(lines, model.width).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(_quarantine(outcomes), out, "quarantine", batch_id)
            good = M.scale_records(M.accepted(outcomes), model.means, model.stds)
            dated = good.select("batch_start", *RECORD_SCHEMA.fieldNames()).withColumn("day", F.to_date("batch_start"))
            write_days(dated, f"{out}/records", batch_id)
            # A micro-batch touches few days. Only their folders are listed and read, so a refit
            # costs the same however much history the stream has stored.
            days = [r["day"] for r in dated.select("day").distinct().collect()]
        finally:
            outcomes.unpersist()
        if not days:
            return
        stored = read_days(spark, f"{out}/records", days)
        touched = stored.filter(F.col("batch_id") == batch_id).select("batch_start").distinct()
        window_records = stored.join(touched, "batch_start", "left_semi").withColumn(
            GROUP_KEY, F.unix_micros("batch_start")
        )
        fits = fit_groups(window_records, reg_param, elastic_net_param)
        write_batch(fits, out, "models", batch_id)
        models = spark.read.parquet(f"{out}/models/batch_id={batch_id}")
        scored = predict(window_records, models)
        metrics = scored.groupBy(GROUP_KEY).agg(*metric_columns(F.col("label"), F.col("prediction")))
        report = models.filter(F.col("error").isNull()).select(GROUP_KEY, "intercept", "coefficients").join(metrics, GROUP_KEY)
        write_batch(
            report.select(F.timestamp_micros(GROUP_KEY).alias("batch_start"), "n", "intercept", "coefficients", "rmse", "mse", "mae", "r2"),
            out,
            "metrics",
            batch_id,
        )

    run_stream(read_message_stream(spark, landing or message_landing(data_dir), max_files_per_trigger).writeStream.foreachBatch(process), f"{out}/_checkpoint", every)
    final = latest_rows(read_batches(spark, out, "metrics", _FIT_REPORT), "batch_start")
    with_running = running_totals(final, "batch_start", ["n"])
    return with_running.select(
        "batch_start", "n", "intercept", "coefficients", "rmse", "mse", "mae", "r2",
        F.col("running_n").cast("bigint").alias("running_records"),
    )


_PARTIALS = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("sae", T.DoubleType()),
        T.StructField("label_mean", T.DoubleType()),
        T.StructField("label_spread", T.DoubleType()),
    ]
)


def stream_predict_running_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, landing: str | None = None, model_id: int = 1,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """Test-split lines scored by a saved model per 10-second window, with running metrics.

    Each micro-batch stores sums per window that can be merged (lines, n, SSE, SAE, and the label's
    mean and squared deviations from it, exact for nearly equal labels too); windows are numbered from the first to the last window with a
    test line, empty ones included, so a restart leaves ordinals and running values unchanged.
    """
    out = _output(spark, output, "stream-predict")
    model = load_model(spark, data_dir, model_id)
    test_runs = read_feed_runs(spark, data_dir).filter(normalized_split(F.col("split")) == "test").select("run_id")
    lines = read_message_stream(spark, landing or message_landing(data_dir), max_files_per_trigger).join(test_runs, "run_id", "left_semi")

    def process(batch: DataFrame, batch_id: int) -> None:
        windowed = batch.withColumn("batch_start", batch_start(F.col("arrived_at")))
        line_counts = windowed.groupBy("batch_start").agg(F.count("*").alias("n_lines"))
        records = M.accepted(M.parse_records(windowed, model.width)).withColumn(
            "prediction", dot_literal(M.zscore_array(F.col("features"), model.means, model.stds), model.coefficients, model.intercept)
        )
        e = F.col("label") - F.col("prediction")
        sums = records.groupBy("batch_start").agg(
            F.count("*").alias("n"),
            F.sum(e * e).alias("sse"),
            F.sum(F.abs(e)).alias("sae"),
            F.avg("label").alias("label_mean"),
            (F.var_pop("label") * F.count("label")).alias("label_spread"),
        )
        partial = line_counts.join(sums, "batch_start", "left").select(
            "batch_start", F.col("n_lines").cast("bigint"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("sse", "sae", "label_mean", "label_spread")],
        )
        write_batch(partial, out, "partials", batch_id)

    run_stream(lines.writeStream.foreachBatch(process), f"{out}/_checkpoint", every)
    partials = read_batches(spark, out, "partials", _PARTIALS)
    spreads = F.collect_list(F.struct(F.col("n").cast("double").alias("n"), F.col("label_mean").alias("mean"), F.col("label_spread").alias("spread")))
    per_window = partials.groupBy("batch_start").agg(*[F.sum(c).alias(c) for c in ("n_lines", "n", "sse", "sae")], merged_variance(spreads).alias("label_variance"))
    windows = number_windows(spark, per_window.select("batch_start", "n_lines"), "n_lines").join(
        per_window.drop("n_lines"), "batch_start", "left"
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    mse = F.col("sse") / F.col("n")
    var = F.col("label_variance")
    empty = n == 0
    per = windows.select(
        "ordinal",
        "batch_start",
        n.alias("n"),
        F.when(empty, 0.0).otherwise(F.sqrt(mse)).alias("rmse"),
        F.when(empty, 0.0).otherwise(mse).alias("mse"),
        F.when(empty, 0.0).otherwise(F.col("sae") / F.col("n")).alias("mae"),
        F.when(empty, 0.0).otherwise(F.when(var > 0, F.lit(1.0) - mse / var)).alias("r2"),
    )
    counted = per.select(
        "*",
        F.when(~(F.col("n") == 0), 1).otherwise(0).alias("k"),
        F.when((F.col("n") > 0) & F.col("r2").isNotNull(), 1).otherwise(0).alias("k_r2"),
        F.when(F.col("n") > 0, F.col("r2")).otherwise(0.0).alias("r2_part"),
        F.when(F.col("n") > 0, F.col("rmse")).otherwise(0.0).alias("rmse_part"),
        F.when(F.col("n") > 0, F.col("mse")).otherwise(0.0).alias("mse_part"),
        F.when(F.col("n") > 0, F.col("mae")).otherwise(0.0).alias("mae_part"),
    ).fillna(0.0, subset=["r2_part"])
    run = running_totals(counted, "batch_start", ["n", "k", "k_r2", "r2_part", "rmse_part", "mse_part", "mae_part"], prefix="c_")
    seen = F.col("c_k") > 0
    return run.select(
        "ordinal", "batch_start", "n", "rmse", "mse", "mae", "r2",
        F.col("c_n").cast("bigint").alias("running_n"),
        F.when(seen, F.col("c_rmse_part") / F.col("c_k")).alias("mean_rmse"),
        F.when(seen, F.col("c_mse_part") / F.col("c_k")).alias("mean_mse"),
        F.when(seen, F.col("c_mae_part") / F.col("c_k")).alias("mean_mae"),
        F.when(F.col("c_k_r2") > 0, F.col("c_r2_part") / F.col("c_k_r2")).alias("mean_r2"),
    )


_COUNTS = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_accepted", T.LongType()),
    ]
)


def tumbling_batches_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, landing: str | None = None, width: int = M.DEFAULT_WIDTH,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> DataFrame:
    """Lines, records and accepted records per 10-second arrival window, over the stream.

    Each micro-batch stores its additive counts per window; the final table sums them, so every
    window appears once, the last one included when the input ends.
    """
    out = _output(spark, output, "stream-windows")

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = window_counts(window_outcomes(batch, width)).select("batch_start", "n_lines", "n_records", "n_accepted")
        write_batch(counts, out, "counts", batch_id)

    run_stream(read_message_stream(spark, landing or message_landing(data_dir), max_files_per_trigger).writeStream.foreachBatch(process), f"{out}/_checkpoint", every)
    counts = read_batches(spark, out, "counts", _COUNTS).groupBy("batch_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "n_records", "n_accepted")]
    )
    return counts.select(
        "batch_start", (F.col("batch_start") + F.expr("INTERVAL 10 SECONDS")).alias("batch_end"), "n_lines", "n_records", "n_accepted"
    )
