"""Per-batch training over the stored message table, as the stream would compute it.

Batches are 10-second epoch-aligned windows of arrival time; repeated lines count. Accepted
records (width, means and deviations of saved model 1) are z-scored, and a fresh elastic net
(L = A = 0.1) is fitted on every batch with accepted records and scored in-sample. The same
fits back the previews, reports, running metrics and test-then-train evaluations below.

Parsed records are written once to a work table and read back: every job here reuses them
several times (sizes, fits, scoring, metrics), and the written table also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.functions.formatting import two_decimals
from scorecast.functions.scaling import dot
from scorecast.layout import DEFAULT_ELASTIC_NET_PARAM, DEFAULT_REG_PARAM
from scorecast.operators import messages as M
from scorecast.operators.models import dot_literal, load_model
from scorecast.operators.regression import GROUP_KEY, fit_groups, metric_columns, predict, variance_of_sums
from scorecast.operators.timeline import all_windows, batch_start, latest_before, ordinal_from, running_totals
from scorecast.plans.messages import normalized_split
from scorecast.session import materialize, work_dir
from scorecast.sources.tables import read_feed_runs, read_messages

RECORD_ORDER = ("arrived_at", "run_id", "seq", "position")

BATCH_ORDINAL_SQL = """
WITH b AS (
  SELECT to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10) AS batch_start, count(*) AS n_lines
  FROM habit_messages GROUP BY 1
), bounds AS (SELECT min(batch_start) AS lo, max(batch_start) AS hi FROM b),
w AS (SELECT unnest(generate_series(lo, hi, INTERVAL 10 SECOND)) AS batch_start FROM bounds)
SELECT CAST((epoch_us(w.batch_start) - epoch_us((SELECT lo FROM bounds))) / 10000000 + 1 AS BIGINT) AS ordinal,
       w.batch_start, coalesce(b.n_lines, 0) AS n_lines
FROM w LEFT JOIN b USING (batch_start)
"""


def parsed_records(spark: SparkSession, data_dir: str, model_id: int = 1, lines: DataFrame | None = None) -> DataFrame:
    """Every member record with its batch, reason and (when accepted) scaled features."""
    model = load_model(spark, data_dir, model_id)
    lines = read_messages(spark, data_dir) if lines is None else lines
    records = M.parse_records(lines.withColumn("batch_start", batch_start(F.col("arrived_at"))), model.width)
    records = records.withColumn(
        "features", F.when(F.col("reason").isNull(), M.zscore_array(F.col("features"), model.means, model.stds))
    )
    return records.select("batch_start", "run_id", "seq", "arrived_at", "record_key", "position", "features", "label", "reason")


def training_records(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Accepted, scaled records with their batch, written once as a work table."""
    return materialize(M.accepted(parsed_records(spark, data_dir, model_id)).drop("reason"), "training-records")


def _keyed(records: DataFrame) -> DataFrame:
    return records.withColumn(GROUP_KEY, F.unix_micros("batch_start"))


def batch_fits(
    records: DataFrame,
    reg_param: float = DEFAULT_REG_PARAM,
    elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM,
) -> DataFrame:
    """One fit per batch: ``_gk`` (batch start in microseconds), n, intercept, coefficients, error.

    The fits are written once, as scoring and reports both read them.
    """
    return materialize(fit_groups(_keyed(records), reg_param, elastic_net_param), "batch-fits")


def batch_report(records: DataFrame, fits: DataFrame) -> DataFrame:
    """Fits joined with their in-sample metrics, one row per successfully fitted batch."""
    scored = predict(_keyed(records), fits)
    metrics = scored.groupBy(GROUP_KEY).agg(*metric_columns(F.col("label"), F.col("prediction")))
    ok = fits.filter(F.col("error").isNull()).select(GROUP_KEY, "intercept", "coefficients")
    return ok.join(metrics, GROUP_KEY).select(
        F.timestamp_micros(GROUP_KEY).alias("batch_start"), "n", "intercept", "coefficients", "rmse", "mse", "mae", "r2"
    )


def train_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch elastic-net fits and in-sample metrics for all batches of the stored table."""
    records = training_records(spark, data_dir)
    return batch_report(records, batch_fits(records))


def batch_fit_stability(spark: SparkSession, data_dir: str, min_cosine: float = 0.0, max_ratio: float = 10.0) -> DataFrame:
    """Each batch's coefficients against those of the latest earlier batch with a fit.

    A model jumps when the cosine of the two coefficient arrays is below ``min_cosine`` or their
    lengths differ by more than ``max_ratio`` times. Arrays of length zero have no direction: null.
    """
    fits = batch_fits(training_records(spark, data_dir)).filter(F.col("error").isNull())
    fits = fits.select(F.timestamp_micros(GROUP_KEY).alias("batch_start"), "coefficients")
    starts = fits.select("batch_start")
    previous = latest_before(starts, "batch_start", starts, "batch_start", "prev_batch").filter(F.col("prev_batch").isNotNull())
    before = fits.select(F.col("batch_start").alias("prev_batch"), F.col("coefficients").alias("_before"))
    pairs = previous.join(fits, "batch_start").join(before, "prev_batch").select(
        "batch_start",
        "prev_batch",
        dot(F.col("coefficients"), F.col("_before")).alias("_dot"),
        F.sqrt(dot(F.col("coefficients"), F.col("coefficients"))).alias("norm"),
        F.sqrt(dot(F.col("_before"), F.col("_before"))).alias("prev_norm"),
    )
    moving = (F.col("norm") > 0) & (F.col("prev_norm") > 0)
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_dot") / F.col("norm") / F.col("prev_norm")))
    compared = pairs.withColumn("cosine", F.when(moving, cosine)).withColumn("norm_ratio", F.when(moving, F.col("norm") / F.col("prev_norm")))
    jump = (F.col("cosine") < min_cosine) | (F.col("norm_ratio") > max_ratio) | (F.col("norm_ratio") < 1.0 / max_ratio)
    return compared.select("batch_start", "prev_batch", "cosine", "norm", "prev_norm", "norm_ratio", jump.alias("jump"))


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted record's in-sample prediction from its own batch's model."""
    records = training_records(spark, data_dir)
    scored = predict(_keyed(records), batch_fits(records))
    return scored.select("batch_start", "run_id", "seq", "record_key", "label", "prediction")


def prediction_preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` in-sample predictions of each batch, in arrival order.

    The ``row_number() <= k`` filter lets Spark keep only the top rows per batch in each task
    before the shuffle, so a large batch never moves whole.
    """
    records = training_records(spark, data_dir)
    scored = predict(_keyed(records), batch_fits(records))
    order = Window.partitionBy("batch_start").orderBy(*RECORD_ORDER)
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        "batch_start", F.col("rank").cast("int").alias("rank"), "run_id", "seq", "record_key", "label", "prediction"
    )


def metrics_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each training batch's four metrics as two-decimal text, written as a report table."""
    report = train_per_batch(spark, data_dir).select(
        "batch_start",
        "n",
        two_decimals(F.col("rmse")).alias("rmse_text"),
        two_decimals(F.col("mse")).alias("mse_text"),
        two_decimals(F.col("mae")).alias("mae_text"),
        two_decimals(F.col("r2")).alias("r2_text"),
    )
    path = output or work_dir(spark, "metrics-report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def window_outcomes(lines: DataFrame, width: int) -> DataFrame:
    """One parse of the lines: every record and bad line with its batch, plus one row per
    member-less line, so that line and record counts come from the same pass."""
    return M.parse_outcomes(lines.withColumn("batch_start", batch_start(F.col("arrived_at"))), width, keep_empty_lines=True)


def accepted_record() -> F.Column:
    """Accepted records among window outcomes (member-less lines have no record key)."""
    return F.col("reason").isNull() & M.is_record()


def window_counts(outcomes: DataFrame) -> DataFrame:
    """Per batch: lines, bad lines, records, accepted records and rejected lines plus records."""
    return outcomes.groupBy("batch_start").agg(
        F.count_if(M.is_first_row_of_line()).cast("bigint").alias("n_lines"),
        F.count_if(F.col("reason") == M.BAD_MESSAGE).cast("bigint").alias("n_bad_lines"),
        F.count_if(M.is_record()).cast("bigint").alias("n_records"),
        F.count_if(accepted_record()).cast("bigint").alias("n_accepted"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("n_rejected"),
    )


def batch_error_isolation(spark: SparkSession, data_dir: str, output: str | None = None, model_id: int = 1) -> DataFrame:
    """A status row for every batch with lines: 'ok', 'empty' (nothing to fit) or 'failed'.

    Each batch is solved independently and a failure is captured with its message, so one bad
    batch never stops the others. The lines are parsed once into a work table that feeds both
    the counts and the fits; the status table is written and read back.
    """
    model = load_model(spark, data_dir, model_id)
    outcomes = window_outcomes(read_messages(spark, data_dir), model.width)
    outcomes = materialize(
        outcomes.withColumn(
            "features", F.when(accepted_record(), M.zscore_array(F.col("features"), model.means, model.stds))
        ).drop("raw"),
        "batch-outcomes",
    )
    fits = batch_fits(outcomes.filter(accepted_record())).select(
        F.timestamp_micros(GROUP_KEY).alias("batch_start"), "error"
    )
    counts = window_counts(outcomes).join(fits, "batch_start", "left")
    n = F.col("n_accepted")
    status = F.when(n == 0, "empty").when(F.col("error").isNotNull(), "failed").otherwise("ok")
    out = counts.select(
        "batch_start",
        "n_lines",
        "n_rejected",
        n.alias("n"),
        status.alias("status"),
        F.when(status == "failed", F.col("error")).alias("error"),
    )
    path = output or work_dir(spark, "batch-status")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def empty_batch_metrics(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Batches with lines but no accepted record, with the all-zero metrics of the empty guard."""
    counts = window_counts(window_outcomes(read_messages(spark, data_dir), width))
    zero = F.lit(0.0)
    return counts.filter(F.col("n_accepted") == 0).select(
        "batch_start", "n_lines", F.lit(0).cast("bigint").alias("n"),
        zero.alias("rmse"), zero.alias("mse"), zero.alias("mae"), zero.alias("r2"),
    )


def running_record_count(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Records and accepted records per batch, with their running sums over the timeline.

    The counts are written once, as running sums read them twice and would parse every line again.
    """
    lines = read_messages(spark, data_dir).withColumn("batch_start", batch_start(F.col("arrived_at")))
    counts = M.parse_records(lines, width).groupBy("batch_start").agg(
        F.count("*").cast("bigint").alias("n_records"), F.count_if(F.col("reason").isNull()).cast("bigint").alias("n_accepted")
    )
    out = running_totals(materialize(counts, "record-counts"), "batch_start", ["n_records", "n_accepted"])
    return out.select(
        "batch_start", "n_records", "n_accepted",
        F.col("running_n_records").cast("bigint").alias("running_records"),
        F.col("running_n_accepted").cast("bigint").alias("running_accepted"),
    )


def batch_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10-second window from the first line's to the last line's, numbered from 1."""
    counts = read_messages(spark, data_dir).groupBy(batch_start(F.col("arrived_at")).alias("batch_start")).agg(
        F.count("*").alias("n_lines")
    )
    return number_windows(spark, counts, "n_lines")


def number_windows(spark: SparkSession, per_window: DataFrame, count_col: str) -> DataFrame:
    """All windows between the first and last of ``per_window`` with ordinals; missing counts are 0."""
    bounds = per_window.agg(F.min("batch_start").alias("first"), F.max("batch_start").alias("last")).collect()[0]
    if bounds["first"] is None:
        return spark.createDataFrame([], f"ordinal bigint, batch_start timestamp, {count_col} bigint")
    limits = spark.createDataFrame([(bounds["first"], bounds["last"])], "first timestamp, last timestamp")
    windows = all_windows(limits, "first", "last")
    return windows.join(per_window, "batch_start", "left").select(
        ordinal_from(F.lit(bounds["first"]), F.col("batch_start")).alias("ordinal"),
        "batch_start",
        F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col),
    )


def _runs_with_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Run ids whose split flag, trimmed and lower-cased, equals ``split``."""
    return read_feed_runs(spark, data_dir).filter(normalized_split(F.col("split")) == split).select("run_id")


def running_metrics(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Running test metrics over batches in three modes: mean of batch metrics, pooled, legacy.

    Test records (runs flagged 'test') are scored by the saved model. ``mean_*`` averages the
    batch metrics so far (null r2 skipped), ``pooled_*`` are the metrics of all test records so
    far, and ``legacy_*`` divides the running sum of batch metrics by the running number of
    training records (at least 1).
    """
    model = load_model(spark, data_dir, model_id)
    records = training_records(spark, data_dir, model_id)
    test = records.join(_runs_with_split(spark, data_dir, "test"), "run_id", "left_semi").withColumn(
        "prediction", dot_literal(F.col("features"), model.coefficients, model.intercept)
    )
    e = F.col("label") - F.col("prediction")
    per_batch = test.groupBy("batch_start").agg(
        *metric_columns(F.col("label"), F.col("prediction")),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.sum("label").alias("sy"),
        F.sum(F.col("label") * F.col("label")).alias("syy"),
    ).withColumn("is_test", F.lit(1))
    train_counts = (
        records.join(_runs_with_split(spark, data_dir, "train"), "run_id", "left_semi")
        .groupBy("batch_start")
        .agg(F.count("*").alias("n_train"))
    )
    timeline = per_batch.join(train_counts, "batch_start", "full_outer")
    sums = {
        "n": F.col("n"),
        "rmse": F.col("rmse"),
        "mse": F.col("mse"),
        "mae": F.col("mae"),
        "r2_sum": F.col("r2"),
        "r2_count": F.when(F.col("r2").isNotNull(), 1),
        "sse": F.col("sse"),
        "sae": F.col("sae"),
        "sy": F.col("sy"),
        "syy": F.col("syy"),
        "k": F.col("is_test"),
        "n_train": F.col("n_train"),
    }
    filled = timeline.select(
        "batch_start", "is_test", F.col("n").alias("batch_n"), *[F.coalesce(v, F.lit(0)).alias(c) for c, v in sums.items()]
    )
    run = running_totals(filled, "batch_start", list(sums), prefix="c_").filter(F.col("is_test") == 1)
    pooled_mse = F.col("c_sse") / F.col("c_n")
    pooled_var = variance_of_sums(F.col("c_n"), F.col("c_sy"), F.col("c_syy"))
    legacy_den = F.greatest(F.col("c_n_train"), F.lit(1))
    return run.select(
        "batch_start",
        F.col("batch_n").cast("bigint").alias("n"),
        F.col("c_n").cast("bigint").alias("running_n"),
        (F.col("c_rmse") / F.col("c_k")).alias("mean_rmse"),
        (F.col("c_mse") / F.col("c_k")).alias("mean_mse"),
        (F.col("c_mae") / F.col("c_k")).alias("mean_mae"),
        F.when(F.col("c_r2_count") > 0, F.col("c_r2_sum") / F.col("c_r2_count")).alias("mean_r2"),
        F.sqrt(pooled_mse).alias("pooled_rmse"),
        pooled_mse.alias("pooled_mse"),
        (F.col("c_sae") / F.col("c_n")).alias("pooled_mae"),
        F.when(pooled_var > 0, F.lit(1.0) - pooled_mse / pooled_var).alias("pooled_r2"),
        (F.col("c_rmse") / legacy_den).alias("legacy_rmse"),
        (F.col("c_mse") / legacy_den).alias("legacy_mse"),
        (F.col("c_mae") / legacy_den).alias("legacy_mae"),
        (F.col("c_r2_sum") / legacy_den).alias("legacy_r2"),
    )


def _score_with_batch_models(records: DataFrame, mapping: DataFrame, fits: DataFrame) -> DataFrame:
    """Score records of each batch with the fit of the batch named in ``mapping.model_batch``."""
    models = fits.filter(F.col("error").isNull()).select(
        F.timestamp_micros(GROUP_KEY).alias("model_batch"), F.col("intercept").alias("_b0"), F.col("coefficients").alias("_w")
    )
    with_model = records.join(mapping.filter(F.col("model_batch").isNotNull()), "batch_start").join(models, "model_batch")
    return with_model.withColumn(
        "prediction", F.aggregate(F.zip_with("features", "_w", lambda x, w: x * w), F.col("_b0"), lambda a, v: a + v)
    )


def predict_with_latest_batch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test batch scored with the latest model fitted on an earlier training batch."""
    records = training_records(spark, data_dir)
    train = records.join(_runs_with_split(spark, data_dir, "train"), "run_id", "left_semi")
    test = records.join(_runs_with_split(spark, data_dir, "test"), "run_id", "left_semi")
    fits = batch_fits(train)
    fitted = fits.filter(F.col("error").isNull()).select(F.timestamp_micros(GROUP_KEY).alias("train_batch"))
    test_batches = test.groupBy("batch_start").agg(F.count("*").cast("bigint").alias("n"))
    mapping = latest_before(test_batches.select("batch_start"), "batch_start", fitted, "train_batch", "model_batch")
    scored = _score_with_batch_models(test, mapping, fits)
    metrics = scored.groupBy("batch_start").agg(*metric_columns(F.col("label"), F.col("prediction"))).drop("n")
    return (
        test_batches.join(mapping, "batch_start", "left")
        .join(metrics, "batch_start", "left")
        .select("batch_start", "model_batch", "n", "rmse", "mse", "mae", "r2")
    )


def prequential_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-then-train: each batch scored by the fit of the previous batch with accepted records."""
    records = training_records(spark, data_dir)
    fits = batch_fits(records)
    batches = records.groupBy("batch_start").agg(F.count("*").cast("bigint").alias("n"))
    mapping = latest_before(batches.select("batch_start"), "batch_start", batches.select(F.col("batch_start").alias("b")), "b", "prev_batch")
    mapping = mapping.filter(F.col("prev_batch").isNotNull())
    scored = _score_with_batch_models(records, mapping.withColumnRenamed("prev_batch", "model_batch"), fits)
    metrics = scored.groupBy("batch_start").agg(*metric_columns(F.col("label"), F.col("prediction"))).drop("n")
    return (
        mapping.join(batches, "batch_start")
        .join(metrics, "batch_start", "left")
        .select("batch_start", "prev_batch", "n", "rmse", "mse", "mae", "r2")
    )


def train_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One elastic net per producer run on all of its accepted records, with in-sample error."""
    records = training_records(spark, data_dir).withColumn(GROUP_KEY, F.col("run_id"))
    fits = materialize(fit_groups(records, DEFAULT_REG_PARAM, DEFAULT_ELASTIC_NET_PARAM), "run-fits")
    scored = predict(records, fits)
    metrics = scored.groupBy(GROUP_KEY).agg(*metric_columns(F.col("label"), F.col("prediction")))
    ok = fits.filter(F.col("error").isNull()).select(GROUP_KEY, "intercept", "coefficients")
    return ok.join(metrics, GROUP_KEY).select(
        F.col(GROUP_KEY).alias("run_id"), "n", "intercept", "coefficients", "rmse", "mse", "mae", "r2"
    )


def batch_head(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Each batch's first accepted record (arrival, run, seq, member position) and its width.

    ``min`` over a struct led by the ordering keys is a partial aggregation: a large batch
    contributes one candidate per task.
    """
    lines = read_messages(spark, data_dir).withColumn("batch_start", batch_start(F.col("arrived_at")))
    records = M.accepted(M.parse_records(lines, width))
    first = records.groupBy("batch_start").agg(
        F.min(F.struct(*RECORD_ORDER, "record_key", F.size("features").alias("width"), "label")).alias("f")
    )
    return first.select(
        "batch_start", "f.run_id", "f.seq", "f.record_key", F.col("f.width").cast("int").alias("width"), "f.label"
    )


def tumbling_batches(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Lines, records and accepted records per 10-second window (windows with lines only)."""
    counts = window_counts(window_outcomes(read_messages(spark, data_dir), width))
    return counts.select(
        "batch_start",
        (F.col("batch_start") + F.expr("INTERVAL 10 SECONDS")).alias("batch_end"),
        "n_lines",
        "n_records",
        "n_accepted",
    )
