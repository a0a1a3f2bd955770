"""Live training and prediction on plain text lines.

Each micro-batch is a batch of its own. ``train_live`` fits its accepted records and stores them with
their in-sample predictions. ``predict_live`` scores them with a stored model. ``test_then_train`` scores
them with the latest stored fit of any estimator, then fits that estimator on them. Lines come from a
folder of text files, which a restarted run reads on from where it stopped, or from a socket, which
keeps nothing for a restart.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator as TableEstimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorecast.layout import DEFAULT_ELASTIC_NET_PARAM, DEFAULT_REG_PARAM
from scorecast.operators import messages as M
from scorecast.operators.models import SavedModel
from scorecast.operators.partial_fits import Estimator, MergeableEstimator, fit_models, score_models
from scorecast.operators.regression import GROUP_KEY, fit_groups, linear_prediction, metric_columns
from scorecast.plans.custom import ElasticNet, FeatureTransform, apply_transforms, normalize
from scorecast.streaming.runner import read_batches, run_batches, write_batch

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def text_lines(
    spark: SparkSession, folder: str | None = None, host: str = "localhost", port: int = 6100, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of lines (``value``) from the text files in ``folder`` or, without one, from a socket."""
    if folder is None:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def train_live(
    lines: DataFrame,
    scaling: SavedModel,
    output: str,
    reg_param: float = DEFAULT_REG_PARAM,
    elastic_net_param: float = DEFAULT_ELASTIC_NET_PARAM,
    available_now: bool = False,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Fit a fresh model on the new records every 10 seconds until the returned query is stopped.

    With ``available_now`` the run ends once the lines present are read. Records go to
    ``<output>/predictions``; errors, the records received so far and a failed fit's reason go to
    ``<output>/reports`` and the log. Records of a batch whose fit fails have no prediction.
    """
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        records = M.scale_records(M.accepted(M.parse_records(batch, scaling.width)), scaling.means, scaling.stds)
        write_batch(records.select(F.lit(0).cast("long").alias(GROUP_KEY), "features", "label"), output, "records", batch_id)
        stored = spark.read.parquet(f"{output}/records/batch_id={batch_id}")
        fit = fit_groups(stored, reg_param, elastic_net_param).first()
        prediction = F.lit(None).cast("double")
        if fit is not None and fit.error is None:
            prediction = linear_prediction(F.col("features"), F.array(*map(F.lit, fit.coefficients)), F.lit(fit.intercept))
        write_batch(stored.select("features", "label", prediction.alias("prediction")), output, "predictions", batch_id)
        scored = spark.read.schema(PREDICTION_SCHEMA).parquet(f"{output}/predictions/batch_id={batch_id}")
        errors = scored.agg(F.count("*").alias("n_records"), *metric_columns(F.col("label"), F.col("prediction"))).drop("n")
        before = 0 if batch_id == 0 else spark.read.parquet(f"{output}/reports/batch_id={batch_id - 1}").first().n_so_far
        failure = F.lit(fit.error if fit is not None else None).cast("string")
        write_batch(errors.select("*", (F.col("n_records") + before).alias("n_so_far"), failure.alias("error")), output, "reports", batch_id)
        log.info("batch %d: %s", batch_id, spark.read.parquet(f"{output}/reports/batch_id={batch_id}").first())

    return run_batches(lines, process, f"{output}/_checkpoint", available_now, every)


_METRICS = ("rmse", "mse", "mae", "r2")
REPORT_SCHEMA = T.StructType(
    [T.StructField("n_records", T.LongType()), T.StructField("n", T.LongType())]
    + [T.StructField(f"{of}{m}", T.DoubleType()) for of in ("", "mean_") for m in _METRICS]
    + [T.StructField("batches", T.LongType()), T.StructField("batches_r2", T.LongType()), T.StructField("fit_batch", T.LongType()), T.StructField("error", T.StringType())]
)


def _report(spark: SparkSession, output: str, batch_id: int, fit_batch: int | None = None, error: str | None = None) -> None:
    """Store and log a batch's errors over its labelled, predicted records, and their means over the batches so far.

    The batch before has the means so far, so a restarted run goes on with them. A batch without such
    records leaves them as they are, and so does a null r2.
    """
    scored = spark.read.schema(PREDICTION_SCHEMA).parquet(f"{output}/predictions/batch_id={batch_id}")
    now = scored.agg(F.count("*").alias("n_records"), *metric_columns(F.col("label"), F.col("prediction"))).first().asDict()
    before = spark.read.schema(REPORT_SCHEMA).parquet(f"{output}/reports/batch_id={batch_id - 1}").first().asDict() if batch_id else {}
    for metric in _METRICS:
        count = "batches_r2" if metric == "r2" else "batches"
        seen, mean = before.get(count) or 0, before.get(f"mean_{metric}")
        new = now["n"] > 0 and now[metric] is not None
        now[count] = seen + new
        now[f"mean_{metric}"] = ((mean or 0.0) * seen + now[metric]) / (seen + 1) if new else mean
    row = now | {"fit_batch": fit_batch, "error": error}
    write_batch(spark.createDataFrame([tuple(row[f] for f in REPORT_SCHEMA.fieldNames())], REPORT_SCHEMA), output, "reports", batch_id)
    log.info("batch %d: %s", batch_id, row)


def predict_live(lines: DataFrame, model: SavedModel, output: str, available_now: bool = False, every: str = "10 seconds") -> StreamingQuery:
    """Score new records with a stored model every 10 seconds until the returned query is stopped.

    Records without a usable label are scored too; their label is null. Predictions go to
    ``<output>/predictions``, errors and their running means to ``<output>/reports`` and the log. Lines of a
    batch that fails go to ``<output>/failed``, and the next batch is taken.
    """
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        error = None
        try:
            records = M.parse_records(batch, model.width, keep_unlabelled=True).filter("features IS NOT NULL")
            scaled = M.scale_records(records, model.means, model.stds)
            prediction = linear_prediction(F.col("features"), F.array(*map(F.lit, model.coefficients)), F.lit(model.intercept))
            write_batch(scaled.select("features", "label", prediction.alias("prediction")), output, "predictions", batch_id)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            write_batch(batch, output, "failed", batch_id)
            write_batch(spark.createDataFrame([], PREDICTION_SCHEMA), output, "predictions", batch_id)
        _report(spark, output, batch_id, error=error)

    return run_batches(lines, process, f"{output}/_checkpoint", available_now, every)


def _fit_and_store(estimator: TableEstimator | Estimator | MergeableEstimator, records: DataFrame, path: str) -> None:
    if isinstance(estimator, TableEstimator):
        estimator.fit(records.select(array_to_vector("features").alias("features"), "label")).write().overwrite().save(path)
        return
    fit_models(records.withColumn(GROUP_KEY, F.lit(0).cast("long")), lambda: estimator).write.mode("overwrite").parquet(path)
    failure = records.sparkSession.read.parquet(path).filter("model IS NULL").first()
    if failure is not None:
        raise RuntimeError(failure.error)


def _score(estimator: TableEstimator | Estimator | MergeableEstimator, records: DataFrame, path: str) -> DataFrame:
    """(features, label, prediction) by the fit stored at ``path``. The fit does not get to see the labels."""
    spark = records.sparkSession
    if isinstance(estimator, TableEstimator):
        fitted = DefaultParamsReader.loadParamsInstance(path, spark)
        scored = fitted.transform(records.select(F.struct("features", "label").alias("record"), array_to_vector("features").alias("features")))
        return scored.select("record.*", "prediction")
    return score_models(records.withColumn(GROUP_KEY, F.lit(0).cast("long")), spark.read.parquet(path), keep_features=True).select("features", "label", "prediction")


def test_then_train(
    lines: DataFrame,
    scaling: SavedModel,
    output: str,
    transforms: Sequence[FeatureTransform] | None = None,
    estimator: TableEstimator | Estimator | MergeableEstimator | None = None,
    available_now: bool = False,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Score each new batch with the latest stored fit, then train on it, until the returned query is stopped.

    ``transforms`` are applied to the features from left to right, by default the given scaling; an empty
    list leaves them as sent. ``estimator`` is an estimator or pipeline of ``pyspark.ml``, or an object of
    your own that is fitted on arrays (``operators.partial_fits``), by default the elastic net. It is
    fitted on each batch alone. A fit is stored under ``<output>/fits`` before the next batch is scored; one
    that fails is reported, and the last stored one stays in use, also after a restart.
    """
    spark = lines.sparkSession
    chain = [normalize(scaling.means, scaling.stds)] if transforms is None else list(transforms)
    learner = estimator or ElasticNet()

    def process(batch: DataFrame, batch_id: int) -> None:
        records = apply_transforms(M.accepted(M.parse_records(batch, scaling.width)), chain)
        write_batch(records.select("features", "label"), output, "records", batch_id)
        stored = spark.read.schema("features array<double>, label double").parquet(f"{output}/records/batch_id={batch_id}")
        latest = spark.read.schema(REPORT_SCHEMA).parquet(f"{output}/reports/batch_id={batch_id - 1}").first().fit_batch if batch_id else None
        unscored = stored.withColumn("prediction", F.lit(None).cast("double"))
        error = None
        write_batch(unscored if latest is None else _score(learner, stored, f"{output}/fits/{latest}"), output, "predictions", batch_id)
        if not stored.isEmpty():
            try:
                _fit_and_store(learner, stored, f"{output}/fits/{batch_id}")
                latest = batch_id
            except Exception as exc:  # the user's estimator; the next batch is taken
                error = f"{type(exc).__name__}: {exc}"
        _report(spark, output, batch_id, latest, error)

    return run_batches(lines, process, f"{output}/_checkpoint", available_now, every)


def live_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Every record that one of these runs has stored: batch, transformed features, label and prediction."""
    stored = read_batches(spark, output, "predictions", PREDICTION_SCHEMA)
    return stored.select(F.col("batch_id").cast("long").alias("batch_id"), "features", "label", "prediction")
