"""One model that keeps learning from the message stream, tested on each new day before it learns from it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecast.layout import DEFAULT_ELASTIC_NET_PARAM, DEFAULT_REG_PARAM
from scorecast.operators import messages as M
from scorecast.operators.models import load_model
from scorecast.operators.moments import GROUP_KEY, partial_moments
from scorecast.operators.regression import FIT_SCHEMA, metric_columns, predict
from scorecast.operators.tablefit import total_moments
from scorecast.session import work_dir
from scorecast.streaming.runner import message_landing, read_batches, read_days, read_message_stream, replace_days, run_stream, write_days

_EPOCH = date(1970, 1, 1)
_REPORT = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("rmse", "mse", "mae", "r2")]
)


def _learn_days(spark: SparkSession, out: str, since: int, reg_param: float, elastic_net_param: float) -> None:
    """Fit and test anew from day number ``since`` on; what was learned and tested before it stays.

    A fit on all records up to a day needs only the sums of the days, never the records themselves.
    """
    sums = sorted(total_moments(spark.read.parquet(f"{out}/sums").select(GROUP_KEY, "sums")).items())
    models, tests, seen, fit = [], [], None, None
    for day, moments in sums:
        if seen is not None and day >= since:
            intercept, weights = fit or seen.fit(reg_param, elastic_net_param)
            tests.append((day, int(seen.n), intercept, weights.tolist(), None))
        seen = moments if seen is None else seen + moments
        if day >= since:
            fit = seen.fit(reg_param, elastic_net_param)
            models.append((_EPOCH + timedelta(day), int(seen.n), fit[0], fit[1].tolist()))
    replace_days(spark.createDataFrame(models, "day date, n long, intercept double, coefficients array<double>"), f"{out}/models")
    if not tests:
        return
    fits = spark.createDataFrame(tests, FIT_SCHEMA)
    records = read_days(spark, f"{out}/records", [_EPOCH + timedelta(t[0]) for t in tests]).withColumn(GROUP_KEY, F.unix_date("day").cast("long"))
    metrics = predict(records.select(GROUP_KEY, "features", "label"), fits).groupBy(GROUP_KEY).agg(*metric_columns(F.col("label"), F.col("prediction")))
    report = metrics.withColumnRenamed("n", "n_test").join(fits.select(GROUP_KEY, F.col("n").alias("n_train")), GROUP_KEY)
    replace_days(report.select(F.date_from_unix_date(F.col(GROUP_KEY).cast("int")).alias("day"), "n_train", "n_test", "rmse", "mse", "mae", "r2"), f"{out}/metrics")


def incremental_training(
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
    """Error on each UTC day's accepted records of one elastic net fitted on all records of all earlier days.

    Records are scaled with a saved model's statistics and weigh the same, however old. The fit after each
    day is stored in ``<output>/models``, the last day's included. A micro-batch stores its records and their
    sums by day, then learns again from the first day it touches, so late files and restarts end in the same
    result. It scores that day's records anew, so a live run (``every``) is best given minutes or hours.
    """
    out = output or work_dir(spark, "incremental-training")
    scaling = load_model(spark, data_dir, model_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        day_number = F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("long")
        records = M.accepted(M.parse_records(batch.withColumn(GROUP_KEY, day_number), scaling.width))
        records = M.scale_records(records, scaling.means, scaling.stds).select(GROUP_KEY, "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first = records.agg(F.min(GROUP_KEY)).first()[0]
            if first is None:
                return
            day = F.date_from_unix_date(F.col(GROUP_KEY).cast("int"))
            write_days(records.select("features", "label", day.alias("day")), f"{out}/records", batch_id)
            write_days(partial_moments(records).withColumn("day", day), f"{out}/sums", batch_id)
        finally:
            records.unpersist()
        _learn_days(spark, out, first, reg_param, elastic_net_param)

    run_stream(read_message_stream(spark, landing or message_landing(data_dir), max_files_per_trigger).writeStream.foreachBatch(process), f"{out}/_checkpoint", every)
    return read_batches(spark, out, "metrics", _REPORT).select(*_REPORT.fieldNames())
