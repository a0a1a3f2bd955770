"""Running Structured Streaming queries and keeping their outputs replay-safe.

Every micro-batch writes into folders named after its batch id (``<table>/batch_id=<N>``) and
overwrites them. ``foreachBatch`` is at-least-once: after a failure Spark replays the last
batch with the same id, and the rewrite replaces that batch's rows instead of duplicating
them. The checkpoint folder lets a stopped query resume where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from scorecast.sources.tables import MESSAGE_SCHEMA, table_path

#: Most bytes of new files that one micro-batch takes, so that a backlog is read in bounded steps.
STEP_BYTES = 64 << 30


def message_landing(data_dir: str) -> str:
    """A file-stream path for the stored message table.

    A file-stream source watches a folder or a glob; the character class makes a glob that
    matches exactly the stored table file.
    """
    path = table_path(data_dir, "habit_messages")
    return path[:-1] + "[" + path[-1] + "]"


def read_message_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message lines as a stream, with the declared message schema.

    A micro-batch takes at most ``max_files_per_trigger`` new files, by default files of ``STEP_BYTES``.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", STEP_BYTES)
    return spark.readStream.schema(MESSAGE_SCHEMA).option(*limit).parquet(landing)


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Run ``process(batch_df, batch_id)`` for each micro-batch.

    With ``available_now`` the query processes everything present and stops (a bounded run
    that resumes from ``checkpoint`` next time); otherwise it runs on a processing-time
    trigger and the query handle is returned.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def run_stream(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> None:
    """Run a stream over all the input present. With ``every``, look for new input at that interval
    until the query is stopped, for example from another thread by ``spark.streams.active[0].stop()``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.option("checkpointLocation", checkpoint).trigger(**trigger).start().awaitTermination()


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Overwrite this micro-batch's folder of ``table``."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")


def write_days(df: DataFrame, path: str, batch_id: int) -> None:
    """Store rows by ``day``, then micro-batch; a replay overwrites what the micro-batch wrote before."""
    replace_days(df.withColumn("batch_id", F.lit(batch_id)), path, "day", "batch_id")


def replace_days(df: DataFrame, path: str, *folders: str) -> None:
    """Store rows in a folder for each ``day``, or for each value of ``folders``, in place of what that folder holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders or ["day"]).parquet(path)


def read_days(spark: SparkSession, path: str, days: Sequence[date]) -> DataFrame:
    """The rows of some days, with ``day`` and ``batch_id``. No other day's folder is listed."""
    return spark.read.option("basePath", path).parquet(*[f"{path}/day={day.isoformat()}" for day in days])


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders of ``table`` (with their ``batch_id``); empty when none exist yet."""
    path = f"{root}/{table}"
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # no micro-batch has written this table yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
        raise


def latest_rows(df: DataFrame, key: str) -> DataFrame:
    """For each key, the row written by the latest micro-batch (later refits replace earlier ones)."""
    cols = [c for c in df.columns if c not in (key, "batch_id")]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
