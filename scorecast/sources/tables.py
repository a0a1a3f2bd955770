"""Stored Parquet tables of a data folder.

Every table lives at ``<data_dir>/<name>.parquet``. Readers select only the columns a job
needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FEED_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("sleep_s", T.IntegerType()),
        T.StructField("endless", T.BooleanType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("stopped_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored message table: one row per received line."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "habit_messages"))


def read_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_RUN_SCHEMA).parquet(table_path(data_dir, "feed_runs"))


def read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "student_habits"))


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "scoring_models"))
