"""Jobs over the stored message table: decoding, record extraction, rejects and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.operators import messages as M
from scorecast.operators.models import load_model
from scorecast.session import work_dir
from scorecast.sources.tables import read_feed_runs, read_messages

KEYS = ("run_id", "seq", "arrived_at")

SEQUENCE_GAP_SQL = """
SELECT m.run_id, f.feed, min(m.seq) AS lo, max(m.seq) AS hi,
       count(DISTINCT m.seq) AS n_distinct,
       max(m.seq) - min(m.seq) + 1 - count(DISTINCT m.seq) AS n_missing,
       count(*) - count(DISTINCT m.seq) AS n_repeated
FROM habit_messages m LEFT JOIN feed_runs f ON m.run_id = f.run_id
GROUP BY m.run_id, f.feed
"""

DEDUPE_RESENT_SQL = """
SELECT run_id, seq, min(arrived_at) AS arrived_at, arg_min(value, arrived_at) AS value, count(*) AS copies
FROM habit_messages GROUP BY run_id, seq
"""

LATE_MESSAGES_SQL = """
WITH firsts AS (
  SELECT run_id, seq, min(arrived_at) AS arrived_at FROM habit_messages GROUP BY run_id, seq
), later AS (
  SELECT a.run_id, a.seq, a.arrived_at, min(b.arrived_at) AS first_later
  FROM firsts a JOIN firsts b ON a.run_id = b.run_id AND b.seq > a.seq
  GROUP BY a.run_id, a.seq, a.arrived_at
)
SELECT run_id, seq, arrived_at,
       (epoch_us(arrived_at) - epoch_us(first_later)) / 1e6 AS delay_s
FROM later WHERE first_later < arrived_at
"""


def normalized_split(col):
    """Run split flag trimmed and lower-cased (``' Test'`` and ``'TEST'`` are ``'test'``)."""
    return F.lower(F.trim(col))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every line is one JSON object, and how many records it carries."""
    return M.decode_lines(read_messages(spark, data_dir)).select(*KEYS, "ok", "n_records")


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of each object line: key, position and JSON text."""
    members = M.explode_members(M.decode_lines(read_messages(spark, data_dir)))
    return members.select(
        *KEYS, "record_key", F.col("position").cast("int").alias("position"), M.member_json(F.col("_member")).alias("record")
    )


def extract_features(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Every record's features in numeric key order and label, with the reason it is unusable."""
    records = M.parse_records(read_messages(spark, data_dir), width)
    return records.select("run_id", "seq", "record_key", "d", "features", "label", "reason")


def zero_fill_bad_records(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Records in zero-fill mode: a rejected record becomes ``width`` zeros and label 0.0."""
    records = M.zero_fill(M.parse_records(read_messages(spark, data_dir), width), width)
    return records.select("run_id", "seq", "record_key", "features", "label", "zeroed")


def parse_messages(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Accepted records scaled with a saved model's statistics (width from the model)."""
    model = load_model(spark, data_dir, model_id)
    records = M.accepted(M.parse_records(read_messages(spark, data_dir), model.width))
    return M.scale_records(records, model.means, model.stds).select(*KEYS, "record_key", "features", "label")


def rejected_records(
    spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH, output: str | None = None
) -> DataFrame:
    """Every bad line and bad record with its reason, written to a quarantine table."""
    bad = M.rejected(read_messages(spark, data_dir), width, keep=KEYS)
    path = output or work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def identity_stats_fallback(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Accepted records scaled with mean 0 and deviation 1, for use only when asked for."""
    records = M.accepted(M.parse_records(read_messages(spark, data_dir), width))
    scaled = M.scale_records(records, [0.0] * width, [1.0] * width)
    return scaled.select("run_id", "seq", "record_key", "features", "label")


def message_width_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature widths each producer run sends, counted over object records."""
    members = M.explode_members(M.decode_lines(read_messages(spark, data_dir)))
    rec = F.expr("try_variant_get(_member, '$', 'map<string,variant>')")
    widths = (
        members.select("run_id", rec.alias("_rec"))
        .filter(F.col("_rec").isNotNull())
        .select("run_id", F.size(F.filter(F.map_keys("_rec"), lambda k: k.startswith(M.FEATURE_PREFIX))).cast("int").alias("d"))
        .groupBy("run_id", "d")
        .agg(F.count("*").alias("n_records"))
    )
    runs = read_feed_runs(spark, data_dir).select("run_id", "feed")
    return widths.join(runs, "run_id", "left").select("run_id", "d", "feed", "n_records")


def feed_quality_report(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Per producer run: lines, repeats, bad lines, records, and accepted/rejected counts by reason.

    Line and record counts come from one parse of the lines.
    """
    outcomes = M.parse_outcomes(read_messages(spark, data_dir), width, keep_empty_lines=True)
    first = M.is_first_row_of_line()
    record = M.is_record()
    counts = outcomes.groupBy("run_id").agg(
        F.count_if(first).alias("n_lines"),
        (F.count_if(first) - F.count_distinct("seq")).alias("n_repeats"),
        F.count_if(F.col("reason") == M.BAD_MESSAGE).alias("n_bad_lines"),
        F.count_if(record).alias("n_records"),
        F.count_if(record & F.col("reason").isNull()).alias("n_accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in M.RECORD_REASONS],
    )
    runs = read_feed_runs(spark, data_dir).select("run_id", "feed", normalized_split(F.col("split")).alias("split"))
    return counts.join(runs, "run_id", "left").select(
        "run_id",
        "feed",
        "split",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_lines", "n_repeats", "n_bad_lines", "n_records", "n_accepted", *M.RECORD_REASONS)],
    )


def run_split_record_counts(spark: SparkSession, data_dir: str, width: int = M.DEFAULT_WIDTH) -> DataFrame:
    """Lines, accepted records and rejected records of train, test and unknown runs, always three rows.

    A run whose flag is neither train nor test, or that is not in the run table, is unknown.
    """
    outcomes = M.parse_outcomes(read_messages(spark, data_dir), width, keep_empty_lines=True)
    record, accepted = M.is_record(), F.col("reason").isNull()
    counts = outcomes.groupBy("run_id").agg(
        F.count_if(M.is_first_row_of_line()).alias("n_lines"),
        F.count_if(record & accepted).alias("n_accepted"),
        F.count_if(record & ~accepted).alias("n_rejected"),
    )
    flag = F.lower(F.trim("split"))
    runs = read_feed_runs(spark, data_dir).select("run_id", F.when(flag.isin("train", "test"), flag).alias("known"))
    by_split = counts.join(runs, "run_id", "left").groupBy(F.coalesce("known", F.lit("unknown")).alias("split")).agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "n_accepted", "n_rejected")]
    )
    splits = spark.range(1).select(F.explode(F.array(*map(F.lit, ("train", "test", "unknown")))).alias("split"))
    return splits.join(by_split, "split", "left").fillna(0)


def sequence_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence numbers missing from each producer run; repeats are not gaps."""
    per_run = read_messages(spark, data_dir).groupBy("run_id").agg(
        F.min("seq").alias("lo"),
        F.max("seq").alias("hi"),
        F.count_distinct("seq").alias("n_distinct"),
        F.count("*").alias("n_rows"),
    )
    runs = read_feed_runs(spark, data_dir).select("run_id", "feed")
    return per_run.join(runs, "run_id", "left").select(
        "run_id",
        "feed",
        "lo",
        "hi",
        F.col("n_distinct").cast("bigint"),
        (F.col("hi") - F.col("lo") + 1 - F.col("n_distinct")).cast("bigint").alias("n_missing"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
    )


def first_arrivals(messages: DataFrame) -> DataFrame:
    """One row per (run_id, seq): earliest arrival, its value and the number of copies.

    ``min`` over a struct keyed by arrival time is a partial aggregation, so a message copied
    many times never gathers its copies in one task.
    """
    return messages.groupBy("run_id", "seq").agg(
        F.min(F.struct("arrived_at", "value")).alias("_first"), F.count("*").alias("copies")
    ).select("run_id", "seq", F.col("_first.arrived_at").alias("arrived_at"), F.col("_first.value").alias("value"), "copies")


def dedupe_resent_messages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The message table without resent copies, written as a table."""
    deduped = first_arrivals(read_messages(spark, data_dir))
    path = output or work_dir(spark, "deduped-messages")
    deduped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def late_messages(spark: SparkSession, data_dir: str, bucket_size: int = 4096) -> DataFrame:
    """Messages that arrived after a higher-numbered message of the same run, and by how much.

    The earliest arrival among larger sequence numbers is a suffix minimum over seq. It is
    computed in two levels so that a hot run is never sorted in one task: the minimum of every
    later seq bucket (a small table), then the suffix minimum inside each bucket.
    """
    firsts = (
        read_messages(spark, data_dir)
        .groupBy("run_id", "seq")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .withColumn("_bucket", F.floor(F.col("seq") / bucket_size))
    )
    buckets = firsts.groupBy("run_id", "_bucket").agg(F.min("arrived_at").alias("_bucket_min"))
    later_buckets = Window.partitionBy("run_id").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("run_id", "_bucket", F.min("_bucket_min").over(later_buckets).alias("_later_buckets"))
    later_in_bucket = (
        Window.partitionBy("run_id", "_bucket").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    with_later = firsts.withColumn("_in_bucket", F.min("arrived_at").over(later_in_bucket)).join(
        buckets, ["run_id", "_bucket"]
    )
    first_later = F.least(F.col("_in_bucket"), F.col("_later_buckets"))
    late = with_later.withColumn("_first_later", first_later).filter(F.col("_first_later") < F.col("arrived_at"))
    return late.select(
        "run_id",
        "seq",
        "arrived_at",
        ((F.unix_micros("arrived_at") - F.unix_micros("_first_later")) / F.lit(1e6)).alias("delay_s"),
    )
