"""The producer side: cutting the student table into fixed-size JSON messages and checking them.

Rows are ordered by student_id, then the other columns in table order (nulls first), numbered
from 0 and cut into messages of k records; the incomplete remainder is not sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.layout import LABEL_COLUMN
from scorecast.operators import messages as M
from scorecast.operators.batching import fixed_size_groups, manifest, message_lines, ordered_index, record_json
from scorecast.plans.students import student_layout
from scorecast.session import work_dir
from scorecast.sources.tables import read_students

DEFAULT_K = 10

MESSAGE_MANIFEST_SQL = """
SELECT count(*) AS n_rows, 10 AS k, CAST(ceil(count(*) / 10) AS BIGINT) AS messages_rounded_up,
       count(*) // 10 AS full_messages, (count(*) // 10) * 10 AS rows_sent, count(*) % 10 AS rows_dropped
FROM student_habits
"""

FIXED_SIZE_MESSAGES_SQL = """
WITH o AS (
  SELECT student_id, row_number() OVER (ORDER BY student_id COLLATE "C" NULLS FIRST, age NULLS FIRST,
    study_hours_per_day NULLS FIRST, social_media_hours NULLS FIRST, netflix_hours NULLS FIRST,
    attendance_percentage NULLS FIRST, sleep_hours NULLS FIRST, exercise_frequency NULLS FIRST,
    mental_health_rating NULLS FIRST, previous_gpa NULLS FIRST, semester NULLS FIRST, stress_level NULLS FIRST,
    social_activity NULLS FIRST, screen_time NULLS FIRST, parental_support_level NULLS FIRST,
    motivation_level NULLS FIRST, exam_anxiety_score NULLS FIRST, time_management_score NULLS FIRST,
    gender COLLATE "C" NULLS FIRST, major COLLATE "C" NULLS FIRST, diet_quality COLLATE "C" NULLS FIRST,
    parental_education_level COLLATE "C" NULLS FIRST, internet_quality COLLATE "C" NULLS FIRST,
    study_environment COLLATE "C" NULLS FIRST, learning_style COLLATE "C" NULLS FIRST,
    part_time_job COLLATE "C" NULLS FIRST, extracurricular_participation COLLATE "C" NULLS FIRST,
    dropout_risk COLLATE "C" NULLS FIRST, access_to_tutoring COLLATE "C" NULLS FIRST,
    family_income_range COLLATE "C" NULLS FIRST, exam_score NULLS FIRST) - 1 AS ix
  FROM student_habits
)
SELECT ix // 10 AS message_id, CAST(ix % 10 AS INTEGER) AS record_key, student_id
FROM o WHERE ix < ((SELECT count(*) FROM student_habits) // 10) * 10
"""


def producer_order(df: DataFrame) -> list[Column]:
    """student_id, then every other column in table order, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ["student_id"] + [c for c in df.columns if c != "student_id"]]


def message_manifest(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Rows the producer would send and how they split into messages of k records."""
    return read_students(spark, data_dir).agg(F.count("*").alias("_n")).select(*manifest(F.col("_n"), k))


def _indexed(students: DataFrame) -> tuple[DataFrame, int]:
    total = students.count()
    return ordered_index(students, producer_order(students)), total


def fixed_size_messages(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Ordered rows cut into messages of k; the incomplete remainder is dropped."""
    students = read_students(spark, data_dir)
    indexed, total = _indexed(students)
    return fixed_size_groups(indexed, k, total).select("message_id", "record_key", "student_id")


def encoded_messages(students: DataFrame, k: int) -> tuple[DataFrame, DataFrame, int, int]:
    """(message lines, sent records with encoded features and label, encoded width, input rows)."""
    layout = student_layout(students)
    indexed, total = _indexed(students)
    groups = fixed_size_groups(indexed, k, total)
    is_ind = [lvl is not None for _, lvl in layout.specs]
    label = F.nanvl(F.col(LABEL_COLUMN).cast("double"), F.lit(float("nan")))
    sent = groups.select("message_id", "record_key", layout.features().alias("features"), label.alias("label"))
    return message_lines(sent, is_ind), sent, layout.width, total


def produce_habit_messages(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """The student table as fixed-size JSON message lines, written one line per message.

    Next to the messages table go the text lines (in message order) and a one-row manifest of
    rows, messages rounded up, full messages and rows dropped.
    """
    lines, _, _, total = encoded_messages(read_students(spark, data_dir), k)
    path = output or work_dir(spark, "habit-messages")
    lines.drop("records").write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.orderBy("message_id").select("value").write.mode("overwrite").text(path + "-lines")
    spark.range(1).select(*manifest(F.lit(total), k)).write.mode("overwrite").parquet(path + "-manifest")
    return written


def message_round_trip_check(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Encode, send and decode the student table and count records that do not come back equal.

    Records holding a NaN are rejected by the decoder (bad_feature or bad_label), so only
    complete records are compared. Spark's double equality treats NaN as equal to NaN.
    A line takes its encoded records along to be compared where it is decoded, so that the join
    with the sent records moves only their keys.
    """
    students = read_students(spark, data_dir)
    lines, sent, width, total = encoded_messages(students, k)
    decoded = M.accepted(M.parse_records(lines.select("message_id", "value", "records"), width))
    key = F.col("record_key").cast("int")
    original = F.get(F.col("records"), key)
    equal = (original["features"] == F.col("features")) & (original["label"] == F.col("label"))
    compared = decoded.select("message_id", key.alias("record_key"), equal.alias("equal"))
    # Decoded records look small to the planner, which cannot tell how many a line holds; a broadcast would hold them all.
    joined = sent.select("message_id", "record_key").join(compared.hint("merge"), ["message_id", "record_key"], "left")
    counts = joined.agg(
        F.count("*").alias("n_sent"), F.count("equal").alias("n_decoded"), F.count_if(~F.col("equal")).alias("n_mismatched")
    )
    return counts.select(
        F.lit(total).cast("bigint").alias("n_rows"),
        F.col("n_sent").cast("bigint"),
        F.col("n_decoded").cast("bigint"),
        F.col("n_mismatched").cast("bigint"),
    )
