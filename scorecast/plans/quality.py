"""Data-quality jobs over the student table: record validation and duplicate detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions.missing import is_missing_number, is_missing_text
from scorecast.layout import CATEGORY_COLUMNS, CLEAN_LEVELS, HABIT_COLUMNS, HOURS_COLUMNS, ID_COLUMN, LABEL_COLUMN, PERCENT_COLUMNS
from scorecast.session import work_dir
from scorecast.sources.tables import read_students

DUPLICATE_STUDENT_SQL = """
WITH r AS (SELECT *, count(*) AS c FROM student_habits GROUP BY ALL)
SELECT student_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM r GROUP BY student_id HAVING sum(c) >= 2
"""


def validation_reasons(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]] = CLEAN_LEVELS,
    numeric_columns: Sequence[str] = HABIT_COLUMNS,
    category_columns: Sequence[str] = CATEGORY_COLUMNS,
) -> F.Column:
    """Sorted, duplicate-free reasons a row fails: missing_value, out_of_range, unknown_level."""
    missing = F.lit(False)
    for c in list(numeric_columns) + [LABEL_COLUMN]:
        missing = missing | is_missing_number(F.col(c).cast("double"))
    for c in category_columns:
        missing = missing | is_missing_text(F.col(c))
    out_of_range = F.lit(False)
    for c in PERCENT_COLUMNS:
        x = F.col(c).cast("double")
        out_of_range = out_of_range | (~F.isnan(x) & ((x < 0) | (x > 100)))
    for c in HOURS_COLUMNS:
        x = F.col(c).cast("double")
        out_of_range = out_of_range | (~F.isnan(x) & ((x < 0) | (x > 24)))
    unknown = F.lit(False)
    for c in category_columns:
        allowed = levels.get(c, ())
        v = F.col(c)
        unknown = unknown | (~is_missing_text(v) & ~v.isin(*allowed) if allowed else ~is_missing_text(v))
    reasons = [
        F.when(F.coalesce(missing, F.lit(False)), F.lit("missing_value")),
        F.when(F.coalesce(out_of_range, F.lit(False)), F.lit("out_of_range")),
        F.when(F.coalesce(unknown, F.lit(False)), F.lit("unknown_level")),
    ]
    return F.array_compact(F.array(*reasons))


def validate_student_records(
    spark: SparkSession, data_dir: str, levels: Mapping[str, Sequence[str]] = CLEAN_LEVELS, output: str | None = None
) -> DataFrame:
    """Every row with its failure reasons.

    Valid rows go to the table ``<output>/clean`` with the columns of the student table, failing rows to
    ``<output>/quarantine`` with their reasons as well.
    """
    students = read_students(spark, data_dir)
    checked = students.withColumn("reasons", validation_reasons(students, levels))
    path = output or work_dir(spark, "validated-students")
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{path}/clean")
    checked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{path}/quarantine")
    clean = spark.read.parquet(f"{path}/clean").select(ID_COLUMN, F.array().cast("array<string>").alias("reasons"))
    return clean.unionByName(spark.read.parquet(f"{path}/quarantine").select(ID_COLUMN, "reasons"))


def duplicate_student_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """student_ids that occur more than once: exact repeats versus conflicting corrections.

    Distinct rows are counted by grouping on all columns, where Spark treats null as equal to
    null and NaN as equal to NaN.
    """
    students = read_students(spark, data_dir)
    per_row = students.groupBy(*students.columns).agg(F.count("*").alias("_c"))
    per_id = per_row.groupBy(ID_COLUMN).agg(F.sum("_c").alias("n_rows"), F.count("*").alias("n_distinct"))
    return per_id.filter(F.col("n_rows") >= 2).select(
        ID_COLUMN,
        F.col("n_rows").cast("bigint"),
        F.col("n_distinct").cast("bigint"),
        F.when(F.col("n_distinct") == 1, "exact").otherwise("conflict").alias("kind"),
    )
