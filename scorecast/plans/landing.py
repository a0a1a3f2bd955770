"""Jobs over landed CSV files: typed rows, updates of the student table, header checks, line quality and levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.layout import CATEGORY_COLUMNS, HABIT_COLUMNS, ID_COLUMN
from scorecast.session import work_dir
from scorecast.sources.csv_landing import classify_lines, file_headers, read_csv_folder, read_landed_lines, typed_rows
from scorecast.sources.tables import read_students


def csv_scan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed rows of the landed lines, or of the CSV files in ``folder``."""
    return typed_rows(read_csv_folder(spark, folder) if folder else read_landed_lines(spark, data_dir))


def merge_landed_students(spark: SparkSession, data_dir: str, folder: str | None = None, output: str | None = None) -> DataFrame:
    """The student table brought up to date with the landed rows, written as a table.

    A student's latest landed row replaces all of the student's old rows as a whole, nulls included.
    Rows that landed together count by file name, then line number. Other students stay as they are.
    """
    students = read_students(spark, data_dir)
    landed = csv_scan(spark, data_dir, folder).filter(F.col(ID_COLUMN).isNotNull())
    newest = F.max_by(F.struct(*[c for c in students.columns if c != ID_COLUMN]), F.struct("landed_at", "file_name", "line_no"))
    latest = landed.groupBy(ID_COLUMN).agg(newest.alias("_row")).select(ID_COLUMN, "_row.*").select(*students.columns)
    merged = students.join(landed.select(ID_COLUMN).distinct(), ID_COLUMN, "left_anti").select(*students.columns).unionByName(latest)
    path = output or work_dir(spark, "students")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: header checks and counts of good, blank, short/long and unparsable lines."""
    lines = read_landed_lines(spark, data_dir)
    headers = file_headers(lines)
    crlf = lines.groupBy("file_name").agg(F.bool_and(F.col("line").endswith("\r")).alias("crlf"))
    kinds = classify_lines(lines, headers).groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
        F.count_if(F.col("kind") == "wrong_fields").alias("n_wrong_fields"),
        F.count_if(F.col("kind") == "bad_number").alias("n_bad_number"),
        F.count_if(F.col("kind") == "row").alias("n_rows"),
    )
    out = headers.join(crlf, "file_name").join(kinds, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        "has_bom",
        "crlf",
        "header_ok",
        "same_order",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("n_lines", "n_blank", "n_wrong_fields", "n_bad_number", "n_rows")],
    )


def csv_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels each landed file contains, with the file's encoded width."""
    rows = csv_scan(spark, data_dir)
    long = rows.select("file_name", *CATEGORY_COLUMNS).unpivot(["file_name"], list(CATEGORY_COLUMNS), "column", "level")
    counts = long.filter(F.col("level").isNotNull()).groupBy("file_name", "column", "level").agg(F.count("*").alias("n"))
    widths = counts.groupBy("file_name").agg((F.count("*") + len(HABIT_COLUMNS)).cast("int").alias("width"))
    return counts.join(widths, "file_name").select("file_name", "column", "level", F.col("n").cast("bigint"), "width")
