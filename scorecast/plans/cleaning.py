"""Repairing the student table before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.layout import CATEGORY_COLUMNS, HABIT_COLUMNS, HOURS_COLUMNS, ID_COLUMN, LABEL_COLUMN, PERCENT_COLUMNS
from scorecast.operators.spellings import category_spellings
from scorecast.session import materialize, work_dir
from scorecast.sources.tables import read_students


def plausible_number(column: str) -> Column:
    """The column as double, null where it is missing, infinite or outside its range."""
    x = F.col(column).cast("double")
    sound = ~F.isnan(x) & (F.abs(x) < float("inf"))
    if column in PERCENT_COLUMNS:
        sound = sound & x.between(0, 100)
    if column in HOURS_COLUMNS:
        sound = sound & x.between(0, 24)
    return F.when(sound, x).alias(column)


def clean_student_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The student table without repeated rows, gaps in the habits or several spellings of an answer, written as a table.

    Rows without a plausible exam score are left out. Of rows that are equal once repaired one stays;
    differing rows of a student all stay. A missing habit becomes the average of the rows that have it,
    a missing category null.
    """
    students = read_students(spark, data_dir)
    spellings = category_spellings(students, CATEGORY_COLUMNS)
    numbers = [plausible_number(c) for c in HABIT_COLUMNS]
    rows = students.select(ID_COLUMN, *numbers, *CATEGORY_COLUMNS, plausible_number(LABEL_COLUMN)).filter(F.col(LABEL_COLUMN).isNotNull())
    for column in CATEGORY_COLUMNS:
        own = spellings.filter(F.col("column") == column).select("value", "spelling")
        rows = rows.join(own, F.col(column) == F.col("value"), "left").withColumn(column, F.col("spelling")).drop("value", "spelling")
    rows = materialize(rows.distinct(), "repaired-students")
    averages = rows.agg(*[F.avg(c).alias(c) for c in HABIT_COLUMNS]).first()
    filled = rows.withColumns({c: F.coalesce(c, F.lit(averages[c]).cast("double")) for c in HABIT_COLUMNS})
    path = output or work_dir(spark, "clean-students")
    filled.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
