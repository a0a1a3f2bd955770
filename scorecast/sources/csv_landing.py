"""Landed habit CSV files, stored as raw lines (file_name, line_no, line, landed_at) or as files.

Line 1 of each file is its header; header order differs between files, some headers start
with a byte-order mark and some files end every line with a carriage return. Fields are split
at commas outside double quotes (a doubled quote escapes a quote). Each data line is mapped to
columns by its own file's header, so shuffled headers read correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.functions.missing import MISSING_TOKENS
from scorecast.layout import CATEGORY_COLUMNS, HABIT_COLUMNS, ID_COLUMN, LABEL_COLUMN
from scorecast.session import materialize
from scorecast.sources.tables import read_table

BOM = "﻿"
NOTES_COLUMN = "notes"
# Cell texts read as null when rows are typed.
NULL_TEXTS = (
    "", "None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
DECIMAL_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
EXPECTED_COLUMNS = (ID_COLUMN, *HABIT_COLUMNS, *CATEGORY_COLUMNS, LABEL_COLUMN)
NUMBER_COLUMNS = (*HABIT_COLUMNS, LABEL_COLUMN)
# The order of the original export: id, age, gender, major, the other habits, the other
# categories, the score, then notes when present.
CANONICAL_ORDER = (
    ID_COLUMN,
    "age",
    "gender",
    "major",
    *[c for c in HABIT_COLUMNS if c != "age"],
    *[c for c in CATEGORY_COLUMNS if c not in ("gender", "major")],
    LABEL_COLUMN,
)


def strip_line(line: Column) -> Column:
    """The line without a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r+$", "")


def split_fields(text: Column) -> Column:
    """Raw CSV fields of a line (quotes still in place), in one pass however long the line is.

    Cut at its quotes, a line is outside and inside of them in turn. The pieces are joined so that
    a quote followed by a comma ends a field, and one followed by a q is a quote of the line.
    """
    pieces = F.transform(
        F.split(text, '"'), lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit('",'))).otherwise(p)
    )
    fields = F.split(F.array_join(pieces, '"q'), '",')
    quoted = F.transform(fields, lambda f: F.replace(f, F.lit('"q'), F.lit('"')))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ","))


def is_number_text(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER)


def with_fields(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, landed_at) with the cleaned ``text`` and its ``fields``."""
    clean = strip_line(F.col("line"))
    return lines.select(
        "file_name", "line_no", "line", "landed_at", clean.alias("text"), F.transform(split_fields(clean), _field_value).alias("fields")
    )


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored raw lines with their fields."""
    return with_fields(read_table(spark, data_dir, "habit_csv_files", ["file_name", "line_no", "line", "landed_at"]))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files in ``folder`` with their fields; ``file_name`` is the whole path.

    Large files are read in blocks by many tasks. Lines are numbered within their block first, and
    the line counts of a file's earlier blocks (one row for each block) are then added.
    """
    meta = F.col("_metadata")
    lines = materialize(
        spark.read.option("lineSep", "\n").text(folder).select(
            meta["file_path"].alias("file_name"),
            meta["file_block_start"].alias("_block"),
            F.monotonically_increasing_id().alias("_at"),
            meta["file_modification_time"].alias("landed_at"),
            F.col("value").alias("line"),
        ),
        "csv-lines",
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    shifts = blocks.select("file_name", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return with_fields(lines.join(shifts, ["file_name", "_block"]).withColumn("line_no", F.col("_at") + F.col("_shift")))


def _field_value(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(f)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: BOM flag, header names and whether they are the expected set."""
    header = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").startswith(BOM).alias("has_bom"),
        F.col("fields").alias("header"),
    )
    expected = F.array(*[F.lit(c) for c in sorted(EXPECTED_COLUMNS)])
    expected_notes = F.array(*[F.lit(c) for c in sorted((*EXPECTED_COLUMNS, NOTES_COLUMN))])
    sorted_header = F.array_sort("header")
    ok = (sorted_header == expected) | (sorted_header == expected_notes)
    canonical = F.array(*[F.lit(c) for c in CANONICAL_ORDER])
    canonical_notes = F.array(*[F.lit(c) for c in (*CANONICAL_ORDER, NOTES_COLUMN)])
    same = ok & ((F.col("header") == canonical) | (F.col("header") == canonical_notes))
    return header.select("file_name", "has_bom", "header", ok.alias("header_ok"), same.alias("same_order"))


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines with ``kind``: blank, wrong_fields, bad_number or row."""
    data = lines.filter(F.col("line_no") > 1).join(headers.select("file_name", "header"), "file_name", "left")
    blank = F.trim(F.col("text")) == ""
    wrong = F.size("fields") != F.size("header")
    value_of = {c: F.element_at(F.col("fields"), F.array_position(F.col("header"), c).cast("int")) for c in NUMBER_COLUMNS}
    bad_number = F.lit(False)
    for c in NUMBER_COLUMNS:
        pos = F.array_position(F.col("header"), c)
        v = F.when(pos > 0, value_of[c])
        bad = v.isNotNull() & ~v.isin(*MISSING_TOKENS) & ~is_number_text(v)
        bad_number = bad_number | F.coalesce(bad, F.lit(False))
    kind = (
        F.when(blank, "blank")
        .when(F.col("header").isNull() | wrong, "wrong_fields")
        .when(bad_number, "bad_number")
        .otherwise("row")
    )
    return data.withColumn("kind", kind)


def typed_rows(lines: DataFrame) -> DataFrame:
    """One typed row for each well-formed data line, fields matched to columns by the file's header.

    Texts of ``NULL_TEXTS`` become null and other names in a header are ignored. No row comes from blank
    lines, lines with another number of fields than their header, lines with anything but a decimal
    number in a number column, or files whose header lacks or repeats a column.
    """
    columns = (*NUMBER_COLUMNS, ID_COLUMN, *CATEGORY_COLUMNS)
    header = F.col("fields")
    own = F.filter(header, lambda name: name.isin(*columns))
    headers = lines.filter(F.col("line_no") == 1).filter((F.size(own) == len(columns)) & (F.size(F.array_distinct(own)) == len(columns)))
    places = headers.select(
        "file_name", F.size(header).alias("_width"), F.array(*[F.array_position(header, c).cast("int") for c in columns]).alias("_places")
    ).dropDuplicates(["file_name"])
    data = lines.filter((F.col("line_no") > 1) & (F.trim("text") != "")).join(places, "file_name").filter(F.size("fields") == F.col("_width"))

    def value(place: Column) -> Column:
        text = F.element_at(F.col("fields"), place)
        return F.when(~text.isin(*NULL_TEXTS), text)

    values = data.select("file_name", "line_no", "landed_at", F.transform("_places", value).alias("_values"))
    numbers = F.slice("_values", 1, len(NUMBER_COLUMNS))
    good = values.filter(F.forall(numbers, lambda v: v.isNull() | is_number_text(v)))
    cell = {c: F.get("_values", F.lit(i)) for i, c in enumerate(columns)}
    return good.select(
        "file_name",
        "line_no",
        "landed_at",
        cell[ID_COLUMN].alias(ID_COLUMN),
        *[cell[c].cast("double").alias(c) for c in HABIT_COLUMNS],
        *[cell[c].alias(c) for c in CATEGORY_COLUMNS],
        cell[LABEL_COLUMN].cast("double").alias(LABEL_COLUMN),
    )
