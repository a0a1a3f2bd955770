"""Missing-value tokens of the habit survey files.

A category cell holding one of these exact strings (or null) is missing: it is not a level
and encodes to all-zero indicators. The list is the set of spellings the survey exports use
for "no answer".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cell texts read as missing (empty string included).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def is_missing_text(col: Column) -> Column:
    """True when a string cell is null or one of the missing tokens."""
    return col.isNull() | col.isin(*MISSING_TOKENS)


def is_missing_number(col: Column) -> Column:
    """True when a double cell is null or NaN."""
    return col.isNull() | F.isnan(col)


def nan_to_null(col: Column) -> Column:
    """Turn NaN into null so that aggregates skip it, as they skip nulls."""
    return F.nanvl(col, F.lit(None).cast("double"))
