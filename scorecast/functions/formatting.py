"""Text rendering of metric values as the training report prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column) -> Column:
    """Round to two decimals and write with a point, no grouping; null stays null.

    A value that rounds to zero is written ``0.00`` without a sign.
    """
    text = F.format_string("%.2f", value)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(text == "-0.00", F.lit("0.00")).otherwise(text)
    )
