"""One spelling for each category level, whatever the case, spaces and Unicode form of its answers."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorecast.functions.missing import MISSING_TOKENS
from scorecast.session import materialize, ship_library


@F.pandas_udf(StringType())
def composed(values: pd.Series) -> pd.Series:
    """Texts without outer white space, in composed Unicode form (NFC), which Spark has no function for."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()))


def category_spellings(df: DataFrame, category_columns: Sequence[str]) -> DataFrame:
    """(column, value, spelling) for every distinct value of the category columns but null.

    Values are one level if they agree when trimmed, composed and lower-cased; its most frequent such
    spelling stands for all, of equally frequent ones the first in code-point order. Missing-value
    tokens, in any case, get a null spelling. Only distinct values reach Python.
    """
    ship_library(df.sparkSession)
    long = df.select(*category_columns).unpivot([], list(category_columns), "column", "value").filter("value IS NOT NULL")
    counts = long.groupBy("column", "value").agg(F.count("*").alias("n"))
    forms = materialize(counts.withColumn("spelling", composed("value")).withColumn("level", F.lower("spelling")), "spellings")
    answers = forms.filter(~F.col("level").isin(*sorted({t.lower() for t in MISSING_TOKENS})))
    totals = answers.groupBy("column", "level", "spelling").agg(F.sum("n").alias("n"))
    first = F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling")))
    chosen = totals.groupBy("column", "level").agg(first.alias("spelling"))
    return materialize(forms.select("column", "value", "level").join(chosen, ["column", "level"], "left").select("column", "value", "spelling"), "chosen-spellings")
