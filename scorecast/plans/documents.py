"""Document length regression: how well word count and language predict a document's length.

Rows with null text or null length are dropped. The features are the word count (pieces of
the text split at every single space, empty pieces included) and one indicator per distinct
non-null language code in code-point order. An elastic net (L = A = 0.1), which scales features
itself, predicts ``n_chars``. The result is one row of in-sample error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.operators.encoding import MAX_LEVELS, FeatureLayout
from scorecast.operators.moments import GROUP_KEY
from scorecast.operators.tablefit import METRICS, metrics_of, no_rows, part_moments, prediction_errors, stack_models
from scorecast.session import materialize
from scorecast.sources.tables import read_table


def word_count(text):
    """Number of pieces of ``text`` split at every single space: spaces plus one."""
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))) + F.lit(1)


def document_length_regression(
    spark: SparkSession, data_dir: str, reg_param: float = 0.1, elastic_net_param: float = 0.1
) -> DataFrame:
    # The text is read once; the levels, moments and errors passes read the
    # three small columns written here.
    docs = materialize(
        read_table(spark, data_dir, "documents", ["text", "lang", "n_chars"])
        .filter(F.col("text").isNotNull() & F.col("n_chars").isNotNull())
        .select(word_count(F.col("text")).cast("double").alias("words"), "lang", F.col("n_chars").cast("double").alias("label")),
        "document-lengths",
    )
    langs = docs.filter(F.col("lang").isNotNull()).select("lang").distinct().limit(MAX_LEVELS + 1).collect()
    if len(langs) > MAX_LEVELS:
        raise ValueError("too many distinct languages to encode")
    layout = FeatureLayout.of(["words"], [("lang", lvl) for lvl in sorted(r["lang"] for r in langs)])
    data = docs.select(F.lit(0).cast("long").alias(GROUP_KEY), layout.features().alias("features"), "label")
    moments = part_moments(data).get(0) or no_rows(layout.width)
    squared, absolute = prediction_errors(data, {0: stack_models([moments.fit(reg_param, elastic_net_param)])})[:, 0]
    return spark.createDataFrame([(int(moments.n), *metrics_of(moments, squared, absolute))], f"n long, {METRICS}")
