"""Bounded training samples of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 20


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from (a null id does not)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def sample_share(rows: DataFrame, most: int) -> Column:
    """A condition on ``doc_id`` that keeps about ``most`` of ``rows``, or all if there are fewer.

    Rows are chosen by a hash of the id, so the condition can be pushed to any table with that id.
    """
    n = rows.count()
    if n <= most:
        return F.lit(True)
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_STEPS)) < int(_STEPS * most / n)


def sample_each(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` of the rows of each ``label``, or all where there are fewer, by a hash of ``doc_id``."""
    counts = rows.groupBy(F.col(label).alias("counted_label")).agg(F.count("*").alias("label_rows"))
    step = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_STEPS))
    chosen = (F.col(label) == F.col("counted_label")) & ((F.col("label_rows") <= most) | (step * F.col("label_rows") < _STEPS * most))
    return rows.join(F.broadcast(counts), chosen).select(*[rows[c] for c in rows.columns])
