"""Drop the lines that too many documents share, such as menus, notices and footers.

Lines are exploded as hashes of their normalised form, the distinct documents of each hash are
counted, lines at or over the threshold are dropped, and what is left is put together again by
position. Texts themselves move once, when each document meets the positions it loses; everything
else moves as hashes. One line found in a third of all documents adds one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.columns import SPACES, free_names, hex_sha256, lower_ascii
from scorecast.session import materialize
from scorecast.sources.tables import read_table

#: DuckDB SQL for the result of ``repeated_lines``.
REPEATED_LINES_SQL = r"""
WITH texts AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM numbered
), frequent AS (
  SELECT key AS found FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(found) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (found IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent ON key = found GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    Adds ``n_lines`` (before) and ``n_dropped``, replacing columns of these names; all other
    columns pass through. Lines are split at line feeds; keys shorter than ``min_chars`` code
    points are never dropped. A null or empty text is one empty line, and a null text stays null.
    Rows that share a ``doc_id`` (null included) count as one document, and each row is cleaned.
    """
    text_hash, position, key_hash, dropped = free_names(docs, "text_hash", "position", "key_hash", "dropped")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keyed = F.transform(lines, line_key)
    hashes = F.transform(keyed, lambda k: F.when(F.char_length(k) >= min_chars, F.xxhash64(k)))
    exploded = docs.select("doc_id", F.xxhash64("text").alias(text_hash), F.posexplode(hashes).alias(position, key_hash)).filter(F.col(key_hash).isNotNull())
    owner = F.struct("doc_id")  # a struct is never null, so rows without an id count as one document
    counts = exploded.groupBy(key_hash).agg(F.count_distinct(owner).alias("n"))
    # Written first, so that the join knows its size and can split the rows of a hot line.
    frequent = materialize(counts.filter(F.col("n") >= min_docs).select(key_hash), "frequent-lines")
    losses = (
        exploded.join(frequent, key_hash, "left_semi")
        .groupBy(F.col("doc_id").alias("loser"), F.col(text_hash).alias("loser_hash"))
        .agg(F.collect_set(position).alias(dropped))
    )
    rows = docs.withColumn(text_hash, F.xxhash64("text")).alias("d")
    joined = rows.join(losses.alias("l"), F.col(f"d.{text_hash}").eqNullSafe(F.col("l.loser_hash")) & F.col("d.doc_id").eqNullSafe(F.col("l.loser")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines_of("d.text")) - 1), F.col(f"l.{dropped}"))
    text = F.when(F.col(f"l.{dropped}").isNull(), F.col("d.text")).otherwise(F.array_join(_at(lines_of("d.text"), kept), "\n"))
    n_lines = F.size(lines_of("d.text")).cast("bigint").alias("n_lines")
    n_dropped = F.coalesce(F.size(F.col(f"l.{dropped}")), F.lit(0)).cast("bigint").alias("n_dropped")
    own = [text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*own, n_lines, n_dropped)


def lines_of(column: str) -> Column:
    return F.split(F.coalesce(column, F.lit("")), "\n", -1)


def _at(lines: Column, positions: Column) -> Column:
    """The lines at the given positions, in order; the lines are split once per document."""
    return F.transform(F.array(lines), lambda all_lines: F.transform(positions, lambda p: F.get(all_lines, p)))[0]


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping lines found in 10 or more documents leaves of each document."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_lines", "n_dropped", hex_sha256(F.col("text")).alias("kept_sha256"))
