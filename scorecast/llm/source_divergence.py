"""Audit how far the sources of a language differ in the terms they use.

Copies are collapsed first: identical texts of a language are one text with a multiplicity for each
source. Such a text is tokenized once, and its term counts are added to each of its sources as often
as the source has it. Pairs of sources are then compared sparsely. A term that neither has adds the
same to every sum, so only its number matters; a term that one source has adds an amount that depends
on its count there, so a histogram of counts is enough; only terms that both have are compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.llm.arrow_words import number_words, plain_array, row_blocks, split_words
from scorecast.session import materialize, ship_library
from scorecast.sources.tables import read_table

#: Shares of a vocabulary are whole numbers of this part of one.
SCALE = 1_000_000_000

#: DuckDB SQL for the result of ``document_sources``: every source against every kept term.
DOCUMENT_SOURCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), used AS (
  SELECT lang, source, id, unnest(terms) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n FROM used GROUP BY lang, term HAVING count(DISTINCT id) >= 3
), sizes AS (
  SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS n FROM kept GROUP BY lang
), sources AS (
  SELECT DISTINCT lang, source FROM docs
), counted AS (
  SELECT s.lang, s.source, k.term, count(u.term)::HUGEINT AS n
  FROM sources s JOIN kept k ON k.lang = s.lang
  LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term GROUP BY ALL
), shares AS (
  SELECT c.lang, c.source, c.term, c.n, 1 + 1000000000 * (c.n + 1) // (sum(c.n) OVER (PARTITION BY c.lang, c.source)::HUGEINT + z.v) AS p,
         1 + 1000000000 * (k.n + 1) // (z.n + z.v) AS q
  FROM counted c JOIN sizes z ON z.lang = c.lang JOIN kept k ON k.lang = c.lang AND k.term = c.term
), pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
  FROM sources a JOIN sources b ON b.lang = a.lang AND b.source <> a.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL
), terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INTEGER AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms) QUALIFY part = 'pair' OR rank <= 200
"""

#: What each byte of a text becomes: A-Z turn into a-z, and all that is no letter parts two terms.
_TERM_BYTE = np.full(256, ord(" "), dtype=np.uint8)
_TERM_BYTE[0x80:] = np.arange(0x80, 0x100)
_TERM_BYTE[ord("a") : ord("z") + 1] = _TERM_BYTE[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's terms begin (and, last, where all end), and the terms: runs of letters and of anything beyond ASCII."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = _TERM_BYTE[np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(letters)]))


def _sums(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each column of values over them."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    return key[first], *(np.add.reduceat(v[order], first) if len(key) else v for v in values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term, for each language and source of a block of distinct texts."""
    for batch in batches:
        texts, langs, sources = (plain_array(batch.column(c)) for c in ("text", "lang", "sources"))
        for first, last in row_blocks(texts):
            bounds, terms = split_terms(texts.slice(first, last - first))
            numbers, vocabulary = number_words(terms)
            row = np.repeat(np.arange(last - first), np.diff(bounds))
            pair, times = _sums(row * len(vocabulary) + numbers, np.ones(len(row), dtype=np.int64))
            row, term = np.divmod(pair, max(1, len(vocabulary)))
            # Each text's terms once for each of its sources.
            own = sources.slice(first, last - first)
            per_text = own.value_lengths().to_numpy()
            items = own.flatten()
            n = per_text[row]
            at = np.arange(n.sum()) + np.repeat((np.cumsum(per_text) - per_text)[row] - (np.cumsum(n) - n), n)
            term, times = np.repeat(term, n), np.repeat(times, n)
            copies = items.field("n").to_numpy()[at]
            lang, lang_names = number_words(langs.slice(first, last - first))
            source, source_names = number_words(items.field("source"))
            group = lang[np.repeat(row, n)] * len(source_names) + source[at]
            key, docs, uses = _sums(group * len(vocabulary) + term, copies, copies * times)
            group, term = np.divmod(key, max(1, len(vocabulary)))
            lang, source = np.divmod(group, max(1, len(source_names)))
            yield pa.RecordBatch.from_arrays(
                [lang_names.take(pa.array(lang)), source_names.take(pa.array(source)), vocabulary.cast(pa.string()).take(pa.array(term)), pa.array(docs), pa.array(uses)],
                names=["lang", "source", "term", "docs", "n"],
            )


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, docs, n): in how many of a source's documents a term is, and how often in all.

    A null text, language or source counts as ''. Identical texts of a language are tokenized once.
    """
    ship_library(docs.sparkSession)
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumn("digest", F.md5("text"))
    copies = named.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    texts = named.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(sources, ["lang", "digest"])
    counted = texts.select("lang", "sources", "text").mapInArrow(_count_terms, "lang string, source string, term string, docs bigint, n bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _share(n: Column | int, total: Column) -> Column:
    """The share of a term with n occurrences, smoothed by one, as a whole number."""
    exact = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", (exact(F.lit(n) if isinstance(n, int) else n) + 1) * SCALE, exact(total))


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def compare_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source is from each other one of its language, and the terms that set it apart.

    A language keeps the terms in at least ``least_docs`` of its documents. Each source, and the
    language as a whole, gives each kept term a share p of ``SCALE``, smoothed by one occurrence. The
    distance of p from q is (p - q)² / q, rounded down.

    Rows of part ``pair`` hold the summed distance of ``source`` from the source ``item``. Rows of part
    ``term`` hold the terms more frequent in ``source`` than in its language with their distance, the
    ``top_terms`` largest of each source. ``rank`` goes from the largest value down; of equal ones the
    first ``item`` in byte order comes first. A source without terms still has its pairs. Null and ''
    are the same language, source or text. An empty table gives no rows.
    """
    counts = materialize(count_terms(docs), "source-terms")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).filter(F.col("docs") >= least_docs).drop("docs")
    used = materialize(counts.drop("docs").join(in_lang, ["lang", "term"]), "kept-terms")

    vocabulary = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    total = F.coalesce("total", F.lit(0)) + F.col("v")
    # z is the share of a term that the source does not have.
    groups = materialize(groups.join(vocabulary, "lang", "left").join(sizes, ["lang", "source"], "left").select("lang", "source", "v", "lang_total", total.alias("total"), _share(0, total).alias("z")), "source-sizes")
    shares = used.join(groups, ["lang", "source"]).select("lang", "source", "term", "z", _share(F.col("n"), F.col("total")).alias("p"), _share(F.col("lang_n"), F.col("lang_total") + F.col("v")).alias("q"))
    shares = materialize(shares, "term-shares")

    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    terms = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)
    pairs = _pair_distances(groups, shares).withColumn("rank", F.row_number().over(by_value))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, part, item, value) for each ordered pair of sources of a language."""
    here, there = groups.alias("a"), groups.select("lang", F.col("source").alias("item"), F.col("z").alias("other_z"))
    both = here.join(there, "lang").filter("source <> item")
    neither = _distance("z", "other_z")
    none_has = both.select("lang", "source", "item", F.expr(f"coalesce(v * ({neither}), 0)").alias("value"))

    histogram = shares.groupBy("lang", "source", "z", "p").agg(F.count(F.lit(1)).alias("terms"))
    one_has = histogram.join(there, "lang").filter("source <> item")
    first_has = one_has.select("lang", "source", "item", F.expr(f"terms * (({_distance('p', 'other_z')}) - ({neither}))").alias("value"))
    second_has = one_has.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.expr(f"terms * (({_distance('other_z', 'p')}) - ({_distance('other_z', 'z')}))").alias("value"))

    other = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("z").alias("other_z"))
    correction = f"({_distance('p', 'other_p')}) - ({_distance('p', 'other_z')}) - ({_distance('z', 'other_p')}) + ({neither})"
    both_have = shares.join(other, ["lang", "term"]).filter("source <> item").select("lang", "source", "item", F.expr(correction).alias("value"))

    sums = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in (first_has, second_has, both_have)]
    total = none_has
    for part in sums:
        total = total.unionByName(part)
    return total.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source."""
    return compare_sources(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))
