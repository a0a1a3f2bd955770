"""Find license notices in documents with built-in functions only.

Overlapping windows of a text are hashed by MinHash; a window that agrees with a notice in any
band retrieves it. A band is one minimum, so a window and a notice with similarity s meet in one
of b bands with probability 1 - (1 - s) ** b. Notices longer than a window are filed by their own
windows, one of which is alike whole in any copy. Notices too short for that are also filed by
their last run of words, which is looked up everywhere, so exact copies are always retrieved. Each
retrieved place is then checked exactly: the share of the notice's runs of words that stand there.

Notices of different licenses can be alike but for a word. Where several match the same words, the
one with the most runs there is reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.llm.columns import let
from scorecast.llm.license_notices import NOTICES
from scorecast.sources.tables import read_table

#: Words of a run, runs of a window, words between the beginnings of windows, and bands.
RUN, WINDOW, STEP, BANDS = 3, 4, 2, 4
#: Notices with this many runs hold a whole window of any text that copies them.
CERTAIN = WINDOW + STEP - 1
LEAST_CONTAINED = 0.8

_SPLIT = r"[\x20\x09-\x0D\p{Punct}]+"


def word_runs(text: Column) -> Column:
    """Hashes of all runs of ``RUN`` words, lower-cased and without punctuation; null has none."""

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - RUN)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))
        return F.when(F.size(words) >= RUN, runs).otherwise(F.array().cast("array<bigint>"))

    return let(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPLIT), ""), hashed)


def _band(runs: Column, band: int) -> Column:
    """The runs under the band's own hash function."""
    return F.transform(runs, lambda r: F.xxhash64(r, F.lit(band)))


def _minimum(hashes: Column, start: Column) -> Column:
    return F.array_min(F.slice(hashes, start + 1, F.lit(WINDOW)))


def _entries(hashes: list[Column], start: Column) -> Column:
    """(band, minimum, at) of the window at ``start``; ``at`` is where the minimum stands."""

    def entry(band: int) -> Column:
        window = F.slice(hashes[band], start + 1, F.lit(WINDOW))
        return let(window, lambda w: F.struct(F.lit(band).alias("band"), F.array_min(w).alias("minimum"), (start + F.array_position(w, F.array_min(w)) - 1).cast("int").alias("at")))

    return F.array(*map(entry, range(BANDS)))


def _single(runs: Column, at: Column) -> Column:
    """The entry of one run by itself, in a band of its own."""
    return F.struct(F.lit(BANDS).alias("band"), F.get(runs, at).alias("minimum"), at.cast("int").alias("at"))


def index_notices(spark: SparkSession, notices: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """(license, notice_runs, length, band, minimum, offset) for every entry of every notice of at least RUN words.

    ``length`` counts all runs, ``notice_runs`` has the distinct ones, and ``offset`` is where the
    entry's run stands in the notice.
    """
    wordings = [(license, text) for license, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    table = spark.createDataFrame(wordings, "license string, notice string")
    runs = table.select("license", word_runs(F.col("notice")).alias("runs")).filter(F.size("runs") > 0).distinct()
    starts = F.sequence(F.lit(0), F.greatest(F.size("runs") - WINDOW, F.lit(0)))
    windows = F.flatten(F.transform(starts, lambda start: _entries([_band(F.col("runs"), b) for b in range(BANDS)], start)))
    last = F.when(F.size("runs") < CERTAIN, F.array(_single(F.col("runs"), F.size("runs") - 1))).otherwise(F.array().cast("array<struct<band:int,minimum:bigint,at:int>>"))
    filed = runs.select("license", F.array_distinct("runs").alias("notice_runs"), F.size("runs").alias("length"), F.inline(F.concat(windows, last)))
    return filed.withColumnRenamed("at", "offset").distinct()


def scan_licenses(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES, least: float = LEAST_CONTAINED) -> DataFrame:
    """(doc_id, license, contained, first_word) for each license stated in a document.

    ``notices`` has one or more wordings of each license. ``contained`` is the largest share of a
    wording's runs of words found in one place, at least ``least``; ``first_word`` counts words from
    0 to about where the first such place begins. A place that fits another license better does not
    count. Other columns of ``docs`` are not used. Null, empty and very short texts have no notice.
    Rows that share a ``doc_id`` (null included) count as one document. The notices are the caller's
    list, so their index is as small as that.
    """
    spark = docs.sparkSession
    entries = index_notices(spark, notices).collect()
    if not entries:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("contained"), F.lit(0).alias("first_word")).limit(0)
    index = spark.createDataFrame(entries, "license string, notice_runs array<bigint>, length int, band int, minimum bigint, offset int")
    reach = 2 * max(e.length for e in entries)
    minima = [sorted({e.minimum for e in entries if e.band == b}) for b in range(BANDS + 1)]

    def places(runs: Column) -> Column:
        """Entries of the text that agree with one of some notice, with the runs around them."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(runs) - 1, F.lit(0)), F.lit(STEP))

        def agrees(hashes: Column) -> Column:
            def in_any(start: Column) -> Column:
                found = F.lit(False)
                for b in range(BANDS):
                    found = found | _minimum(hashes[b], start).isin(minima[b])
                return found

            return F.flatten(F.transform(F.filter(starts, in_any), lambda start: _entries([hashes[b] for b in range(BANDS)], start)))

        found = let(F.array(*[_band(runs, b) for b in range(BANDS)]), agrees)
        if minima[BANDS]:
            every = F.sequence(F.lit(0), F.greatest(F.size(runs) - 1, F.lit(0)))
            found = F.concat(found, F.transform(F.filter(every, lambda i: F.get(runs, i).isin(minima[BANDS])), lambda i: _single(runs, i)))

        def around(entry: Column) -> Column:
            begin = F.greatest(entry["at"] - reach, F.lit(0))
            return F.struct(entry["band"].alias("band"), entry["minimum"].alias("minimum"), entry["at"].alias("at"), begin.alias("begin"), F.slice(runs, begin + 1, F.lit(2 * reach)).alias("near"))

        return F.transform(F.array_distinct(found), around)

    text = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    found = text.select("row", "doc_id", F.inline(let(word_runs(F.col("text")), places)))
    return _best_places(found.join(F.broadcast(index), ["band", "minimum"]), least)


def _best_places(retrieved: DataFrame, least: float) -> DataFrame:
    """Checks each retrieved place, and gives each run of a text to the notice that fits best there."""
    # A copy that may lack fewer than two runs has no room for words put in between.
    room = F.when(F.floor(F.col("length") * (1 - least) + 1e-9) < 2, F.lit(0)).otherwise(F.col("length"))
    start = F.col("at") - F.col("offset")

    def near(begin: Column, end: Column) -> Column:
        begin = F.greatest(begin, F.lit(0))
        return F.slice("near", begin - F.col("begin") + 1, F.greatest(end - begin, F.lit(0)))

    placed = retrieved.select(
        "row", "doc_id", "license", "notice_runs", F.greatest(start, F.lit(0)).alias("start"), F.greatest(start - room, F.lit(0)).alias("wide_start"),
        near(start - room, start + F.col("length") + room).alias("wide"), near(start, start + F.col("length")).alias("straight"),
    )
    shared, there = F.array_intersect("notice_runs", "wide"), F.array_intersect("straight", "notice_runs")
    checked = placed.withColumn("contained", F.size(shared) / F.size("notice_runs")).filter(F.col("contained") >= least)
    hits = checked.select(
        "row", "doc_id", "license", "contained", F.size(there).alias("fits"),
        (F.col("wide_start") + F.array_position("wide", F.get(shared, F.lit(0))) - 1).cast("int").alias("first_word"),
        (F.col("start") + F.array_position("straight", F.get(there, F.lit(0))) - 1).alias("begin"),
        (F.col("start") + F.array_position("straight", F.element_at(there, -1)) - 1).alias("end"),
    ).distinct()
    best = F.max(F.struct("fits", "contained", "license")).over(Window.partitionBy("row", "position"))
    runs = hits.withColumn("position", F.explode(F.sequence("begin", "end"))).withColumn("own", best["license"] == F.col("license"))
    kept = runs.groupBy("row", "doc_id", "license", "contained", "first_word", "begin", "end").agg(F.min("own").alias("own")).filter("own")
    return kept.groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents, one row for each document and license."""
    return scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
