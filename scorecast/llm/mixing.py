"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often: its source's target size over
its source's size. Adding these expectations up along the source and starting from one random
offset, a document is taken once for each whole number its interval crosses. Documents are laid
out by size, so long and short ones are taken alike and the words taken stay near the target. In a
small source a single long document can still matter, so of several evenly spaced offsets from a
random start the one whose words come nearest to the target is used.

The running sum needs no task that holds a whole source: documents are counted in small cells
(source, size class, hash), the counts are added up over the cells, and documents are numbered
within their own cell only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.llm.columns import WORD_PATTERN, free_names, other_columns
from scorecast.session import materialize
from scorecast.sources.tables import read_table

#: Evenly spaced offsets to choose from.
OFFSETS = 16
#: Cells of one size class of a source: this many, and one more for each million documents.
CELLS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: float = 3.0) -> DataFrame:
    """Target size of each source from (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn. They share ``share`` of the
    total size by weight, but none gets more than ``most`` times its own size; what is over goes to
    the others by weight. With sources in order of size per weight, those at their limit come
    first, so running sums tell the common level at which the others share the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limits = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.lit(float(share)) * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    filled = limits.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
    common = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit")))
    return filled.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: float = 3.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, replacing such columns.

    ``copies`` says how often the mix takes the row, at most ``most`` rounded up; ``repeat_rows``
    turns it into rows. A null text has size 0; a null source is a source of its own, and rows of a
    source without words are never taken. The same rows and seed give the same mix.
    """
    helpers = ("size_class", "cell", "rank", "first", "rate", "at_source", "at_class", "at_cell", "choice")
    size_class, cell, rank, first, rate, at_source, at_class, at_cell, choice = free_names(docs, *helpers)
    own = other_columns(docs, "size", "source_size", "target", "copies")
    n_cells = CELLS + docs.count() // 1_000_000
    identity = F.xxhash64("doc_id", "text")
    sized = docs.select(*own, F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"))
    sized = sized.withColumn(size_class, F.floor(F.log2(F.col("size") + 1) * 4).cast("int")).withColumn(cell, F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_cells)).cast("int"))

    cells = materialize(sized.groupBy(F.col("source"), F.col(size_class), F.col(cell)).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy(size_class, cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn(first, F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    t = targets.withColumnRenamed("source", "of")
    placed = starts.join(t, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias(at_source), F.col(size_class).alias(at_class), F.col(cell).alias(at_cell), first, "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias(rate),
    )

    within = Window.partitionBy("source", size_class, cell).orderBy("size", "doc_id", identity)
    numbered = sized.withColumn(rank, F.row_number().over(within))
    same_cell = F.col("source").eqNullSafe(F.col(at_source)) & (F.col(size_class) == F.col(at_class)) & (F.col(cell) == F.col(at_cell))
    in_place = numbered.join(placed, same_cell)
    upto = F.col(first) + F.col(rank)

    def copies(offset: Column) -> Column:
        return F.floor(upto * F.col(rate) + offset) - F.floor((upto - 1) * F.col(rate) + offset)

    # Multiples of 2 ** -20, so adding one to a whole number of copies is exact.
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit((1 << 20) // OFFSETS)) / float(1 << 20)
    offsets = [start + k / OFFSETS for k in range(OFFSETS)]
    sums = in_place.groupBy("source").agg(F.first("target").alias("aim"), *[F.sum(F.col("size") * copies(o)).alias(f"words_{k}") for k, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"words_{k}") - F.col("aim")).alias("off"), F.lit(k).alias("k")) for k in range(OFFSETS)]))["k"]
    choices = materialize(sums.select(F.col("source").alias("chosen_for"), nearest.alias(choice)), "mix-offsets")
    placed = placed.join(choices, F.col(at_source).eqNullSafe(F.col("chosen_for"))).drop("chosen_for")
    taken = copies(start + F.col(choice) / float(OFFSETS)).cast("int").alias("copies")
    return numbered.join(placed, same_cell).select(*own, "size", "source_size", "target", taken)


def repeat_rows(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each row as often as its ``copies``, with the given columns."""
    rows = mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return rows.select(*other_columns(rows, *set(rows.columns).difference(columns)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document when sources weigh 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
