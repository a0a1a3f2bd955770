"""Join documents whose sets of word n-grams overlap, by Jaccard similarity.

The overlaps are the product of the document by n-gram incidence matrix with its transpose. It is
never formed whole; bounds from the set sizes tell how many n-grams two linked documents can differ
in, and discard nearly all pairs before anything is multiplied:

1. The columns are cut into parts so small that linked documents agree entirely on some part. Only
   documents that share a part are looked at further.
2. Each document has a sketch, the number of its n-grams in each of 128 buckets. Two sets differ by at
   least as much as their sketches, so sets whose sketches are too far apart are discarded. Sharing
   a part that holds nothing but common phrases therefore connects no unrelated documents.
3. Groups connected by what remains are multiplied in blocks, overlap counts adding up over slabs of
   columns. A large group is dealt to blocks by set size, and only blocks whose sizes allow a link
   meet. Pairs whose overlap is below the bound of their sizes are dropped in the task, which returns
   a spanning tree of its links rather than the pairs.

Documents with equal sets are one row of the matrix. Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.llm.columns import free_names, other_columns
from scorecast.llm.components import connected_components
from scorecast.llm.forest import spanning_forest
from scorecast.llm.words import mix, shingle_sets
from scorecast.session import materialize, ship_library
from scorecast.sources.tables import read_table

#: Rows and n-grams of a block of the product, and columns multiplied at once.
BLOCK_DOCS, BLOCK_NGRAMS, SLAB = 1024, 400_000, 4096
#: Buckets of a sketch, and sketches compared in one task.
BUCKETS, BLOCK_SKETCHES = 128, 4096
#: Of large sets, only so many parts are looked at, each with so many differences on average. Two linked
#: sets then differ in all of them with a chance below 1e-12, the order of that of equal hashes.
FEW_PARTS, MANY_PARTS = (68, 1), (210, 2)
#: Sets of one part that a task holds at once, and groups whose pairs are all compared side by side.
_HELD, _SMALL = 20_000, 12


class SizeBounds:
    """What a similarity of at least ``percent`` / 100 says about the sizes of two sets.

    Sizes fall into classes such that the smaller of two linked sets is in the class of the larger
    or in the one below it.
    """

    def __init__(self, percent: int):
        if not 1 <= percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        self.percent = percent
        self.starts = [1]

    def largest(self, k: int) -> int:
        """The largest size of class k."""
        while len(self.starts) <= k:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return self.starts[k] * 100 // self.percent

    def size_class(self, size: int) -> int:
        while self.largest(len(self.starts) - 1) < size:
            self.largest(len(self.starts))
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def most_different(self, k: int) -> int:
        """How many n-grams two linked sets can differ in if the larger is of class k."""
        return 2 * self.largest(k) * (100 - self.percent) // (100 + self.percent)

    def linked(self, overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether 100 * intersection >= percent * union, in whole numbers."""
        return (100 + self.percent) * overlap >= self.percent * (a + b)


def set_id(ngrams: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets."""
    with np.errstate(over="ignore"):
        total = mix(np.array([mix(ngrams ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) + np.uint64(len(ngrams))], dtype=np.uint64))
    return int(total.view(np.int64)[0])


def part_hashes(ngrams: np.ndarray, bounds: SizeBounds) -> np.ndarray:
    """One hash for each part of the columns in which the set has an n-gram.

    A set takes part in the cut for its own size class and in that for the next, where it can be
    the smaller one. In a small set, d differences leave all but d parts alike. There are spare parts,
    as two sets also agree where both have nothing; a set with more empty parts than that adds its
    lowest n-grams, of which two linked sets share one. In a large set, differences fall into the parts
    at random, so the first of many parts are enough, and they can hold more n-grams.
    """
    n = len(ngrams)
    own = bounds.size_class(n)
    found = []
    for k in (own, own + 1):
        differ = bounds.most_different(k)
        spare = differ // 16
        used, load = MANY_PARTS if differ >= MANY_PARTS[0] * MANY_PARTS[1] else FEW_PARTS
        all_parts = differ < used
        parts = differ + 1 + spare if all_parts else differ // load
        part = ((ngrams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        if not all_parts:
            part = part[: np.searchsorted(part, used)]
        cut = np.uint64(k * 0x10001 + 1)
        begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
        if len(begin):
            found.append(mix(np.add.reduceat(mix(ngrams[: len(part)] + cut), begin) ^ (part[begin] * np.uint64(0xD6E8FEB86659FD93) + cut)))
        if all_parts and parts - len(begin) > spare:
            lowest = n - -(-bounds.percent * n // 100) + 1
            found.append(mix(ngrams[:lowest] ^ ~cut))
    return np.concatenate(found)


def sketch(ngrams: np.ndarray) -> bytes:
    """How many n-grams fall into each bucket, 255 at most."""
    return np.minimum(np.bincount((ngrams % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS), 255).astype(np.uint8).tobytes()


def _documents(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            yield rows, [s for _, s in shingle_sets(rows.column("text"), width)]


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Sorted rows in tables that end where a value of ``key`` ends.

    More than ``most`` rows of one value come by themselves, in several tables, marked by True.
    """
    held, running = None, None
    for batch in batches:
        rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        if not rows.num_rows:
            continue
        keys = rows[key].to_numpy()
        if running is not None:
            same = int(np.searchsorted(keys, running, side="right"))
            if same:
                yield rows.slice(0, same), True
            rows, keys = rows.slice(same), keys[same:]
            if not len(keys):
                held = None
                continue
            running = None
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield rows.slice(0, last), False
        held = rows.slice(last)
        if held.num_rows > most:
            yield held, True
            held, running = None, keys[-1]
    if held is not None and held.num_rows:
        yield held, False


def _sharers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group_id, set_id) of sets that share a part. Parts with the same sets are one group."""
    for rows, is_large in _whole_groups(batches, "part", _HELD):
        part, sets = rows["part"].to_numpy(), rows["set_id"].to_numpy()
        new = np.concatenate([[True], (part[1:] != part[:-1]) | (sets[1:] != sets[:-1])])
        part, sets = part[new], sets[new]
        if not is_large:
            begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            size = np.diff(np.append(begin, len(part)))
            name = np.add.reduceat(mix(sets.view(np.uint64)), begin).view(np.int64)
            shared = np.repeat(size > 1, size)
            part, sets = np.repeat(name, size)[shared], sets[shared]
        yield pa.record_batch({"group_id": part, "set_id": sets})


def _may_link(sizes: np.ndarray, sketches: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets i and j can link: whether their sketches differ by no more than linked sets of their sizes do."""
    apart = np.abs(sketches[i].astype(np.int16) - sketches[j]).sum(axis=1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * (sizes[i] + sizes[j])


def _close_sets(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one group (``at``) that may link, as pairs that connect all such rows."""
    at, sizes = rows["at"].to_numpy(), rows["n"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, BUCKETS)
    begin = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(begin, len(at)))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    small = np.flatnonzero(np.repeat(count <= _SMALL, count))
    for lag in range(1, _SMALL):
        small = small[small + lag < len(at)]
        small = small[at[small] == at[small + lag]]
        for k in range(0, len(small), 50_000):
            i = small[k : k + 50_000]
            i = i[_may_link(sizes, sketches, i, i + lag, percent)]
            left.append(i)
            right.append(i + lag)
    for first, n in zip(begin[count > _SMALL].tolist(), count[count > _SMALL].tolist()):
        # Each set reached looks for more among those that none has reached, so a group of copies takes few looks.
        rest, reached = np.arange(first + 1, first + n), [first]
        while len(rest):
            if not reached:
                reached, rest = [int(rest[0])], rest[1:]
                continue
            i = reached.pop()
            found = _may_link(sizes, sketches, np.full(len(rest), i), rest, percent)
            left.append(np.full(found.sum(), i))
            right.append(rest[found])
            reached += rest[found].tolist()
            rest = rest[~found]
    return np.concatenate(left), np.concatenate(right)


def _group_links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of set ids that connect all sets that may link. ``sets`` has (set_id, n, size_class, sketch)."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, seen = SizeBounds(percent), set()
        for _, found in _documents(batches, width):
            keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for ngrams in found:
                if len(ngrams) and (name := set_id(ngrams)) not in seen:
                    seen.add(name)  # copies within a task add nothing new
                    keys.append(part_hashes(ngrams, bounds))
                    owners.append(np.full(len(keys[-1]), name))
            yield pa.record_batch({"part": np.concatenate(keys).view(np.int64), "set_id": np.concatenate(owners)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in _whole_groups(batches, "at", 1 << 60):
            i, j = _close_sets(rows, percent)
            ids = rows["set_id"].to_numpy()
            yield pa.record_batch({"a": ids[i], "b": ids[j]})

    parts = docs.select("text").mapInArrow(hashes, "part bigint, set_id bigint").repartition("part").sortWithinPartitions("part", "set_id")
    sharers = materialize(parts.mapInArrow(_sharers, "group_id bigint, set_id bigint").distinct(), "ngram-sharers")
    dealt = _deal(sharers.join(sets, "set_id"), BLOCK_SKETCHES, None).select("group_id", "set_id", "n", "sketch", F.inline(_meetings()))
    at = F.xxhash64("group_id", "c1", "c2", "b1", "b2").alias("at")
    return dealt.select(at, "set_id", "n", "sketch").repartition("at").sortWithinPartitions("at").mapInArrow(compare, "a bigint, b bigint").distinct()


def _multiply(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the rows of one block, or of two if both sides are there, as (a, b) to the smallest of each tree."""
    bounds = SizeBounds(percent)
    ids, side = table["set_id"].to_numpy(), table["side"].to_numpy()
    sets = [ngrams for _, ngrams in shingle_sets(table["text"], width)]
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, used = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = used[column] > 1
    rows, column = rows[shared], (np.cumsum(used > 1) - 1)[column[shared]]
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() and not side.all() else (np.arange(len(ids)),) * 2
    place = np.zeros((2, len(ids)), dtype=np.int64)
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    in_left, in_right = np.isin(rows, left), np.isin(rows, right)
    order = np.argsort(column, kind="stable")
    overlap = np.zeros((len(left), len(right)), dtype=np.float32)
    n_columns = int(column.max()) + 1 if len(column) else 0
    cuts = np.searchsorted(column[order], np.arange(0, n_columns + SLAB, SLAB))
    for k in range(len(cuts) - 1):
        at = order[cuts[k] : cuts[k + 1]]
        a = np.zeros((len(left), SLAB), dtype=np.float32)
        b = a if left is right else np.zeros((len(right), SLAB), dtype=np.float32)
        x = at[in_left[at]]
        a[place[0, rows[x]], column[x] - k * SLAB] = 1
        if b is not a:
            x = at[in_right[at]]
            b[place[1, rows[x]], column[x] - k * SLAB] = 1
        overlap += a @ b.T
    i, j = np.nonzero(bounds.linked(overlap.astype(np.int64), sizes[left][:, None], sizes[right][None, :]))
    i, j = left[i], right[j]
    roots = spanning_forest(ids, i[i != j], j[i != j])
    found = roots != ids
    return pa.table({"a": ids[found], "b": roots[found]})


def _describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, k1, k2, n, size_class, set_id, sketch) of each row; k1 and k2 name its id and text."""

    @F.arrow_udf("n bigint, size_class int, set_id bigint, sketch binary")
    def describe(texts: pa.Array) -> pa.Array:
        bounds, found = SizeBounds(percent), []
        for at in range(0, len(texts), 500):
            found += [(len(s), bounds.size_class(len(s)) if len(s) else -1, set_id(s), sketch(s)) for _, s in shingle_sets(texts.slice(at, 500), width)]
        columns = zip(*found) if found else ((), (), (), ())
        kinds = {"n": pa.int64(), "size_class": pa.int32(), "set_id": pa.int64(), "sketch": pa.binary()}
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))

    return docs.select("doc_id", *_row_keys(), describe("text").alias("d")).select("doc_id", "k1", "k2", "d.*")


def _row_keys() -> list[Column]:
    return [F.xxhash64("text").alias("k1"), F.xxhash64("doc_id", F.lit("row"), "text").alias("k2")]


def _deal(sets: DataFrame, block_docs: int, block_ngrams: int | None) -> DataFrame:
    """Adds to (group_id, set_id, n, size_class, ...) how many blocks its class and both neighbours have.

    The columns are null in a group that is one block, of ``block_docs`` sets and ``block_ngrams`` n-grams.
    """
    too_many = (F.col("docs") > block_docs) | (F.col("ngrams") > block_ngrams if block_ngrams else F.lit(False))
    by_class = sets.groupBy("group_id", "size_class").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("ngrams"))
    large = by_class.groupBy("group_id").agg(F.sum("docs").alias("docs"), F.sum("ngrams").alias("ngrams")).filter(too_many).select("group_id")
    in_order = Window.partitionBy("group_id").orderBy("size_class")
    blocks = F.greatest(F.ceil(F.col("docs") / block_docs), F.ceil(F.col("ngrams") / block_ngrams) if block_ngrams else F.lit(1)).cast("int")
    classes = (
        by_class.join(large, "group_id", "left_semi")
        .withColumn("blocks", blocks)
        .withColumn("below", F.when(F.lag("size_class").over(in_order) == F.col("size_class") - 1, F.lag("blocks").over(in_order)))
        .withColumn("above", F.when(F.lead("size_class").over(in_order) == F.col("size_class") + 1, F.lead("blocks").over(in_order)))
    )
    return sets.join(materialize(classes.select("group_id", "size_class", "blocks", "below", "above"), "ngram-blocks"), ["group_id", "size_class"], "left")


def _meetings() -> Column:
    """The blocks of the product in which a set takes part: (lower class, upper class, lower block, upper block, side)."""
    h, c = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"), F.col("size_class")

    def at(low_class: Column, high_class: Column, low: Column, high: Column, side: Column) -> Column:
        return F.struct(low_class.alias("c1"), high_class.alias("c2"), low.alias("b1"), high.alias("b2"), side.cast("int").alias("side"))

    def all_of(blocks: str, body: Callable[[Column], Column]) -> Column:
        return F.when(F.col(blocks).isNull(), F.array()).otherwise(F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), body))

    own = all_of("blocks", lambda o: at(c, c, F.least(h, o), F.greatest(h, o), h > o))
    above = all_of("above", lambda o: at(c, c + 1, h, o, F.lit(0)))
    below = all_of("below", lambda o: at(c - 1, c, o, h, F.lit(1)))
    alone = F.array(at(*[F.lit(-1)] * 4, F.lit(0)))
    return F.when(F.col("blocks").isNull(), alone).otherwise(F.concat(own, above, below))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``is_first``, replacing such columns.

    Two documents link when 100 * intersection >= ``percent`` * union of their sets of runs of
    ``width`` words. ``component_id`` is the smallest ``doc_id`` that links reach, itself included.
    ``is_first`` marks one row of each component, so filtering by it removes near duplicates. A null
    text or one without words has an empty set, links with nothing and is always first. Rows that
    repeat a ``doc_id`` are documents of their own. An id is null only if its component has none.
    """
    spark = docs.sparkSession
    ship_library(spark)
    described = materialize(_describe(docs, width, percent), "ngram-rows")
    sets = described.filter("n > 0").groupBy("set_id", "n", "size_class", "sketch").agg(F.min(F.struct("k1", "k2")).alias("row"))
    groups = connected_components(_group_links(docs, sets.drop("row"), width, percent), "ngram-groups")
    chosen = sets.drop("sketch").join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("group_id")), "set_id").select("*", "row.*").drop("row")
    # Blocks are sent texts, which compress well, rather than hashes of n-grams, which do not.
    texts = docs.select("text", *_row_keys()).join(_deal(chosen, BLOCK_DOCS, BLOCK_NGRAMS), ["k1", "k2"])
    dealt = texts.select("group_id", "set_id", "text", F.inline(_meetings()))
    links = dealt.groupBy("group_id", "c1", "c2", "b1", "b2").applyInArrow(lambda table: _multiply(table, width, percent), "a bigint, b bigint")
    linked = connected_components(materialize(links, "ngram-links"), "ngram-components")

    rooted = described.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("component", "set_id")).drop("component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "k1", "k2")).alias("first")
    firsts = rooted.filter("n > 0").groupBy("root").agg(first)
    named = rooted.join(firsts, "root", "left").select(
        "k1", "k2", "n",
        F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component"),
        F.coalesce((F.col("first.k1") == F.col("k1")) & (F.col("first.k2") == F.col("k2")) & (F.col("n") > 0), F.lit(False)).alias("leads"),
    ).dropDuplicates(["k1", "k2"])

    k1, k2, n, component, leads, copy = free_names(docs, "k1", "k2", "n", "component", "leads", "copy")
    keyed = docs.withColumns({k1: F.xxhash64("text"), k2: F.xxhash64("doc_id", F.lit("row"), "text")})
    joined = keyed.join(named.toDF(k1, k2, n, component, leads), [k1, k2])
    numbered = joined.withColumn(copy, F.row_number().over(Window.partitionBy(k1, k2).orderBy(k1)))
    own = other_columns(docs, "n_shingles", "component_id", "is_first")
    is_first = (F.col(n) == 0) | (F.col(leads) & (F.col(copy) == 1))
    return numbered.select(*own, F.col(n).alias("n_shingles"), F.col(component).alias("component_id"), is_first.alias("is_first"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    linked = link_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), width=4, percent=85)
    return linked.select("doc_id", "n_shingles", "component_id")
