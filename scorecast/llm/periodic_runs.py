"""Find passages that repeat themselves, word for word, with a fixed period.

A run is a stretch of words with a smallest period q (words q apart are the same), at least twice
as long as q, that cannot grow on either side. Periods below ``SHORT`` are found by comparing the
text with itself shifted by each lag. For longer ones, each scale Q covers periods from Q to 2Q:

1. Every window of Q/2 places keeps its minimizer, the place whose next Q/4 words hash lowest. Inside
   a run of period q, windows that lie q apart hold the same words, so their minimizers lie q apart.
2. Minimizers of every (Q/4)-th window are paired with equal minimizers Q to 2Q further on. A run is
   long enough to hold such a window and its repetition, so none is missed, and a text of n words
   gives at most about 4n pairs a scale, however repetitive it is.
3. Each pair is extended both ways. Hashes of 1, 2, 4, ... words let the extension double its steps.

Texts are worked on in blocks, all of a block at once; a word of its own parts one text from the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from scorecast.llm.arrow_words import number_words, plain_array, row_blocks, split_words
from scorecast.llm.columns import hex_sha256
from scorecast.llm.words import mix
from scorecast.session import ship_library

#: Periods from here on are found by minimizers. A power of two.
SHORT = 16
#: Text bytes of a block, which takes about 50 times as much memory.
_BLOCK = 1 << 20

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _shifted(words: np.ndarray, lag: int, least: int) -> np.ndarray:
    """Stretches of ``least`` words or more in which words ``lag`` apart are the same."""
    n = len(words)
    edges = np.concatenate([[-1], np.flatnonzero(words[lag:] != words[:-lag]), [n - lag]])
    length = np.diff(edges) - 1 + lag
    found = np.flatnonzero(length >= least)
    return np.stack([edges[found] + 1, length[found], np.full(len(found), lag)])


class _Names:
    """A hash for every stretch of 1, 2, 4, ... words: equal stretches, equal names."""

    def __init__(self, words: np.ndarray):
        self.levels = [mix(words.astype(np.uint64) + np.uint64(1))]

    def of(self, level: int) -> np.ndarray:
        while len(self.levels) <= level:
            half, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mix(half[:-step] * np.uint64(3) + half[step:]))
        return self.levels[level]

    def same_words(self, a: np.ndarray, b: np.ndarray, most: int, back: bool = False) -> np.ndarray:
        """How many words agree from places a and b (a < b) onward, or before them. None agree over more than ``most``."""
        reach = np.zeros(len(a), dtype=np.int64)
        for level in range(most.bit_length() - 1, -1, -1):
            step = 1 << level
            if step > len(self.levels[0]):
                continue
            names = self.of(level)
            i, j = (a - reach - step, b - reach - step) if back else (a + reach, b + reach)
            inside = (i >= 0) & (j < len(names))
            same = inside.copy()
            same[inside] = names[i[inside]] == names[j[inside]]
            reach += same * step
        return reach


def _minimizers(names: np.ndarray, window: int, bits: int) -> np.ndarray:
    """For every window of places, its lowest name and, in the last ``bits`` bits, the first place that has it."""
    least = (names >> np.uint64(bits) << np.uint64(bits)) | np.arange(len(names), dtype=np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return least


def _paired(least: np.ndarray, scale: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal minimizers ``scale`` to twice ``scale`` apart; the first one is that of a window at a multiple of scale / 4."""
    distinct = np.unique(least[np.concatenate([[True], least[1:] != least[:-1]])])
    first = np.unique(least[:: scale // 4])
    begin, end = np.searchsorted(distinct, first + np.uint64(scale)), np.searchsorted(distinct, first + np.uint64(2 * scale))
    count = end - begin
    at = np.arange(count.sum()) + np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    place = np.uint64((1 << bits) - 1)
    return np.repeat(first & place, count).astype(np.int64), (distinct[at] & place).astype(np.int64)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, in order; a multiple of a run's period gives the same stretch again."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.concatenate([[True], (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)])[: runs.shape[1]]
    return runs[:, new]


def _explained(a: np.ndarray, b: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """Whether a known run covers both places and its period divides their distance."""
    if not runs.shape[1]:
        return np.zeros(len(a), dtype=bool)
    end = runs[0] + runs[1]
    farthest = np.maximum.accumulate(np.where(end == np.maximum.accumulate(end), np.arange(len(end)), 0))
    k = np.searchsorted(runs[0], a, side="right") - 1
    run = farthest[np.maximum(k, 0)]
    return (k >= 0) & (b + width <= end[run]) & ((b - a) % runs[2][run] == 0)


def find_runs(words: np.ndarray, least: int = 12, longest: int | None = None) -> np.ndarray:
    """All runs of at least ``least`` words, as columns (start, length, period) by start, then period.

    ``words`` holds a whole number below 2 ** 63 for each word. No run is longer than ``longest``.
    """
    n = len(words)
    longest = n if longest is None else longest
    found = [_shifted(words, lag, max(least, 2 * lag)) for lag in range(1, min(SHORT, longest // 2 + 1))]
    runs = _smallest_periods(np.concatenate([np.empty((3, 0), dtype=np.int64), *found], axis=1))
    names, bits, scale = _Names(words), (4 * n).bit_length(), SHORT
    while 2 * scale <= longest:
        level = scale.bit_length() - 3
        starts = names.of(level)
        if len(starts) >= scale // 2:
            a, b = _paired(_minimizers(starts, scale // 2, bits), scale, bits)
            new = ~_explained(a, b, scale // 4, runs)
            a, b = a[new], b[new]
            before, after = names.same_words(a, b, longest, back=True), names.same_words(a, b, longest)
            grown = np.stack([a - before, before + after + b - a, b - a])
            runs = _smallest_periods(np.concatenate([runs, grown[:, grown[1] >= np.maximum(least, 2 * grown[2])]], axis=1))
        scale *= 2
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _describe(texts: pa.Array, least: int) -> pa.StructArray:
    """The runs of each text, and the text without the repetitions."""
    bounds, words = split_words(texts)
    numbers, distinct = number_words(words)
    n_texts, sizes = len(texts), np.diff(bounds)
    # One more word after each text, found nowhere else.
    parted = np.insert(numbers, bounds[1:], len(distinct) + np.arange(n_texts))
    starts = bounds[:-1] + np.arange(n_texts)
    start, length, period = find_runs(parted, least, int(sizes.max(initial=0)))
    owner = np.searchsorted(starts, start, side="right") - 1

    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start - owner + period, 1)
    np.add.at(change, start - owner + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept))), " ")

    items = pa.StructArray.from_arrays([pa.array(start - starts[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n_texts + 1)), pa.int32()), items)
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def mark_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, replacing such columns.

    ``runs`` lists every run of at least ``least`` words as (start, length, period), counted in words
    from 0, by start, then period. ``collapsed`` is the text with single spaces between its words and
    without any word that lies in a run after the run's first period. A null or empty text has no
    runs and an empty ``collapsed``. Other columns pass through, and so do repeated rows.
    """
    ship_library(docs.sparkSession)
    kept = docs.drop("runs", "collapsed")
    schema = StructType([*kept.schema.fields, StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_array(batch.column("text"))
            for first, last in row_blocks(texts, _BLOCK):
                found = _describe(texts.slice(first, last - first), least)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, *found.flatten()], [*rows.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(mark, schema)


def _longest() -> Column:
    """The longest run; of equal ones that which starts first, then that of the smallest period."""
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    return F.array_max(ranked)


def run_digests(docs: DataFrame) -> DataFrame:
    """How repetitive each document is: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    ``docs`` needs ``doc_id`` and ``text``. The columns of the longest run are null where there is none.
    """
    marked = mark_runs(docs.select("doc_id", "text")).drop("text").withColumn("longest", _longest())
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return marked.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("bigint").alias("exponent_milli"),
        hex_sha256(F.array_join(lines, "")).alias("runs_sha256"),
        hex_sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
