"""Toxicity by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits put in place of letters make no
difference. One Aho-Corasick automaton then finds all lexicon entries and all harmless phrases in
a single pass. An entry matches at the start of a word, which covers its endings; one that lies in
a harmless phrase does not count. The weights found are set against the text's length, and a
logistic curve turns both into a score.

Entries, weights and curve are learned from a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.columns import free_names
from scorecast.llm.labelled import held_out, sample_share
from scorecast.session import ship_library
from scorecast.sources.tables import read_table

MAX_TRAINING_DOCS = 20_000
SHORTEST, LONGEST = 3, 12
#: An entry needs this many toxic documents, and this log ratio of its rates in toxic and other ones.
#: With fewer documents, chance entries hide the telling ones.
LEAST_DOCS, LEAST_WEIGHT = 5, 2.0
THRESHOLD = 0.7

#: Phrases in which a word of abuse is harmless.
HARMLESS = ("trash can", "trash bin", "trash bag", "idiot proof", "clown fish", "pond scum", "soap scum", "sore loser")

#: Cyrillic and Greek letters that look like Latin ones, and digits used for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "l": "i",
}
_FOLD = str.maketrans(LOOK_ALIKES)
_SIGNS = str.maketrans({"$": "s", "@": "a", "!": "i", "|": "i"})
_SIGN = re.compile(r"[$@!|](?=[^\W_])")
_WORD = re.compile(r"[^\W_]+")
#: Combining accents, soft hyphens and characters without width.
_UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff]")


def fold(text: str) -> list[str]:
    """The words of a text in lower case with look-alikes replaced.

    The letter l and the digit 1 both become i. Signs such as $ count as letters before a letter.
    Accents and invisible characters go, and wide or styled letters become plain ones.
    """
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    text = text.lower()
    if _SIGN.search(text):
        text = _SIGN.sub(lambda m: m[0].translate(_SIGNS), text)
    return _WORD.findall(text.translate(_FOLD))


class ToxicityModel:
    """Lexicon entries with weights, harmless phrases, and the curve (bias, amount, density)."""

    def __init__(self, entries: dict[str, float], curve: Sequence[float], harmless: Iterable[str] = HARMLESS):
        self.entries, self.curve, self.harmless = entries, tuple(curve), tuple(harmless)
        self._automaton = None

    def __reduce__(self):
        return ToxicityModel, (self.entries, self.curve, self.harmless)

    def automaton(self) -> ahocorasick.Automaton | None:
        if self._automaton is None and self.entries:
            found = ahocorasick.Automaton()
            for entry, weight in self.entries.items():
                found.add_word(f" {entry}", (len(entry), weight))
            for phrase in self.harmless:
                words = " ".join(fold(phrase))
                found.add_word(f" {words} ", (len(words), None))
            found.make_automaton()
            self._automaton = found
        return self._automaton

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Total weight of the words that match, and that weight per 100 words, both on a log scale."""
        words = fold(text or "")
        if not words or self.automaton() is None:
            return 0.0, 0.0
        best: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton().iter(f" {' '.join(words)} "):
            if weight is None:
                harmless.append((end - length, end))
            else:
                start = end - length + 1
                best[start] = max(weight, best.get(start, 0.0))
        for a, b in harmless:
            for start in range(a, b):
                best.pop(start, None)
        total = sum(best.values())
        return math.log1p(total), math.log1p(100.0 * total / (len(words) + 20.0))

    def score(self, text: str | None) -> float:
        amount, density = self.evidence(text)
        bias, a, d = self.curve
        return 1.0 / (1.0 + math.exp(-min(30.0, max(-30.0, bias + a * amount + d * density))))


def choose_entries(weights: dict[str, float]) -> dict[str, float]:
    """Leaves out an entry if a shorter beginning of it is about as telling, since that finds it too."""
    return {e: w for e, w in weights.items() if not any(weights.get(e[:k], -1.0) >= w - 0.1 for k in range(SHORTEST, len(e)))}


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> tuple[float, float, float]:
    """Logistic regression with a small ridge penalty, by Newton steps."""
    x, y = np.column_stack([np.ones(len(evidence)), evidence]), toxic.astype(float)
    beta = np.zeros(3)
    penalty = np.diag([1e-3, 0.1, 0.1])
    for _ in range(rounds):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, harmless: Iterable[str] = HARMLESS) -> ToxicityModel:
    """Fit on the texts that ``labels`` marks (``toxic`` 0 or 1), at most about ``max_docs`` of them.

    Words inside the phrases of ``harmless`` do not count.

    Without a toxic or without another document the lexicon is empty and every score is 0.
    """
    spark = docs.sparkSession
    ship_library(spark)
    marked = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample_share(marked, max_docs)
    # The sample's labels are few, so they go to the texts; no text is shuffled.
    sample = docs.filter("text IS NOT NULL").filter(chosen).select("doc_id", "text").join(F.broadcast(marked.filter(chosen)), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((w[:k], toxic) for w, k in {(w[:LONGEST], k) for w in set(fold(text)) for k in range(SHORTEST, min(LONGEST, len(w)) + 1)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())],
                names=["entry", "toxic", "n"],
            )

    by_label = [F.coalesce(F.sum(F.when(F.col("toxic") == k, F.col("n"))), F.lit(0)).alias(name) for k, name in ((1, "toxic"), (0, "other"))]
    counted = sample.mapInArrow(count, "entry string, toxic int, n bigint").groupBy("entry").agg(*by_label)
    totals = sample.groupBy().agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).first()
    if not totals.toxic or not totals.other:
        return ToxicityModel({}, (-30.0, 0.0, 0.0))
    # Smoothed log ratio of the rates in toxic and other documents.
    weight = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1.0)) - F.log((F.col("other") + 0.5) / (totals.other + 1.0))
    telling = counted.withColumn("weight", weight).filter((F.col("toxic") >= LEAST_DOCS) & (F.col("weight") >= LEAST_WEIGHT))
    # The bounded sample bounds the entries too.
    lexicon = ToxicityModel(choose_entries({r.entry: r.weight for r in telling.collect()}), (0.0, 0.0, 0.0), tuple(harmless))
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("amount double, density double")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(shared.value.evidence, texts)), columns=["amount", "density"], dtype=float)

    found = sample.select("toxic", weigh("text").alias("e")).select("toxic", "e.amount", "e.density").groupBy("toxic", "amount", "density").count()
    rows = [r for r in found.collect() for _ in range(r["count"])]
    curve = fit_curve(np.array([[r.amount, r.density] for r in rows]), np.array([r.toxic for r in rows]))
    return ToxicityModel(lexicon.entries, curve, lexicon.harmless)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), replacing such a column. A null text scores as an empty one."""
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(shared.value.score, texts)), dtype=float)

    [scored] = free_names(docs.drop("toxicity"), "toxicity")
    return docs.drop("toxicity").withColumn(scored, score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    out = held_out(F.col("doc_id"), 3, 1)
    scored = score_toxicity(docs, learn_toxicity(docs.filter(~out), labels.filter(~out)))
    return scored.select("doc_id", out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
