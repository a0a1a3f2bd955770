"""Language identification by known words first and character n-grams for the rest.

A word seen in training scores by its log frequency in each language. An unseen word falls back to
its character n-grams: the longest length of which any n-gram is known, down to single letters.
The model is fitted on a bounded sample of each language's documents and sent to the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecast.llm.columns import free_names, other_columns
from scorecast.llm.labelled import held_out, sample_each
from scorecast.session import ship_library
from scorecast.sources.tables import read_table

UNKNOWN = "und"
#: Most labelled documents of each language to learn from, and most words and n-grams to remember.
#: The languages have equal parts of the latter; what one leaves over goes to the others.
MAX_TRAINING_DOCS = 20_000
MAX_TERMS = 300_000
#: Parts in which a language's terms are ranked, so that no task ranks all of them.
_RANKED_PARTS = 64
LONGEST_GRAM = 4
#: Unseen words whose scores a task remembers.
_REMEMBERED = 200_000
_WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with marked ends, tagged by a tab so as to differ from words."""
    marked = f"<{word}>"
    return [f"\t{marked[i : i + n]}" for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies by language of words and n-grams; a row of scores for each."""

    def __init__(self, languages: list[str], terms: dict[str, int], scores: np.ndarray):
        self.languages, self.terms, self.scores = languages, terms, scores
        self._unseen: dict[str, np.ndarray] = {}

    def __reduce__(self):
        return LanguageModel, (self.languages, self.terms, self.scores)

    @classmethod
    def fit(cls, counts: list[tuple[str, str, int]]) -> LanguageModel:
        """From (language, term, count). Each kind of term (words, n-grams of a length) has add-half smoothing."""
        languages = sorted({lang for lang, _, _ in counts})
        terms = {t: i for i, t in enumerate(sorted({t for _, t, _ in counts}))}
        table = np.full((len(terms), len(languages)), 0.5)
        at = {lang: i for i, lang in enumerate(languages)}
        for lang, term, n in counts:
            table[terms[term], at[lang]] += n
        kind = np.array([len(t) if t[0] == "\t" and len(t) <= LONGEST_GRAM + 1 else 0 for t in terms], dtype=int)
        for k in np.unique(kind):
            table[kind == k] /= table[kind == k].sum(axis=0)
        return cls(languages, terms, np.log(table))

    def unseen(self, word: str) -> np.ndarray:
        """Mean n-gram scores at the longest length that knows any; level if none does."""
        found = self._unseen.get(word)
        if found is None:
            found = np.zeros(len(self.languages))
            for n in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
                if rows := [r for g in grams(word, n) if (r := self.terms.get(g)) is not None]:
                    found = self.scores[rows].mean(axis=0)
                    break
            if len(self._unseen) >= _REMEMBERED:
                self._unseen.clear()
            self._unseen[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = _WORD.findall(text.lower())
        rows = list(map(self.terms.get, words))
        known = [r for r in rows if r is not None]
        total = self.scores[known].sum(axis=0) if known else np.zeros(len(self.languages))
        if len(known) < len(rows):
            for word, row in zip(words, rows):
                if row is None:
                    total = total + self.unseen(word)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def learn_languages(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_terms: int = MAX_TERMS) -> LanguageModel:
    """Fit on ``text`` and non-null ``lang`` of at most about ``max_docs`` rows of each language, chosen by hash."""
    ship_library(docs.sparkSession)
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_each(labelled, "lang", max_docs).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.update((lang, w) for w in _WORD.findall(text.lower()))
            terms = Counter(words)
            for (lang, word), n in words.items():
                for k in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, k):
                        terms[lang, gram] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in terms], pa.string()), pa.array([k[1] for k in terms], pa.string()), pa.array(list(terms.values()), pa.int64())],
                names=["lang", "term", "n"],
            )

    counted = sample.mapInArrow(count, "lang string, term string, n bigint").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    part = F.pmod(F.xxhash64("term"), F.lit(_RANKED_PARTS))
    rank = F.row_number().over(Window.partitionBy("lang", part).orderBy(F.col("n").desc(), "term"))
    common = counted.filter("n >= 2").withColumn("rank", rank).withColumn("part", part).orderBy("rank", "part", "lang").limit(max_terms)
    return LanguageModel.fit([(r.lang, r.term, r.n) for r in common.collect()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), replacing such columns.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    has no language. Equal scores go to the language first in order.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = list(map(shared.value.predict, texts))
        return pd.DataFrame({"lang_pred": [f[0] for f in found], "lang_score": [f[1] for f in found]})

    [guess] = free_names(docs, "guess")
    own = other_columns(docs, "lang_pred", "lang_score")
    return docs.withColumn(guess, predict("text")).select(*own, f"{guess}.lang_pred", f"{guess}.lang_score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    out = held_out(F.col("doc_id"), 4, 2)
    model = learn_languages(docs.filter(~out))
    predicted = identify_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
