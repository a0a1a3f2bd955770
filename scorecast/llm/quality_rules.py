"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Measures are length, symbol, stop-word and line ratios of a text. A rule names a measure and the
range it must lie in; adding a rule is adding a line to the table. No user function runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.columns import SPACE_PATTERN, SPACES, free_names, let, lower_ascii, other_columns
from scorecast.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish and Polish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be at by this are from or an "
    "der die das und ist von mit ein eine den des im zu auf für nicht auch sich als dem "
    "le la les et des un une est que en du qui dans pour par sur pas au plus ce "
    "el los las y es por con para se del lo no su al como más o una "
    "il di che è non per sono della si "
    "não os uma com do da em um "
    "het van een dat niet met op te "
    "och att som det är på inte den "
    "i w z na nie się jest do że"
).split()
LATIN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8

#: (measure, least, most); null leaves that side open.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.3),
    ("stop_words_per_word", 0.02, None),  # null, so never broken, in a text mostly of other letters than Latin ones
    ("dup_lines_per_line", None, 0.5),
)


def repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in runs of ``width`` words found twice or more in the text.

    Runs are compared by hash. Only a text that repeats a run gets its runs sorted; neighbours of
    equal hash give the starts, and overlapping runs count their words once.
    """
    n_runs = F.size(words) - (width - 1)
    hashes = F.transform(F.sequence(F.lit(0), n_runs - 1), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def covered(runs: Column) -> Column:
        by_hash = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                return F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"])

            def add(so_far: Column, i: Column) -> Column:
                return F.struct(i.alias("last"), (so_far["n"] + F.least(F.lit(width), i - so_far["last"])).alias("n"))

            starts = F.array_sort(F.transform(F.filter(s, same), lambda x: x["i"]))
            begin = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
            return F.aggregate(starts, begin, add, lambda end: end["n"])

        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), let(by_hash, count)).otherwise(0)

    return F.when(n_runs > 1, let(hashes, covered)).otherwise(0)


def judge_quality(docs: DataFrame, rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``failed_rules`` and ``kept``.

    Measures replace columns of their names. ``base_failed``: under 20 words, or over 30% of the
    words in repeated runs. ``kept`` means that neither this nor any rule failed. A null or empty
    text has no words and fails.
    """
    words, lines = free_names(docs, "words", "worded_lines")
    text = F.coalesce("text", F.lit(""))
    added = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.translate(text, SPACES, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(F.col(words)),
        "n_stop_words": F.size(F.filter(words, lambda w: lower_ascii(w).isin(STOP_WORDS))),
        "n_worded_lines": F.size(lines),
        "n_latin": F.char_length(text) - F.char_length(F.translate(text, LATIN, "")),
    }
    own = other_columns(docs, *added, "base_failed", "failed_rules", "kept")
    split = docs.select(
        *other_columns(docs),
        F.array_remove(F.split(text, SPACE_PATTERN), "").alias(words),
        F.filter(F.split(text, "\n"), lambda x: F.char_length(F.btrim(x, F.lit(SPACES))) > 0).alias(lines),
    )
    measured = split.select(*own, *[c.cast("bigint").alias(name) for name, c in added.items()])

    def per(a: str, b: str) -> Column:
        return F.col(a) / F.greatest(F.col(b), F.lit(1))

    measures = {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_words_per_word": F.when(2 * F.col("n_latin") >= F.col("word_chars"), per("n_stop_words", "n_words")),
        "dup_lines_per_line": per("n_dup_lines", "n_worded_lines"),
        **{name: F.col(name) for name in added},
    }
    failures = []
    for name, least, most in rules:
        if least is not None:
            failures.append(F.when(measures[name] < least, F.lit(name)))
        if most is not None:
            failures.append(F.when(measures[name] > most, F.lit(name)))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol and repetition counts of each document and whether it is worth keeping."""
    judged = judge_quality(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
