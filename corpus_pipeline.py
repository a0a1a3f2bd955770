"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecast.llm import byte_bpe, line_dedup, mixing, ngram_join, toxicity
from scorecast.llm.columns import other_columns
from scorecast.session import materialize
from scorecast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score as toxic, by a lexicon learned from the labelled ones."""
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return toxicity.score_toxicity(docs, model).filter(f"toxicity < {toxicity.THRESHOLD}").select(*other_columns(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that ten or more documents share. Documents stay, with ``n_chars`` as it was."""
    return line_dedup.drop_repeated_lines(docs).select(*other_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its runs of five words."""
    return ngram_join.link_documents(docs).filter("is_first").select(*other_columns(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents so that sources reach their target sizes; a document may come up to three times."""
    return mixing.repeat_rows(mixing.mix_sources(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text and whether they decode to the same bytes."""
    return byte_bpe.encode_texts(docs, byte_bpe.load_tokenizer(), decode=True).selectExpr("doc_id", "source", "lang", "token_ids", "decoded = cast(coalesce(text, '') AS binary) AS round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's rows are written before the next one reads them."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
