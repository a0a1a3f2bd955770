"""Distances between sources against SQL that compares every source with every term."""

import os

from scorecast.llm import source_divergence
from tests.helpers import compare


def test_sources_match_sql(spark, data_root, sf001):
    for folder in (sf001, os.path.join(data_root, "odd")):
        ok, message = compare(source_divergence.document_sources(spark, folder), folder, source_divergence.DOCUMENT_SOURCES_SQL)
        assert ok, message


def test_small_tables_match_sql(spark, scratch):
    # Made-up texts. "rare" is in two documents only; source d has no terms at all; language x keeps none.
    rows = [
        ("tea Tea cake", "en", "a"), ("tea Tea cake", "en", "a"), ("tea Tea cake", "en", "b"), ("cake, rare über-cake", "en", "b"), ("rare TEA", None, "a"), ("tea", "", "a"), ("tea tea", "", None),
        ("über éclair", "en", "c"), ("über_tea5cake", "en", "c"), (None, "en", "d"), ("", "en", "d"), ("12 $", "en", None), ("only once", "x", "a"), ("here", "x", "b"), (None, None, None), ("x" * 50_000, "en", "a"),
    ] + [("long " * 20_000 + "tea", "en", "b")] * 2
    spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n int, term string").repartition(3).coalesce(1).write.parquet(f"{scratch}/spark")
    part = next(f for f in os.listdir(f"{scratch}/spark") if f.endswith(".parquet"))
    os.symlink(f"{scratch}/spark/{part}", f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    ok, message = compare(source_divergence.compare_sources(docs), scratch, source_divergence.DOCUMENT_SOURCES_SQL)
    assert ok, message
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0
    top = source_divergence.compare_sources(docs, top_terms=1).filter("part = 'term'")
    assert {r["rank"] for r in top.collect()} == {1}
