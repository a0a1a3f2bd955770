"""Each stage of the corpus pipeline on small made-up documents: what goes, what stays, and odd rows."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long, `meta.url` string"


def words(seed, n=60):
    return " ".join(f"w{seed}x{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Twelve texts under one shared banner, three copies of another text (one of them changed at its end), null and empty texts, a repeated row."""
    texts = [f"Subscribe to our letter\n{words(i)}" for i in range(12)] + [words(50), words(50), words(50) + " end", None, "", None]
    rows = [(i, ["a", "b", None][i % 3], "en", t, len(t or ""), "u") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_shared_lines_go_and_documents_stay(spark, docs):
    out = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert out.columns == docs.columns
    got = out.collect()
    assert len(got) == 19
    assert {r.doc_id: r.text or "" for r in got} == {i: words(i) for i in range(12)} | {12: words(50), 13: words(50), 14: words(50) + " end", 15: "", 16: "", 17: ""}


def test_one_document_of_each_group_stays(spark, docs):
    out = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} == set(range(18)) - {13, 14}


def test_mixing_repeats_whole_rows_three_times_at_most(spark, docs):
    out = corpus_pipeline.mix(spark, docs.dropDuplicates(["doc_id"]), "")
    assert out.columns == docs.columns
    known = {tuple(r) for r in docs.collect()}
    got = [tuple(r) for r in out.collect()]
    assert got and set(got) <= known and max(map(got.count, got)) <= 3


def test_toxic_documents_go_and_clean_ones_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sf001).select("doc_id").collect()}
    # Documents without a label may be either.
    labels = spark.read.parquet(f"{sf001}/labels.parquet").collect()
    toxic, clean = ({r.doc_id for r in labels if r.toxic == kind} for kind in (1, 0))
    assert len(toxic - kept) >= 0.8 * len(toxic) > 0
    assert len(clean & kept) >= 0.98 * len(clean) > 0


def test_stages_do_not_fail_on_an_empty_table(spark, docs):
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        assert stage(spark, docs.limit(0), "").collect() == []
