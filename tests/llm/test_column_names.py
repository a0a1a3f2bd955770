"""Tables with columns named like an operator's own, or with dots in their names."""

import pytest

from scorecast.llm import embedding_dedup, language_id, mixing, quality_rules, url_rules

NAMES = ["meta.url", "at_source", "at_class", "at_cell", "choice", "rank", "first", "words", "guess", "node", "n", "judged", "a`b"]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(k, f"the words of text {k}", f"s{k % 3}", "http://a.org/x", [1.0, float(k)], 1, "en", *["kept"] * len(NAMES)) for k in range(12)]
    names = ["doc_id", "text", "source", "url", "embedding", "label", "lang", *NAMES]
    return spark.createDataFrame(data, names).selectExpr("doc_id AS vec_id", "*")


@pytest.mark.parametrize(
    "operator",
    [
        mixing.mix_sources, quality_rules.judge_quality, url_rules.filter_urls, embedding_dedup.link_embeddings,
        lambda docs: language_id.identify_languages(docs, language_id.LanguageModel.fit([("en", "the", 2)])),
    ],
)
def test_other_columns_pass_through(rows, operator):
    got = operator(rows)
    assert set(rows.columns) <= set(got.columns) and len(set(got.columns)) == len(got.columns)
    found = got.collect()
    assert len(found) == 12 and all(r[name] == "kept" for r in found for name in NAMES)


def test_mix_repeats_rows_with_all_their_columns(rows):
    mixed = mixing.mix_sources(rows)
    assert mixing.repeat_rows(mixed, rows.columns).columns == rows.columns


def test_targets_and_copies_of_a_mix(spark):
    # Sources of 300, 60 and 90 words weigh 1, 2 and 3. The loop shares all words and closes those at their limit.
    docs = spark.createDataFrame([(k, "w " * 3, "a" if k < 100 else "b" if k < 120 else None) for k in range(150)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    targets, sizes, open_, left = {}, {"a": 300, "b": 60, None: 90}, {"a": 1, "b": 2, None: 3}, 450.0
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if share * w > 3 * sizes[s]]
        for s in full or list(open_):
            targets[s] = 3.0 * sizes[s] if full else share * open_[s]
            left -= targets[s] if full else 0
        open_ = {s: w for s, w in open_.items() if s not in targets}
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 3
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
