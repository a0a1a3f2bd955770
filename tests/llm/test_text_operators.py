"""Text operators against plain Python on small, made-up rows, odd ones included."""

import base64
import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from scorecast.llm import byte_bpe, language_id, license_notices, license_scan, line_dedup, mixing, ngram_join, quality_rules, toxicity, url_rules
from tests.helpers import compare

SCHEMA = "doc_id long, text string, source string, lang string, hash string, n string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n", "\n\n", "a", "Ünï ©ode \u2028 x", "word " * 3000, "x" * 20_000, "#*$ %&|\t<>"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    rows, base = [], [rng.choices(words, k=60) for _ in range(12)]
    for i in range(120):
        text = list(base[i % 12])
        for _ in range(rng.randrange(5)):
            text[rng.randrange(60)] = rng.choice(words)
        rows.append((i, " ".join(text[:30]) + "\n" + " Shared Line\t\n" * (i % 3 == 0) + " ".join(text[30:]), f"s{i % 4}", "en", "h", "n"))
    rows += [(1000 + i, t, None, None, None, None) for i, t in enumerate(ODD)]
    rows += [(5, rows[5][1], "s1", "en", "h", "n"), (None, "no id", "s1", None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def ids_and_texts(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_repeated_lines_match_sql(spark, sf001):
    ok, message = compare(line_dedup.repeated_lines(spark, sf001), sf001, line_dedup.REPEATED_LINES_SQL)
    assert ok, message


def test_lines_are_dropped_and_the_rest_kept_in_order(docs):
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"] and got.count() == docs.count()
    for r in got.filter("doc_id < 120").collect():
        assert "Shared Line" not in r.text and r.text.count("\n") == 1 and r.n_dropped == (r.doc_id % 3 == 0)
    assert got.filter("text IS NULL").count() == 2


def test_mix_meets_targets(spark, docs):
    got = mixing.mix_sources(docs)
    again = mixing.mix_sources(docs.repartition(3))
    key = lambda df: sorted(map(str, df.select("doc_id", "size", "copies").collect()))
    assert key(got) == key(again)
    rows = got.groupBy("source").agg(F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    for r in rows:
        assert r.target <= 3 * r.size and r.most <= 3
    assert abs(sum(r.target for r in rows) - sum(r.size for r in rows)) < 1e-3
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.repeat_rows(got, docs.columns).count() == got.agg(F.sum("copies")).first()[0]


def test_components_match_brute_force(docs):
    for width, percent in ((4, 85), (5, 80), (2, 50)):
        rows = ids_and_texts(docs)
        sets = []
        for _, text in rows:
            words = WORD.findall((text or "").lower())
            sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
        root = list(range(len(rows)))
        for i, j in itertools.combinations(range(len(rows)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
        least = {r: min((d for (d, _), q in zip(rows, root) if q == r and d is not None), default=None) for r in root}
        expected = sorted(str((d, len(s), least[r])) for (d, _), s, r in zip(rows, sets, root))
        got = ngram_join.link_documents(docs, width, percent)
        assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got.collect()) == expected
        assert got.filter("is_first").count() == len(set(root))
    assert ngram_join.link_documents(docs.limit(0)).count() == 0


def test_large_groups_are_multiplied_in_blocks(docs, monkeypatch):
    expected = sorted(map(str, ngram_join.link_documents(docs, 2, 60).select("doc_id", "component_id").collect()))
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 4)
    monkeypatch.setattr(ngram_join, "BLOCK_SKETCHES", 3)
    assert sorted(map(str, ngram_join.link_documents(docs, 2, 60).select("doc_id", "component_id").collect())) == expected


def test_quality_measures_match_brute_force(docs):
    got = quality_rules.judge_quality(docs)
    for r in got.collect():
        text = r.text or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        twice = {r for r, g in itertools.groupby(sorted(runs)) if len(list(g)) > 1}
        covered = {k + j for k, run in enumerate(runs) if run in twice for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert not (r.kept and r.base_failed)


def test_quality_keeps_plain_texts_of_any_language(spark):
    texts = {
        "ru": "Вчера вечером мы долго гуляли вдоль реки и говорили о том, как быстро прошло лето. Дома нас ждал горячий чай, свежий хлеб и старая собака, которая всегда радуется гостям.",
        "pl": "Wczoraj wieczorem poszliśmy na długi spacer nad rzekę i rozmawialiśmy o tym, jak szybko minęło lato. W domu czekała na nas gorąca herbata, świeży chleb oraz stary pies.",
        "junk": "xq zzt " + " ".join(f"kx{i}q" for i in range(40)),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()} == {"ru": True, "pl": True, "junk": False}


def test_byte_bpe_matches_the_public_library(docs):
    import tiktoken

    tokenizer = byte_bpe.load_tokenizer()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md")) as lines:
        pattern = re.search(r'PATTERN = r"""(.*)"""', lines.read())[1]
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    apart = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, tokenizer), tokenizer)
    for r in apart.collect() + byte_bpe.encode_texts(docs, tokenizer, decode=True).collect():
        assert r.token_ids == public.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    for n in (63, 64, 65, 66, 4097):
        text = "".join(random.Random(n).choices("abetinoß", k=n))
        assert tokenizer.encode(text) == public.encode_ordinary(text)


def test_url_rules(spark):
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"), "x://b.com#/de/": ("b.com", "", None, "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"), "http://my-casino.net/a": ("my-casino.net", "/a", None, "block"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(pages).collect()}
    assert got == urls
    assert url_rules.filter_urls(pages.limit(0)).count() == 0


def test_toxicity_folds_disguises_and_spares_phrases():
    model = toxicity.ToxicityModel({"".join(toxicity.fold(w)): 4.0 for w in ("idiot", "trash")}, (-3.0, 2.0, 0.5))
    assert model.score("what an idiot") == model.score("what an 1d10t") == model.score("what an іdiоt") > 0.5
    for disguised in ("ｉｄｉｏｔ", "ídïöt", "id\u200bi\u00adot", "𝐢𝐝𝐢𝐨𝐭"):
        assert model.score(f"what an {disguised}") == model.score("what an idiot")
    assert model.score("the trash can is full") == model.score("the tray cap is full") < 0.5
    assert 0.0 <= model.score(None) == model.score("") < 0.5


def test_rare_toxic_documents_still_teach_their_words(spark):
    # Made-up texts: "grobble" is in 12 of 20 toxic and in 14 of 1,980 other documents.
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('plain words here', if(id < 12 OR id BETWEEN 100 AND 113, ' grobble', '')) AS text")
    model = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 20) AS toxic"))
    assert model.evidence("a grobble")[0] > 0 == model.evidence("plain words")[0]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("share")).collect()
    assert {r.toxic: r.share > (0.85 if r.toxic else 0.99) for r in right} == {0: True, 1: True}


def test_languages_on_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.filter("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_rare_languages_are_learned(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id % 400 = 0, 'fi', 'en') AS lang", "if(id % 400 = 0, 'hyvää yötä', concat('good night ', chr(97 + id % 26), 'oat')) AS text")
    assert language_id.learn_languages(docs, max_docs=50).predict("hyvää yötä")[0] == "fi"
    assert language_id.learn_languages(docs, max_terms=60).predict("hyvää yötä")[0] == "fi"


def test_language_of_odd_texts(docs):
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, language_id.learn_languages(docs)).collect()}
    assert got[1000] == got[1001] == got[1009] == "und" and got[0] == "en"
    assert language_id.learn_languages(docs.limit(0)).predict("text") == ("und", 0.0)


def test_license_notices_are_found(spark):
    texts = {1: "one two three. Released under the MIT license!", 2: None, 3: "", 4: "Released under", 5: "It is licensed under the Apache License, version 2.0. " * 2, 6: "plain words " * 50}
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], "doc_id long, text string, license string")
    got = {(r.doc_id, r.license): (r.contained, r.first_word) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {(1, "MIT"): (1.0, 3), (5, "Apache-2.0"): (1.0, 2)}


def test_customary_notices_name_their_own_license(spark):
    texts = {
        "Licensed under the MIT License": {"MIT"},
        "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "This work is licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {"CC-BY-NC-4.0"},
        "under the GPL version 2 or under the GPL version 3, or under the MIT License": {"GPL-2.0", "GPL-3.0", "MIT"},
        " ".join(license_notices.NOTICES["BSD-2-Clause"]): {"BSD-2-Clause"},
        license_notices.NOTICES["BSD-3-Clause"][-2].replace("copyright holder nor", "University nor"): {"BSD-3-Clause"},
        "the public license of the city lies under the bridge": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {k: set() for k in range(len(texts))}
    for r in license_scan.scan_licenses(docs).collect():
        got[r.doc_id].add(r.license)
    assert got == dict(enumerate(texts.values()))


def test_short_notices_are_found_between_any_words(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat_ws(' ', 'a', 'b', if(id % 2 = 0, 'c', null), id, 'Released under the MIT License', id + 1, id + 2, id + 3) AS text")
    assert license_scan.scan_licenses(docs, {"MIT": "Released under the MIT License"}).count() == 3000


def test_digest_of_null_is_that_of_an_empty_text(spark):
    from scorecast.llm.columns import hex_sha256

    assert spark.range(1).select(hex_sha256(F.lit(None).cast("string"))).first()[0] == hashlib.sha256(b"").hexdigest()


def test_learning_toxicity_shuffles_no_texts(spark, monkeypatch):
    # Made-up documents.
    docs = spark.createDataFrame([(i, "you fool" if i % 2 else "a fine day") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    plans, collect = [], type(docs).collect

    def noted(self):
        plans.append(self._jdf.queryExecution().optimizedPlan().toString())
        return collect(self)

    monkeypatch.setattr(type(docs), "collect", noted)
    toxicity.learn_toxicity(docs, labels)
    joins = [line for plan in plans for line in plan.splitlines() if "Join Inner" in line]
    assert joins and all("rightHint=(strategy=broadcast)" in line for line in joins)
