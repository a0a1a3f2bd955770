"""Which documents the n-gram join compares in full. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from scorecast.llm import ngram_join
from scorecast.llm.words import shingle_sets


def sets_of(texts, width=5):
    return [s for _, s in shingle_sets(pa.array(texts), width)]


def test_a_shared_passage_connects_no_unrelated_documents(spark):
    rng = random.Random(2)
    passage = " ".join(f"p{k}" for k in range(80))
    texts = [f"{' '.join(rng.choices([f'w{k}' for k in range(5_000)], k=100))} {passage}" for _ in range(1_500)]
    copies = [f"{t} end" for t in texts[:40]]
    docs = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    described = ngram_join._describe(docs, 5, 80)
    sets = described.select("set_id", "n", "size_class", "sketch")
    compared = ngram_join._group_links(docs, sets, 5, 80)
    assert 40 <= compared.count() <= 60
    linked = ngram_join.link_documents(docs)
    assert {(r.doc_id, r.component_id) for r in linked.filter("doc_id <> component_id").collect()} == {(1_500 + k, k) for k in range(40)}
    assert linked.agg(F.count_if("is_first")).first()[0] == 1_500


def test_linked_sets_share_a_part_and_have_close_sketches():
    rng = np.random.default_rng(4)
    for percent in (50, 80, 85, 100):
        bounds = ngram_join.SizeBounds(percent)
        for n in (1, 2, 7, 30, 150, 400, 3_000, 12_000):
            for _ in range(30):
                differ = (100 - percent) * n // (100 + percent)  # on each side, so that the two just link
                words = np.unique(rng.integers(0, 1 << 63, 2 * n + 50, dtype=np.uint64) * np.uint64(2))
                rng.shuffle(words)
                a, b = np.sort(words[:n]), np.sort(np.concatenate([words[differ:n], words[n : n + differ]]))
                overlap = n - differ
                assert bounds.linked(np.array(overlap), np.array(n), np.array(n))
                assert np.intersect1d(ngram_join.part_hashes(a, bounds), ngram_join.part_hashes(b, bounds)).size
                sketches = np.stack([np.frombuffer(ngram_join.sketch(x), dtype=np.uint8) for x in (a, b)])
                assert ngram_join._may_link(np.array([n, n]), sketches, np.array([0]), np.array([1]), percent).all()


def test_rows_of_a_value_stay_together_across_batches():
    keys = np.repeat([1, 2, 3, 5, 9], [3, 1, 40, 2, 5])
    for size in (1, 4, 7, 60):
        batches = [pa.record_batch({"k": keys[a : a + size]}) for a in range(0, len(keys), size)]
        for most in (10, 100):
            tables = [(t["k"].to_pylist(), large) for t, large in ngram_join._whole_groups(iter(batches), "k", most)]
            assert sum((t for t, _ in tables), []) == keys.tolist()
            assert all(set(t) == {3} for t, large in tables if large) and any(large for _, large in tables) == (most == 10 and size < 40)
            whole = [set(t) for t, large in tables if not large]
            assert sum(map(len, whole)) == len(set().union(*whole))


def test_all_close_sets_of_a_group_are_connected():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(4_000)]
    base = [rng.choices(words, k=120) for _ in range(4)]
    texts = [" ".join([*base[k % 4][: 110 + k % 9], f"x{k}"]) for k in range(60)]
    sets = sets_of(texts)
    for groups in (np.zeros(60, np.int64), np.arange(60) // 8):
        table = pa.table({"at": groups, "n": [len(s) for s in sets], "sketch": [ngram_join.sketch(s) for s in sets]})
        i, j = ngram_join._close_sets(table, 80)
        assert all(a % 4 == b % 4 and groups[a] == groups[b] for a, b in zip(i.tolist(), j.tolist()))
        root = list(range(60))
        for a, b in zip(i.tolist(), j.tolist()):
            root = [root[a] if r == root[b] else r for r in root]
        assert len(set(root)) == len({(g, k % 4) for k, g in enumerate(groups.tolist())})
