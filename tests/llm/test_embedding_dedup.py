import numpy as np

from scorecast.llm import embedding_dedup


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    base = rng.standard_normal((20, 32))
    vectors = base[rng.integers(0, 20, 120)] + rng.standard_normal((120, 32)) * 0.25
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [(200, None, 0), (201, [0.0] * 32, 0), (202, [float("nan")] * 32, 0), (203, [None] * 32, 0), (204, rows[0][1], None), (205, [], 1), (206, [1.0, 2.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), block_rows=16).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 3 == np.arange(120) % 3)
    root = np.arange(120)
    for _ in range(120):
        root = np.array([root[linked[i]].min() for i in range(120)])
    assert linked.sum() > 200
    for i in range(120):
        assert got[i] == (linked[i].sum() - 1, root[i], root[i] == i)
    for i, *_ in odd:
        assert got[i] == (0, i, True)
