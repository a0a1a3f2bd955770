import random

from scorecast.llm.components import connected_components


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(300 + i, 299) for i in range(40)]
    loose = [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(45)]
    edges = path + star + loose + [(7, 7), (9, 8), (8, 9), (9, 8), (-5, 9)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for a, b in edges * 100:
        if a != b:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(root) and {r.node: r.component for r in found} == root


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
