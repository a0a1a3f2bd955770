"""Periodic runs against a search that compares every word with every later one. All texts are made up."""

import random

import numpy as np

from scorecast.llm import periodic_runs


def every_run(words, least=12):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - lag:
            start = i
            while i < len(words) - lag and words[i] == words[i + lag]:
                i += 1
            length = i - start + lag
            if i > start and length >= max(least, 2 * lag):
                found.setdefault((start, length), lag)
            i += 1
    return sorted((start, lag, length) for (start, length), lag in found.items())


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def test_all_runs_are_found():
    rng = random.Random(5)
    cases = [[], [1], [7] * 400, [1, 2] * 200 + [1] + [2, 1] * 90, fibonacci(500)]
    for k in range(300):
        words = [rng.randrange(4) for _ in range(rng.randrange(30))]
        while len(words) < 250:
            words += [rng.randrange(2 + k % 5) for _ in range(rng.randrange(1, 70))] * rng.randrange(1, 5)
        cases.append(words)
    for words in cases:
        for least in (2, 12):
            if words:
                got = periodic_runs.find_runs(np.array(words), least)
                assert [(s, p, n) for s, n, p in got.T.tolist()] == every_run(words, least)


def test_documents_are_collapsed(spark):
    phrase = "Read this now and tell all of your friends about it please "  # 12 words
    texts = {
        1: "start " + phrase * 3 + "end", 2: None, 3: "", 4: " \n\t ", 5: "a b " * 5, 6: "a b " * 6 + "  c", 7: "Word word " * 6,
        8: "x" * 30_000, 9: phrase * 2_000, 10: "one two three",
    }
    rows = [(k, t, "clash", 1) for k, t in texts.items()] + [(1, texts[1], "clash", 1), (None, "a " * 12, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n int").repartition(3)
    marked = periodic_runs.mark_runs(docs)
    assert marked.columns == ["doc_id", "text", "n", "runs", "collapsed"] and marked.count() == len(rows)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in marked.collect()}
    one = phrase.strip()
    assert got == {
        1: ([(1, 36, 12)], f"start {one} end"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([], "a b a b a b a b a b"), 6: ([(0, 12, 2)], "a b   c"),
        7: ([(0, 12, 2)], "Word word"), 8: ([], texts[8]), 9: ([(0, 24_000, 12)], one), 10: ([], texts[10]), None: ([(0, 12, 1)], "a"),
    }
    assert periodic_runs.mark_runs(docs.limit(0)).count() == periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 13 + "b c " * 8 + "d"), (2, "a " * 12 + "b " * 12), (3, "none")], "doc_id long, text string")
    got = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.run_digests(docs).collect()}
    assert got == {1: (2, 13, 16, 2, 8000), 2: (2, 0, 12, 1, 12_000), 3: (0, None, None, None, None)}
