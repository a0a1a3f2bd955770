"""Packing tokenized documents. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecast.llm import packing

TEXTS = [
    None, "", " \n", "Don't PANIC: it's 42.", "foo<|endoftext|>bar", "x" * 9_000, "Ünï ©ode é   x́. ΑΣ İ ﬁ 日本語", "\x01 a\x01b \x00",
    "word, " * 3_000, "(a'sofa) 'll 's", "Ḱ.,é.,", *(" ".join(random.Random(k).choices(["red,", "Green", "blue;", "über", "7up"], k=40 * k)) for k in range(60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", 1.5) for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, offset string, turn double").repartition(4)


def test_tokens_match_the_public_library(docs):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    pieces = packing.cut_pieces(docs, packing.load_tokenizer(), 100)
    assert pieces.columns == ["doc_id", "offset", "turn", "piece", "start", "length", "tokens"]
    found = {}
    for r in sorted(pieces.filter("doc_id <> 3").collect(), key=lambda r: (r.doc_id, r.piece)):
        own = found.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(own), len(r.tokens) // 4) and r.start == 100 * r.piece and 1 <= r.length <= 100
        own += np.frombuffer(r.tokens, dtype="<u4").tolist()
    assert found == {k: public.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(TEXTS) if k != 3}


def test_sequences_are_full_and_gapless(docs):
    pieces = packing.cut_pieces(docs, packing.load_tokenizer(), 256)
    packed = packing.pack_pieces(pieces, 256)
    assert packed.columns == [c for c in pieces.columns if c != "offset"] + ["sequence_id", "offset"]
    by_sequence = {}
    for r in packed.collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.tokens)))
    for own in by_sequence.values():
        own.sort()
        assert [o for o, _, _ in own] == np.cumsum([0, *(n for _, n, _ in own)])[:-1].tolist() and sum(n for _, n, _ in own) <= 256
    total = pieces.agg(F.sum("length")).first()[0]
    assert -(-total // 256) <= len(by_sequence) <= total / 256 * 1.01 + 2
    joined = {r.sequence_id: (r.length, bytes(r.tokens)) for r in packing.join_pieces(packed).collect()}
    assert joined == {k: (sum(n for _, n, _ in own), b"".join(t for _, _, t in own)) for k, own in by_sequence.items()}
    again = packing.pack_pieces(pieces.repartition(7), 256)
    assert again.select("sequence_id").distinct().count() == len(by_sequence)


def test_several_tasks_share_the_pieces(spark):
    pieces = spark.range(5_000).selectExpr("id", "1 + id * 37 % 100 AS length")
    packed = packing.pack_pieces(pieces, 100, task_pieces=1_000)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count_distinct("offset").alias("places"), F.count("id").alias("rows"))
    assert packed.count() == 5_000 and sizes.filter("n > 100 OR places <> rows").count() == 0
    assert sizes.count() <= 5_000 * 50.5 / 100 * 1.02 + 5


def test_fitting_bins_are_chosen_and_the_fullest_closes():
    packer = packing.Packer(10, 2)
    assert [packer.place(n) for n in (7, 5, 3, 5, 4, 8, 7, 2, 6)] == [(0, 0), (1, 0), (0, 7), (1, 5), (2, 0), (3, 0), (4, 0), (4, 7), (2, 4)]
    with pytest.raises(ValueError):
        packer.place(11)


def test_empty_tables(docs):
    pieces = packing.cut_pieces(docs.limit(0), packing.load_tokenizer())
    assert packing.pack_pieces(pieces).count() == packing.join_pieces(packing.pack_pieces(pieces)).count() == 0
