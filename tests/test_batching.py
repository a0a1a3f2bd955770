import pytest
from pyspark.sql import functions as F

from scorecast.operators.batching import fixed_size_groups, manifest, ordered_index


@pytest.mark.parametrize("n,full,dropped,rounded", [(0, 0, 0, 0), (7, 0, 7, 1), (20, 2, 0, 2), (25, 2, 5, 3)])
def test_manifest(spark, n, full, dropped, rounded):
    df = spark.createDataFrame([(n,)], "n long")
    row = df.select(*manifest(F.col("n"), 10)).first()
    assert (row.full_messages, row.rows_dropped, row.messages_rounded_up, row.rows_sent) == (full, dropped, rounded, full * 10)


def test_ordered_index_is_gap_free_and_ordered(spark):
    # Ids with gaps and many repeats of one hot key, spread over partitions.
    ids = [i * 7 for i in range(300)] + [42] * 200
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, v string").repartition(5)
    rows = ordered_index(df, [F.col("id").asc()], num_partitions=6).collect()
    ix = sorted(r.ix for r in rows)
    assert ix == list(range(len(ids)))
    by_ix = sorted(rows, key=lambda r: r.ix)
    assert [r.id for r in by_ix] == sorted(ids)


def test_ordered_index_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(500)], "k long, v long")
    a = {(r.k, r.v): r.ix for r in ordered_index(df.repartition(2), [F.col("k").asc(), F.col("v").asc()], 3).collect()}
    b = {(r.k, r.v): r.ix for r in ordered_index(df.repartition(7), [F.col("k").asc(), F.col("v").asc()], 5).collect()}
    assert a == b


def test_fixed_size_groups_drop_remainder(spark):
    df = spark.createDataFrame([(i,) for i in range(25)], "id long")
    groups = fixed_size_groups(ordered_index(df, [F.col("id").asc()]), 10, 25).collect()
    assert len(groups) == 20
    counts = {}
    for r in groups:
        counts[r.message_id] = counts.get(r.message_id, 0) + 1
        assert r.record_key == r.id % 10 and r.message_id == r.id // 10
    assert counts == {0: 10, 1: 10}


def test_every_row_number_comes_once_beyond_the_range_sample(spark):
    df = spark.range(300_000).withColumn("k", F.xxhash64("id"))
    got = ordered_index(df, [F.col("k").asc()], num_partitions=16)
    row = got.agg(F.count("*").alias("n"), F.count_distinct("ix").alias("d"), F.min("ix").alias("a"), F.max("ix").alias("b")).first()
    assert tuple(row) == (300_000, 300_000, 0, 299_999)


def test_all_full_messages_hold_k_rows(spark, data_root):
    from scorecast.plans.producer import fixed_size_messages

    sizes = fixed_size_messages(spark, f"{data_root}/sf0.1").groupBy("message_id").count()
    assert [tuple(r) for r in sizes.groupBy("count").agg(F.count("*")).collect()] == [(10, 409)]
