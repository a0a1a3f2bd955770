"""Ordered batching of rows into fixed-size messages, and their JSON encoding.

The producer numbers rows in a total order and cuts them into messages of k records,
dropping the incomplete remainder. A global row number with a single-partition window would
put the whole table in one task; instead rows are range-partitioned on the order keys, sorted
within each partition, written once with their partition and position, and numbered as (rows in
earlier partitions) + (position in the partition). Spark samples new range limits whenever the
partitioning runs, so counts and positions must come from the one stored run. Only the
per-partition counts (one number per partition) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.session import materialize

_LOW_33_BITS = (1 << 33) - 1


def ordered_index(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None, index_col: str = "ix") -> DataFrame:
    """Add a 0-based, gap-free row number following ``order``.

    A tie-breaker taken from the scan position splits long runs of identical keys across
    range partitions, so one very frequent key cannot overload a task. Within a partition the
    position comes from ``monotonically_increasing_id``, which is documented to hold the
    partition index in its upper 31 bits and the record number in its lower 33 bits.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order) + [F.col("_tie").asc()]
    ranged = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33).cast("int")),
        "ordered-rows",
    )
    counts = {r["_pid"]: r["count"] for r in ranged.groupBy("_pid").count().collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]), F.col("_pid") + 1)
    return ranged.withColumn(index_col, offset_of + F.col("_mid").bitwiseAND(F.lit(_LOW_33_BITS))).drop("_tie", "_mid", "_pid")


def manifest(n_rows: Column, k: int) -> list[Column]:
    """Rows, message counts (rounded up and full) and rows sent or dropped for messages of k."""
    full = F.floor(n_rows / k)
    return [
        n_rows.cast("bigint").alias("n_rows"),
        F.lit(k).cast("int").alias("k"),
        F.ceil(n_rows / k).cast("bigint").alias("messages_rounded_up"),
        full.cast("bigint").alias("full_messages"),
        (full * k).cast("bigint").alias("rows_sent"),
        (n_rows % k).cast("bigint").alias("rows_dropped"),
    ]


def fixed_size_groups(indexed: DataFrame, k: int, total: int, index_col: str = "ix") -> DataFrame:
    """Keep rows in full groups of k: ``message_id = ix div k`` and ``record_key = ix mod k``."""
    keep = (total // k) * k
    return (
        indexed.filter(F.col(index_col) < keep)
        .withColumn("message_id", (F.col(index_col) / k).cast("bigint"))
        .withColumn("record_key", (F.col(index_col) % k).cast("int"))
    )


def record_json(values: Sequence[Column], is_indicator: Sequence[bool], label: Column) -> Column:
    """JSON object text ``{"feature-0": ..., ..., "label": ...}`` of one record.

    Indicators are written true/false; a null or NaN number is written as a bare NaN, as the
    producer's JSON encoder writes a missing float.
    """
    fields = []
    for j, (v, ind) in enumerate(zip(values, is_indicator)):
        value = (v == 1.0) if ind else F.coalesce(v, F.lit(float("nan")))
        fields.append(value.alias(f"feature-{j}"))
    fields.append(F.coalesce(label, F.lit(float("nan"))).alias("label"))
    return F.regexp_replace(F.to_json(F.struct(*fields)), r'"(NaN|-?Infinity)"', "$1")


def message_lines(records: DataFrame, is_indicator: Sequence[bool]) -> DataFrame:
    """Pack each message's records into one JSON object line keyed "0" .. "k-1".

    A message holds exactly k records, so collecting one message's records is bounded by k. Their
    ``features`` and ``label`` are brought together as numbers and written as JSON only then, as the
    text is several times as large. The line keeps them, in order, as ``records``.
    """
    entry = F.struct("record_key", "features", "label")
    grouped = records.groupBy("message_id").agg(F.array_sort(F.collect_list(entry)).alias("records"), F.count("*").alias("n_records"))

    def member(e: Column) -> Column:
        values = [F.get(e["features"], F.lit(j)) for j in range(len(is_indicator))]
        return F.concat(F.lit('"'), e["record_key"].cast("string"), F.lit('": '), record_json(values, is_indicator, e["label"]))

    body = F.concat_ws(",", F.transform("records", member))
    return grouped.select("message_id", F.col("n_records").cast("int").alias("n_records"), F.concat(F.lit("{"), body, F.lit("}")).alias("value"), "records")
