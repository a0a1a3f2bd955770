"""Deterministic train/test assignment by a seeded hash of a row key.

A row is train when the first 8 hex digits of MD5('<seed>:' || key), read as an unsigned
number, modulo 100 fall below the train percentage. The assignment depends only on the key,
so every row of a key lands in the same part and the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TRAIN_PERCENT = 80


def hash_bucket(key: Column, seed: int = DEFAULT_SEED, buckets: int = 100) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def is_train(key: Column, seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT) -> Column:
    return hash_bucket(key, seed) < train_percent


def split_label(key: Column, seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT) -> Column:
    return F.when(is_train(key, seed, train_percent), F.lit("train")).otherwise(F.lit("test"))
