"""Near-duplicate embeddings of the same label, found with randomised binary codes.

Unit vectors are turned by one random rotation. A vector's code is the signs of its coordinates,
stored with a correction factor: how well the code points along the vector. A code and another
vector give an unbiased estimate of their cosine with a known spread (RaBitQ, Gao and Long, 2024),
so a pair whose upper confidence bound is below the threshold is dropped, and only the others are
computed exactly.

Vectors of a label are dealt to blocks by hash, and each task compares two blocks. It returns link
counts and a spanning tree of its links, never the pairs. The comparisons of a label grow with the
square of its rows; blocks spread them evenly, whichever label is hot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.columns import free_names, other_columns
from scorecast.llm.components import connected_components
from scorecast.llm.forest import spanning_forest
from scorecast.session import materialize, ship_library
from scorecast.sources.tables import read_table

BLOCK_ROWS = 1024
#: Width of the confidence interval in standard errors: a link is missed about once in 10 ** 9.
SPREADS = 6.0


def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def binary_codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of unit vectors, and each code's cosine with its vector."""
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of vectors (rows) with coded ones (columns), and the columns' standard errors."""
    dim = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * np.float32(2) - np.float32(1)
    cosines = turned.astype(np.float32) @ signs.T / (np.sqrt(dim) * factors)
    return cosines, np.sqrt((1 - factors**2).clip(0) / factors**2 / max(1, dim - 1))


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float, spreads: float = SPREADS) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` (unit vectors) with cosine of at least ``least``."""
    turn = rotation(a.shape[1])
    cosines, errors = estimate(a @ turn, *binary_codes(b @ turn))
    i, j = np.nonzero(cosines + spreads * errors + 1e-5 >= least)
    exact = np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536))])
    return i[exact >= least], j[exact >= least]


def link_embeddings(vectors: DataFrame, least: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``, replacing such columns.

    Two vectors link when their labels are equal and not null and their cosine is at least
    ``least``. Vectors that are null, empty, zero or hold null or non-finite values link with
    nothing, nor do vectors of different length. ``component_id`` is the smallest ``vec_id`` that
    links reach, itself included; ``kept`` marks its row. Where a ``vec_id`` repeats, its least
    (label, embedding) stands for all its rows. A row without an id links with nothing.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = (
        vectors.groupBy("vec_id").agg(F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("embedding"))).alias("v"))
        .select("vec_id", "v.label", "v.embedding")
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
        .withColumn("dim", F.size("embedding"))
    )
    sizes = vectors.filter("label IS NOT NULL").groupBy(F.col("label").alias("of")).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    placed = usable.join(sizes, F.col("label") == F.col("of")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = placed.select("vec_id", "embedding", "label", "dim", "block", other.alias("other")).select(
        "vec_id", "embedding", "label", "dim", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block"
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        units = values / np.linalg.norm(values, axis=1, keepdims=True)
        low = table["block"].to_numpy() == table["low"][0].as_py()
        within = table["low"][0].as_py() == table["high"][0].as_py()
        left = np.flatnonzero(low)
        right = left if within else np.flatnonzero(~low)
        i, j = linked_pairs(units[left], units[right], least)
        i, j = left[i], right[j]
        i, j = i[i != j], j[i != j]
        counts = np.bincount(i, minlength=len(ids)) + (0 if within else np.bincount(j, minlength=len(ids)))
        roots = spanning_forest(ids, i, j)
        found = counts > 0
        return pa.table({"vec_id": ids[found], "root": roots[found], "n": counts[found]})

    links = materialize(dealt.groupBy("label", "dim", "low", "high").applyInArrow(compare, "vec_id bigint, root bigint, n bigint"), "embedding-links")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n").alias("n")).join(components, "node")
    node, n, component = free_names(vectors, "node", "n", "component")
    linked = linked.toDF(node, n, component)
    component_id = F.coalesce(component, "vec_id")
    own = other_columns(vectors, "n_links", "component_id", "kept")
    return vectors.join(linked, F.col("vec_id") == F.col(node), "left").select(
        *own, F.coalesce(n, F.lit(0)).cast("bigint").alias("n_links"), component_id.alias("component_id"), F.coalesce(component_id == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings among those of the same label."""
    return link_embeddings(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])).select("vec_id", "n_links", "component_id", "kept")
