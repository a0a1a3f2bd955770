"""Second moments of groups of rows, added up across tasks.

A group of a few rows takes less room than its moments, so its rows are passed on as they are.

Sums are taken relative to the first row seen, so a column that never changes has a deviation of
exactly zero however many rows and tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorecast.operators.solver import fit_from_moments
from scorecast.session import ship_library

GROUP_KEY = "_gk"
#: Groups whose sums a task holds before it passes them on.
HELD_GROUPS = 1000
_SUMS = pa.schema([(GROUP_KEY, pa.int64()), ("sums", pa.list_(pa.float64()))])


class Moments:
    """Count, sums and summed products of rows of (features, label), relative to ``origin``."""

    def __init__(self, n: float, origin: np.ndarray, sums: np.ndarray, products: np.ndarray):
        self.n, self.origin, self.sums, self.products = n, origin, sums, products

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Moments:
        moved = rows - rows[0]
        return cls(float(len(rows)), rows[0].copy(), moved.sum(axis=0), moved.T @ moved)

    def __add__(self, other: Moments) -> Moments:
        by = other.origin - self.origin
        cross = np.outer(by, other.sums)
        products = self.products + other.products + cross + cross.T + other.n * np.outer(by, by)
        return Moments(self.n + other.n, self.origin, self.sums + other.sums + other.n * by, products)

    def __reduce__(self):
        return Moments.unpack, (self.pack(),)

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.n], self.origin, self.sums, self.products[np.triu_indices(len(self.sums))]])

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Moments:
        if packed[0] < 0:  # rows, see _pack
            return cls.of_rows(packed[1:].reshape(int(-packed[0]), -1))
        width = int(round((np.sqrt(25 + 8 * (len(packed) - 1)) - 5) / 2))  # 1 + 2w + w(w+1)/2 numbers
        upper = np.zeros((width, width))
        upper[np.triu_indices(width)] = packed[1 + 2 * width :]
        return cls(packed[0], packed[1 : 1 + width], packed[1 + width : 1 + 2 * width], upper + np.triu(upper, 1).T)

    def fit(self, reg_param: float, elastic_net_param: float) -> tuple[float, np.ndarray]:
        """Intercept and weights of the elastic net on these rows."""
        if not self.n:
            return float("nan"), np.zeros(len(self.sums) - 1)
        moved = self.sums / self.n
        mean, cov = self.origin + moved, self.products / self.n - np.outer(moved, moved)
        return fit_from_moments(self.n, mean[:-1], float(mean[-1]), cov[:-1, :-1], cov[:-1, -1], float(cov[-1, -1]), reg_param, elastic_net_param)


def feature_matrix(features: pa.ListArray) -> np.ndarray:
    """Feature arrays of equal length, of one row at least, as the rows of a matrix."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _joined(a: Moments | np.ndarray, b: Moments | np.ndarray) -> Moments | np.ndarray:
    """Both parts of a group as one: as rows while they are few, then as moments."""
    if isinstance(a, np.ndarray) and isinstance(b, np.ndarray) and 2 * (len(a) + len(b)) <= a.shape[1]:
        return np.concatenate([a, b])
    a, b = (Moments.of_rows(part) if isinstance(part, np.ndarray) else part for part in (a, b))
    return a + b


def _pack(part: Moments | np.ndarray) -> np.ndarray:
    """Moments, or rows after their negative number."""
    return np.concatenate([[-len(part)], part.ravel()]) if isinstance(part, np.ndarray) else part.pack()


def _packed(held: dict[int, Moments | np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(held), pa.int64()), pa.array([_pack(m) for m in held.values()], pa.list_(pa.float64()))], schema=_SUMS)


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, Moments | np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(GROUP_KEY).to_numpy(zero_copy_only=False)
        label = batch.column("label").to_numpy(zero_copy_only=False)
        rows = np.column_stack([feature_matrix(batch.column("features")), label]).astype(np.float64)
        order = np.argsort(keys, kind="stable")
        found, starts = np.unique(keys[order], return_index=True)
        for key, own in zip(found.tolist(), np.split(rows[order], starts[1:])):
            # A copy, as a part of the batch would keep all of it in memory.
            added = own.copy() if 2 * len(own) <= own.shape[1] else Moments.of_rows(own)
            held[key] = _joined(held[key], added) if key in held else added
            if len(held) >= HELD_GROUPS:
                yield _packed(held)
                held = {}
    yield _packed(held)


def partial_moments(rows: DataFrame) -> DataFrame:
    """(``_gk``, sums): one row for each task and group of (``_gk``, features, label) rows."""
    ship_library(rows.sparkSession)
    return rows.select(GROUP_KEY, "features", "label").mapInArrow(_add_rows, f"{GROUP_KEY} long, sums array<double>")


def total(batches: Iterator[pa.RecordBatch]) -> Moments | None:
    """All partial sums of one group, added one after another."""
    found = None
    for batch in batches:
        for packed in batch.column("sums"):
            added = Moments.unpack(packed.values.to_numpy(zero_copy_only=False))
            found = added if found is None else found + added
    return found
