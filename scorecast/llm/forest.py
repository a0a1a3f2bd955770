"""Spanning forests of the links that one task has found."""

from __future__ import annotations

import numpy as np


def spanning_forest(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row the smallest id that links between rows i and j reach.

    Every row takes the smallest id among its neighbours and then that of the row it points to,
    until nothing changes; all rows step together.
    """
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), dtype=np.int64)
    rank[order] = np.arange(len(ids))
    a, b = rank[i], rank[j]
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root.copy())
        root = root[root]
        if (root == before).all():
            return ids[order][root][rank]
