"""Fits of any estimator per group of rows, with a group's rows spread over many tasks.

A mergeable estimator sums up the rows it sees, joins two such summaries and fits from one. Each task
summarizes its rows of a group; summaries are merged in a tree of two levels, so neither a hot group's
rows nor all its summaries meet in one task at once. Fitted models go back to the rows by a join, which
Spark can split for a hot group.

An estimator without summaries needs all rows of a group in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.operators.moments import GROUP_KEY, HELD_GROUPS, feature_matrix
from scorecast.session import ship_library

#: Branches of the tree: summaries of so many shares of the tasks meet at its root.
FAN_IN = 64
_PART = pa.schema([(GROUP_KEY, pa.int64()), ("part", pa.int32()), ("summary", pa.binary()), ("error", pa.string())])
_MODEL = f"{GROUP_KEY} long, model binary, error string"


class Predictor(Protocol):
    def predict(self, X: np.ndarray) -> np.ndarray: ...


class Estimator(Protocol):
    def fit(self, X: np.ndarray, y: np.ndarray) -> Predictor: ...


class MergeableEstimator(Protocol):
    """``fit_summary(merge(summarize(A), summarize(B)))`` is the fit on the rows of A and B together."""

    def summarize(self, X: np.ndarray, y: np.ndarray) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def fit_summary(self, summary: Any) -> Predictor: ...


def is_mergeable(estimator: Estimator | MergeableEstimator) -> bool:
    return all(hasattr(estimator, step) for step in ("summarize", "merge", "fit_summary"))


def _guarded(step: Callable[..., Any], *args: Any) -> tuple[bytes | None, str | None]:
    """The pickled result of a step of the user's code, or its error as text, so that other groups go on."""
    try:
        return cloudpickle.dumps(step(*args)), None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"


def _matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    table = pa.table(rows).combine_chunks()
    features = table["features"].chunk(0) if table["features"].num_chunks else pa.array([], pa.list_(pa.float64()))
    return feature_matrix(features).astype(np.float64), table["label"].to_numpy().astype(np.float64)


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    keys = batch.column(GROUP_KEY).to_numpy(zero_copy_only=False)
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    for key, rows in zip(found.tolist(), np.split(order, starts[1:])):
        yield key, batch.take(pa.array(rows))


def fit_models(records: DataFrame, make_estimator: Callable[[], Estimator | MergeableEstimator]) -> DataFrame:
    """(``_gk``, model, error): a fitted, pickled model for each ``_gk`` group of (``_gk``, features, label) rows, or why there is none."""
    ship_library(records.sparkSession)
    rows = records.select(GROUP_KEY, "features", "label")
    if not is_mergeable(make_estimator()):

        def fit_whole(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            model, error = _guarded(lambda: make_estimator().fit(*_matrix(table)))
            return pa.table({GROUP_KEY: [key[0].as_py()], "model": pa.array([model], pa.binary()), "error": pa.array([error], pa.string())})

        return rows.groupBy(GROUP_KEY).applyInArrow(fit_whole, _MODEL)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        estimator, part = make_estimator(), TaskContext.get().partitionId()
        held: dict[int, tuple[bytes | None, str | None]] = {}
        for batch in batches:
            for key, own in _by_group(batch):
                new = _guarded(lambda: estimator.summarize(*_matrix(own)))
                held[key] = _merged(estimator, held[key], new) if key in held else new
                if len(held) >= HELD_GROUPS:
                    yield _rows(held, part)
                    held = {}
        yield _rows(held, part)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _rows({key[0].as_py(): _total(make_estimator(), batches)}, key[1].as_py())

    def finish(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        estimator = make_estimator()
        summary, error = _total(estimator, batches)
        model, error = (None, error) if summary is None else _guarded(lambda: estimator.fit_summary(cloudpickle.loads(summary)))
        yield pa.record_batch({GROUP_KEY: pa.array([key[0].as_py()], pa.int64()), "model": pa.array([model], pa.binary()), "error": pa.array([error], pa.string())})

    kind = f"{GROUP_KEY} long, part int, summary binary, error string"
    branches = rows.mapInArrow(summarize, kind).withColumn("part", F.col("part") % FAN_IN)
    return branches.groupBy(GROUP_KEY, "part").applyInArrow(merge, kind).groupBy(GROUP_KEY).applyInArrow(finish, _MODEL)


def _merged(estimator: MergeableEstimator, a: tuple[bytes | None, str | None], b: tuple[bytes | None, str | None]) -> tuple[bytes | None, str | None]:
    """Two summaries as one; an error in either is that of both."""
    if a[0] is None or b[0] is None:
        return None, a[1] or b[1]
    return _guarded(lambda: estimator.merge(cloudpickle.loads(a[0]), cloudpickle.loads(b[0])))


def _total(estimator: MergeableEstimator, batches: Iterator[pa.RecordBatch]) -> tuple[bytes | None, str | None]:
    total = None
    for batch in batches:
        for new in zip(batch.column("summary").to_pylist(), batch.column("error").to_pylist()):
            total = new if total is None else _merged(estimator, total, new)
    return total


def _rows(held: dict[int, tuple[bytes | None, str | None]], part: int) -> pa.RecordBatch:
    summaries, errors = zip(*held.values()) if held else ((), ())
    return pa.record_batch([pa.array(c, t) for c, t in zip((list(held), [part] * len(held), summaries, errors), _PART.types)], schema=_PART)


def score_models(records: DataFrame, models: DataFrame, keep_features: bool = False) -> DataFrame:
    """(``_gk``, label, prediction, error) of each record by its group's model; without one, or if it fails, there is only the error.

    With ``keep_features``, the records' features are returned too.
    """
    features = ["features"] if keep_features else []
    scored = f"{GROUP_KEY} long, {'features array<double>, ' if keep_features else ''}label double, prediction double, error string"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in _by_group(batch):
                X, y = _matrix(own)
                model, error = own.column("model")[0].as_py(), own.column("error")[0].as_py()
                prediction = pa.nulls(len(y), pa.float64())
                if model is not None:
                    try:
                        prediction = pa.array(np.asarray(cloudpickle.loads(model).predict(X), dtype=np.float64))
                    except Exception as exc:  # the user's code; other groups go on
                        error = f"{type(exc).__name__}: {exc}"
                kept = [GROUP_KEY, *features, "label"]
                yield pa.RecordBatch.from_arrays([*[own.column(c) for c in kept], prediction, pa.array([error] * len(y), pa.string())], names=[*kept, "prediction", "error"])

    return records.select(GROUP_KEY, "features", "label").join(models, GROUP_KEY).mapInArrow(predict, scored)
