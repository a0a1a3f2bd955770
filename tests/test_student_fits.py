"""Jobs over the student table against the same computed with pandas and numpy."""

import hashlib
import json
import math

import numpy as np
import pandas as pd
import pytest

from scorecast.layout import CATEGORY_COLUMNS, CLEAN_LEVELS, HABIT_COLUMNS, REGULARIZATION_GRID
from scorecast.operators.solver import fit_from_rows
from scorecast.plans import models, producer, quality, students

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}


def encode(rows, like=None):
    """Habits, then one column for each level of each category column, with the levels of ``like``."""
    like = rows if like is None else like
    parts = [rows[c].astype(float) for c in HABIT_COLUMNS]
    for c in CATEGORY_COLUMNS:
        parts += [(rows[c] == level).astype(float) for level in sorted(set(like[c].dropna()) - MISSING)]
    return np.column_stack(parts)


def in_train(student_id):
    return int(hashlib.md5(f"42:{student_id}".encode()).hexdigest()[:8], 16) % 100 < 80


def errors(y, predicted):
    e = y - predicted
    return [np.sqrt((e**2).mean()), (e**2).mean(), np.abs(e).mean(), 1 - (e**2).sum() / ((y - y.mean()) ** 2).sum()]


def scaling(X):
    std = X.std(axis=0, ddof=1)
    return X.mean(axis=0), np.where(std < 1e-8, 1.0, std)


@pytest.fixture(scope="module")
def table(sf0001):
    return pd.read_parquet(f"{sf0001}/student_habits.parquet")


@pytest.fixture(scope="module")
def complete(table):
    return table.dropna(subset=[*HABIT_COLUMNS, "exam_score"])


def test_training_frame_holds_complete_rows(spark, sf0001, table, complete):
    got = sorted((r.student_id, r.label, tuple(r.features.toArray())) for r in students.training_frame(spark, sf0001).collect())
    want = zip(complete.student_id, complete.exam_score, map(tuple, encode(complete, table)))
    assert got == sorted(want)


def test_statistics_of_the_train_part(spark, sf0001, table):
    train = table[table.student_id.map(in_train)]
    X = encode(train)
    got = students.train_split_feature_stats(spark, sf0001).orderBy("position").collect()
    std = np.nanstd(X, axis=0, ddof=1)
    assert np.allclose([r["mean"] for r in got], np.nanmean(X, axis=0))
    assert np.allclose([r["std"] for r in got], np.where(std < 1e-8, 1.0, std))


def test_error_at_each_penalty(spark, sf0001, complete):
    X, y = encode(complete), complete.exam_score.to_numpy()
    mean, std = scaling(X)
    got = {(r.reg_param, r.elastic_net_param): r for r in students.regularization_path(spark, sf0001).collect()}
    assert len(got) == len(REGULARIZATION_GRID)
    for penalty in REGULARIZATION_GRID:
        b0, w = fit_from_rows((X - mean) / std, y, *penalty)
        assert got[penalty].n == len(y)
        assert list(got[penalty])[3:] == pytest.approx(errors(y, b0 + (X - mean) / std @ w), abs=1e-4)


def test_error_on_held_out_students(spark, sf0001, complete):
    seen = complete.student_id.map(in_train)
    train, test = complete[seen], complete[~seen]
    X = encode(train)
    mean, std = scaling(X)
    b0, w = fit_from_rows((X - mean) / std, train.exam_score.to_numpy(), 0.1, 0.1)
    got = students.train_test_evaluation(spark, sf0001).first()
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert list(got)[2:] == pytest.approx(errors(test.exam_score.to_numpy(), b0 + (encode(test, train) - mean) / std @ w), abs=1e-4)


def test_messages_carry_the_encoded_rows(spark, sf0001, table, complete, scratch):
    sent = producer.produce_habit_messages(spark, sf0001, k=7, output=f"{scratch}/sent").orderBy("message_id").collect()
    assert [r.message_id for r in sent] == list(range(len(table) // 7))
    records = [json.loads(r.value) for r in sent]
    assert all(list(m) == [str(i) for i in range(7)] for m in records)
    got = [[float(m[k][f"feature-{j}"]) for j in range(len(m[k]) - 1)] + [float(m[k]["label"])] for m in records for k in m]
    ids = table.student_id.value_counts()
    once = table[table.student_id.map(ids) == 1]
    place = {s: i for i, s in enumerate(table.sort_values("student_id").student_id)}
    for student_id, features, label in zip(once.student_id, encode(once, table), once.exam_score):
        if place[student_id] < len(got):
            assert np.array_equal(got[place[student_id]], [*features, label], equal_nan=True)
    check = producer.message_round_trip_check(spark, sf0001).first()
    assert (check.n_rows, check.n_sent, check.n_mismatched) == (len(table), len(table) // 10 * 10, 0)
    assert len(complete) - 9 <= check.n_decoded <= len(complete)


def test_metrics_of_every_saved_model(spark, sf0001, table):
    got = {r.model_id: r for r in models.regression_metrics(spark, sf0001).collect()}
    saved = pd.read_parquet(f"{sf0001}/scoring_models.parquet")
    assert set(got) == set(saved.model_id)
    for m in saved.itertuples():
        X = np.column_stack([
            table[name].astype(float) if name in HABIT_COLUMNS else (table[column] == name[len(column) + 1 :]).astype(float)
            for name in m.feature_names
            for column in [next((c for c in CATEGORY_COLUMNS if name.startswith(f"{c}_")), name)]
        ])
        predicted = m.intercept + (X - m.means) / (m.stds + 1e-8) @ m.coefficients
        used = ~np.isnan(predicted) & table.exam_score.notna().to_numpy()
        assert got[m.model_id].n == used.sum()
        assert list(got[m.model_id])[2:] == pytest.approx(errors(table.exam_score.to_numpy()[used], predicted[used]))


def test_valid_and_failing_students_go_to_tables_of_their_own(spark, sf0001, table, scratch):
    report = quality.validate_student_records(spark, sf0001, output=scratch)
    clean, failing = spark.read.parquet(f"{scratch}/clean"), spark.read.parquet(f"{scratch}/quarantine")
    assert clean.columns == list(table.columns) and failing.columns == [*table.columns, "reasons"]
    assert clean.count() + failing.count() == report.count() == len(table)
    assert failing.filter("size(reasons) = 0").isEmpty() and report.filter("size(reasons) = 0").count() == clean.count() > 0
    kept = clean.toPandas()
    assert kept[[*HABIT_COLUMNS, "exam_score"]].notna().all(axis=None)
    assert all(kept[c].isin(CLEAN_LEVELS[c]).all() for c in CATEGORY_COLUMNS)


def test_round_trip_check_does_not_broadcast_the_records(spark, sf0001):
    check = producer.message_round_trip_check(spark, sf0001)
    check.collect()
    plan = check._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_round_trip_check_joins_keys_only(spark, sf0001):
    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    plan = producer.message_round_trip_check(spark, sf0001)._jdf.queryExecution().optimizedPlan()
    joined = [n.output() for n in nodes(plan) if n.nodeName() == "Join"]
    assert len(joined) == 1
    names = {joined[0].apply(i).name() for i in range(joined[0].size())}
    assert names <= {"message_id", "record_key", "equal"}


def test_round_trip_of_repeated_and_incomplete_rows(spark, scratch):
    whole = {"student_id": "a", **dict.fromkeys(HABIT_COLUMNS, 0.1), **{c: levels[0] for c, levels in CLEAN_LEVELS.items()}, "exam_score": 70.5}
    gaps = [{"age": None}, {"age": math.nan}, {"exam_score": None}, {"exam_score": math.nan}, {"age": math.inf}]
    odd = [{**whole, "student_id": f"b{i}", **gap} for i, gap in enumerate(gaps)]
    rows = [whole, whole, *odd, {**whole, "student_id": "c", "gender": None, "major": "NaN"}, {**whole, "student_id": "d"}]
    schema = ", ".join(f"{c} {'string' if isinstance(v, str) else 'double'}" for c, v in whole.items())
    spark.createDataFrame([tuple(r.values()) for r in rows], schema).write.parquet(f"{scratch}/student_habits.parquet")
    assert [tuple(producer.message_round_trip_check(spark, scratch, k=k).first()) for k in (2, 4, 10)] == [(9, 8, 3, 0), (9, 8, 3, 0), (9, 0, 0, 0)]
