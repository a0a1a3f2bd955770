"""Repaired students, explained scores, errors by group and published models against the same computed with pandas."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from scorecast.layout import CATEGORY_COLUMNS, HABIT_COLUMNS, HOURS_COLUMNS, PERCENT_COLUMNS
from scorecast.plans import cleaning, landing, model_review, models, students

MISSING = {"", "na", "n/a", "null", "nan", "none", "<na>", "#n/a"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def spellings(table, column):
    """Raw value -> the spelling of its level."""
    counts = defaultdict(Counter)
    for value in table[column].dropna():
        text = unicodedata.normalize("NFC", value.strip())
        if text.lower() not in MISSING:
            counts[text.lower()][text] += 1
    best = {level: min(found, key=lambda s: (-found[s], s)) for level, found in counts.items()}
    return {value: best.get(unicodedata.normalize("NFC", value.strip()).lower()) for value in table[column].dropna().unique()}


def sortable(rows):
    return sorted(([round(v, 6) if isinstance(v, float) else v for v in row] for row in rows), key=repr)


def cleaned(table):
    out = table.copy()
    for c in [*HABIT_COLUMNS, "exam_score"]:
        x = out[c].astype(float).replace([np.inf, -np.inf], np.nan)
        top = 100 if c in PERCENT_COLUMNS else 24 if c in HOURS_COLUMNS else None
        out[c] = x if top is None else x.where((x >= 0) & (x <= top))
    for c in CATEGORY_COLUMNS:
        known = spellings(table, c)
        out[c] = [known.get(v) if isinstance(v, str) else None for v in out[c]]
    out = out[out.exam_score.notna()].drop_duplicates()
    return out.fillna({c: out[c].mean() for c in HABIT_COLUMNS if out[c].notna().any()})


def test_cleaned_students(spark, folder):
    want = cleaned(pd.read_parquet(f"{folder}/student_habits.parquet"))
    got = cleaning.clean_student_table(spark, folder)
    assert got.columns == list(want.columns)
    plain = want.astype(object).where(want.notna(), None)
    assert sortable(got.collect()) == sortable(plain.itertuples(index=False, name=None))


def test_spellings_ranges_and_repeats_are_repaired(spark, scratch):
    base = {c: 1.0 for c in HABIT_COLUMNS} | {c: "Yes" for c in CATEGORY_COLUMNS} | {"exam_score": 50.0}
    changes = [
        {"student_id": "a", "major": "Café"}, {"student_id": "b", "major": " café "}, {"student_id": "c", "major": "Café", "age": 3.0},
        {"student_id": "d", "major": "Cafe"}, {"student_id": "a", "major": "CAFÉ"}, {"student_id": "e", "major": " n/A", "age": math.inf},
        {"student_id": "f", "exam_score": 101.0}, {"student_id": "g", "exam_score": None}, {"student_id": "h", "sleep_hours": 25.0, "major": None},
    ]
    order = ["student_id", *HABIT_COLUMNS, *CATEGORY_COLUMNS, "exam_score"]
    pd.DataFrame([base | c for c in changes])[order].to_parquet(f"{scratch}/student_habits.parquet")
    got = {r.student_id: r for r in cleaning.clean_student_table(spark, scratch).collect()}
    assert {k: r.major for k, r in got.items()} == {"a": "Café", "b": "Café", "c": "Café", "d": "Cafe", "e": None, "h": None}
    assert got["e"].age == pytest.approx((4 * 1.0 + 3.0) / 5)
    assert got["h"].sleep_hours == 1.0


def test_effects_explain_the_prediction(spark, folder):
    table = pd.read_parquet(f"{folder}/student_habits.parquet")
    model = pd.read_parquet(f"{folder}/scoring_models.parquet").set_index("model_id").loc[1]
    want = []
    for row in table.to_dict("records"):
        effects = defaultdict(float)
        for name, mean, std, weight in zip(model.feature_names, model.means, model.stds, model.coefficients):
            if name in HABIT_COLUMNS:
                if not pd.isna(row[name]):
                    effects[name] += weight * (row[name] - mean) / (std + 1e-8)
            else:
                column = next(c for c in CATEGORY_COLUMNS if name.startswith(f"{c}_"))
                effects[column] += weight * (float(row[column] == name[len(column) + 1 :]) - mean) / (std + 1e-8)
        lowest = sorted((e, c) for c, e in effects.items() if e < 0)[:3]
        want += [(row["student_id"], model.intercept + sum(effects.values()), i + 1, c, e) for i, (e, c) in enumerate(lowest)]
    got = model_review.explain_student_scores(spark, folder)
    assert got.columns == ["student_id", "prediction", "rank", "column", "effect"]
    key = lambda r: (r[0], r[2], r[3], round(r[1], 4))
    got, want = sorted(map(tuple, got.collect()), key=key), sorted(want, key=key)
    assert [(r[0], r[2], r[3]) for r in got] == [(r[0], r[2], r[3]) for r in want]
    np.testing.assert_allclose([(r[1], r[4]) for r in got], [(r[1], r[4]) for r in want], rtol=1e-9, atol=1e-9)


def test_errors_by_group(spark, folder):
    table = pd.read_parquet(f"{folder}/student_habits.parquet")
    scored = models.predict_rows(spark, folder).toPandas()
    frame = spark.read.parquet(f"{folder}/student_habits.parquet")
    label = frame.exam_score.cast("double").alias("label")
    used = frame.select(*CATEGORY_COLUMNS, label, models.student_prediction(models.load_model(spark, folder, 1), frame).alias("prediction")).toPandas().dropna(subset=["label", "prediction"])
    assert len(used) == len(scored.dropna(subset=["label", "prediction"])) > 0
    want = {}
    for c in CATEGORY_COLUMNS:
        known = spellings(table, c)
        for level, own in used.groupby([known.get(v) or "" if isinstance(v, str) else "" for v in used[c]]):
            e = own.prediction - own.label
            want[c, level] = [len(own), np.sqrt((e**2).mean()), e.abs().mean(), e.mean()]
    got = {(r["column"], r.level): [r.n, r.rmse, r.mae, r.bias] for r in model_review.model_error_by_group(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        np.testing.assert_allclose(got[key], values, rtol=1e-8, atol=1e-9)


def test_published_model_scores_as_reported(spark, folder, scratch):
    before = spark.read.parquet(f"{folder}/scoring_models.parquet").count()
    report = {r.model_id: r for r in model_review.retrain_and_publish_model(spark, folder, output=scratch).collect()}
    new = max(report)
    assert len(report) == before + 1 and [i for i, r in report.items() if r.published] in ([], [new])
    assert report[new].published == all(report[new].rmse < r.rmse for i, r in report.items() if i != new)
    assert spark.read.parquet(f"{scratch}/scoring_models.parquet").count() == before + report[new].published
    assert landing.merge_landed_students(spark, folder).count() == spark.read.parquet(f"{scratch}/student_habits.parquet").count()
    rows = students.complete_students(students.read_students(spark, scratch))
    test = rows.filter(~students.is_train(rows.student_id))
    for model_id in [1, new] if report[new].published else [1]:
        scored = test.select(test.exam_score.alias("label"), models.student_prediction(models.load_model(spark, scratch, model_id), test).alias("p")).toPandas()
        e = scored.label - scored.p
        expected = [len(e), np.sqrt((e**2).mean()), (e**2).mean(), e.abs().mean(), 1 - (e**2).mean() / scored.label.var(ddof=0)]
        np.testing.assert_allclose([report[model_id][c] for c in ("n", "rmse", "mse", "mae", "r2")], expected, rtol=1e-7)


def test_new_model_is_published_when_none_is_saved(spark, sf0001, scratch):
    """The tables of a data folder, but without saved models."""
    for name in ("student_habits", "habit_csv_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    spark.read.parquet(f"{sf0001}/scoring_models.parquet").limit(0).write.parquet(f"{scratch}/in/scoring_models.parquet")
    (row,) = model_review.retrain_and_publish_model(spark, f"{scratch}/in", output=f"{scratch}/out").collect()
    assert (row.model_id, row.published) == (1, True)
    split = students.train_test_evaluation(spark, f"{scratch}/out").first()
    np.testing.assert_allclose([row.n, row.rmse, row.mae, row.r2], [split.n_test, split.rmse, split.mae, split.r2], rtol=1e-7)
    assert models.predict_rows(spark, f"{scratch}/out", 1).filter("prediction IS NOT NULL").count() >= row.n
