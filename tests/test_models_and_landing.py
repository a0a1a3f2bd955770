import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecast.operators import messages as M
from scorecast.operators.models import load_model
from scorecast.plans import landing, models, students
from scorecast.plans.documents import document_length_regression, word_count
from scorecast.operators.encoding import FeatureLayout
from scorecast.operators.regression import metric_columns
from scorecast.operators.stats import collect_stats, feature_statistics
from scorecast.operators.tablefit import part_moments
from scorecast.sources.tables import read_messages, read_table


def test_scores_match_numpy(spark, sf0001):
    model = load_model(spark, sf0001, 1)
    scored = models.score_message_records(spark, sf0001).collect()
    raw = {
        (r.run_id, r.seq, r.record_key): r.features
        for r in M.accepted(M.parse_records(read_messages(spark, sf0001), model.width)).collect()
    }
    w, m, s = (np.array(x) for x in (model.coefficients, model.means, model.stds))
    for r in scored[:50]:
        x = np.array(raw[(r.run_id, r.seq, r.record_key)])
        assert r.prediction == pytest.approx(model.intercept + w @ ((x - m) / (s + 1e-8)), rel=1e-12)


def test_predict_rows_is_null_for_missing_habits(spark, sf001):
    rows = models.predict_rows(spark, sf001).collect()
    stud = {r.student_id: r for r in read_table(spark, sf001, "student_habits").collect()}
    for r in rows[:200]:
        src = stud[r.student_id]
        if src.age is None or (isinstance(src.age, float) and math.isnan(src.age)):
            assert r.prediction is None


def test_holdout_metrics_for_each_model(spark, sf001):
    out = {r.model_id: r for r in models.evaluate_holdout(spark, sf001).collect()}
    assert sorted(out) == list(range(1, 9))
    assert out[7].n != out[1].n  # model 7 is 55 wide and accepts other records


def test_fit_elastic_net_matches_mllib(spark, sf001):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    ours = students.fit_elastic_net(spark, sf001).first()
    rows = students.complete_students(students.read_students(spark, sf001))
    layout = students.student_layout(rows)
    stats = collect_stats(feature_statistics(rows, layout))
    data = rows.select(layout.scaled_features(stats.means, stats.stds).alias("features"), F.col("exam_score").alias("label"))
    mllib = LinearRegression(maxIter=1000, tol=1e-12, regParam=0.1, elasticNetParam=0.1).fit(
        data.select(array_to_vector("features").alias("features"), "label")
    )
    assert ours.intercept == pytest.approx(mllib.intercept, abs=1e-4)
    assert np.allclose(ours.coefficients, mllib.coefficients.toArray(), atol=1e-4)


def test_word_count_regression_matches_known_values(spark, sf0001):
    # Word count alone; the fit is invariant to feature scaling, so raw words give the same error.
    docs = read_table(spark, sf0001, "documents", ["text", "n_chars"]).filter("text IS NOT NULL AND n_chars IS NOT NULL")
    data = docs.select(F.array(word_count(F.col("text")).cast("double")).alias("features"), F.col("n_chars").cast("double").alias("label"))
    b0, w = part_moments(data.withColumn("_gk", F.lit(0).cast("long")))[0].fit(0.1, 0.1)
    assert w[0] == pytest.approx(6.1548, abs=1e-4) and b0 == pytest.approx(42.9940, abs=1e-3)
    pred = F.element_at("features", 1) * float(w[0]) + b0
    row = data.select("label", pred.alias("p")).agg(*metric_columns(F.col("label"), F.col("p"))).first()
    assert row.rmse == pytest.approx(199.0694, abs=1e-3) and row.r2 == pytest.approx(0.9949, abs=1e-4)
    flagship = document_length_regression(spark, sf0001).first()
    assert flagship.n == row.n and flagship.rmse <= row.rmse + 1e-9


def _landing(spark, folder, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "landed_at", F.current_timestamp()
    )
    df.coalesce(1).write.parquet(f"{folder}/habit_csv_files.parquet")


def test_csv_schema_report_and_levels(spark, scratch):
    from scorecast.layout import CATEGORY_COLUMNS, HABIT_COLUMNS
    from scorecast.sources.csv_landing import CANONICAL_ORDER

    def line(order, sid, gender, score="70.5", notes=None):
        values = {"student_id": sid, "exam_score": score, "notes": notes}
        values.update({h: "1.0" for h in HABIT_COLUMNS})
        values.update({c: "No" for c in CATEGORY_COLUMNS})
        values["gender"] = gender
        return ",".join(values[c] for c in order)

    canonical = list(CANONICAL_ORDER)
    shuffled = canonical[:1] + list(reversed(canonical[1:-1])) + canonical[-1:] + ["notes"]
    # Made-up landed files: one clean, one with a byte-order mark, CRLF line ends, a shuffled
    # header and a notes column holding quotes and commas.
    files = {
        "a.csv": [",".join(canonical), line(canonical, "S1", "Female"), "", "   ", "S2,short",
                  line(canonical, "S3", "female", score="abc"), line(canonical, "S4", "NA")],
        "b.csv": ["\ufeff" + ",".join(shuffled) + "\r", line(shuffled, "S5", "Male", notes='"said ""hi"", then, left"') + "\r"],
    }
    _landing(spark, scratch, files)
    report = {r.file_name: r for r in landing.csv_schema_report(spark, scratch).collect()}
    a, b = report["a.csv"], report["b.csv"]
    assert (a.has_bom, a.crlf, a.header_ok, a.same_order) == (False, False, True, True)
    assert (a.n_lines, a.n_blank, a.n_wrong_fields, a.n_bad_number, a.n_rows) == (6, 2, 1, 1, 2)
    assert (b.has_bom, b.crlf, b.header_ok, b.same_order) == (True, True, True, False)
    assert (b.n_lines, b.n_rows) == (1, 1)
    levels = {(r.file_name, r.column, r.level): (r.n, r.width) for r in landing.csv_category_levels(spark, scratch).collect()}
    assert levels[("a.csv", "gender", "Female")] == (1, 17 + 12) and ("a.csv", "gender", "NA") not in levels
    assert levels[("b.csv", "gender", "Male")] == (1, 17 + 12)


def _student_line(order, sid, score, **cells):
    values = {c: "2.5" for c in order} | {"student_id": sid, "exam_score": score, "gender": "Male", "major": "Law"} | cells
    return ",".join(values[c] for c in order)


def test_csv_files_become_typed_rows_and_update_students(spark, scratch, sf0001):
    from scorecast.sources.csv_landing import CANONICAL_ORDER

    order, turned = list(CANONICAL_ORDER), list(reversed(CANONICAL_ORDER))
    known = students.read_students(spark, sf0001).first().student_id
    # Made-up survey files: one in the usual order, one turned round with a mark, carriage returns and another column,
    # one whose header repeats a column.
    files = {
        "a.csv": [",".join(order), _student_line(order, known, "70.5", gender="#NA"), "", "S2,short", _student_line(order, "S3", "7d"),
                  _student_line(order, "S4", " 1e1 ", major='"Law, ""old"""')],
        "b.csv": ["\ufeff" + ",".join([*turned, "x"]) + "\r", _student_line(turned, known, "-nan") + ",1\r", _student_line(turned, "NA", "5") + ",\r"],
        "c.csv": [",".join([*order, "age"]), _student_line(order, "S5", "1") + ",1"],
    }
    os.makedirs(f"{scratch}/files")
    for i, (name, lines) in enumerate(files.items()):
        with open(f"{scratch}/files/{name}", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(f"{scratch}/files/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    _landing(spark, scratch, files)
    expected = [("a.csv", 2, known, 70.5, None, "Law"), ("a.csv", 6, "S4", 10.0, "Male", 'Law, "old"'),
                ("b.csv", 2, known, None, "Male", "Law"), ("b.csv", 3, None, 5.0, "Male", "Law")]
    # Blocks of 700 bytes cut the files in the middle of lines.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        from_files = landing.csv_scan(spark, scratch, f"{scratch}/files").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for rows in (landing.csv_scan(spark, scratch).collect(), from_files):
        found = [(r.file_name.rsplit("/")[-1], r.line_no, r.student_id, r.exam_score, r.gender, r.major) for r in rows]
        assert sorted(found, key=lambda r: r[:2]) == expected
    before = students.read_students(spark, sf0001)
    merged = landing.merge_landed_students(spark, sf0001, f"{scratch}/files", f"{scratch}/merged")
    assert merged.columns == before.columns
    [row] = merged.filter(F.col("student_id") == known).collect()
    assert row.exam_score is None and row.gender == "Male" and row.age == 2.5
    others = before.filter(F.col("student_id") != known)
    assert merged.count() == others.count() + 2
    assert others.exceptAll(merged).isEmpty()


def test_penalties_are_compared_on_unseen_folds(spark, sf0001):
    import hashlib

    from scorecast.operators.solver import fit_from_rows

    out = {(r.reg_param, r.elastic_net_param): r for r in students.tune_penalties(spark, sf0001).collect()}
    rows = students.complete_students(students.read_students(spark, sf0001))
    layout = students.student_layout(rows)
    data = rows.select("student_id", layout.features().alias("x"), "exam_score").collect()
    X, y = np.array([r.x for r in data]), np.array([r.exam_score for r in data])
    fold = np.array([int(hashlib.md5(f"42:{r.student_id}".encode()).hexdigest()[:8], 16) % 5 for r in data])
    for penalty in ((0.1, 0.0), (1.0, 0.1)):
        predicted = np.zeros(len(y))
        for k in range(5):
            b0, w = fit_from_rows(X[fold != k], y[fold != k], *penalty)
            predicted[fold == k] = b0 + X[fold == k] @ w
        found = out[penalty]
        assert found.n == len(y) and found.mse == pytest.approx(np.mean((y - predicted) ** 2), rel=1e-6)
        assert found.r2 == pytest.approx(1 - found.mse / y.var(), rel=1e-6)
    assert [r.rmse for r in out.values() if r.best] == [min(r.rmse for r in out.values())]
