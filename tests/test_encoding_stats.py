import math

import pytest
from pyspark.sql import functions as F

from scorecast.operators.encoding import FeatureLayout, build_layout, category_levels, layout_from_names
from scorecast.operators.stats import collect_stats, feature_statistics

# Small table with a missing token ('None'), an empty string and a constant column.
ROWS = [
    (1, "Good", 1.0, 20.0, 2.0),
    (2, "Fair", 2.0, 20.0, 4.0),
    (3, "Good", 3.0, 20.0, 5.0),
    (4, "None", 4.0, 20.0, 4.0),
    (5, "", 5.0, 20.0, 5.0),
]
SCHEMA = "id long, diet string, hours double, age double, score double"


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_levels_skip_missing_tokens_and_sort(table):
    rows = category_levels(table, ["diet"]).orderBy("position").collect()
    assert [(r.level, r.position, r.n) for r in rows] == [("Fair", 0, 1), ("Good", 1, 2)]


def test_layout_order_and_encoding(table):
    layout = build_layout(table, ["hours", "age"], ["diet"])
    assert layout.names == ["hours", "age", "diet_Fair", "diet_Good"]
    feats = {r.id: r.f for r in table.select("id", layout.features().alias("f")).collect()}
    assert feats[1] == [1.0, 20.0, 0.0, 1.0]
    assert feats[4] == [4.0, 20.0, 0.0, 0.0]


def test_statistics_guard_and_scaling(table):
    layout = build_layout(table, ["hours", "age"], ["diet"])
    stats = {r.position: r for r in feature_statistics(table, layout).collect()}
    assert stats[0].mean == 3.0 and stats[0].std == pytest.approx(1.5811388301, abs=1e-9)
    assert stats[1].raw_std == 0.0 and stats[1].std == 1.0
    assert stats[2].mean == pytest.approx(0.2) and stats[2].std == pytest.approx(0.4472135955, abs=1e-9)
    assert stats[3].mean == pytest.approx(0.4) and stats[3].std == pytest.approx(0.5477225575, abs=1e-9)
    s = collect_stats(feature_statistics(table, layout))
    scaled = table.filter("id = 1").select(layout.scaled_features(s.means, s.stds).alias("f")).first().f
    # The epsilon in the denominator must be there: (1 - 3) / (1.58113883 + 1e-8).
    assert scaled[0] == pytest.approx(-1.2649110561, abs=1e-9)
    assert scaled[0] != pytest.approx(-2 / 1.5811388300841898, abs=1e-12)
    assert scaled[1] == 0.0


def test_null_and_nan_are_skipped_by_statistics(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    layout = FeatureLayout.of(["x"], [])
    row = feature_statistics(df, layout).first()
    assert row.n == 2 and row.mean == 2.0
    assert row.std == pytest.approx(math.sqrt(2.0))
    one = feature_statistics(spark.createDataFrame([(1.0,)], "x double"), layout).first()
    assert one.raw_std is None and one.std == 1.0


def test_unseen_level_encodes_to_zeros(spark, table):
    layout = build_layout(table, ["hours"], ["diet"])
    other = spark.createDataFrame([(9, "Poor", 1.0, 1.0, 1.0), (10, None, None, 1.0, 1.0)], SCHEMA)
    feats = [r.f for r in other.orderBy("id").select(layout.features().alias("f")).collect()]
    assert feats[0] == [1.0, 0.0, 0.0]
    assert math.isnan(feats[1][0]) and feats[1][1:] == [0.0, 0.0]


def test_layout_from_names_keeps_order_and_underscores():
    layout = layout_from_names(["major_Computer Science", "age", "part_time_job_Yes"], ["age"], ["major", "part_time_job"])
    assert layout.specs == (("major", "Computer Science"), ("age", None), ("part_time_job", "Yes"))


def test_feature_stats_fail_on_unreadable_input_unless_fallback(spark, scratch):
    from pyspark.errors import AnalysisException

    from scorecast.plans.students import compute_feature_stats

    with pytest.raises(AnalysisException):
        compute_feature_stats(spark, f"{scratch}/missing")
    rows = compute_feature_stats(spark, f"{scratch}/missing", identity_width=3).orderBy("position").collect()
    assert [(r.position, r.mean, r.std) for r in rows] == [(0, 0.0, 1.0), (1, 0.0, 1.0), (2, 0.0, 1.0)]


def test_sparse_features_equal_dense_ones(spark, sf0001):
    from scorecast.plans import students

    dense = students.feature_label_project(spark, sf0001).selectExpr("student_id", "transform(features, x -> string(x)) AS f", "label")
    widened = "transform(sequence(0, width - 1), i -> string(coalesce(get(values, int(array_position(indices, i)) - 1), 0.0D))) AS f"
    sparse = students.sparse_student_features(spark, sf0001).selectExpr("student_id", widened, "label")
    assert dense.count() == sparse.count() and dense.exceptAll(sparse).count() == 0


def test_any_number_of_levels(spark):
    from scorecast.operators.encoding import sparse_features

    rows = spark.range(100_000).selectExpr("id", "lpad(id, 6, '0') AS code", "if(id % 2 = 0, 'even', NULL) AS level_0", "id / 2 AS half")
    got = sparse_features(rows, ["half"], ["code", "level_0"])
    assert got.columns == ["id", "code", "level_0", "half", "width", "indices", "values"]
    wrong = "width <> 100002 OR indices[1] <> id + 1 OR values[0] <> half OR size(indices) <> if(id % 2 = 0, 3, 2) OR size(values) <> size(indices)"
    assert got.count() == 100_000 and got.filter(wrong).count() == 0
