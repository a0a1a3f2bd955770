"""The continually trained model against fits on all earlier days' records in numpy."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from scorecast.operators.solver import fit_from_rows
from scorecast.plans.batches import training_records
from scorecast.streaming.incremental import incremental_training


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    """(n_train, n_test, rmse, mae) of each day but the first, and the number of all records."""
    rows = training_records(spark, sf0001).selectExpr("unix_micros(arrived_at) div 86400000000 AS day", "features", "label").toPandas()
    report = {}
    for day in sorted(rows.day.unique())[1:]:
        old, new = rows[rows.day < day], rows[rows.day == day]
        intercept, weights = fit_from_rows(np.stack(old.features), old.label.to_numpy(), 0.1, 0.1)
        e = new.label - intercept - np.stack(new.features) @ weights
        report[pd.Timestamp(day, unit="D").date()] = [len(old), len(new), np.sqrt((e**2).mean()), e.abs().mean()]
    assert len(report) > 1
    return report, len(rows)


def agrees(found, expected):
    got = {r.day: [r.n_train, r.n_test, r.rmse, r.mae] for r in found.collect()}
    assert got.keys() == expected.keys()
    for day, values in expected.items():
        np.testing.assert_allclose(got[day], values, rtol=1e-5)


def test_each_day_is_tested_by_a_fit_on_all_earlier_days(spark, sf0001, scratch, expected):
    found = incremental_training(spark, sf0001, output=f"{scratch}/out")
    assert found.columns == ["day", "n_train", "n_test", "rmse", "mse", "mae", "r2"]
    agrees(found, expected[0])
    stored = spark.read.parquet(f"{scratch}/out/models").toPandas()
    assert len(stored) == len(expected[0]) + 1
    assert stored.sort_values("day").n.iloc[-1] == expected[1]


def test_steps_late_files_and_a_restart_change_nothing(spark, sf0001, scratch, expected):
    """The message table lands in three files, the middle one last and after a stop."""
    table = pq.read_table(f"{sf0001}/habit_messages.parquet").sort_by("arrived_at")
    third = table.num_rows // 3
    landing = f"{scratch}/landing"
    spark.createDataFrame([], "run_id long, seq long, arrived_at timestamp, value string").write.parquet(landing)
    for name, part in (("a", table.slice(0, third)), ("c", table.slice(2 * third))):
        pq.write_table(part, f"{landing}/{name}.parquet")
    incremental_training(spark, sf0001, output=f"{scratch}/out", landing=landing, max_files_per_trigger=1)
    pq.write_table(table.slice(third, third), f"{landing}/b.parquet")
    agrees(incremental_training(spark, sf0001, output=f"{scratch}/out", landing=landing, max_files_per_trigger=1), expected[0])
