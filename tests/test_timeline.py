import datetime as dt
import random

from pyspark.sql import functions as F

from scorecast.operators.timeline import all_windows, batch_start, latest_before, running_totals

UTC = dt.timezone.utc


def _ts(seconds):
    return dt.datetime(2026, 9, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def test_batch_start_is_epoch_aligned(spark):
    df = spark.createDataFrame([(_ts(19.999),), (_ts(20),)], "t timestamp")
    got = [r.b for r in df.select(batch_start(F.col("t")).alias("b")).collect()]
    assert [g.replace(tzinfo=None) for g in got] == [dt.datetime(2026, 9, 1, 0, 0, 10), dt.datetime(2026, 9, 1, 0, 0, 20)]


def test_running_totals_across_days(spark):
    random.seed(1)
    starts = sorted(random.sample(range(0, 5 * 86400, 10), 300))
    rows = [(_ts(s), random.randint(0, 9)) for s in starts]
    out = running_totals(spark.createDataFrame(rows, "b timestamp, n long"), "b", ["n"]).orderBy("b").collect()
    acc = 0
    for (_, n), r in zip(rows, out):
        acc += n
        assert r.running_n == acc


def test_latest_before_is_strict(spark):
    random.seed(2)
    targets = sorted(random.sample(range(0, 4 * 86400, 10), 100))
    sources = sorted(random.sample(range(0, 4 * 86400, 10), 60)) + [targets[5]]
    t = spark.createDataFrame([(_ts(s),) for s in targets], "b timestamp")
    s = spark.createDataFrame([(_ts(x),) for x in set(sources)], "src timestamp")
    got = {r.b.replace(tzinfo=None): r.prev for r in latest_before(t, "b", s, "src", "prev").collect()}
    for x in targets:
        earlier = [y for y in sources if y < x]
        want = _ts(max(earlier)).replace(tzinfo=None) if earlier else None
        prev = got[_ts(x).replace(tzinfo=None)]
        assert (prev.replace(tzinfo=None) if prev else None) == want


def test_all_windows_spans_days(spark):
    bounds = spark.createDataFrame([(_ts(86400 - 30), _ts(86400 + 20))], "first timestamp, last timestamp")
    got = sorted(r.batch_start.replace(tzinfo=None) for r in all_windows(bounds, "first", "last").collect())
    assert len(got) == 6 and got[0] == _ts(86400 - 30).replace(tzinfo=None)
