import pytest
from pyspark.sql import functions as F

from scorecast.operators import messages as M

# Made-up wire lines covering good, odd and broken inputs (width 2).
CASES = [
    ('{"0":{"feature-0":1.5,"feature-1":2,"label":70.0},"1":{"feature-0":3.0,"feature-1":4,"label":80.0}}',
     [("0", [1.5, 2.0], 70.0, None), ("1", [3.0, 4.0], 80.0, None)]),
    ('{"0":{"feature-0":true,"feature-1":false,"label":1.0}}', [("0", [1.0, 0.0], 1.0, None)]),
    ('{"0":{"label":1.0,"feature-1":2,"note":"x","feature-0":1}}', [("0", [1.0, 2.0], 1.0, None)]),
    ('{"0":{"feature-0":1,"feature-1":2,"label":90}}', [("0", [1.0, 2.0], 90.0, None)]),
    ('{"0":{"feature-0":"1.5","feature-1":2,"label":3}}', [("0", [1.5, 2.0], 3.0, None)]),
    ('{"0":{"feature-0":1', "bad_message"),
    ("", "bad_message"),
    ("null", "bad_message"),
    ("[1,2]", "bad_message"),
    ("some text", "bad_message"),
    ("{}", []),
    ('{"0":{"feature-0":1,"feature-2":3,"label":1.0}}', [("0", None, None, "bad_feature")]),
    ('{"0":{"feature-0":1,"feature-1":2}}', [("0", None, None, "bad_label")]),
    ('{"0":5,"1":{"feature-0":1,"feature-1":2,"label":1.0}}', [("0", None, None, "bad_record"), ("1", [1.0, 2.0], 1.0, None)]),
    ('{"0":{"feature-0":NaN,"feature-1":2,"label":1.0}}', [("0", None, None, "bad_feature")]),
    ('{"0":{"feature-0":null,"feature-1":2,"label":1.0}}', [("0", None, None, "bad_feature")]),
    ('{"0":{"feature-0":1,"feature-1":2,"feature-2":3,"label":1.0}}', [("0", None, None, "bad_width")]),
    ('{"0":{"label":1.0}}', [("0", None, None, "bad_width")]),
    ('{"0":{"feature-0":1,"feature-1":2,"label":NaN}}', [("0", None, None, "bad_label")]),
    ('{"0":"text"}', [("0", None, None, "bad_record")]),
    ('{"0":{"feature-0":"5d","feature-1":2,"label":1.0}}', [("0", None, None, "bad_feature")]),
    ('{"0":{"feature-0":1,"feature-1":2,"label":"7f"}}', [("0", None, None, "bad_label")]),
    ('{"0":{"feature-0":1,"feature-1":2,"label":1.0}} and more', "bad_message"),
    ('{"0":{"feature-0":1,"feature-1":2,"label":1.0}}{"1":5}', "bad_message"),
    ('{"0":{"feature-0":1,"feature-1":2,"label":1.0}},{"1":5}', "bad_message"),
    ("{'0':{'feature-0':1,'feature-1':2,'label':1.0}}", "bad_message"),
    ('{"0":5,"1":{"feature-0":1,"feature-1":2,"label":1.0},"0":{"feature-0":3,"feature-1":4,"label":2.0}}',
     [("0", [3.0, 4.0], 2.0, None), ("1", [1.0, 2.0], 1.0, None)]),
    (' {"0":{"feature-0":9,"feature-0":1,"feature-1":2,"label":1.0},"1":7} ', [("0", [1.0, 2.0], 1.0, None), ("1", None, None, "bad_record")]),
    ('{"0":{"feature-0":1,"feature-1":2,"feature-2":NaN,"label":1.0}}', [("0", None, None, "bad_feature")]),
    ('{"0":{"feature-0":1,"feature-1":2,"feature-3":3,"label":1.0}}', [("0", None, None, "bad_feature")]),
    ('{"0":{"feature-0,feature-1":1,"label":1.0}}', [("0", None, None, "bad_feature")]),
    ('{"0":{"feature-0":1,"feature-1":2,"feature-2":3,"feature-3":4,"feature-4":5,"label":1.0}}', [("0", None, None, "bad_width")]),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "seq long, value string")


def test_records_and_reasons(lines):
    got = {}
    for r in M.parse_records(lines, 2).collect():
        got.setdefault(r.seq, []).append((r.record_key, r.features, r.label, r.reason))
    for i, (_, want) in enumerate(CASES):
        if want == "bad_message":
            assert i not in got
        else:
            assert sorted(got.get(i, [])) == sorted(want), CASES[i][0]


def test_rejected_lines_and_records(lines):
    bad = {(r.seq, r.record_key): r for r in M.rejected(lines, 2, keep=["seq"]).collect()}
    for i, (line, want) in enumerate(CASES):
        if want == "bad_message":
            assert bad[(i, None)].reason == "bad_message" and bad[(i, None)].raw == line
    assert bad[(13, "0")].raw == "5" and bad[(13, "0")].reason == "bad_record"
    assert bad[(19, "0")].raw == '"text"'
    assert "NaN" in bad[(14, "0")].raw and '"NaN"' not in bad[(14, "0")].raw


def test_accepted_plus_rejected_equals_members(lines):
    records = M.parse_records(lines, 2)
    members = M.explode_members(M.decode_lines(lines)).count()
    accepted = records.filter(F.col("reason").isNull()).count()
    rejected = M.rejected(lines, 2).filter(F.col("record_key").isNotNull()).count()
    assert accepted + rejected == members


def test_feature_keys_follow_numeric_order(spark):
    rec = ",".join(f'"feature-{j}":{j}' for j in reversed(range(12)))
    df = spark.createDataFrame([(0, '{"0":{' + rec + ',"label":1}}')], "seq long, value string")
    row = M.parse_records(df, 12).first()
    assert row.reason is None and row.features == [float(j) for j in range(12)]


def test_zero_fill_mode(lines):
    rows = M.zero_fill(M.parse_records(lines, 2), 2).filter("seq = 11").collect()
    assert [(r.features, r.label, r.zeroed) for r in rows] == [([0.0, 0.0], 0.0, True)]


def test_decode_counts_members(lines):
    rows = {r.seq: r for r in M.decode_lines(lines).collect()}
    assert rows[0].ok and rows[0].n_records == 2
    assert rows[10].ok and rows[10].n_records == 0
    assert not rows[7].ok and rows[7].n_records is None


def test_every_line_has_one_first_row(lines):
    outcomes = M.parse_outcomes(lines, 2, keep_empty_lines=True)
    firsts = outcomes.filter(M.is_first_row_of_line()).groupBy("seq").count().collect()
    assert sorted((r.seq, r["count"]) for r in firsts) == [(i, 1) for i in range(len(CASES))]


def test_last_of_repeated_keys_keeps_its_position(spark):
    lines = spark.createDataFrame([('{"0":1,"1":2,"0":3,"2":4}',), (None,)], "value string")
    decoded = M.decode_lines(lines)
    assert [(r.ok, r.n_records) for r in decoded.collect()] == [(True, 3), (False, None)]
    members = M.explode_members(decoded).select("position", "record_key", M.member_json(F.col("_member")).alias("raw"))
    assert sorted(map(tuple, members.collect())) == [(1, "1", "2"), (2, "0", "3"), (3, "2", "4")]


def test_split_counts_add_up_to_the_table(spark, sf0001):
    from scorecast.plans.messages import run_split_record_counts

    rows = {r.split: r for r in run_split_record_counts(spark, sf0001).collect()}
    lines = spark.read.parquet(f"{sf0001}/habit_messages.parquet")
    members = M.explode_members(M.decode_lines(lines)).count()
    assert set(rows) == {"train", "test", "unknown"}
    assert sum(r.n_lines for r in rows.values()) == lines.count()
    assert sum(r.n_accepted + r.n_rejected for r in rows.values()) == members


def test_texts_that_only_java_reads_as_numbers_are_rejected(spark):
    # Made-up lines: hexadecimal and suffixed numbers as texts, and "NaN" both as a text and bare.
    lines = {
        '{"0":{"feature-0":"0x1p3","label":1}}': (M.BAD_FEATURE, '{"feature-0":"0x1p3","label":1}'),
        '{"0":{"feature-0":"5","label":"0x10"}}': (M.BAD_LABEL, '{"feature-0":"5","label":"0x10"}'),
        '{"0":{"feature-0":"5d","label":2}}': (M.BAD_FEATURE, '{"feature-0":"5d","label":2}'),
        '{"0":{"feature-0":NaN,"label":1,"note":"NaN","z":null}}': (M.BAD_FEATURE, '{"feature-0":NaN,"label":1,"note":"NaN","z":null}'),
        '{"0":"NaN"}': (M.BAD_RECORD, '"NaN"'), '{"0":NaN}': (M.BAD_RECORD, "NaN"),
        '{"0":{"feature-0":"1e3","label":" 7 "}}': (None, None),
    }
    df = spark.createDataFrame([(k, v) for k, v in enumerate(lines)], "seq long, value string")
    expected = dict(enumerate(lines.values()))
    too_narrow = expected | {1: (M.BAD_WIDTH, expected[1][1]), 6: (M.BAD_WIDTH, '{"feature-0":"1e3","label":" 7 "}')}
    for width, outcome in ((1, expected), (F.lit(1), expected), (2, too_narrow)):
        assert {r.seq: (r.reason, r.raw) for r in M.parse_outcomes(df, width).collect()} == outcome


def test_order_of_keys_and_other_keys_do_not_matter(spark):
    value = '{"0": {"feature-1": 2, "label": 3, "feature-0": true}, "1": {"label": "4", "feature-0": "1", "x": {}, "feature-1": 2.0}, "2": {"feature-0": 1, "feature-1": 2}}'
    found = M.parse_records(spark.createDataFrame([(value,)], "value string"), 2).orderBy("record_key").select("d", "features", "label", "reason").collect()
    assert [tuple(r) for r in found] == [(2, [1.0, 2.0], 3.0, None), (2, [1.0, 2.0], 4.0, None), (2, None, None, "bad_label")]
