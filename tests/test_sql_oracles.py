import pytest

from scorecast.plans import batches, messages, models, producer, quality, students
from tests.helpers import compare

CASES = [
    (students.category_levels, students.CATEGORY_LEVELS_SQL),
    (students.train_test_split, students.TRAIN_TEST_SPLIT_SQL),
    (producer.message_manifest, producer.MESSAGE_MANIFEST_SQL),
    (producer.fixed_size_messages, producer.FIXED_SIZE_MESSAGES_SQL),
    (quality.duplicate_student_report, quality.DUPLICATE_STUDENT_SQL),
    (messages.sequence_gap_report, messages.SEQUENCE_GAP_SQL),
    (messages.dedupe_resent_messages, messages.DEDUPE_RESENT_SQL),
    (messages.late_messages, messages.LATE_MESSAGES_SQL),
    (models.model_coefficient_table, models.MODEL_COEFFICIENT_SQL),
    (batches.batch_ordinal, batches.BATCH_ORDINAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    ok, msg = compare(query(spark, sf001), sf001, sql)
    assert ok, msg


@pytest.mark.parametrize("query,sql", CASES[:9], ids=[q.__name__ for q, _ in CASES[:9]])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    ok, msg = compare(query(spark, odd), odd, sql)
    assert ok, msg
