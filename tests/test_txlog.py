import pytest

from fleetlens.operators import txlog as x
from tests.oracle import assert_same, duck

CASES = [
    (x.log_health_job, x.LOG_HEALTH_SQL),
    (x.log_space_report_job, x.LOG_SPACE_REPORT_SQL),
    (x.log_occupancy_job, x.LOG_OCCUPANCY_SQL),
    (x.log_reuse_job, x.LOG_REUSE_SQL),
    (x.log_segment_audit_job, x.LOG_SEGMENT_AUDIT_SQL),
    (x.log_usage_by_query_job, x.LOG_USAGE_BY_QUERY_SQL),
    (x.log_usage_by_session_job, x.LOG_USAGE_BY_SESSION_SQL),
    (x.checkpoint_records_job, x.CHECKPOINT_RECORDS_SQL),
    (x.table_log_records_job, x.TABLE_LOG_RECORDS_SQL),
    (x.transaction_records_job, x.TRANSACTION_RECORDS_SQL),
    (x.dropped_object_records_job, x.DROPPED_OBJECT_RECORDS_SQL),
    (x.log_record_counts_job, x.LOG_RECORD_COUNTS_SQL),
    (x.locate_log_records_job, x.LOCATE_LOG_RECORDS_SQL),
    (x.log_volume_by_table_job, x.LOG_VOLUME_BY_TABLE_SQL),
    (x.long_transactions_job, x.LONG_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
