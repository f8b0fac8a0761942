import pytest

from fleetlens.operators import backups as b
from fleetlens.operators import restores as r
from tests.oracle import assert_same, duck

CASES = [
    (b.backup_summary_job, b.BACKUP_SUMMARY_SQL),
    (b.backup_history_report_job, b.BACKUP_HISTORY_REPORT_SQL),
    (b.backup_trend_job, b.BACKUP_TREND_SQL),
    (b.backup_coverage_job, b.BACKUP_COVERAGE_SQL),
    (b.missing_log_backups_job, b.MISSING_LOG_BACKUPS_SQL),
    (b.differential_growth_job, b.DIFFERENTIAL_GROWTH_SQL),
    (b.restore_chain_job, b.RESTORE_CHAIN_SQL),
    (b.restore_history_job, b.RESTORE_HISTORY_SQL),
    (b.restore_file_map_job, b.RESTORE_FILE_MAP_SQL),
    (b.backup_target_job, b.BACKUP_TARGET_SQL),
    (b.backup_compliance_job, b.BACKUP_COMPLIANCE_SQL),
    (b.log_chain_gaps_job, b.LOG_CHAIN_GAPS_SQL),
    (b.backup_throughput_job, b.BACKUP_THROUGHPUT_SQL),
    (b.slow_backups_job, b.SLOW_BACKUPS_SQL),
    (r.restore_plan_job, r.RESTORE_PLAN_SQL),
    (r.backup_retention_job, r.BACKUP_RETENTION_SQL),
    (r.drop_recovery_job, r.DROP_RECOVERY_SQL),
]

# Valid chains in the exported history have no breaks, so an empty result is right there.
MAY_BE_EMPTY = {b.log_chain_gaps_job}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, require_rows=job not in MAY_BE_EMPTY)
