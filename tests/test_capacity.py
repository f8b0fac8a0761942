import pytest

from fleetlens.operators import capacity as c
from tests.oracle import assert_same, duck

CASES = [
    (c.file_space_job, c.FILE_SPACE_SQL),
    (c.file_io_job, c.FILE_IO_SQL),
    (c.file_health_job, c.FILE_HEALTH_SQL),
    (c.database_size_job, c.DATABASE_SIZE_SQL),
    (c.database_inventory_job, c.DATABASE_INVENTORY_SQL),
    (c.database_free_space_job, c.DATABASE_FREE_SPACE_SQL),
    (c.volume_usage_job, c.VOLUME_USAGE_SQL),
    (c.volume_file_counts_job, c.VOLUME_FILE_COUNTS_SQL),
    (c.monthly_growth_job, c.MONTHLY_GROWTH_SQL),
    (c.mean_monthly_growth_job, c.MEAN_MONTHLY_GROWTH_SQL),
    (c.autogrowth_events_job, c.AUTOGROWTH_EVENTS_SQL),
    (c.autogrowth_by_job_job, c.AUTOGROWTH_BY_JOB_SQL),
    (c.autogrowth_daily_job, c.AUTOGROWTH_DAILY_SQL),
    (c.temp_space_usage_job, c.TEMP_SPACE_USAGE_SQL),
    (c.temp_file_config_job, c.TEMP_FILE_CONFIG_SQL),
    (c.misplaced_temp_files_job, c.MISPLACED_TEMP_FILES_SQL),
    (c.table_placement_job, c.TABLE_PLACEMENT_SQL),
    (c.capacity_runway_job, c.CAPACITY_RUNWAY_SQL),
    (c.io_latency_delta_job, c.IO_LATENCY_DELTA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
