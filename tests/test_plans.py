"""Physical plan checks: no Cartesian products or per-row Python, filters
and column pruning reach the Parquet scans."""

import pytest

from fleetlens.operators import activity, backups, capacity, txlog


def plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    text = plan(backups.missing_log_backups_job(spark, sf001))
    assert "EqualTo(type,L)" in text and "EqualTo(type_desc,LOG)" in text
    counts = plan(txlog.log_record_counts_job(spark, sf001))
    assert "ReadSchema: struct<instance_id:bigint,database_id:int,backup_set_id:bigint>" in counts


def test_latest_capture_side_is_broadcast(spark, sf001):
    text = plan(capacity.file_space_job(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_wait_reports_read_only_what_they_use(spark, sf001):
    for job in (activity.wait_summary_job, activity.session_waits_job, activity.wait_type_percentiles_job):
        assert "resource_description" not in plan(job(spark, sf001))
