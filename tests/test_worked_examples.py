"""Worked examples with hand-computed results on tables built here.

All names, hosts and values below are made up for the tests.
"""

import datetime
from decimal import Decimal

import pytest

from fleetlens.operators import activity, backups, capacity, txlog
from tests.builders import frame, ts

CAP = ts("2026-06-30 06:00:00")


def db_row(database_id, name, **kw):
    row = dict(instance_id=1, captured_at=CAP, database_id=database_id, name=name, recovery_model=1,
               recovery_model_desc="FULL", state_desc="ONLINE", user_access_desc="MULTI_USER", is_distributor=False)
    row.update(kw)
    return row


def backup(set_id, name, type_, start, size=1048576, **kw):
    row = dict(backup_set_id=set_id, instance_id=1, database_name=name, type=type_, backup_start_date=ts(start),
               backup_finish_date=ts(start) + datetime.timedelta(minutes=5), backup_size=Decimal(size),
               compressed_backup_size=Decimal(size), is_copy_only=False, first_lsn=Decimal(set_id * 1000),
               last_lsn=Decimal(set_id * 1000 + 500), media_set_id=set_id, devices=[f"X:\\b\\{set_id}.bak"],
               restores=[])
    row.update(kw)
    return row


def test_backup_summary_counts_calendar_days_and_keeps_unbacked(spark):
    dbs = frame(spark, "db_snapshots", [db_row(5, "Sales "), db_row(6, "empty")])
    bh = frame(spark, "backup_history", [
        backup(1, "sales", "D", "2026-01-01 23:59:00"),
        backup(2, "SALES", "D", "2026-01-02 00:01:00"),
        backup(2, "SALES", "D", "2026-01-02 00:01:00"),
    ])
    rows = {r.database_name: r for r in backups.backup_summary(dbs, bh).collect()}
    assert rows["Sales "].days_between == 1 and rows["Sales "].backup_count == 2
    assert rows["Sales "].backup_type == "Full Database"
    assert rows["empty"].backup_count == 0 and rows["empty"].backup_type is None and rows["empty"].days_between is None


def test_backup_history_report_labels_and_sizes(spark):
    dbs = frame(spark, "db_snapshots", [db_row(5, "sales")])
    start = ts("2026-06-01 00:00:00")
    bh = frame(spark, "backup_history", [backup(
        1, "sales", "D", "2026-06-01 00:00:00", size=10485760, compressed_backup_size=Decimal(3145728),
        backup_finish_date=start + datetime.timedelta(seconds=3723))])
    r = backups.backup_history_report(dbs, bh).collect()[0]
    assert (r.duration_seconds, r.duration_label) == (3723, "1h 2m 3s")
    assert (r.size_mb, r.compressed_mb, r.compression_ratio) == (Decimal("10.00"), Decimal("3.00"), Decimal("3.33"))
    with pytest.raises(ValueError):
        backups.backup_history_report(dbs, bh, type_code="X")


def test_backup_coverage_backup_before_since_counts_as_none(spark):
    dbs = frame(spark, "db_snapshots", [db_row(5, "sales"), db_row(2, "tempdb")])
    bh = frame(spark, "backup_history", [backup(1, "sales", "D", "2026-01-01 00:00:00")])
    rows = backups.backup_coverage(dbs, bh, since="2026-02-01 00:00:00").collect()
    assert len(rows) == 1 and rows[0].is_missing and rows[0].backup_set_id is None


def test_differential_growth_ranks_and_percent(spark):
    mb = 1048576
    bh = frame(spark, "backup_history", [
        backup(1, "db", "D", "2026-01-01 00:00:00", size=300 * mb, first_lsn=Decimal(77)),
        *[backup(i + 2, "db", "I", f"2026-01-0{i + 2} 00:00:00", size=s * mb, differential_base_lsn=Decimal(77))
          for i, s in enumerate([10, 50, 100, 200])],
    ])
    rows = sorted(backups.differential_growth(bh).collect(), key=lambda r: r.diff_rank)
    assert [(r.diff_rank, r.diff_pct) for r in rows] == [(1, 3), (2, 16), (3, 33)]


def test_restore_chain_steps(spark):
    bh = frame(spark, "backup_history", [
        backup(1, "db", "D", "2026-01-01 00:00:00"), backup(2, "db", "L", "2026-01-02 00:00:00"),
        backup(3, "db", "D", "2026-01-03 00:00:00"), backup(4, "db", "I", "2026-01-04 00:00:00"),
        backup(5, "db", "L", "2026-01-05 00:00:00"), backup(6, "db", "L", "2026-01-06 00:00:00"),
        backup(7, "nofull", "L", "2026-01-06 00:00:00"),
    ])
    rows = sorted(backups.restore_chain(bh).collect(), key=lambda r: r.step_no)
    assert [(r.step_no, r.step, r.backup_set_id) for r in rows] == [
        (1, "FILELIST", 3), (2, "RESTORE_DATABASE", 3), (3, "LOG", 5), (4, "LOG", 6), (5, "RECOVERY", None)]


def test_restore_chain_numbers_long_chains_across_ranges(spark):
    from fleetlens.plans.ranking import ordered_row_number
    df = spark.range(1, 2001).selectExpr("1 AS k", "id * 7 AS v")
    got = ordered_row_number(df, ["k"], "v", bucket_width=64).orderBy("v").collect()
    assert [r.row_no for r in got] == list(range(1, 2001))


def test_log_chain_gaps_finds_a_break(spark):
    bh = frame(spark, "backup_history", [
        backup(1, "db", "L", "2026-01-01 00:00:00", first_lsn=Decimal(100), last_lsn=Decimal(200)),
        backup(2, "db", "L", "2026-01-01 01:00:00", first_lsn=Decimal(200), last_lsn=Decimal(300)),
        backup(3, "db", "L", "2026-01-01 02:00:00", first_lsn=Decimal(350), last_lsn=Decimal(400)),
    ])
    rows = backups.log_chain_gaps(bh).collect()
    assert [(r.prev_backup_set_id, r.backup_set_id, r.prev_last_lsn, r.first_lsn) for r in rows] == [
        (2, 3, Decimal(300), Decimal(350))]


def file_row(database_id, file_id, **kw):
    row = dict(instance_id=1, captured_at=CAP, database_id=database_id, file_id=file_id, logical_name=f"f{file_id}",
               physical_name="D:\\data\\f.mdf", type_desc="ROWS", size_pages=1000, used_pages=333, max_size=-1,
               growth=0, is_percent_growth=False)
    row.update(kw)
    return row


def test_file_space_rounding(spark):
    f = frame(spark, "file_snapshots", [file_row(5, 1)])
    r = capacity.file_space(f).collect()[0]
    assert (r.size_mb, r.used_mb, r.free_mb) == (Decimal("7.81"), Decimal("2.60"), Decimal("5.21"))
    assert (r.used_pct, r.free_pct, r.growth_label, r.max_label) == (
        Decimal("33.29"), Decimal("66.71"), "DISABLED", "UNLIMITED")
    w = capacity.file_space(f, whole_mb=True).collect()[0]
    assert (w.size_mb, w.used_mb, w.free_mb, w.used_pct, w.free_pct) == (
        Decimal(7), Decimal(2), Decimal(5), Decimal("28.57"), Decimal("71.43"))


def test_file_io_zero_divisors(spark):
    f = frame(spark, "file_snapshots", [file_row(5, 1, num_of_reads=10, num_of_writes=0, num_of_bytes_read=100,
                                                num_of_bytes_written=0, io_stall_read_ms=105, io_stall_write_ms=0,
                                                io_stall=105)])
    r = capacity.file_io(f).collect()[0]
    assert (r.read_latency_ms, r.write_latency_ms, r.total_latency_ms) == (10, 0, 10)
    assert r.read_write_bytes_ratio is None and r.read_write_stall_ratio is None


def test_database_size_sums_before_truncating_and_target_truncates_per_file(spark):
    f = frame(spark, "file_snapshots", [file_row(5, 1, size_pages=200, volume_mount_point="D:\\",
                                                 volume_available_bytes=5 * 1048576),
                                        file_row(5, 3, size_pages=200)])
    assert capacity.database_size(f).collect()[0].data_mb == 3
    dbs = frame(spark, "db_snapshots", [db_row(5, "sales")])
    r = backups.backup_target(dbs, f).collect()[0]
    assert (r.data_mb, r.target_label) == (2, "D : 5")


def test_monthly_growth_and_mean(spark):
    def audit_row(i, day, kb):
        return dict(audit_id=i, instance_id=1, database_name="Sales", file_logical_name="f", physical_name="d:\\f.mdf",
                    file_type="ROWS", log_date_time=ts(day + " 01:00:00"), file_size_kb=kb)
    a = frame(spark, "size_audit", [audit_row(1, "2026-01-01", 100 * 1024), audit_row(2, "2026-01-02", 101 * 1024),
                                    audit_row(3, "2026-02-01", 130 * 1024), audit_row(4, "2026-04-01", 95 * 1024)])
    g = sorted(capacity.monthly_growth(a).collect(), key=lambda r: r.month)
    assert [(r.month_mean_mb, r.growth_mb) for r in g] == [(100, 30), (130, -35), (95, None)]
    assert capacity.mean_monthly_growth(capacity.monthly_growth(a)).collect()[0].mean_growth_mb == -2


def test_log_health_unlisted_drive_and_no_log_backup(spark):
    dbs = frame(spark, "db_snapshots", [db_row(5, "sales", log_size_mb=200.0, log_used_pct=Decimal("12.50"),
                                               log_segment_count=3)])
    f = frame(spark, "file_snapshots", [file_row(5, 2, type_desc="LOG")])
    bh = frame(spark, "backup_history", [backup(1, "other", "L", "2026-01-01 00:00:00")])
    r = txlog.log_health(dbs, f, bh).collect()[0]
    assert (r.log_used_mb, r.log_segment_count, r.drive_free_mb, r.last_log_backup) == (Decimal("25.00"), 3, None, None)
    assert r.growth_label == "0 MB"


@pytest.mark.parametrize(
    "growth, percent, label", [(1024, False, "8 MB"), (1100, False, "8 MB"), (0, False, "0 MB"), (10, True, "10 %"), (0, True, "0 %")]
)
def test_log_health_growth_in_whole_mb_or_percent(spark, growth, percent, label):
    log = frame(spark, "file_snapshots", [file_row(5, 2, type_desc="LOG", growth=growth, is_percent_growth=percent)])
    r = txlog.log_health(frame(spark, "db_snapshots", [db_row(5, "sales")]), log, frame(spark, "backup_history", []))
    assert [x.growth_label for x in r.collect()] == [label]


def test_locate_log_records_converts_and_finds_backup(spark):
    rec = frame(spark, "log_records", [
        dict(instance_id=1, database_id=5, current_lsn="0000002a:00000100:0003", previous_lsn="x", operation="o",
             context="c", transaction_id="t", log_record_length=1),
        dict(instance_id=1, database_id=5, current_lsn="0000002B:00000001:0001", previous_lsn="x", operation="o",
             context="c", transaction_id="t", log_record_length=1)])
    lsn = Decimal("42000000025600003")
    bh = frame(spark, "backup_history", [
        backup(9, "sales", "L", "2026-01-01 00:00:00", first_lsn=lsn - 3, last_lsn=Decimal("43000000000000000"))])
    dbs = frame(spark, "db_snapshots", [db_row(5, "SALES")])
    got = {r.current_lsn: (r.lsn_numeric, r.found_backup_set_id)
           for r in txlog.locate_log_records(rec, bh, dbs).collect()}
    assert got["0000002a:00000100:0003"] == (lsn, 9)
    assert got["0000002B:00000001:0001"] == (Decimal("43000000000100001"), None)


def session_row(session_id, **kw):
    row = dict(instance_id=1, captured_at=CAP, session_id=session_id, status="running", is_user_process=True,
               transactions=[])
    row.update(kw)
    return row


def test_request_progress_elapsed_statement_and_job(spark):
    req = dict(percent_complete=50.0, total_elapsed_time=90061000, estimated_completion_time=1000,
               sql_text="SELECT 1;SELECT 2", statement_start_offset=18, statement_end_offset=-1,
               command="UPDATE STATISTIC", blocking_session_id=0)
    req2 = dict(req, statement_start_offset=0, statement_end_offset=14, sql_text="SELECT 1;SELECT 2")
    s = frame(spark, "session_snapshots", [
        session_row(60, request=req, program_name="SQLAgent - TSQL JobStep (Job 0x00112233445566778899AABBCCDDEEFF : Step 1)"),
        session_row(61, request=req2, program_name="app")])
    servers = frame(spark, "fleet_servers", [dict(instance_id=1, server_name="h", trace_paths=[], settings=[],
                                                  agent_jobs=[{"job_id": "33221100-5544-7766-8899-aabbccddeeff",
                                                               "name": "Nightly"}],
                                                  online_cpu_slots=4, cpu_slots_total=4)])
    rows = {r.session_id: r for r in activity.request_progress(s, servers).collect()}
    assert rows[60].elapsed == "25:01:01" and rows[60].statement == "SELECT 2"
    assert rows[60].program_label == "Job : Nightly"
    assert rows[61].statement == "SELECT 1" and rows[61].program_label == "app"


def test_wait_summary_mean_and_redelivery(spark):
    base = dict(instance_id=1, session_id=60, request_start_time=ts("2026-01-01 00:00:00"), exec_context_id=0,
                wait_type="LCK_M_X", blocking_task_address=None)
    w = frame(spark, "wait_samples", [
        dict(base, captured_at=ts("2026-01-01 00:00:01"), received_at=ts("2026-01-01 00:00:02"),
             wait_duration_ms=1000, waiting_task_address="0xA"),
        dict(base, captured_at=ts("2026-01-01 00:00:02"), received_at=ts("2026-01-01 00:00:03"),
             wait_duration_ms=2001, waiting_task_address="0xA"),
        dict(base, captured_at=ts("2026-01-01 00:00:02"), received_at=ts("2026-01-01 01:00:00"),
             wait_duration_ms=2001, waiting_task_address="0xA"),
    ])
    r = activity.wait_summary(w).collect()[0]
    assert (r.total_wait_ms, r.sample_count, r.mean_wait_ms) == (3001, 2, Decimal("1500.50"))


def test_operator_profile_takes_latest_and_late_nodes(spark):
    base = dict(instance_id=1, session_id=60, request_start_time=ts("2026-01-01 00:00:00"), database_id=5,
                thread_id=0, physical_operator_name="Scan")
    p = frame(spark, "profile_samples", [
        dict(base, node_id=1, captured_at=ts("2026-01-01 00:00:01"), received_at=ts("2026-01-01 00:00:01"), row_count=10),
        dict(base, node_id=1, captured_at=ts("2026-01-01 00:00:02"), received_at=ts("2026-01-01 00:00:02"), row_count=25),
        dict(base, node_id=2, captured_at=ts("2026-01-01 00:00:02"), received_at=ts("2026-01-01 00:00:02"), row_count=7),
    ])
    ic = frame(spark, "index_catalog", [])
    rows = {r.node_id: r.row_count for r in activity.operator_profile(p, ic).collect()}
    assert rows == {1: 25, 2: 7}


def test_blocking_chains_heads_depths_and_cycles(spark):
    def blocked(s, b):
        return session_row(s, request=dict(blocking_session_id=b))
    s = frame(spark, "session_snapshots", [
        session_row(51), blocked(52, 51), blocked(53, 52), blocked(54, 99), blocked(60, 61), blocked(61, 60)])
    rows = {r.session_id: (r.head_session_id, r.depth, r.is_cycle) for r in activity.blocking_chains(s).collect()}
    assert rows[52] == (51, 1, False) and rows[53] == (51, 2, False) and rows[54] == (99, 1, False)
    assert rows[60] == (None, 2, True) and rows[61] == (None, 2, True)
    assert 51 not in rows


def test_long_transactions_outcomes(spark):
    def rec(lsn, tx, op, **kw):
        return dict(instance_id=1, database_id=5, current_lsn=lsn, previous_lsn="x", operation=op, context="c",
                    transaction_id=tx, log_record_length=10, **kw)
    r = frame(spark, "log_records", [
        rec("1", "0000:00000001", "LOP_BEGIN_XACT", begin_time="2026/01/01 00:00:00:000", transaction_name="a"),
        rec("2", "0000:00000001", "LOP_COMMIT_XACT", end_time="2026/01/01 00:02:00:500"),
        rec("3", "0000:00000002", "LOP_BEGIN_XACT", begin_time="2026/01/01 00:00:00:000", transaction_name="b"),
        rec("4", "0000:00000002", "LOP_ABORT_XACT", end_time="2026/01/01 00:00:10:000"),
        rec("5", "0000:00000003", "LOP_BEGIN_XACT", begin_time="2026/01/01 00:00:00:000", transaction_name="c"),
        rec("6", "0000:00000003", "LOP_INSERT_ROWS"),
    ])
    got = {x.transaction_name: (x.outcome, x.duration_seconds, x.record_count) for x in txlog.long_transactions(r).collect()}
    assert got == {"a": ("COMMIT", 120, 2), "c": ("OPEN", None, 2)}


def test_with_previous_across_ranges_matches_plain_lag(spark):
    from pyspark.sql import Window, functions as F
    from fleetlens.plans.ranking import with_previous
    df = spark.range(0, 3000).selectExpr("id % 3 AS k", "(id * 7919) % 3001 AS v", "id AS x")
    got = with_previous(df.withColumn("b", F.expr("v div 97")),
                        ["k"], ["v"], ["x"], "b")
    plain = df.withColumn("prev_x", F.lag("x").over(Window.partitionBy("k").orderBy("v")))
    assert {(r.k, r.v, r.prev_x) for r in got.collect()} == {(r.k, r.v, r.prev_x) for r in plain.collect()}


def test_suspect_page_report_labels(spark):
    pages = spark.createDataFrame(
        [(1, 5, 1, 100, 1, 2, ts("2026-01-01 00:00:00")), (1, 5, 1, 101, 6, 1, ts("2026-01-02 00:00:00")),
         (1, 77, 3, 9, 3, 1, ts("2026-01-03 00:00:00"))],
        "instance_id BIGINT, database_id INT, file_id INT, page_id BIGINT, event_type INT, error_count INT, "
        "last_update_date TIMESTAMP_NTZ")
    dbs = frame(spark, "db_snapshots", [db_row(5, "sales")])
    files = frame(spark, "file_snapshots", [file_row(5, 1)])
    got = {r.page_id: (r.database_name, r.physical_name, r.event_label)
           for r in capacity.suspect_page_report(pages, dbs, files).collect()}
    assert got == {100: ("sales", "D:\\data\\f.mdf", "CRC check error"), 101: ("sales", "D:\\data\\f.mdf", None),
                   9: (None, None, "Torn page")}


def test_blocking_summary_counts_per_head_and_keeps_loops(spark):
    def blocked(s, b):
        return session_row(s, request=dict(blocking_session_id=b))
    s = frame(spark, "session_snapshots", [
        session_row(51, status="sleeping", login_name="app", host_name="web1", program_name="svc"),
        blocked(52, 51), blocked(53, 52), blocked(55, 51), blocked(60, 61), blocked(61, 60)])
    rows = {r.head_session_id: r for r in activity.blocking_summary(s).collect()}
    head = rows[51]
    assert (head.blocked_count, head.max_depth, head.head_status, head.head_login_name) == (3, 2, "sleeping", "app")
    assert (rows[None].blocked_count, rows[None].head_status) == (2, None)
    assert set(rows) == {51, None}


def test_autogrowth_daily_counts_and_grown_mb(spark):
    def event(start, cls=92, name="data1"):
        return dict(instance_id=1, trace_file="X:\\t\\log_3.trc", event_class=cls, database_id=5, file_name=name,
                    start_time=ts(start), duration=1000)
    ev = frame(spark, "trace_events", [
        event("2026-06-01 01:00:00"), event("2026-06-01 02:00:00"), event("2026-06-01 02:00:00"),
        event("2026-06-02 03:00:00"), event("2026-06-01 04:00:00", cls=93, name="log1"),
        event("2026-06-01 05:00:00", cls=12)])
    files = frame(spark, "file_snapshots", [file_row(5, 1, logical_name="DATA1", growth=1280),
                                            file_row(5, 2, logical_name="log1", type_desc="LOG", growth=10,
                                                     is_percent_growth=True)])
    got = {(r.file_name, str(r.day)): (r.event_count, r.total_duration, r.grown_mb)
           for r in capacity.autogrowth_daily(ev, files).collect()}
    assert got == {("data1", "2026-06-01"): (2, 2000, Decimal("20.00")),
                   ("data1", "2026-06-02"): (1, 1000, Decimal("10.00")),
                   ("log1", "2026-06-01"): (1, 1000, None)}


def test_top_waits_counts_each_wait_once_and_keeps_the_top(spark):
    base = dict(instance_id=1, session_id=60, request_start_time=ts("2026-01-01 00:00:00"), exec_context_id=0,
                blocking_task_address=None)

    def sample(second, task, wait_type, ms, late=False):
        at = ts(f"2026-01-01 00:00:{second:02d}")
        got = at + datetime.timedelta(hours=1 if late else 0, seconds=1)
        return dict(base, captured_at=at, received_at=got, waiting_task_address=task, wait_type=wait_type,
                    wait_duration_ms=ms)
    w = frame(spark, "wait_samples", [
        sample(1, "0xA", "LCK_M_X", 1000), sample(2, "0xA", "LCK_M_X", 2000), sample(2, "0xA", "LCK_M_X", 2000, True),
        sample(1, "0xB", "PAGEIOLATCH_SH", 500), sample(1, "0xC", "PAGEIOLATCH_SH", 700),
        sample(3, "0xD", "CXPACKET", 300),
    ])
    rows = activity.top_waits(w, top_n=2).orderBy("rank").collect()
    assert [(r.rank, r.wait_type, r.wait_count, r.wait_time_ms, r.max_wait_time_ms) for r in rows] == [
        (1, "LCK_M_X", 1, 2000, 2000), (2, "PAGEIOLATCH_SH", 2, 1200, 700)]
    assert rows[0].share_pct == pytest.approx(100.0 * 2000 / 3500)


def test_slow_backups_flags_outliers_per_database_and_type(spark):
    def log(set_id, name, start, seconds, type_="L"):
        return backup(set_id, name, type_, start,
                      backup_finish_date=ts(start) + datetime.timedelta(seconds=seconds))
    rows = [log(1, "Sales", "2026-03-01 00:00:00", 60), log(2, "sales ", "2026-03-01 01:00:00", 60),
            log(3, "SALES", "2026-03-01 02:00:00", 60), log(4, "sales", "2026-03-01 03:00:00", 600),
            log(4, "sales", "2026-03-01 03:00:00", 600),
            log(5, "sales", "2026-03-01 04:00:00", 3000, type_="D"),
            log(6, "hr", "2026-03-01 00:00:00", 10), log(7, "hr", "2026-03-01 01:00:00", 50)]
    got = [(r.backup_set_id, r.backup_type, r.duration_seconds, r.mean_seconds)
           for r in backups.slow_backups(frame(spark, "backup_history", rows)).collect()]
    assert got == [(4, "Transaction Log", 600, 195.0)]


def test_log_reuse_history_runs(spark):
    def captures(*rows):
        return frame(spark, "db_snapshots", [
            db_row(d, "x", captured_at=ts(f"2026-01-0{day} 00:00:00"), log_reuse_wait_desc=w) for day, d, w in rows
        ])

    older = captures((1, 5, "NOTHING"), (2, 5, "LOG_BACKUP"), (3, 5, "NOTHING"))
    # The third day is in both tables, the fourth lacks database 5; database 6 is gone after the first day.
    newer = captures((1, 6, None), (3, 5, "LOG_BACKUP"), (4, 7, "NOTHING"), (5, 5, "LOG_BACKUP"))
    got = sorted(tuple(r)[1:] for r in txlog.log_reuse_history([newer, older]).collect())
    day = {n: ts(f"2026-01-0{n} 00:00:00") for n in range(1, 6)}
    assert got == [
        (5, "LOG_BACKUP", day[2], day[5], 3, 3 * 86400, True),
        (5, "NOTHING", day[1], day[1], 1, 0, False),
        (6, None, day[1], day[1], 1, 0, False),
        (7, "NOTHING", day[4], day[4], 1, 0, False),
    ]


def test_recovery_windows_break_at_gaps_and_lost_backups(spark):
    def log(n, start, end, name="db"):
        return backup(n, name, "L", f"2026-01-0{n} 00:00:00", first_lsn=Decimal(start), last_lsn=Decimal(end))

    bh = frame(spark, "backup_history", [
        backup(1, "db", "D", "2026-01-01 00:00:00", last_lsn=Decimal(15)),
        log(2, 10, 20), log(3, 20, 30, "DB "), log(3, 20, 30, "DB "),
        # Backup 4 is lost, so a chain without a full backup starts at 5; backup 8 fits the chain of 7 but ends after it.
        log(4, 30, 40), log(5, 40, 50), log(7, 70, 80), backup(8, "db", "D", "2026-01-08 00:00:00", last_lsn=Decimal(75)),
    ])
    lost = frame(spark, "backup_files", [{"instance_id": 1, "backup_set_id": 4, "file_id": 0, "is_lost": True}])
    assert [tuple(r) for r in backups.recovery_windows(bh, lost).collect()] == [
        (1, "db", ts("2026-01-01 00:05:00"), ts("2026-01-03 00:00:00"), 1, 2, 3, 2)
    ]


def test_query_workload_counts_a_request_once(spark):
    def seen(hour, session, cpu, text="SELECT 1", user=True):
        request = dict(request_id=0, start_time=CAP, cpu_time=cpu, total_elapsed_time=2 * (cpu or 0), sql_text=text)
        return dict(instance_id=1, captured_at=ts(f"2026-06-30 0{hour}:00:00"), session_id=session,
                    is_user_process=user, request=request)

    rows = frame(spark, "session_snapshots", [
        seen(7, 60, 10), seen(8, 60, 30), seen(7, 61, None), seen(7, 62, 5, None), seen(7, 9, 5, user=False),
    ])
    got = activity.query_workload(rows).collect()
    assert [tuple(r) for r in got] == [(1, "SELECT 1", 2, 30, 60, 60, None, None, ts("2026-06-30 08:00:00"))]


def test_log_reuse_blockers_names_the_oldest_transaction(spark):
    dbs = frame(spark, "db_snapshots", [
        db_row(5, "Sales ", log_reuse_wait_desc="ACTIVE_TRANSACTION"), db_row(6, "idle", log_reuse_wait_desc="NOTHING"),
        db_row(7, "alone", log_reuse_wait_desc="LOG_BACKUP"), db_row(8, "unknown"),
    ])

    def session(number, *begun):
        open_ = [dict(transaction_id=t, database_id=5, transaction_begin_time=b and ts(b)) for t, b in begun]
        return dict(instance_id=1, captured_at=CAP, session_id=number, login_name=f"user{number}", transactions=open_)

    sessions = frame(spark, "session_snapshots", [
        session(60, (3, "2026-06-30 05:00:00"), (1, None)), session(61, (2, "2026-06-30 05:00:00")), session(62),
    ])
    bh = frame(spark, "backup_history", [backup(1, "SALES", "L", "2026-06-01 00:00:00")])
    rows = {r.database_id: r for r in txlog.log_reuse_blockers(dbs, sessions, bh).collect()}
    assert set(rows) == {5, 7}
    assert (rows[5].transaction_id, rows[5].session_id, rows[5].login_name) == (2, 61, "user61")
    assert rows[5].last_log_backup == ts("2026-06-01 00:05:00")
    assert rows[7].transaction_id is None and rows[7].last_log_backup is None


def test_io_latency_delta_after_a_restart_and_a_missing_measurement(spark):
    counters = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]
    captures = [(100, 10, 1000, 50), (150, 10, 1100, 50), (20, 5, 40, 15), (None,) * 4, (30, 6, 50, 20)]
    files = frame(spark, "file_snapshots", [
        dict(zip(counters, values), instance_id=1, database_id=5, file_id=1, captured_at=ts(f"2026-06-0{day} 00:00:00"))
        for day, values in enumerate(captures, 1)
    ])
    rows = sorted(capacity.io_latency_delta(files).collect(), key=lambda r: r.to_capture)
    assert [tuple(r)[5:] for r in rows] == [
        (50, 0, 100, 0, 2.0, None, False),
        (20, 5, 40, 15, 2.0, 3.0, True),
    ]


def test_wait_context_looks_at_the_latest_capture_only(spark):
    def session(hour, session_id, login):
        return dict(instance_id=1, captured_at=ts(f"2026-06-01 {hour}:00:00"), session_id=session_id, login_name=login,
                    host_name="h", program_name="p", status="running", is_user_process=True, transactions=[])

    def wait(at, session_id, blocker=None):
        return dict(instance_id=1, captured_at=ts(at), received_at=ts(at), session_id=session_id, exec_context_id=0,
                    request_start_time=ts(at), wait_type="LCK_M_X", wait_duration_ms=5, waiting_task_address=f"0x{session_id}",
                    blocking_session_id=blocker)

    sessions = frame(spark, "session_snapshots", [session("08", 60, "ann"), session("08", 61, "bob"), session("09", 60, "cid")])
    waits = frame(spark, "wait_samples", [
        wait("2026-06-01 07:59:59", 60), wait("2026-06-01 08:00:00", 60, 61), wait("2026-06-01 09:30:00", 60, 61),
        wait("2026-06-20 00:00:00", 61, 60)])
    got = {(r.captured_at.day, r.captured_at.hour): (r.context_at and r.context_at.hour, r.login_name, r.blocking_login_name)
           for r in activity.wait_context(waits, sessions).collect()}
    assert got == {(1, 7): (None, None, None), (1, 8): (8, "ann", "bob"), (1, 9): (9, "cid", None), (20, 0): (9, None, "cid")}
