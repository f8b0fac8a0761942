"""Optional filters and parameters, checked against the unfiltered result."""

import datetime

from pyspark.sql import functions as F

from fleetlens.operators import activity, backups, capacity, txlog
from fleetlens.sources import Tables
from tests.oracle import spark_rows


def test_backup_report_filters_narrow_the_unfiltered_report(spark, sf001):
    t = Tables(spark, sf001)
    full = backups.backup_history_report(t.db_snapshots, t.backup_history)
    pick = full.filter(F.col("backup_type") == "Transaction Log").orderBy("backup_set_id").first()
    part = pick.database_name.strip()[:3]
    since = pick.backup_start_date - datetime.timedelta(days=1)
    narrowed = backups.backup_history_report(t.db_snapshots, t.backup_history, name_like=part.upper(),
                                             type_code="L", since=since)
    expected = full.filter(F.lower("database_name").contains(part.lower())
                           & (F.col("backup_type") == "Transaction Log")
                           & (F.col("backup_start_date") >= F.lit(since)))
    assert narrowed.count() > 0
    assert spark_rows(narrowed) == spark_rows(expected)


def test_as_of_moves_the_age_of_backups(spark, sf001):
    t = Tables(spark, sf001)
    as_of = datetime.datetime(2026, 7, 1)
    r = backups.backup_history_report(t.db_snapshots, t.backup_history, as_of=as_of).limit(1).collect()[0]
    age = as_of - r.backup_finish_date
    days, rest = divmod(int(age.total_seconds()), 86400)
    assert r.age_label == f"{days}d {rest // 3600}h {rest % 3600 // 60}m"


def test_compliance_limits(spark, sf001):
    t = Tables(spark, sf001)
    default = backups.backup_compliance(t.db_snapshots, t.backup_history)
    strict = backups.backup_compliance(t.db_snapshots, t.backup_history, full_hours=0, log_hours=0)
    assert strict.filter(F.col("full_breach")).count() >= default.filter(F.col("full_breach")).count()
    assert strict.filter(F.col("recovery_model") == 3).filter(F.col("log_breach")).count() == 0
    loose = backups.backup_compliance(t.db_snapshots, t.backup_history, full_hours=10**6, log_hours=10**6)
    assert loose.filter(F.col("full_breach")).count() == loose.filter(F.col("last_full").isNull()).count()


def test_differential_growth_n_and_database(spark, sf001):
    bh = Tables(spark, sf001).backup_history
    one = backups.differential_growth(bh, n=1)
    assert one.agg(F.max("diff_rank")).collect()[0][0] == 1
    name = one.select("database_name").first()[0]
    only = backups.differential_growth(bh, database=name.upper() + "  ")
    assert only.count() > 0
    assert {r[0].rstrip().lower() for r in only.select("database_name").collect()} == {name.rstrip().lower()}


def test_restore_chain_for_one_database(spark, sf001):
    bh = Tables(spark, sf001).backup_history
    name = backups.restore_chain(bh).select("database_name").first()[0]
    one = backups.restore_chain(bh, database=name)
    steps = sorted(r.step_no for r in one.collect())
    assert steps == list(range(1, len(steps) + 1))


def test_file_health_on_a_drive_and_for_logs(spark, sf001):
    t = Tables(spark, sf001)
    rows = capacity.file_health(t.db_snapshots, t.file_snapshots, drive="d").collect()
    assert rows and all(r.physical_name.upper().startswith("D") for r in rows)
    logs = capacity.file_health(t.db_snapshots, t.file_snapshots, file_type="LOG", user_only=False)
    assert logs.count() > 0


def test_misplaced_temp_files_other_drive(spark, sf001):
    f = Tables(spark, sf001).file_snapshots
    rows = capacity.misplaced_temp_files(f, wanted_drive="e").collect()
    assert rows and all(r.target_path.startswith("E:") and not r.physical_name.upper().startswith("E:") for r in rows)
    assert all(r.target_path[2:] == r.physical_name[2:] for r in rows)


def test_table_placement_full_match(spark, sf001):
    ic = Tables(spark, sf001).index_catalog
    name = capacity.table_placement(ic).select("table_name").first()[0]
    got = capacity.table_placement(ic, name_regex=name[:2] + ".*").collect()
    assert got and all(r.table_name.startswith(name[:2]) for r in got)
    assert capacity.table_placement(ic, name_regex=name[:2]).filter(F.col("table_name") != name[:2]).count() == 0


def test_transaction_records_filters_keep_whole_transactions(spark, sf001):
    lr = Tables(spark, sf001).log_records
    spid = lr.filter(F.col("spid").isNotNull() & (F.col("transaction_id") != "0000:00000000")).first().spid
    got = txlog.transaction_records(lr, spid=spid)
    txs = {r.transaction_id for r in lr.filter(F.col("spid") == spid).collect()} - {"0000:00000000"}
    assert {r.transaction_id for r in got.collect()} == txs
    assert got.count() >= lr.filter(F.col("spid") == spid).filter(F.col("transaction_id") != "0000:00000000").count()


def test_restore_blockers_named_targets(spark, sf001):
    t = Tables(spark, sf001)
    everyone = {(r.instance_id, r.database_name): r for r in activity.restore_blockers(t.session_snapshots,
                                                                                       t.db_snapshots).collect()}
    (inst, name), row = next((k, v) for k, v in everyone.items() if v.session_count > 0)
    targets = spark.createDataFrame([(inst, name.upper() + " "), (inst, "no_such_db")],
                                    "instance_id BIGINT, database_name STRING")
    got = {r.database_name: r for r in activity.restore_blockers(t.session_snapshots, t.db_snapshots, targets).collect()}
    assert got[name.upper() + " "].session_ids == row.session_ids
    assert got["no_such_db"].session_count == 0 and got["no_such_db"].session_ids == []


def test_session_filters(spark, sf001):
    t = Tables(spark, sf001)
    sid = activity.session_detail(t.session_snapshots, t.db_snapshots).first().session_id
    assert {r.session_id for r in activity.session_detail(t.session_snapshots, t.db_snapshots, sid).collect()} == {sid}
    w = activity.wait_summary(t.wait_samples, session_id=sid)
    assert all(r.session_id == sid for r in w.collect())
