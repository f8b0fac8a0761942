"""Worked examples of restores, with hand-computed results.

All databases, files and backups are made up for the tests.
"""

from decimal import Decimal

import pytest

from fleetlens.operators import backups, restores
from fleetlens.plans.spans import covering_spans
from tests.builders import frame, ts
from tests.test_worked_examples import CAP, backup, db_row


def logged(set_id, start, first, last, name="sales", **kw):
    return backup(set_id, name, "L", start, first_lsn=Decimal(first), last_lsn=Decimal(last), **kw)


def full(set_id, start, first, last, name="sales", **kw):
    return backup(set_id, name, "D", start, first_lsn=Decimal(first), last_lsn=Decimal(last), **kw)


def files(spark, *rows):
    return frame(spark, "backup_files", [dict(instance_id=1, is_lost=False, **r) if "is_lost" not in r else dict(instance_id=1, **r) for r in rows])


HISTORY = [
    full(1, "2026-06-01 00:00:00", 100, 110),
    logged(2, "2026-06-01 06:00:00", 100, 200),
    logged(3, "2026-06-01 12:00:00", 200, 300),
    backup(4, "Sales ", "I", "2026-06-01 13:00:00", first_lsn=Decimal(305), last_lsn=Decimal(310), differential_base_lsn=Decimal(100)),
    logged(5, "2026-06-01 18:00:00", 300, 400),
    logged(6, "2026-06-02 00:00:00", 400, 500),
    full(7, "2026-06-02 01:00:00", 510, 520, is_copy_only=True),
    logged(8, "2026-06-02 06:00:00", 500, 600),
]


def plan(spark, target, lost=(), history=HISTORY):
    gone = files(spark, *[dict(backup_set_id=i, file_id=0, is_lost=True) for i in lost])
    rows = restores.restore_plan(frame(spark, "backup_history", history), gone, target).collect()
    return [r.backup_set_id for r in sorted(rows, key=lambda r: r.step_no)]


@pytest.mark.parametrize(
    "target, lost, want",
    [
        ("2026-06-01 05:00:00", (), [1, 2]),
        ("2026-06-01 17:00:00", (), [1, 4, 5]),
        ("2026-06-01 17:00:00", (4,), [1, 2, 3, 5]),
        ("2026-06-01 17:00:00", (3,), [1, 4, 5]),
        ("2026-06-01 17:00:00", (3, 4), [None]),
        ("2026-06-02 03:00:00", (), [7, 8]),
        ("2026-06-02 07:00:00", (), [None]),
        ("2026-05-01 00:00:00", (), [None]),
    ],
)
def test_restore_plan_takes_the_fewest_backups(spark, target, lost, want):
    assert plan(spark, target, lost) == want


def test_restore_plan_prefers_newer_backups_among_equally_short_plans(spark):
    again = [*HISTORY, full(9, "2026-06-01 01:00:00", 120, 130)]
    assert plan(spark, "2026-06-01 05:00:00", history=again) == [9, 2]


def test_backup_retention_keeps_the_base_and_shared_media(spark):
    history = frame(spark, "backup_history", [
        full(1, "2026-05-01 00:00:00", 100, 110),
        logged(2, "2026-05-02 00:00:00", 110, 200, media_set_id=50),
        logged(3, "2026-05-03 00:00:00", 200, 300),
        full(4, "2026-05-04 00:00:00", 290, 300),
        logged(5, "2026-05-05 00:00:00", 300, 400, media_set_id=50),
        full(6, "2026-06-20 00:00:00", 900, 910),
        full(7, "2026-01-01 00:00:00", 10, 20, name="other"),
        full(8, "2026-01-01 00:00:00", 10, 20, is_copy_only=True, name="copied"),
    ])
    gone = files(spark, dict(backup_set_id=1, file_id=0, is_lost=True))
    rows = restores.backup_retention(history, gone).collect()
    assert [(r.backup_set_id, r.base_backup_set_id) for r in rows] == [(3, 4)]
    rows = restores.backup_retention(history, files(spark), keep_days=1).collect()
    assert sorted(r.backup_set_id for r in rows) == [1, 2, 3, 4, 5]


def test_drop_recovery_names_the_backups_before_the_drop(spark):
    def record(number, lsn, **kw):
        return dict(instance_id=1, database_id=5, current_lsn=f"00000000:00000000:{lsn:04x}", transaction_id=f"0000:{number:08x}",
                    operation="LOP_BEGIN_XACT", transaction_name="DROPOBJ", begin_time="2026/06/01 04:05:06:007", spid=60, **kw)

    log = frame(spark, "log_records", [
        record(1, 250), record(2, 260), record(2, 261) | dict(operation="LOP_ABORT_XACT", transaction_name=None),
        record(3, 105), record(4, 9000), record(5, 251) | dict(transaction_name="dropobj"), record(6, 555, ) | dict(begin_time="soon"),
    ])
    dbs = frame(spark, "db_snapshots", [db_row(5, "SALES")])
    found = restores.drop_recovery(log, dbs, frame(spark, "backup_history", HISTORY), files(spark)).collect()
    got = {int(r.stop_lsn): (r.full_backup_set_id, r.log_backup_set_id) for r in found}
    assert got == {250: (1, 3), 105: (None, None), 9000: (None, None), 555: (7, 8)}
    times = {int(r.stop_lsn): r.dropped_at for r in found}
    assert times[250] == ts("2026-06-01 04:05:06.007") and times[555] is None


def test_restore_file_map_uses_the_files_inside_the_backup(spark):
    def restored(to="Copy"):
        return [dict(restore_date=ts("2026-06-03"), destination_database_name=to, restore_type="D")]

    history = frame(spark, "backup_history", [
        full(1, "2026-06-01 00:00:00", 100, 110, restores=restored()),
        logged(2, "2026-06-01 06:00:00", 100, 200, restores=restored("copy "), database_backup_lsn=Decimal(100)),
        full(3, "2026-06-02 00:00:00", 300, 310, restores=restored()),
    ])
    # The data file was called Old_Data when it was backed up; the source has renamed it since, the copy has not.
    inside = files(
        spark,
        dict(backup_set_id=1, file_id=2, logical_name="sales_log", file_type="L"),
        dict(backup_set_id=1, file_id=1, logical_name="Old_Data", file_type="D"),
        dict(backup_set_id=1, file_id=3, logical_name="removed", file_type="D"),
        dict(backup_set_id=3, file_id=0, is_lost=True),
    )
    dbs = frame(spark, "db_snapshots", [db_row(5, "sales"), db_row(6, "copy")])
    now = [(5, 1, "new_data", "D:\\s.mdf"), (5, 2, "sales_log", "L:\\s.ldf"), (6, 1, "old_data", "D:\\c.mdf"), (6, 2, "Sales_Log", "L:\\c.ldf")]
    targets = frame(spark, "file_snapshots", [
        dict(instance_id=1, captured_at=CAP, database_id=d, file_id=f, logical_name=n, physical_name=p) for d, f, n, p in now])
    rows = backups.restore_file_map(history, inside, targets, dbs).collect()
    moves = "MOVE 'Old_Data' TO 'D:\\c.mdf', MOVE 'sales_log' TO 'L:\\c.ldf'"
    assert {r.backup_set_id: (r.file_count, r.move_list) for r in rows} == {1: (2, moves), 2: (2, moves)}


def test_covering_spans_equals_comparing_all(spark):
    spans = [(k, s, s + n) for k in (1, 2) for s, n in [(0, 5), (3, 100), (50, 0), (90, 1), (10**20, 10**18)]]
    points = [(k, p) for k in (1, 2, 3) for p in [-1, 0, 4, 5, 50, 90, 102, 103, 10**20, 10**20 + 10**18]]
    got = covering_spans(
        spark.createDataFrame([(k, Decimal(p)) for k, p in points], "k int, at decimal(25,0)"),
        spark.createDataFrame([(k, Decimal(s), Decimal(e)) for k, s, e in spans], "k int, low decimal(25,0), high decimal(25,0)"),
        ["k"], "at", "low", "high",
    ).select("k", "at", "low", "high").collect()
    want = sorted((k, p, s, e) for k, p in points for q, s, e in spans if k == q and s <= p < e)
    assert sorted(tuple(map(int, r)) for r in got) == want
