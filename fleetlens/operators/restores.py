"""What the backups at hand can restore, and which of them are still needed.

Databases are matched by name as in the backup reports.  Backups whose files are
gone from the share count for nothing, and so break chains of log backups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import name_key
from fleetlens.functions.lsn import lsn_to_numeric
from fleetlens.operators.backups import _DATABASE, chained_logs, usable_backups
from fleetlens.operators.txlog import _LSN_NUM, log_time
from fleetlens.plans.snapshots import latest
from fleetlens.plans.spans import covering_spans
from fleetlens.session import shared_dir
from fleetlens.sources import Tables

_USABLE_SQL = """b AS (SELECT DISTINCT ON (instance_id, backup_set_id) *, lower(rtrim(database_name)) AS k FROM backup_history h
      WHERE NOT EXISTS (SELECT 1 FROM backup_files f WHERE f.is_lost AND f.instance_id = h.instance_id
                        AND f.backup_set_id = h.backup_set_id)),
l0 AS (SELECT *, coalesce(first_lsn <> lag(last_lsn) OVER w, true) AS starts, row_number() OVER w AS pos
       FROM b WHERE type = 'L' WINDOW w AS (PARTITION BY instance_id, k ORDER BY first_lsn, backup_set_id)),
l AS (SELECT *, sum(starts::INT) OVER (PARTITION BY instance_id, k ORDER BY pos) AS chain_no FROM l0)"""


def _computed_once(logs: DataFrame) -> DataFrame:
    """``logs`` from a checkpoint in the shared folder, as the reports join them several times."""
    shared_dir(logs.sparkSession)
    return logs.checkpoint()


# --------------------------------------------------------------------------
# restore_plan


def restore_plan(backup_history: DataFrame, backup_files: DataFrame, target="2026-06-15 12:00:00") -> DataFrame:
    """For every database, the fewest backups that restore it to ``target``.

    A plan is a full backup finished by then, at most one differential based on
    it, and the log backups from the end of these up to the first one that
    started at or after the target.  Among plans of equal length the newer
    backups win.  One row per backup in restore order; a database that can't be
    restored to the target has one row with ``step_no`` 0."""
    target = F.lit(target).cast("timestamp_ntz")
    backups = usable_backups(backup_history, backup_files)
    reaches = F.col("backup_start_date") >= target
    logs = chained_logs(backups, place=F.lit(True), reached=reaches).select(
        *_DATABASE, F.col("backup_set_id").alias("log_id"), F.col("first_lsn").alias("log_first"),
        F.col("last_lsn").alias("log_last"), "chain_no", "place", "reached", reaches.alias("reaches"),
    )
    logs = _computed_once(logs)
    # The log backup that ends a plan is the next one, from its first on, that reaches the target.
    ends = logs.filter("reaches").select(*_DATABASE, "chain_no", "reached", F.col("place").alias("last_place"))
    logs_from = logs.withColumn("reached", F.when(F.col("reaches"), F.col("reached")).otherwise(F.col("reached") + 1))

    done = backups.filter(F.col("backup_finish_date") <= target)
    fulls = done.filter(F.col("type") == "D")
    bases = fulls.filter("NOT is_copy_only").select(
        *_DATABASE, F.col("first_lsn").alias("differential_base_lsn"), F.col("backup_set_id").alias("full_id")
    )
    differentials = done.filter((F.col("type") == "I") & ~F.col("is_copy_only")).join(
        bases, [*_DATABASE, "differential_base_lsn"]
    )
    heads = fulls.select(*_DATABASE, "last_lsn", F.array("backup_set_id").alias("head")).union(
        differentials.select(*_DATABASE, "last_lsn", F.array("full_id", "backup_set_id").alias("head"))
    )
    plans = covering_spans(heads, logs_from, _DATABASE, "last_lsn", "log_first", "log_last").join(
        ends, [*_DATABASE, "chain_no", "reached"]
    )
    length = F.size("head") + F.col("last_place") - F.col("place") + 1
    ids = F.concat("head", F.array("log_id"))
    best = plans.groupBy(*_DATABASE).agg(
        F.max_by(F.struct("head", "place", "last_place"), F.struct(-length, ids)).alias("plan")
    )

    steps = best.select(*_DATABASE, F.posexplode("plan.head").alias("step", "backup_set_id")).union(
        logs.join(best, _DATABASE)
        .filter(F.col("place").between(F.col("plan.place"), F.col("plan.last_place")))
        .select(*_DATABASE, F.size("plan.head") + F.col("place") - F.col("plan.place"), "log_id")
    )
    copied = backups.select("instance_id", "backup_set_id", "type", "devices")
    databases = backup_history.select("instance_id", name_key("database_name").alias("db_key")).distinct()
    return (
        databases.join(steps.join(copied, ["instance_id", "backup_set_id"]), _DATABASE, "left")
        .select(
            "instance_id",
            F.col("db_key").alias("database_key"),
            F.coalesce(F.col("step") + 1, F.lit(0)).cast("int").alias("step_no"),
            "backup_set_id",
            "type",
            "devices",
        )
    )


def restore_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restore_plan(t.backup_history, t.backup_files)


RESTORE_PLAN_SQL = f"""
WITH {_USABLE_SQL},
t AS (SELECT TIMESTAMP '2026-06-15 12:00:00' AS target),
f AS (SELECT b.* FROM b, t WHERE type = 'D' AND backup_finish_date <= target),
h AS (SELECT instance_id, k, last_lsn, [backup_set_id] AS head FROM f
      UNION ALL
      SELECT i.instance_id, i.k, i.last_lsn, [f.backup_set_id, i.backup_set_id]
      FROM b i JOIN f ON f.instance_id = i.instance_id AND f.k = i.k AND f.first_lsn = i.differential_base_lsn, t
      WHERE i.type = 'I' AND i.backup_finish_date <= target AND NOT i.is_copy_only AND NOT f.is_copy_only),
p AS (SELECT h.instance_id, h.k, h.head, l.backup_set_id AS log_id, l.pos,
             (SELECT min(e.pos) FROM l e, t WHERE e.instance_id = l.instance_id AND e.k = l.k AND e.chain_no = l.chain_no
                AND e.pos >= l.pos AND e.backup_start_date >= target) AS last_pos
      FROM h JOIN l ON l.instance_id = h.instance_id AND l.k = h.k AND l.first_lsn <= h.last_lsn AND h.last_lsn < l.last_lsn),
best AS (SELECT DISTINCT ON (instance_id, k) * FROM p WHERE last_pos IS NOT NULL
         ORDER BY instance_id, k, len(head) + last_pos - pos, list_append(head, log_id) DESC),
s AS (SELECT instance_id, k, unnest(head) AS backup_set_id, generate_subscripts(head, 1) AS step_no FROM best
      UNION ALL
      SELECT l.instance_id, l.k, l.backup_set_id, len(head) + l.pos - best.pos + 1 FROM l JOIN best USING (instance_id, k)
      WHERE l.pos BETWEEN best.pos AND best.last_pos),
d AS (SELECT DISTINCT instance_id, lower(rtrim(database_name)) AS k FROM backup_history)
SELECT d.instance_id, d.k AS database_key, CAST(coalesce(s.step_no, 0) AS INT) AS step_no, s.backup_set_id, b.type, b.devices
FROM d LEFT JOIN s USING (instance_id, k) LEFT JOIN b ON b.instance_id = s.instance_id AND b.backup_set_id = s.backup_set_id
"""


# --------------------------------------------------------------------------
# backup_retention


def backup_retention(
    backup_history: DataFrame, backup_files: DataFrame, as_of="2026-06-30 00:00:00", keep_days: int = 30
) -> DataFrame:
    """Backups that can be deleted while each database stays restorable to
    every instant of the last ``keep_days`` days it can be restored to now.

    The newest full backup finished before these days replaces everything that
    ends before it.  Backups of one media set share files, so they stay together
    if one of them must stay.  Nothing is deleted here."""
    backups = usable_backups(backup_history, backup_files)
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(keep_days))
    bases = (
        backups.filter((F.col("type") == "D") & ~F.col("is_copy_only") & (F.col("backup_finish_date") <= limit))
        .groupBy(*_DATABASE)
        .agg(F.max(F.struct("last_lsn", "backup_set_id")).alias("base"))
    )
    replaced = (F.col("last_lsn") <= F.col("base.last_lsn")) & (F.col("backup_set_id") != F.col("base.backup_set_id"))
    judged = backups.join(bases, _DATABASE, "left").withColumn("replaced", F.coalesce(replaced, F.lit(False)))
    needed = judged.filter("NOT replaced").select("instance_id", "media_set_id").distinct()
    return judged.filter("replaced").join(needed, ["instance_id", "media_set_id"], "left_anti").select(
        "instance_id",
        "backup_set_id",
        F.col("db_key").alias("database_key"),
        "type",
        "backup_finish_date",
        "backup_size",
        "devices",
        F.col("base.backup_set_id").alias("base_backup_set_id"),
    )


def backup_retention_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backup_retention(t.backup_history, t.backup_files)


BACKUP_RETENTION_SQL = f"""
WITH {_USABLE_SQL},
base AS (SELECT DISTINCT ON (instance_id, k) instance_id, k, last_lsn AS base_lsn, backup_set_id AS base_id FROM b
         WHERE type = 'D' AND NOT is_copy_only AND backup_finish_date <= TIMESTAMP '2026-06-30' - INTERVAL 30 DAY
         ORDER BY instance_id, k, last_lsn DESC, backup_set_id DESC),
j AS (SELECT b.*, base_id, coalesce(last_lsn <= base_lsn AND backup_set_id <> base_id, false) AS replaced
      FROM b LEFT JOIN base USING (instance_id, k))
SELECT instance_id, backup_set_id, k AS database_key, type, backup_finish_date, backup_size, devices,
       base_id AS base_backup_set_id
FROM j WHERE replaced AND (instance_id, media_set_id) NOT IN (SELECT (instance_id, media_set_id) FROM j WHERE NOT replaced)
"""


# --------------------------------------------------------------------------
# drop_recovery


def drop_recovery(
    log_records: DataFrame, db_snapshots: DataFrame, backup_history: DataFrame, backup_files: DataFrame
) -> DataFrame:
    """Every dropped object found in the log, with who dropped it and when, and
    the full and the log backup that lead to just before the drop.

    Drops that were rolled back are left out.  The log backup is the one that
    holds the drop, the full one the newest that ended before it within the same
    chain of log backups; without either, both are null."""
    transaction = ["instance_id", "database_id", "transaction_id"]
    aborted = log_records.filter(F.col("operation") == "LOP_ABORT_XACT").select(*transaction)
    catalog = latest(db_snapshots).select("instance_id", "database_id", name_key("name").alias("db_key"))
    drops = (
        log_records.filter(F.col("transaction_name").contains("DROPOBJ"))
        .join(aborted, transaction, "left_anti")
        .join(catalog, ["instance_id", "database_id"], "left")
        .select(
            "instance_id", "database_id", "db_key", "current_lsn", lsn_to_numeric("current_lsn").alias("stop_lsn"),
            log_time("begin_time").alias("dropped_at"), "spid", "transaction_sid",
        )
    )
    backups = usable_backups(backup_history, backup_files)
    logs = _computed_once(chained_logs(backups))
    chains = logs.groupBy(*_DATABASE, "chain_no").agg(F.min("first_lsn").alias("chain_start"))
    logs = logs.join(chains, [*_DATABASE, "chain_no"]).select(
        *_DATABASE, F.struct("backup_set_id", "chain_start").alias("log"), "first_lsn", "last_lsn"
    )
    stops = drops.select(*_DATABASE, "stop_lsn").distinct()
    held = covering_spans(stops, logs, _DATABASE, "stop_lsn", "first_lsn", "last_lsn")
    held = held.groupBy(*_DATABASE, "stop_lsn").agg(F.min("log").alias("log"))
    # The newest full backup that ended by the stop: the last one before it in order of LSN.
    fulls = backups.filter(F.col("type") == "D").select(
        *_DATABASE, F.col("last_lsn").alias("stop_lsn"), F.struct("last_lsn", "backup_set_id").alias("full")
    )
    before = Window.partitionBy(*_DATABASE).orderBy("stop_lsn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        fulls.unionByName(held, allowMissingColumns=True)
        .withColumn("full", F.max("full").over(before))
        .filter(F.col("log").isNotNull() & (F.col("full.last_lsn") >= F.col("log.chain_start")))
        .select(
            *_DATABASE, "stop_lsn", F.col("full.backup_set_id").alias("full_backup_set_id"),
            F.col("log.backup_set_id").alias("log_backup_set_id"),
        )
    )
    return drops.join(found, [*_DATABASE, "stop_lsn"], "left").select(
        "instance_id", "database_id", "current_lsn", "stop_lsn", "dropped_at", "spid", "transaction_sid",
        "full_backup_set_id", "log_backup_set_id",
    )


def drop_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drop_recovery(t.log_records, t.db_snapshots, t.backup_history, t.backup_files)


DROP_RECOVERY_SQL = f"""
WITH {_USABLE_SQL},
dcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
cat AS (SELECT d.instance_id, d.database_id, lower(rtrim(d.name)) AS k FROM db_snapshots d
        JOIN dcap USING (instance_id, captured_at)),
d AS (SELECT r.instance_id, r.database_id, cat.k, r.current_lsn, {_LSN_NUM} AS stop_lsn,
             try_strptime(r.begin_time, '%Y/%m/%d %H:%M:%S:%g') AS dropped_at, r.spid, r.transaction_sid
      FROM log_records r LEFT JOIN cat USING (instance_id, database_id)
      WHERE contains(r.transaction_name, 'DROPOBJ')
        AND NOT EXISTS (SELECT 1 FROM log_records a WHERE a.operation = 'LOP_ABORT_XACT' AND a.instance_id = r.instance_id
                        AND a.database_id = r.database_id AND a.transaction_id = r.transaction_id)),
c AS (SELECT instance_id, k, chain_no, min(first_lsn) AS chain_start FROM l GROUP BY ALL),
g AS (SELECT DISTINCT ON (d.instance_id, d.database_id, d.current_lsn) d.instance_id, d.database_id, d.current_lsn, d.k, d.stop_lsn,
             l.backup_set_id AS log_id, c.chain_start
      FROM d JOIN l ON l.instance_id = d.instance_id AND l.k = d.k AND l.first_lsn <= d.stop_lsn AND d.stop_lsn < l.last_lsn
      JOIN c ON c.instance_id = l.instance_id AND c.k = l.k AND c.chain_no = l.chain_no
      ORDER BY d.instance_id, d.database_id, d.current_lsn, l.backup_set_id),
f AS (SELECT DISTINCT ON (g.instance_id, g.database_id, g.current_lsn) g.instance_id, g.database_id, g.current_lsn,
             b.backup_set_id AS full_id, g.log_id
      FROM g JOIN b ON b.type = 'D' AND b.instance_id = g.instance_id AND b.k = g.k AND b.last_lsn <= g.stop_lsn
                   AND b.last_lsn >= g.chain_start
      ORDER BY g.instance_id, g.database_id, g.current_lsn, b.last_lsn DESC, b.backup_set_id DESC)
SELECT d.instance_id, d.database_id, d.current_lsn, d.stop_lsn, d.dropped_at, d.spid, d.transaction_sid,
       f.full_id AS full_backup_set_id, f.log_id AS log_backup_set_id
FROM d LEFT JOIN f USING (instance_id, database_id, current_lsn)
"""
