"""Transaction-log analytics: log space and reuse, open transactions, and
jobs over log records already decoded to rows.

``log_records`` is the largest table.  Jobs over it filter and project
first, aggregate per transaction before any join, and join on keys that
include the transaction or an LSN bucket, so no single database becomes one
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import drive_letter, lsn_to_numeric, name_key, statement_slice
from fleetlens.operators.capacity import growth_label
from fleetlens.plans.snapshots import distinct_backups, latest, per_server
from fleetlens.sources import Tables
from fleetlens.sources.tables import table_path

MB = 1048576

# Transaction id of records that belong to no transaction (checkpoints).
NO_TRANSACTION = "0000:00000000"

# Text form of transaction times in log records.

# Codes of open transactions and their labels.
TRANSACTION_TYPE_LABELS = {1: "Read/Write", 2: "Read-Only", 3: "System", 4: "Distributed"}
TRANSACTION_STATE_LABELS = {
    0: "Uninitialized",
    1: "Not Yet Started",
    2: "Active",
    3: "Ended (Read-Only)",
    4: "Committing",
    5: "Prepared",
    6: "Committed",
    7: "Rolling Back",
    8: "Rolled Back",
}
DTC_STATE_LABELS = {1: "Active", 2: "Prepared", 3: "Committed", 4: "Aborted", 5: "Recovered"}
DATABASE_TRANSACTION_TYPE_LABELS = {1: "Read/Write", 2: "Read-Only", 3: "System"}
DATABASE_TRANSACTION_STATE_LABELS = {
    1: "Uninitialized",
    3: "No Log Records",
    4: "Log Records",
    5: "Prepared",
    10: "Committed",
    11: "Rolled Back",
    12: "Committing",
}


def _eligible(db: DataFrame) -> DataFrame:
    return db.filter(
        (F.col("state_desc") == "ONLINE")
        & (F.col("user_access_desc") == "MULTI_USER")
        & F.col("source_database_id").isNull()
    )


def log_time(c) -> Column:
    """Time of a log record's ``YYYY/MM/DD hh:mm:ss:mmm`` text; NULL when it cannot be read."""
    text = F.col(c) if isinstance(c, str) else c
    iso = F.regexp_replace(text, r"^(\d{4})/(\d\d)/(\d\d) (\d\d:\d\d:\d\d):(\d+)$", "$1-$2-$3 $4.$5")
    return iso.try_cast("timestamp_ntz")


# --------------------------------------------------------------------------
# log_health


def log_health(
    db_snapshots: DataFrame, file_snapshots: DataFrame, backup_history: DataFrame, database: str | None = None
) -> DataFrame:
    """Per log file of an eligible database: drive and its free MB, log size
    and use, growth in percent or whole MB, reuse wait, last log backup and segment count."""
    dbs = _eligible(latest(db_snapshots))
    if database is not None:
        dbs = dbs.filter(name_key("name") == database.rstrip().lower())
    last_log = (
        backup_history.filter(F.col("type") == "L")
        .groupBy("instance_id", name_key("database_name").alias("db_key"))
        .agg(F.max("backup_finish_date").alias("last_log_backup"))
    )
    files = latest(file_snapshots).filter(F.col("type_desc") == "LOG")
    used = F.round(F.col("log_size_mb").cast("decimal(20,6)") * F.col("log_used_pct") * F.lit(0.01).cast("decimal(3,2)"), 2)
    return (
        files.join(dbs.withColumn("db_key", name_key("name")), ["instance_id", "database_id"])
        .join(last_log, ["instance_id", "db_key"], "left")
        .select(
            "instance_id",
            "database_id",
            F.col("name").alias("database_name"),
            "file_id",
            drive_letter("physical_name").alias("drive_letter"),
            F.call_function("div", F.col("volume_available_bytes"), F.lit(MB)).alias("drive_free_mb"),
            "log_size_mb",
            "log_used_pct",
            used.cast("decimal(18,2)").alias("log_used_mb"),
            growth_label(whole_mb=True, zero_disabled=False).alias("growth_label"),
            "log_reuse_wait_desc",
            "last_log_backup",
            "log_segment_count",
        )
    )


def log_health_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return log_health(t.db_snapshots, t.file_snapshots, t.backup_history)


_LATEST = """fcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM file_snapshots GROUP BY instance_id),
lf AS (SELECT f.* FROM file_snapshots f JOIN fcap ON f.instance_id = fcap.instance_id AND f.captured_at = fcap.captured_at),
dcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
ld AS (SELECT d.* FROM db_snapshots d JOIN dcap ON d.instance_id = dcap.instance_id AND d.captured_at = dcap.captured_at)"""

LOG_HEALTH_SQL = f"""
WITH {_LATEST},
ll AS (SELECT instance_id, lower(rtrim(database_name)) AS k, max(backup_finish_date) AS last_log_backup
       FROM backup_history WHERE type = 'L' GROUP BY ALL)
SELECT f.instance_id, f.database_id, d.name AS database_name, f.file_id, upper(substr(f.physical_name, 1, 1)) AS drive_letter,
       CAST(f.volume_available_bytes // 1048576 AS BIGINT) AS drive_free_mb, d.log_size_mb, d.log_used_pct,
       CAST(round(CAST(d.log_size_mb AS DECIMAL(20,6)) * d.log_used_pct * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS log_used_mb,
       CASE WHEN f.is_percent_growth THEN CAST(f.growth AS VARCHAR) || ' %'
            ELSE CAST(f.growth // 128 AS VARCHAR) || ' MB' END AS growth_label,
       d.log_reuse_wait_desc, ll.last_log_backup, d.log_segment_count
FROM lf f JOIN ld d ON d.instance_id = f.instance_id AND d.database_id = f.database_id
LEFT JOIN ll ON ll.instance_id = d.instance_id AND ll.k = lower(rtrim(d.name))
WHERE f.type_desc = 'LOG' AND d.state_desc = 'ONLINE' AND d.user_access_desc = 'MULTI_USER' AND d.source_database_id IS NULL
"""


# --------------------------------------------------------------------------
# log_space_report, log_occupancy, log_reuse


def log_space_report(db_snapshots: DataFrame, file_snapshots: DataFrame, database: str | None = None) -> DataFrame:
    """Per log file: log size, used percent, reuse wait, recovery model and path."""
    dbs = latest(db_snapshots)
    if database is not None:
        dbs = dbs.filter(name_key("name") == database.rstrip().lower())
    return (
        latest(file_snapshots)
        .filter(F.col("type_desc") == "LOG")
        .join(dbs, ["instance_id", "database_id"])
        .select(
            "instance_id",
            "database_id",
            "file_id",
            F.col("name").alias("database_name"),
            "log_size_mb",
            "log_used_pct",
            "log_reuse_wait_desc",
            "recovery_model_desc",
            "physical_name",
        )
    )


def log_space_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return log_space_report(t.db_snapshots, t.file_snapshots)


LOG_SPACE_REPORT_SQL = f"""
WITH {_LATEST}
SELECT f.instance_id, f.database_id, f.file_id, d.name AS database_name, d.log_size_mb, d.log_used_pct,
       d.log_reuse_wait_desc, d.recovery_model_desc, f.physical_name
FROM lf f JOIN ld d ON d.instance_id = f.instance_id AND d.database_id = f.database_id
WHERE f.type_desc = 'LOG'
"""


def log_occupancy(db_snapshots: DataFrame, file_snapshots: DataFrame) -> DataFrame:
    """Active share of each log, and log size as a share of the free space of
    its drive (may exceed 100), for the temp and user databases."""
    dbs = latest(db_snapshots).filter((F.col("database_id") == 2) | (F.col("database_id") > 4))
    free_mb = F.col("volume_available_bytes") / F.lit(float(MB))
    active = F.when(
        F.col("log_size_mb").isNotNull() & (F.col("log_size_mb") != 0),
        (F.lit(100.0) * F.col("active_log_mb") / F.col("log_size_mb")).try_cast("int"),
    )
    drive = F.when(F.col("volume_available_bytes") != 0, (F.lit(100.0) * F.col("log_size_mb") / free_mb).try_cast("int"))
    return (
        latest(file_snapshots)
        .filter((F.col("type_desc") == "LOG") & F.col("volume_available_bytes").isNotNull())
        .join(dbs, ["instance_id", "database_id"])
        .select(
            "instance_id",
            "database_id",
            "file_id",
            F.col("name").alias("database_name"),
            "recovery_model_desc",
            "log_reuse_wait_desc",
            active.alias("active_pct"),
            drive.alias("drive_pct"),
        )
    )


def log_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return log_occupancy(t.db_snapshots, t.file_snapshots)


LOG_OCCUPANCY_SQL = f"""
WITH {_LATEST}
SELECT f.instance_id, f.database_id, f.file_id, d.name AS database_name, d.recovery_model_desc, d.log_reuse_wait_desc,
       CASE WHEN d.log_size_mb IS NOT NULL AND d.log_size_mb <> 0
            THEN CAST(trunc(100.0 * d.active_log_mb / d.log_size_mb) AS INTEGER) END AS active_pct,
       CASE WHEN f.volume_available_bytes <> 0
            THEN CAST(trunc(100.0 * d.log_size_mb / (f.volume_available_bytes / 1048576.0)) AS INTEGER) END AS drive_pct
FROM lf f JOIN ld d ON d.instance_id = f.instance_id AND d.database_id = f.database_id
WHERE f.type_desc = 'LOG' AND f.volume_available_bytes IS NOT NULL AND (d.database_id = 2 OR d.database_id > 4)
"""


def log_reuse(db_snapshots: DataFrame) -> DataFrame:
    """Reuse wait and recovery model of every database."""
    return latest(db_snapshots).select(
        "instance_id", "database_id", "name", "log_reuse_wait_desc", "recovery_model_desc"
    )


def log_reuse_job(spark: SparkSession, root: str) -> DataFrame:
    return log_reuse(Tables(spark, root).db_snapshots)


LOG_REUSE_SQL = f"""
WITH {_LATEST}
SELECT instance_id, database_id, name, log_reuse_wait_desc, recovery_model_desc FROM ld
"""


def log_reuse_history(captures: list[DataFrame]) -> DataFrame:
    """How long each database's log has been held by the same reuse wait.

    ``captures`` are catalog captures, the preferred table first: where two
    hold the same database of the same capture, the earlier table's row
    counts.  One row per run of consecutive captures with the same wait; a
    capture without the database neither ends a run nor counts in it.
    ``is_current`` marks runs that last until the server's latest capture."""
    key = ["instance_id", "database_id"]
    rows = reduce(DataFrame.unionByName, [
        c.select(*key, "captured_at", F.struct(F.lit(-i).alias("rank"), "log_reuse_wait_desc").alias("s"))
        for i, c in enumerate(captures)
    ])
    seen = rows.groupBy(*key, "captured_at").agg(F.max("s").alias("s"))
    in_time = Window.partitionBy(*key).orderBy("captured_at")
    wait = F.col("s.log_reuse_wait_desc")
    starts = F.lag("captured_at").over(in_time).isNull() | ~wait.eqNullSafe(F.lag(wait).over(in_time))
    runs = (
        seen.select(*key, "captured_at", wait.alias("log_reuse_wait_desc"), starts.cast("int").alias("starts"))
        .withColumn("run", F.sum("starts").over(in_time))
        .groupBy(*key, "run", "log_reuse_wait_desc")
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.count(F.lit(1)).alias("capture_count"),
        )
    )
    last = rows.groupBy("instance_id").agg(F.max("captured_at").alias("last_capture"))
    return runs.join(per_server(last), "instance_id").select(
        *key,
        "log_reuse_wait_desc",
        "first_seen",
        "last_seen",
        "capture_count",
        F.timestamp_diff("SECOND", F.col("first_seen"), F.col("last_seen")).alias("held_seconds"),
        (F.col("last_seen") == F.col("last_capture")).alias("is_current"),
    )


def log_reuse_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the catalog captures of the current and of the older layout."""
    return log_reuse_history([Tables(spark, root).db_snapshots, spark.read.parquet(table_path(root, "db_snapshots_v1"))])


LOG_REUSE_HISTORY_SQL = """
WITH a AS (SELECT instance_id, database_id, captured_at, log_reuse_wait_desc AS w, 1 AS p FROM db_snapshots
           UNION ALL SELECT instance_id, database_id, captured_at, log_reuse_wait_desc, 0 FROM db_snapshots_v1),
s AS (SELECT DISTINCT ON (instance_id, database_id, captured_at) * FROM a
      ORDER BY instance_id, database_id, captured_at, p DESC, w DESC NULLS LAST),
f AS (SELECT *, row_number() OVER o = 1 OR w IS DISTINCT FROM lag(w) OVER o AS starts FROM s
      WINDOW o AS (PARTITION BY instance_id, database_id ORDER BY captured_at)),
r AS (SELECT *, sum(starts::INT) OVER (PARTITION BY instance_id, database_id ORDER BY captured_at) AS run FROM f),
g AS (SELECT instance_id, database_id, run, w, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
             count(*) AS n FROM r GROUP BY ALL),
c AS (SELECT instance_id, max(captured_at) AS t FROM a GROUP BY ALL)
SELECT instance_id, database_id, w AS log_reuse_wait_desc, first_seen, last_seen, n AS capture_count,
       date_sub('second', first_seen, last_seen) AS held_seconds, last_seen = c.t AS is_current
FROM g JOIN c USING (instance_id)
"""


def log_reuse_blockers(db_snapshots: DataFrame, session_snapshots: DataFrame, backup_history: DataFrame) -> DataFrame:
    """Databases of the latest capture whose log cannot be reused, with what
    may hold it: the oldest open transaction and its session, the last log
    backup, and the replica's queues.  A database without any of these stays."""
    key = ["instance_id", "database_id"]
    begin = F.col("t.transaction_begin_time")
    oldest = (
        latest(session_snapshots)
        .select("instance_id", "session_id", "login_name", "program_name", F.explode("transactions").alias("t"))
        .filter(begin.isNotNull())
        .groupBy("instance_id", F.col("t.database_id").alias("database_id"))
        .agg(F.min(F.struct(begin, "t.transaction_id", "session_id", "login_name", "program_name")).alias("o"))
        .select(*key, "o.transaction_id", "o.transaction_begin_time", "o.session_id", "o.login_name", "o.program_name")
    )
    backups = (
        backup_history.filter(F.col("type") == "L")
        .groupBy("instance_id", name_key("database_name").alias("db_key"))
        .agg(F.max("backup_finish_date").alias("last_log_backup"))
    )
    return (
        latest(db_snapshots)
        .filter(F.col("log_reuse_wait_desc") != "NOTHING")
        .withColumn("db_key", name_key("name"))
        .join(oldest, key, "left")
        .join(backups, ["instance_id", "db_key"], "left")
        .select(
            *key,
            "name",
            "log_reuse_wait_desc",
            "log_used_pct",
            "transaction_id",
            "transaction_begin_time",
            "session_id",
            "login_name",
            "program_name",
            "last_log_backup",
            "replica.synchronization_state_desc",
            "replica.log_send_queue_size",
            "replica.redo_queue_size",
        )
    )


def log_reuse_blockers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return log_reuse_blockers(t.db_snapshots, t.session_snapshots, t.backup_history)


LOG_REUSE_BLOCKERS_SQL = f"""
WITH {_LATEST},
sc AS (SELECT instance_id, max(captured_at) AS captured_at FROM session_snapshots GROUP BY ALL),
x AS (SELECT s.instance_id, session_id, login_name, program_name, unnest(transactions) AS t
      FROM session_snapshots s JOIN sc USING (instance_id, captured_at)),
o AS (SELECT DISTINCT ON (instance_id, t.database_id) *, t.database_id AS database_id FROM x
      WHERE t.transaction_begin_time IS NOT NULL
      ORDER BY instance_id, t.database_id, t.transaction_begin_time, t.transaction_id, session_id),
b AS (SELECT instance_id, lower(rtrim(database_name)) AS k, max(backup_finish_date) AS last_log_backup
      FROM backup_history WHERE type = 'L' GROUP BY ALL)
SELECT d.instance_id, d.database_id, d.name, d.log_reuse_wait_desc, d.log_used_pct, o.t.transaction_id AS transaction_id,
       o.t.transaction_begin_time AS transaction_begin_time, o.session_id, o.login_name, o.program_name, b.last_log_backup,
       d.replica.synchronization_state_desc AS synchronization_state_desc,
       d.replica.log_send_queue_size AS log_send_queue_size, d.replica.redo_queue_size AS redo_queue_size
FROM ld d LEFT JOIN o ON o.instance_id = d.instance_id AND o.database_id = d.database_id
          LEFT JOIN b ON b.instance_id = d.instance_id AND b.k = lower(rtrim(d.name))
WHERE d.log_reuse_wait_desc <> 'NOTHING'
"""


def log_segment_audit(db_snapshots: DataFrame, max_segments: int = 1000) -> DataFrame:
    """Per database of the latest capture: log size, virtual log file
    (segment) count and mean segment size, flagged when the count exceeds
    ``max_segments``.  Many small segments slow recovery, restores and log
    backups and come from small log growth increments."""
    count = F.col("log_segment_count")
    return (
        latest(db_snapshots)
        .filter(count.isNotNull())
        .select(
            "instance_id",
            "database_id",
            "name",
            "recovery_model_desc",
            "log_size_mb",
            count,
            (F.col("log_size_mb") / F.nullif(count, F.lit(0))).alias("mean_segment_mb"),
            (count > max_segments).alias("too_many_segments"),
        )
    )


def log_segment_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return log_segment_audit(Tables(spark, root).db_snapshots)


LOG_SEGMENT_AUDIT_SQL = f"""
WITH {_LATEST}
SELECT instance_id, database_id, name, recovery_model_desc, log_size_mb, log_segment_count,
       log_size_mb / nullif(log_segment_count, 0) AS mean_segment_mb, log_segment_count > 1000 AS too_many_segments
FROM ld WHERE log_segment_count IS NOT NULL
"""


# --------------------------------------------------------------------------
# open transactions from session captures


def _transactions(session_snapshots: DataFrame) -> DataFrame:
    return latest(session_snapshots).select("*", F.explode("transactions").alias("t"))


def log_usage_by_query(session_snapshots: DataFrame) -> DataFrame:
    """Per open transaction and database: login, log records and bytes, the
    running statement and the last batch.  Sessions without a client address
    drop out."""
    r = F.col("request")
    return (
        _transactions(session_snapshots)
        .filter(F.col("client_net_address").isNotNull())
        .select(
            "instance_id",
            "session_id",
            F.col("t.transaction_id").alias("transaction_id"),
            F.col("t.database_id").alias("database_id"),
            "login_name",
            F.col("t.log_record_count").alias("log_record_count"),
            F.col("t.log_bytes_used").alias("log_bytes_used"),
            F.col("t.log_bytes_reserved").alias("log_bytes_reserved"),
            statement_slice(r["sql_text"], r["statement_start_offset"], r["statement_end_offset"]).alias("statement"),
            F.col("input_buffer").alias("last_batch"),
        )
    )


def log_usage_by_query_job(spark: SparkSession, root: str) -> DataFrame:
    return log_usage_by_query(Tables(spark, root).session_snapshots)


_SCAP = """scap AS (SELECT instance_id, max(captured_at) AS captured_at FROM session_snapshots GROUP BY instance_id),
ls AS (SELECT s.* FROM session_snapshots s JOIN scap ON s.instance_id = scap.instance_id AND s.captured_at = scap.captured_at)"""

# Character slice of the running statement; byte offsets count two per character.
_STMT = """CASE WHEN request.sql_text IS NULL OR request.statement_start_offset IS NULL THEN NULL
     ELSE substr(request.sql_text, request.statement_start_offset // 2 + 1,
                 CASE WHEN request.statement_end_offset = -1 THEN greatest(length(request.sql_text), 0)
                      ELSE greatest((request.statement_end_offset - request.statement_start_offset) // 2 + 1, 0) END) END"""

LOG_USAGE_BY_QUERY_SQL = f"""
WITH {_SCAP},
x AS (SELECT *, unnest(transactions) AS t FROM ls)
SELECT instance_id, session_id, t.transaction_id, t.database_id, login_name, t.log_record_count, t.log_bytes_used,
       t.log_bytes_reserved, {_STMT} AS statement, input_buffer AS last_batch
FROM x WHERE client_net_address IS NOT NULL
"""


def _label(c: Column, labels: dict, unknown: str) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for k, v in labels.items():
        expr = expr.when(c == k, v)
    return expr.otherwise(F.concat(F.lit(unknown + " - "), c.cast("string")))


def log_usage_by_session(session_snapshots: DataFrame, include_system: bool = False) -> DataFrame:
    """Open transactions with decoded type, state and coordinator codes, log
    KB and the counters of the request running in that transaction."""
    t = _transactions(session_snapshots)
    if not include_system:
        t = t.filter(F.col("is_user_process"))
    same = F.col("request.transaction_id") == F.col("t.transaction_id")
    return t.select(
        "instance_id",
        "session_id",
        F.col("t.transaction_id").alias("transaction_id"),
        F.col("t.database_id").alias("database_id"),
        _label(F.col("t.transaction_type"), TRANSACTION_TYPE_LABELS, "Unknown").alias("transaction_type"),
        _label(F.col("t.transaction_state"), TRANSACTION_STATE_LABELS, "Unknown").alias("transaction_state"),
        _label(F.nullif(F.col("t.dtc_state"), F.lit(0)), DTC_STATE_LABELS, "Unknown").alias("dtc_state"),
        _label(F.col("t.database_transaction_type"), DATABASE_TRANSACTION_TYPE_LABELS, "UNKNOWN").alias(
            "database_transaction_type"
        ),
        _label(F.col("t.database_transaction_state"), DATABASE_TRANSACTION_STATE_LABELS, "Unknown").alias(
            "database_transaction_state"
        ),
        F.call_function("div", F.col("t.log_bytes_used"), F.lit(1024)).alias("log_used_kb"),
        F.call_function("div", F.col("t.log_bytes_reserved"), F.lit(1024)).alias("log_reserved_kb"),
        F.when(same, F.col("request.cpu_time")).alias("request_cpu_time"),
        F.when(same, F.col("request.reads")).alias("request_reads"),
    )


def log_usage_by_session_job(spark: SparkSession, root: str) -> DataFrame:
    return log_usage_by_session(Tables(spark, root).session_snapshots)


def _sql_label(c: str, labels: dict, unknown: str) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE {c} {whens} ELSE '{unknown} - ' || CAST({c} AS VARCHAR) END"


LOG_USAGE_BY_SESSION_SQL = f"""
WITH {_SCAP},
x AS (SELECT *, unnest(transactions) AS t FROM ls WHERE is_user_process)
SELECT instance_id, session_id, t.transaction_id, t.database_id,
       {_sql_label('t.transaction_type', TRANSACTION_TYPE_LABELS, 'Unknown')} AS transaction_type,
       {_sql_label('t.transaction_state', TRANSACTION_STATE_LABELS, 'Unknown')} AS transaction_state,
       {_sql_label('nullif(t.dtc_state, 0)', DTC_STATE_LABELS, 'Unknown')} AS dtc_state,
       {_sql_label('t.database_transaction_type', DATABASE_TRANSACTION_TYPE_LABELS, 'UNKNOWN')} AS database_transaction_type,
       {_sql_label('t.database_transaction_state', DATABASE_TRANSACTION_STATE_LABELS, 'Unknown')} AS database_transaction_state,
       CAST(t.log_bytes_used // 1024 AS BIGINT) AS log_used_kb, CAST(t.log_bytes_reserved // 1024 AS BIGINT) AS log_reserved_kb,
       CASE WHEN request.transaction_id = t.transaction_id THEN request.cpu_time END AS request_cpu_time,
       CASE WHEN request.transaction_id = t.transaction_id THEN request.reads END AS request_reads
FROM x
"""


# --------------------------------------------------------------------------
# log records


def checkpoint_records(log_records: DataFrame) -> DataFrame:
    """Log records of checkpoint operations."""
    return log_records.filter(F.col("operation").ilike("%CKPT%")).select(
        "instance_id", "database_id", "current_lsn", "operation", "transaction_id", "description"
    )


def checkpoint_records_job(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint_records(Tables(spark, root).log_records)


CHECKPOINT_RECORDS_SQL = """
SELECT instance_id, database_id, current_lsn, operation, transaction_id, description
FROM log_records WHERE operation ILIKE '%CKPT%'
"""


def table_log_records(log_records: DataFrame, table: str | None = None) -> DataFrame:
    """Log records attributed to tables, with schema, table and index taken
    from the allocation unit name ``schema.table[.index]``."""
    parts = F.split(F.col("alloc_unit_name"), r"\.", 3)
    r = log_records.filter(F.col("alloc_unit_name").isNotNull()).select(
        "instance_id",
        "database_id",
        "current_lsn",
        "operation",
        "context",
        "transaction_id",
        "alloc_unit_id",
        parts.getItem(0).alias("schema_name"),
        parts.getItem(1).alias("table_name"),
        F.get(parts, 2).alias("index_name"),
        "log_record_length",
        "page_id",
    )
    if table is not None:
        r = r.filter(F.lower("table_name") == table.lower())
    return r


def table_log_records_job(spark: SparkSession, root: str) -> DataFrame:
    return table_log_records(Tables(spark, root).log_records)


TABLE_LOG_RECORDS_SQL = """
SELECT instance_id, database_id, current_lsn, operation, context, transaction_id, alloc_unit_id,
       split_part(alloc_unit_name, '.', 1) AS schema_name, split_part(alloc_unit_name, '.', 2) AS table_name,
       CASE WHEN len(string_split(alloc_unit_name, '.')) >= 3
            THEN array_to_string(string_split(alloc_unit_name, '.')[3:], '.') END AS index_name,
       log_record_length, page_id
FROM log_records WHERE alloc_unit_name IS NOT NULL
"""


_TX_KEY = ["instance_id", "database_id", "transaction_id"]


def transaction_records(
    log_records: DataFrame,
    transaction_sid: str | None = None,
    spid: int | None = None,
    xact_id: int | None = None,
    transaction_id: str | None = None,
) -> DataFrame:
    """Every record of each transaction in which some record meets all the
    given filters; with none given, every record that belongs to a transaction."""
    r = log_records.filter(F.col("transaction_id") != NO_TRANSACTION)
    cond = None
    for col, value in (
        ("transaction_sid", transaction_sid),
        ("spid", spid),
        ("xact_id", xact_id),
        ("transaction_id", transaction_id),
    ):
        if value is not None:
            c = F.col(col) == F.lit(value)
            cond = c if cond is None else cond & c
    if cond is not None:
        hits = r.filter(cond).select(*_TX_KEY).distinct()
        r = r.join(hits, _TX_KEY, "left_semi")
    return r.select(
        "instance_id", "database_id", "current_lsn", "transaction_id", "operation", "transaction_name", "spid",
        "begin_time",
    )


def transaction_records_job(spark: SparkSession, root: str) -> DataFrame:
    return transaction_records(Tables(spark, root).log_records)


TRANSACTION_RECORDS_SQL = f"""
SELECT instance_id, database_id, current_lsn, transaction_id, operation, transaction_name, spid, begin_time
FROM log_records WHERE transaction_id <> '{NO_TRANSACTION}'
"""


def dropped_object_records(log_records: DataFrame) -> DataFrame:
    """Every record of transactions whose name contains ``DROPOBJ``."""
    drops = log_records.filter(F.col("transaction_name").contains("DROPOBJ")).select(*_TX_KEY).distinct()
    return log_records.join(drops, _TX_KEY, "left_semi").select(
        "instance_id", "database_id", "current_lsn", "transaction_id", "operation", "alloc_unit_name", "begin_time"
    )


def dropped_object_records_job(spark: SparkSession, root: str) -> DataFrame:
    return dropped_object_records(Tables(spark, root).log_records)


DROPPED_OBJECT_RECORDS_SQL = """
SELECT instance_id, database_id, current_lsn, transaction_id, operation, alloc_unit_name, begin_time
FROM log_records r
WHERE EXISTS (SELECT 1 FROM log_records d WHERE d.transaction_name LIKE '%DROPOBJ%' AND d.instance_id = r.instance_id
              AND d.database_id = r.database_id AND d.transaction_id = r.transaction_id)
"""


def log_record_counts(log_records: DataFrame) -> DataFrame:
    """Record count per log backup; records still in the active log are not counted."""
    return (
        log_records.filter(F.col("backup_set_id").isNotNull())
        .groupBy("instance_id", "database_id", "backup_set_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def log_record_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return log_record_counts(Tables(spark, root).log_records)


LOG_RECORD_COUNTS_SQL = """
SELECT instance_id, database_id, backup_set_id, count(*) AS record_count
FROM log_records WHERE backup_set_id IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# locate_log_records

# LSNs compare as numbers a*10^15 + b*10^5 + c, where a is the virtual log
# file sequence.  The range join is an equi-join on (server, database,
# bucket) plus the range condition; a bucket is a run of 2^k virtual log
# files, with k chosen per database so that a log backup spans about one or
# two buckets (each backup is copied once per bucket it spans).
LSN_FILE = 10**15


def _vlf(c: Column) -> Column:
    return F.call_function("div", c, F.lit(LSN_FILE).cast("decimal(25,0)"))


def _bucket(vlf: Column, width: Column) -> Column:
    return F.call_function("div", vlf, width)


def locate_log_records(
    log_records: DataFrame,
    backup_history: DataFrame,
    db_snapshots: DataFrame,
    start_lsn=None,
    end_lsn=None,
) -> DataFrame:
    """Numeric LSN of each record in ``[start_lsn, end_lsn]`` and the log
    backup holding it (``first_lsn <= lsn < last_lsn``; the smallest id if
    several do)."""
    recs = log_records.select(
        "instance_id", "database_id", "current_lsn", lsn_to_numeric("current_lsn").alias("lsn_numeric")
    )
    if start_lsn is not None:
        recs = recs.filter(F.col("lsn_numeric") >= F.lit(start_lsn).cast("decimal(25,0)"))
    if end_lsn is not None:
        recs = recs.filter(F.col("lsn_numeric") <= F.lit(end_lsn).cast("decimal(25,0)"))
    catalog = latest(db_snapshots).select("instance_id", "database_id", name_key("name").alias("db_key"))
    logs = (
        distinct_backups(backup_history)
        .filter((F.col("type") == "L") & (F.col("last_lsn") > F.col("first_lsn")))
        .select("instance_id", name_key("database_name").alias("db_key"), "backup_set_id", "first_lsn", "last_lsn")
        .join(catalog, ["instance_id", "db_key"])
        .withColumn("first_vlf", _vlf(F.col("first_lsn")))
        .withColumn("last_vlf", _vlf(F.col("last_lsn") - 1))
    )
    # One row per database: the bucket width (a power of two) near the mean
    # number of virtual log files a log backup spans.
    widths = logs.groupBy("instance_id", "database_id").agg(
        F.pow(F.lit(2), F.greatest(F.ceil(F.log2(F.avg(F.col("last_vlf") - F.col("first_vlf") + 1))), F.lit(0)))
        .cast("long")
        .alias("width")
    )
    ivals = logs.join(widths, ["instance_id", "database_id"]).select(
        "instance_id",
        "database_id",
        "backup_set_id",
        "first_lsn",
        "last_lsn",
        F.explode(F.sequence(_bucket(F.col("first_vlf"), F.col("width")),
                             _bucket(F.col("last_vlf"), F.col("width")))).alias("bucket"),
    )
    # Malformed LSNs, and databases without log backups, match nothing; they
    # get negative buckets spread by hash so that they do not meet in one task.
    spread = -(F.pmod(F.hash("current_lsn"), F.lit(4096)) + 1).cast("long")
    keyed = recs.join(widths, ["instance_id", "database_id"], "left").withColumn(
        "bucket", F.coalesce(_bucket(_vlf(F.col("lsn_numeric")), F.col("width")), spread)
    )
    keys = ["instance_id", "database_id", "bucket"]
    cond = [keyed[k] == ivals[k] for k in keys] + [
        keyed["lsn_numeric"] >= ivals["first_lsn"],
        keyed["lsn_numeric"] < ivals["last_lsn"],
    ]
    return (
        keyed.join(ivals, cond, "left")
        .groupBy(keyed["instance_id"], keyed["database_id"], keyed["bucket"], "current_lsn", "lsn_numeric")
        .agg(F.min("backup_set_id").alias("found_backup_set_id"))
        .select("instance_id", "database_id", "current_lsn", "lsn_numeric", "found_backup_set_id")
    )


def locate_log_records_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return locate_log_records(t.log_records, t.backup_history, t.db_snapshots)


# LSN of a hex a:b:c text as a decimal number.
_LSN_NUM = """CASE WHEN regexp_full_match(current_lsn, '[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}:[0-9A-Fa-f]{4}')
  THEN CAST(CAST(('0x' || split_part(current_lsn, ':', 1))::BIGINT AS HUGEINT) * 1000000000000000
          + CAST(('0x' || split_part(current_lsn, ':', 2))::BIGINT AS HUGEINT) * 100000
          + CAST(('0x' || split_part(current_lsn, ':', 3))::BIGINT AS HUGEINT) AS DECIMAL(25,0)) END"""

LOCATE_LOG_RECORDS_SQL = f"""
WITH dcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
cat AS (SELECT d.instance_id, d.database_id, lower(rtrim(d.name)) AS k FROM db_snapshots d
        JOIN dcap ON d.instance_id = dcap.instance_id AND d.captured_at = dcap.captured_at),
b AS (SELECT DISTINCT ON (instance_id, backup_set_id) instance_id, backup_set_id, first_lsn, last_lsn,
             lower(rtrim(database_name)) AS k FROM backup_history WHERE type = 'L'),
iv AS (SELECT cat.instance_id, cat.database_id, b.backup_set_id, b.first_lsn, b.last_lsn FROM b JOIN cat USING (instance_id, k)),
r AS (SELECT instance_id, database_id, current_lsn, {_LSN_NUM} AS lsn_numeric FROM log_records)
SELECT r.instance_id, r.database_id, r.current_lsn, r.lsn_numeric, min(iv.backup_set_id) AS found_backup_set_id
FROM r LEFT JOIN iv ON iv.instance_id = r.instance_id AND iv.database_id = r.database_id
     AND iv.first_lsn <= r.lsn_numeric AND r.lsn_numeric < iv.last_lsn
GROUP BY r.instance_id, r.database_id, r.current_lsn, r.lsn_numeric
"""


# --------------------------------------------------------------------------
# log_volume_by_table, long_transactions


def log_volume_by_table(log_records: DataFrame) -> DataFrame:
    """Daily record count and bytes of log per table, the day being that of
    the transaction's begin record; records of transactions without a begin
    record are left out."""
    per_tx = (
        log_records.filter(F.col("alloc_unit_name").isNotNull())
        .withColumn("table_name", F.array_join(F.slice(F.split("alloc_unit_name", r"\."), 1, 2), "."))
        .groupBy(*_TX_KEY, "table_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("log_record_length").alias("b"))
    )
    begins = (
        log_records.filter(F.col("operation") == "LOP_BEGIN_XACT")
        .groupBy(*_TX_KEY)
        .agg(F.min(F.to_date(log_time("begin_time"))).alias("day"))
    )
    return (
        per_tx.join(begins, _TX_KEY)
        .filter(F.col("day").isNotNull())
        .groupBy("instance_id", "database_id", "table_name", "day")
        .agg(F.sum("n").alias("record_count"), F.sum("b").alias("log_bytes"))
    )


def log_volume_by_table_job(spark: SparkSession, root: str) -> DataFrame:
    return log_volume_by_table(Tables(spark, root).log_records)


LOG_VOLUME_BY_TABLE_SQL = """
WITH bg AS (SELECT instance_id, database_id, transaction_id,
                   min(CAST(strptime(begin_time, '%Y/%m/%d %H:%M:%S:%g') AS DATE)) AS day
            FROM log_records WHERE operation = 'LOP_BEGIN_XACT' GROUP BY ALL)
SELECT r.instance_id, r.database_id, array_to_string(string_split(r.alloc_unit_name, '.')[1:2], '.') AS table_name,
       bg.day, count(*) AS record_count, CAST(sum(r.log_record_length) AS BIGINT) AS log_bytes
FROM log_records r JOIN bg USING (instance_id, database_id, transaction_id)
WHERE r.alloc_unit_name IS NOT NULL AND bg.day IS NOT NULL
GROUP BY ALL
"""


def long_transactions(log_records: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Transactions running at least ``min_seconds`` from begin to commit or
    abort, and transactions that never end."""
    op = F.col("operation")
    is_end = op.isin("LOP_COMMIT_XACT", "LOP_ABORT_XACT")
    per = (
        log_records.filter(F.col("transaction_id") != NO_TRANSACTION)
        .groupBy(*_TX_KEY)
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min(F.when(op == "LOP_BEGIN_XACT", F.struct(log_time("begin_time").alias("t"),
                                                           F.col("transaction_name").alias("n")))).alias("b"),
            F.max(F.when(op == "LOP_BEGIN_XACT", F.lit(True))).alias("has_begin"),
            F.max(F.when(is_end, log_time("end_time"))).alias("end_at"),
            F.max(F.when(op == "LOP_COMMIT_XACT", F.lit(True))).alias("committed"),
            F.max(F.when(op == "LOP_ABORT_XACT", F.lit(True))).alias("aborted"),
        )
        .filter(F.col("has_begin"))
    )
    outcome = F.when(F.col("committed"), "COMMIT").when(F.col("aborted"), "ABORT").otherwise("OPEN")
    duration = F.timestamp_diff("SECOND", F.col("b.t"), F.col("end_at"))
    return (
        per.select(
            *_TX_KEY,
            F.col("b.n").alias("transaction_name"),
            F.col("b.t").alias("begin_at"),
            "end_at",
            outcome.alias("outcome"),
            "record_count",
            F.when(outcome != "OPEN", duration).alias("duration_seconds"),
        )
        .filter((F.col("outcome") == "OPEN") | (F.col("duration_seconds") >= min_seconds))
    )


def long_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return long_transactions(Tables(spark, root).log_records)


LONG_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT *, strptime(begin_time, '%Y/%m/%d %H:%M:%S:%g') AS bt, strptime(end_time, '%Y/%m/%d %H:%M:%S:%g') AS et
           FROM log_records WHERE transaction_id <> '{NO_TRANSACTION}'),
p AS (SELECT instance_id, database_id, transaction_id, count(*) AS record_count,
             min(CASE WHEN operation = 'LOP_BEGIN_XACT' THEN {{'t': bt, 'n': transaction_name}} END) AS b,
             bool_or(operation = 'LOP_BEGIN_XACT') AS has_begin,
             max(CASE WHEN operation IN ('LOP_COMMIT_XACT', 'LOP_ABORT_XACT') THEN et END) AS end_at,
             bool_or(operation = 'LOP_COMMIT_XACT') AS committed, bool_or(operation = 'LOP_ABORT_XACT') AS aborted
      FROM r GROUP BY ALL),
q AS (SELECT instance_id, database_id, transaction_id, b.n AS transaction_name, b.t AS begin_at, end_at,
             CASE WHEN committed THEN 'COMMIT' WHEN aborted THEN 'ABORT' ELSE 'OPEN' END AS outcome, record_count
      FROM p WHERE has_begin)
SELECT *, CASE WHEN outcome <> 'OPEN' THEN CAST(date_sub('second', begin_at, end_at) AS BIGINT) END AS duration_seconds
FROM q WHERE outcome = 'OPEN' OR date_sub('second', begin_at, end_at) >= 60
"""
