"""Backup and restore analytics over the fleet's backup history.

Backup history is pulled repeatedly from every server, so each job first
keeps each (instance_id, backup_set_id) once.  Backups name their database
by text; they are matched to the catalog on ``name_key`` (lower case, no
trailing blanks) together with ``instance_id``.  Facts are aggregated before
they meet the catalog, so the large side is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import hundredths_to_decimal, idiv, name_key
from fleetlens.plans.ranking import ordered_row_number, running_counts, with_previous
from fleetlens.plans.snapshots import distinct_backups, latest, per_server, server_now
from fleetlens.sources import Tables

# Backup type codes and their labels; any other code has no label.
BACKUP_TYPE_LABELS = {
    "D": "Full Database",
    "I": "Differential database",
    "L": "Transaction Log",
    "F": "File or filegroup",
    "G": "Differential file",
    "P": "Partial",
    "Q": "Differential partial",
}

MB = 1048576


def backup_type_label(code) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for k, v in BACKUP_TYPE_LABELS.items():
        expr = expr.when(code == k, v)
    return expr


def bytes_to_mb2(c, precision: int = 15) -> Column:
    """Bytes as MB rounded half away from zero to two decimals."""
    c = (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")
    mag = F.call_function("div", F.abs(c) * 100 + MB // 2, F.lit(MB))
    return hundredths_to_decimal(F.when(c < 0, -mag).otherwise(mag), precision)


def _sql_mb2(expr: str, precision: int = 15) -> str:
    """DuckDB: bytes as MB rounded half away from zero to two decimals."""
    return (f"CAST(CAST(sign({expr}) * ((abs(CAST({expr} AS HUGEINT)) * 100 + 524288) // 1048576) AS DECIMAL(38,0))"
            f" / 100 AS DECIMAL({precision},2))")


def _catalog(db_snapshots: DataFrame, as_of=None) -> DataFrame:
    return latest(db_snapshots, as_of).withColumn("db_key", name_key("name"))


_DATABASE = ["instance_id", "db_key"]


def _keyed(backups: DataFrame) -> DataFrame:
    return distinct_backups(backups).withColumn("db_key", name_key("database_name"))


def _lost(backup_files: DataFrame) -> DataFrame:
    return backup_files.filter("is_lost").select("instance_id", "backup_set_id")


def usable_backups(backup_history: DataFrame, backup_files: DataFrame) -> DataFrame:
    """Each backup set once, with its database's ``db_key``, without those whose files are lost."""
    return _keyed(backup_history).join(_lost(backup_files), ["instance_id", "backup_set_id"], "left_anti")


# --------------------------------------------------------------------------
# backup_summary


def backup_summary(db_snapshots: DataFrame, backup_history: DataFrame) -> DataFrame:
    """Per database, backup recovery model and type label: oldest and latest
    start, calendar days between them and count.  A database without backups
    gives one row with a count of 0."""
    per_type = (
        _keyed(backup_history)
        .withColumn("backup_type", backup_type_label("type"))
        .groupBy("instance_id", "db_key", "recovery_model", "backup_type")
        .agg(
            F.min("backup_start_date").alias("oldest_start"),
            F.max("backup_start_date").alias("latest_start"),
            F.count(F.lit(1)).alias("backup_count"),
        )
    )
    return (
        _catalog(db_snapshots)
        .select("instance_id", "db_key", F.col("name").alias("database_name"))
        .join(per_type, ["instance_id", "db_key"], "left")
        .select(
            "instance_id",
            "database_name",
            "recovery_model",
            "backup_type",
            "oldest_start",
            "latest_start",
            F.datediff(F.to_date("latest_start"), F.to_date("oldest_start")).cast("int").alias("days_between"),
            F.coalesce(F.col("backup_count"), F.lit(0)).cast("long").alias("backup_count"),
        )
    )


def backup_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backup_summary(t.db_snapshots, t.backup_history)


BACKUP_SUMMARY_SQL = """
WITH cap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
db AS (SELECT d.instance_id, d.name, lower(rtrim(d.name)) AS k
       FROM db_snapshots d JOIN cap ON d.instance_id = cap.instance_id AND d.captured_at = cap.captured_at),
b AS (SELECT DISTINCT ON (instance_id, backup_set_id) * FROM backup_history),
agg AS (
  SELECT instance_id, lower(rtrim(database_name)) AS k, recovery_model,
         CASE type WHEN 'D' THEN 'Full Database' WHEN 'I' THEN 'Differential database'
                   WHEN 'L' THEN 'Transaction Log' WHEN 'F' THEN 'File or filegroup'
                   WHEN 'G' THEN 'Differential file' WHEN 'P' THEN 'Partial'
                   WHEN 'Q' THEN 'Differential partial' END AS backup_type,
         min(backup_start_date) AS oldest_start, max(backup_start_date) AS latest_start,
         count(*) AS backup_count
  FROM b GROUP BY ALL)
SELECT db.instance_id, db.name AS database_name, agg.recovery_model, agg.backup_type,
       agg.oldest_start, agg.latest_start,
       CAST(date_diff('day', CAST(agg.oldest_start AS DATE), CAST(agg.latest_start AS DATE)) AS INTEGER) AS days_between,
       CAST(coalesce(agg.backup_count, 0) AS BIGINT) AS backup_count
FROM db LEFT JOIN agg ON db.instance_id = agg.instance_id AND db.k = agg.k
"""


# --------------------------------------------------------------------------
# backup_history_report


def _check_type(type_code):
    if type_code is not None and type_code not in BACKUP_TYPE_LABELS:
        raise ValueError(f"unknown backup type {type_code!r}; use one of {''.join(BACKUP_TYPE_LABELS)}")


def _dhm_label(seconds: Column) -> Column:
    return F.format_string(
        "%dd %dh %dm",
        F.call_function("div", seconds, F.lit(86400)),
        F.call_function("div", seconds % 86400, F.lit(3600)),
        F.call_function("div", seconds % 3600, F.lit(60)),
    )


def _hms_words(seconds: Column) -> Column:
    return F.format_string(
        "%dh %dm %ds",
        F.call_function("div", seconds, F.lit(3600)),
        F.call_function("div", seconds % 3600, F.lit(60)),
        seconds % 60,
    )


def backup_history_report(
    db_snapshots: DataFrame,
    backup_history: DataFrame,
    as_of=None,
    name_like: str | None = None,
    type_code: str | None = None,
    since=None,
) -> DataFrame:
    """One row per backup set and device of databases that still exist, with
    duration, age at ``as_of`` (default: each server's latest capture), sizes
    in MB and compression ratio."""
    _check_type(type_code)
    backups = _keyed(backup_history)
    if name_like is not None:
        backups = backups.filter(F.lower("database_name").contains(F.lower(F.lit(name_like))))
    if type_code is not None:
        backups = backups.filter(F.col("type") == type_code)
    if since is not None:
        backups = backups.filter(F.col("backup_start_date") >= F.lit(since).cast("timestamp_ntz"))
    existing = _catalog(db_snapshots).select("instance_id", "db_key").distinct()
    now = server_now(db_snapshots, as_of)
    duration = F.timestamp_diff("SECOND", F.col("backup_start_date"), F.col("backup_finish_date"))
    age = F.timestamp_diff("SECOND", F.col("backup_finish_date"), F.col("as_of"))
    size = F.col("backup_size")
    comp = F.col("compressed_backup_size")
    ratio = F.call_function(
        "div", size.cast("decimal(25,0)") * 200 + comp, F.nullif(comp, F.lit(0)).cast("decimal(25,0)") * 2
    )
    return (
        backups.join(existing, ["instance_id", "db_key"], "left_semi")
        .join(per_server(now), "instance_id")
        .select(
            "instance_id",
            "backup_set_id",
            F.explode(F.array_distinct("devices")).alias("device"),
            "database_name",
            backup_type_label("type").alias("backup_type"),
            "user_name",
            "recovery_model",
            "backup_start_date",
            "backup_finish_date",
            duration.alias("duration_seconds"),
            _hms_words(duration).alias("duration_label"),
            _dhm_label(age).alias("age_label"),
            bytes_to_mb2(size).alias("size_mb"),
            bytes_to_mb2(comp).alias("compressed_mb"),
            hundredths_to_decimal(ratio, 18).alias("compression_ratio"),
            "is_copy_only",
            "first_lsn",
            "last_lsn",
        )
    )


def backup_history_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backup_history_report(t.db_snapshots, t.backup_history)


BACKUP_HISTORY_REPORT_SQL = f"""
WITH cap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
db AS (SELECT DISTINCT d.instance_id, lower(rtrim(d.name)) AS k
       FROM db_snapshots d JOIN cap ON d.instance_id = cap.instance_id AND d.captured_at = cap.captured_at),
b AS (SELECT DISTINCT ON (instance_id, backup_set_id) * FROM backup_history),
x AS (
  SELECT b.*, cap.captured_at AS as_of, unnest(list_distinct(b.devices)) AS device,
         date_sub('second', b.backup_start_date, b.backup_finish_date) AS dur,
         date_sub('second', b.backup_finish_date, cap.captured_at) AS age
  FROM b JOIN cap ON b.instance_id = cap.instance_id
  WHERE EXISTS (SELECT 1 FROM db WHERE db.instance_id = b.instance_id AND db.k = lower(rtrim(b.database_name))))
SELECT instance_id, backup_set_id, device, database_name,
       CASE type WHEN 'D' THEN 'Full Database' WHEN 'I' THEN 'Differential database'
                 WHEN 'L' THEN 'Transaction Log' WHEN 'F' THEN 'File or filegroup'
                 WHEN 'G' THEN 'Differential file' WHEN 'P' THEN 'Partial'
                 WHEN 'Q' THEN 'Differential partial' END AS backup_type,
       user_name, recovery_model, backup_start_date, backup_finish_date,
       CAST(dur AS BIGINT) AS duration_seconds,
       (dur // 3600) || 'h ' || ((dur % 3600) // 60) || 'm ' || (dur % 60) || 's' AS duration_label,
       (age // 86400) || 'd ' || ((age % 86400) // 3600) || 'h ' || ((age % 3600) // 60) || 'm' AS age_label,
       {_sql_mb2("backup_size")} AS size_mb,
       {_sql_mb2("compressed_backup_size")} AS compressed_mb,
       CASE WHEN compressed_backup_size = 0 OR compressed_backup_size IS NULL THEN NULL ELSE
         CAST(CAST((CAST(backup_size AS HUGEINT) * 200 + CAST(compressed_backup_size AS HUGEINT))
                   // (2 * CAST(compressed_backup_size AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END
         AS compression_ratio,
       is_copy_only, first_lsn, last_lsn
FROM x
"""


# --------------------------------------------------------------------------
# backup_trend


def backup_trend(backup_history: DataFrame) -> DataFrame:
    """Finish date, whole minutes and MB of every backup set."""
    secs = F.timestamp_diff("SECOND", F.col("backup_start_date"), F.col("backup_finish_date"))
    return distinct_backups(backup_history).select(
        "instance_id",
        "backup_set_id",
        "database_name",
        "type",
        F.to_date("backup_finish_date").alias("finish_date"),
        F.call_function("div", secs, F.lit(60)).alias("duration_minutes"),
        bytes_to_mb2("backup_size").alias("size_mb"),
    )


def backup_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return backup_trend(Tables(spark, root).backup_history)


BACKUP_TREND_SQL = f"""
SELECT instance_id, backup_set_id, database_name, type, CAST(backup_finish_date AS DATE) AS finish_date,
       CAST(date_sub('second', backup_start_date, backup_finish_date) // 60 AS BIGINT) AS duration_minutes,
       {_sql_mb2("backup_size")} AS size_mb
FROM (SELECT DISTINCT ON (instance_id, backup_set_id) * FROM backup_history)
"""


# --------------------------------------------------------------------------
# backup_coverage


def backup_coverage(db_snapshots: DataFrame, backup_history: DataFrame, since=None) -> DataFrame:
    """Every database but the temp one with each backup started at or after
    ``since``; a database with none gives one row with ``is_missing``."""
    backups = _keyed(backup_history)
    if since is not None:
        backups = backups.filter(F.col("backup_start_date") >= F.lit(since).cast("timestamp_ntz"))
    backups = backups.select(
        "instance_id", "db_key", "backup_set_id", "type", "backup_start_date", "backup_finish_date"
    )
    dbs = _catalog(db_snapshots).filter(F.col("database_id") != 2).select(
        "instance_id", "database_id", F.col("name").alias("database_name"), "db_key"
    )
    # As an inner join, so that a database with very many backups can be split over tasks.
    key = ["instance_id", "db_key"]
    without = dbs.join(backups.select(*key), key, "left_anti")
    return backups.join(dbs, key).unionByName(without, allowMissingColumns=True).select(
        "instance_id",
        "database_id",
        "database_name",
        "backup_set_id",
        "type",
        "backup_start_date",
        "backup_finish_date",
        F.col("backup_set_id").isNull().alias("is_missing"),
    )


def backup_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backup_coverage(t.db_snapshots, t.backup_history)


BACKUP_COVERAGE_SQL = """
WITH cap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
db AS (SELECT d.instance_id, d.database_id, d.name, lower(rtrim(d.name)) AS k
       FROM db_snapshots d JOIN cap ON d.instance_id = cap.instance_id AND d.captured_at = cap.captured_at
       WHERE d.database_id <> 2),
b AS (SELECT DISTINCT ON (instance_id, backup_set_id) instance_id, backup_set_id, type, backup_start_date,
             backup_finish_date, lower(rtrim(database_name)) AS k FROM backup_history)
SELECT db.instance_id, db.database_id, db.name AS database_name, b.backup_set_id, b.type,
       b.backup_start_date, b.backup_finish_date, b.backup_set_id IS NULL AS is_missing
FROM db LEFT JOIN b ON db.instance_id = b.instance_id AND db.k = b.k
"""


# --------------------------------------------------------------------------
# missing_log_backups


def missing_log_backups(db_snapshots: DataFrame, file_snapshots: DataFrame, backup_history: DataFrame) -> DataFrame:
    """Log files of full or bulk-logged databases (not temp or model) that
    have never had a transaction-log backup."""
    logs = (
        backup_history.filter(F.col("type") == "L")
        .select("instance_id", name_key("database_name").alias("db_key"))
        .distinct()
    )
    dbs = (
        _catalog(db_snapshots)
        .filter(F.col("recovery_model").isin(1, 2) & ~F.col("database_id").isin(2, 3))
        .join(logs, ["instance_id", "db_key"], "left_anti")
        .select("instance_id", "captured_at", "database_id", F.col("name").alias("database_name"))
    )
    files = file_snapshots.filter(F.col("type_desc") == "LOG").select(
        "instance_id", "captured_at", "database_id", "file_id", "physical_name", "size_pages"
    )
    return dbs.join(files, ["instance_id", "captured_at", "database_id"]).select(
        "instance_id",
        "database_id",
        "database_name",
        "file_id",
        "physical_name",
        idiv("size_pages", F.lit(128)).alias("size_mb"),
    )


def missing_log_backups_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_log_backups(t.db_snapshots, t.file_snapshots, t.backup_history)


MISSING_LOG_BACKUPS_SQL = """
WITH cap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
db AS (SELECT d.* FROM db_snapshots d JOIN cap ON d.instance_id = cap.instance_id AND d.captured_at = cap.captured_at
       WHERE d.recovery_model IN (1, 2) AND d.database_id NOT IN (2, 3)
         AND NOT EXISTS (SELECT 1 FROM backup_history b WHERE b.type = 'L' AND b.instance_id = d.instance_id
                         AND lower(rtrim(b.database_name)) = lower(rtrim(d.name))))
SELECT db.instance_id, db.database_id, db.name AS database_name, f.file_id, f.physical_name,
       CAST(f.size_pages // 128 AS BIGINT) AS size_mb
FROM db JOIN file_snapshots f ON f.instance_id = db.instance_id AND f.captured_at = db.captured_at
     AND f.database_id = db.database_id
WHERE f.type_desc = 'LOG'
"""


# --------------------------------------------------------------------------
# differential_growth


def differential_growth(
    backup_history: DataFrame, n: int = 3, user_name: str | None = None, database: str | None = None
) -> DataFrame:
    """For each full backup, its first ``n`` later differentials based on it,
    with whole MB and the differential's size as a percent of the full."""
    b = _keyed(backup_history).filter(~F.col("is_copy_only"))
    if user_name is not None:
        b = b.filter(F.col("user_name") == user_name)
    if database is not None:
        b = b.filter(F.col("db_key") == database.rstrip().lower())
    fulls = b.filter(F.col("type") == "D").select(
        "instance_id",
        "db_key",
        F.col("database_name"),
        F.col("backup_set_id").alias("full_backup_set_id"),
        F.col("backup_start_date").alias("full_start"),
        F.call_function("div", F.col("backup_size"), F.lit(MB)).alias("full_mb"),
        F.col("first_lsn").alias("base_lsn"),
    )
    diffs = b.filter((F.col("type") == "I") & F.col("differential_base_lsn").isNotNull()).select(
        "instance_id",
        "db_key",
        F.col("differential_base_lsn").alias("base_lsn"),
        F.col("backup_set_id").alias("diff_backup_set_id"),
        F.col("backup_start_date").alias("diff_start"),
        F.call_function("div", F.col("backup_size"), F.lit(MB)).alias("diff_mb"),
    )
    pairs = fulls.join(diffs, ["instance_id", "db_key", "base_lsn"]).filter(F.col("diff_start") > F.col("full_start"))
    rank_w = Window.partitionBy("instance_id", "full_backup_set_id").orderBy("diff_start", "diff_backup_set_id")
    return (
        pairs.withColumn("diff_rank", F.row_number().over(rank_w))
        .filter(F.col("diff_rank") <= n)
        .select(
            "instance_id",
            "database_name",
            "full_backup_set_id",
            "full_start",
            "full_mb",
            F.col("diff_rank").cast("int"),
            "diff_backup_set_id",
            "diff_start",
            "diff_mb",
            idiv(F.col("diff_mb") * 100, F.col("full_mb")).alias("diff_pct"),
        )
    )


def differential_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return differential_growth(Tables(spark, root).backup_history)


DIFFERENTIAL_GROWTH_SQL = """
WITH b AS (SELECT DISTINCT ON (instance_id, backup_set_id) *, lower(rtrim(database_name)) AS k
           FROM backup_history),
f AS (SELECT * FROM b WHERE type = 'D' AND NOT is_copy_only),
d AS (SELECT * FROM b WHERE type = 'I' AND NOT is_copy_only),
p AS (
  SELECT f.instance_id, f.database_name, f.backup_set_id AS full_backup_set_id, f.backup_start_date AS full_start,
         CAST(CAST(f.backup_size AS HUGEINT) // 1048576 AS BIGINT) AS full_mb,
         d.backup_set_id AS diff_backup_set_id, d.backup_start_date AS diff_start,
         CAST(CAST(d.backup_size AS HUGEINT) // 1048576 AS BIGINT) AS diff_mb,
         row_number() OVER (PARTITION BY f.instance_id, f.backup_set_id
                            ORDER BY d.backup_start_date, d.backup_set_id) AS diff_rank
  FROM f JOIN d ON f.instance_id = d.instance_id AND f.k = d.k AND d.differential_base_lsn = f.first_lsn
             AND d.backup_start_date > f.backup_start_date)
SELECT instance_id, database_name, full_backup_set_id, full_start, full_mb, CAST(diff_rank AS INTEGER) AS diff_rank,
       diff_backup_set_id, diff_start, diff_mb,
       CASE WHEN full_mb = 0 THEN NULL ELSE CAST(100 * diff_mb // full_mb AS BIGINT) END AS diff_pct
FROM p WHERE diff_rank <= 3
"""


# --------------------------------------------------------------------------
# restore_chain


_STEP_LIST = "array<struct<step_no:int,step:string,backup_set_id:bigint,devices:array<string>>>"


def restore_chain(backup_history: DataFrame, database: str | None = None) -> DataFrame:
    """Ordered restore steps per database: file list and restore of the full
    backup with the highest id, each later log backup, then recovery.

    The chain (the base full backup and the later log backups) is numbered in
    id order in one pass; the base yields the first two steps, each log one
    step, and the last row of the chain also the recovery step."""
    b = _keyed(backup_history).filter(F.col("type").isin("D", "L"))
    if database is not None:
        b = b.filter(F.col("db_key") == database.rstrip().lower())
    b = b.select("instance_id", "db_key", "backup_set_id", "type", "database_name", "devices")
    base = (
        b.filter(F.col("type") == "D")
        .groupBy("instance_id", "db_key")
        .agg(F.max_by(F.struct("backup_set_id", "database_name"), F.col("backup_set_id")).alias("base"))
        .select("instance_id", "db_key", F.col("base.backup_set_id").alias("base_id"),
                F.col("base.database_name").alias("base_name"))
    )
    chain = (
        b.join(base, ["instance_id", "db_key"])
        .filter(
            ((F.col("type") == "D") & (F.col("backup_set_id") == F.col("base_id")))
            | ((F.col("type") == "L") & (F.col("backup_set_id") > F.col("base_id")))
        )
    )
    chain = ordered_row_number(chain, ["instance_id", "db_key"], "backup_set_id", out="n", total="chain_len")

    def step(no, name, with_backup=True):
        return F.struct(
            no.cast("int").alias("step_no"),
            F.lit(name).alias("step"),
            (F.col("backup_set_id") if with_backup else F.lit(None).cast("long")).alias("backup_set_id"),
            (F.col("devices") if with_backup else F.lit(None).cast("array<string>")).alias("devices"),
        )

    n = F.col("n")
    steps = F.when(
        n == 1, F.array(step(F.lit(1), "FILELIST"), step(F.lit(2), "RESTORE_DATABASE"))
    ).otherwise(F.array(step(n + 1, "LOG")))
    last = F.when(n == F.col("chain_len"), F.array(step(n + 2, "RECOVERY", with_backup=False))).otherwise(
        F.array().cast(_STEP_LIST)
    )
    return chain.select(
        "instance_id", F.col("base_name").alias("database_name"), F.explode(F.concat(steps, last)).alias("s")
    ).select("instance_id", "database_name", "s.step_no", "s.step", "s.backup_set_id", "s.devices")


def restore_chain_job(spark: SparkSession, root: str) -> DataFrame:
    return restore_chain(Tables(spark, root).backup_history)


RESTORE_CHAIN_SQL = """
WITH b AS (SELECT DISTINCT ON (instance_id, backup_set_id) *, lower(rtrim(database_name)) AS k FROM backup_history),
base AS (SELECT instance_id, k, arg_max(database_name, backup_set_id) AS database_name,
                max(backup_set_id) AS base_id, arg_max(devices, backup_set_id) AS devices
         FROM b WHERE type = 'D' GROUP BY instance_id, k),
logs AS (SELECT b.instance_id, b.k, base.database_name, b.backup_set_id, b.devices,
                row_number() OVER (PARTITION BY b.instance_id, b.k ORDER BY b.backup_set_id) AS n
         FROM b JOIN base ON b.instance_id = base.instance_id AND b.k = base.k
         WHERE b.type = 'L' AND b.backup_set_id > base.base_id),
cnt AS (SELECT instance_id, k, count(*) AS c FROM logs GROUP BY ALL)
SELECT instance_id, database_name, 1 AS step_no, 'FILELIST' AS step, base_id AS backup_set_id, devices FROM base
UNION ALL
SELECT instance_id, database_name, 2, 'RESTORE_DATABASE', base_id, devices FROM base
UNION ALL
SELECT instance_id, database_name, CAST(n + 2 AS INTEGER), 'LOG', backup_set_id, devices FROM logs
UNION ALL
SELECT base.instance_id, base.database_name, CAST(coalesce(cnt.c, 0) + 3 AS INTEGER), 'RECOVERY', NULL, NULL
FROM base LEFT JOIN cnt ON base.instance_id = cnt.instance_id AND base.k = cnt.k
"""


# --------------------------------------------------------------------------
# restore_history


def restore_history(backup_history: DataFrame, name_like: str | None = None, since=None) -> DataFrame:
    """Every restore with its source backup set and devices, newest first."""
    r = distinct_backups(backup_history).select(
        "instance_id",
        "backup_set_id",
        F.col("database_name").alias("source_database_name"),
        F.col("type").alias("backup_type"),
        "backup_start_date",
        "devices",
        F.explode("restores").alias("r"),
    )
    r = r.select("*", "r.*").drop("r")
    if name_like is not None:
        r = r.filter(F.lower("destination_database_name").contains(F.lower(F.lit(name_like))))
    if since is not None:
        r = r.filter(F.col("restore_date") >= F.lit(since).cast("timestamp_ntz"))
    return r.select(
        "instance_id",
        "destination_database_name",
        "restore_date",
        "restore_type",
        "backup_set_id",
        "source_database_name",
        "backup_type",
        "backup_start_date",
        F.explode("devices").alias("device"),
    ).orderBy(F.col("restore_date").desc())


def restore_history_job(spark: SparkSession, root: str) -> DataFrame:
    return restore_history(Tables(spark, root).backup_history)


RESTORE_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT ON (instance_id, backup_set_id) * FROM backup_history),
r AS (SELECT instance_id, backup_set_id, database_name, type, backup_start_date, devices, unnest(restores) AS r FROM b)
SELECT instance_id, r.destination_database_name, r.restore_date, r.restore_type, backup_set_id,
       database_name AS source_database_name, type AS backup_type, backup_start_date, unnest(devices) AS device
FROM r
"""


# --------------------------------------------------------------------------
# restore_file_map


def restore_file_map(
    backup_history: DataFrame, backup_files: DataFrame, file_snapshots: DataFrame, db_snapshots: DataFrame
) -> DataFrame:
    """For each restore of a backup set, the files inside the backup matched to
    the destination database's files by logical name (case-insensitive) and
    folded into one move list in file id order.

    File lists exist for full backups; a differential or log backup holds the
    files of the full backup it builds on.  Files without a counterpart in the
    destination's latest capture drop out, and so do lost backups."""
    kept = usable_backups(backup_history, backup_files)
    full = F.col("type") == "D"
    bases = kept.filter(full).groupBy(*_DATABASE, F.col("first_lsn").alias("base_lsn")).agg(
        F.max("backup_set_id").alias("base_id")
    )
    restores = (
        kept.withColumn("base_lsn", F.coalesce("differential_base_lsn", "database_backup_lsn"))
        .select(*_DATABASE, "backup_set_id", "base_lsn", full.alias("is_full"), F.explode("restores").alias("r"))
        .join(bases, [*_DATABASE, "base_lsn"], "left")
        .select(
            "instance_id",
            "backup_set_id",
            F.when(F.col("is_full"), F.col("backup_set_id")).otherwise(F.col("base_id")).alias("listed_id"),
            "r.destination_database_name",
            "r.restore_date",
            name_key("r.destination_database_name").alias("db_key"),
        )
    )
    inside = backup_files.filter("NOT is_lost").select(
        "instance_id", F.col("backup_set_id").alias("listed_id"), "file_id", "logical_name",
        F.lower("logical_name").alias("lname"),
    ).distinct()
    catalog = _catalog(db_snapshots).select("instance_id", "database_id", "db_key")
    targets = latest(file_snapshots).join(catalog, ["instance_id", "database_id"]).select(
        "instance_id", "db_key", F.lower("logical_name").alias("lname"), F.col("physical_name").alias("target_path")
    )
    move = F.concat(F.lit("MOVE '"), F.col("m.logical_name"), F.lit("' TO '"), F.col("m.target_path"), F.lit("'"))
    return (
        restores.join(inside, ["instance_id", "listed_id"])
        .join(targets, ["instance_id", "db_key", "lname"])
        .select("*", F.struct("file_id", "logical_name", "target_path").alias("m"))
        .groupBy("instance_id", "backup_set_id", "destination_database_name", "restore_date")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sort_array(F.collect_list(F.struct("m", move.alias("text")))).alias("moves"),
        )
        .select(
            "instance_id",
            "backup_set_id",
            "destination_database_name",
            "restore_date",
            "file_count",
            F.array_join("moves.text", ", ").alias("move_list"),
        )
    )


def restore_file_map_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restore_file_map(t.backup_history, t.backup_files, t.file_snapshots, t.db_snapshots)


RESTORE_FILE_MAP_SQL = """
WITH cap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
cat AS (SELECT d.instance_id, d.database_id, lower(rtrim(d.name)) AS k
        FROM db_snapshots d JOIN cap USING (instance_id, captured_at)),
fcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM file_snapshots GROUP BY instance_id),
targets AS (SELECT f.instance_id, cat.k, f.physical_name, lower(f.logical_name) AS lname
            FROM file_snapshots f JOIN fcap USING (instance_id, captured_at) JOIN cat USING (instance_id, database_id)),
b AS (SELECT DISTINCT ON (instance_id, backup_set_id) *, lower(rtrim(database_name)) AS k FROM backup_history h
      WHERE NOT EXISTS (SELECT 1 FROM backup_files f WHERE f.is_lost AND f.instance_id = h.instance_id
                        AND f.backup_set_id = h.backup_set_id)),
r AS (SELECT *, unnest(restores) AS r FROM b),
listed AS (SELECT r.instance_id, r.backup_set_id, r.r.destination_database_name, r.r.restore_date,
                  CASE WHEN r.type = 'D' THEN r.backup_set_id ELSE
                    (SELECT max(d.backup_set_id) FROM b d WHERE d.type = 'D' AND d.instance_id = r.instance_id AND d.k = r.k
                       AND d.first_lsn = coalesce(r.differential_base_lsn, r.database_backup_lsn)) END AS listed_id
           FROM r),
inside AS (SELECT DISTINCT instance_id, backup_set_id AS listed_id, file_id, logical_name FROM backup_files WHERE NOT is_lost)
SELECT l.instance_id, l.backup_set_id, l.destination_database_name, l.restore_date, count(*) AS file_count,
       string_agg('MOVE ''' || i.logical_name || ''' TO ''' || t.physical_name || '''', ', '
                  ORDER BY i.file_id, i.logical_name, t.physical_name) AS move_list
FROM listed l JOIN inside i USING (instance_id, listed_id)
     JOIN targets t ON t.instance_id = l.instance_id AND t.k = lower(rtrim(l.destination_database_name))
                    AND t.lname = lower(i.logical_name)
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# backup_target


def backup_target(db_snapshots: DataFrame, file_snapshots: DataFrame) -> DataFrame:
    """Data MB of each user database beside its server's drive with the most
    free space (ties: the smaller letter), as ``letter : MB``."""
    files = latest(file_snapshots)
    dbs = (
        latest(db_snapshots)
        .filter(
            (F.col("database_id") > 4)
            & F.col("source_database_id").isNull()
            & (name_key("name") != "distribution")
        )
        .select("instance_id", "captured_at", "database_id", F.col("name").alias("database_name"))
    )
    data = (
        files.filter(F.col("type_desc") == "ROWS")
        .groupBy("instance_id", "captured_at", "database_id")
        .agg(F.sum(idiv("size_pages", F.lit(128))).alias("data_mb"))
    )
    best = (
        files.filter(F.col("volume_mount_point").isNotNull() & F.col("volume_available_bytes").isNotNull())
        .select(
            "instance_id",
            F.struct(
                (-F.col("volume_available_bytes")).alias("neg_free"),
                F.upper(F.substring("physical_name", 1, 1)).alias("drive_letter"),
                "volume_available_bytes",
            ).alias("v"),
        )
        .groupBy("instance_id")
        .agg(F.min("v").alias("v"))
        .select(
            "instance_id",
            "v.drive_letter",
            F.call_function("div", F.col("v.volume_available_bytes"), F.lit(MB)).alias("free_mb"),
        )
    )
    return (
        dbs.join(data, ["instance_id", "database_id"])
        .join(per_server(best), "instance_id", "left")
        .select(
            "instance_id",
            "database_id",
            "database_name",
            F.col("data_mb").cast("long"),
            "drive_letter",
            "free_mb",
            F.concat(F.col("drive_letter"), F.lit(" : "), F.col("free_mb").cast("string")).alias("target_label"),
        )
    )


def backup_target_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backup_target(t.db_snapshots, t.file_snapshots)


BACKUP_TARGET_SQL = """
WITH cap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
fcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM file_snapshots GROUP BY instance_id),
db AS (SELECT d.* FROM db_snapshots d JOIN cap USING (instance_id, captured_at)
       WHERE d.database_id > 4 AND d.source_database_id IS NULL AND lower(rtrim(d.name)) <> 'distribution'),
f AS (SELECT f.* FROM file_snapshots f JOIN fcap USING (instance_id, captured_at)),
data AS (SELECT instance_id, captured_at, database_id, sum(size_pages // 128) AS data_mb
         FROM f WHERE type_desc = 'ROWS' GROUP BY ALL),
vol AS (SELECT instance_id, upper(substr(physical_name, 1, 1)) AS drive_letter, volume_available_bytes AS avail,
               row_number() OVER (PARTITION BY instance_id ORDER BY volume_available_bytes DESC,
                                  upper(substr(physical_name, 1, 1))) AS rn
        FROM f WHERE volume_mount_point IS NOT NULL AND volume_available_bytes IS NOT NULL),
best AS (SELECT instance_id, drive_letter, CAST(avail // 1048576 AS BIGINT) AS free_mb FROM vol WHERE rn = 1)
SELECT db.instance_id, db.database_id, db.name AS database_name, CAST(data.data_mb AS BIGINT) AS data_mb,
       best.drive_letter, best.free_mb, best.drive_letter || ' : ' || CAST(best.free_mb AS VARCHAR) AS target_label
FROM db JOIN data ON data.instance_id = db.instance_id AND data.captured_at = db.captured_at
                 AND data.database_id = db.database_id
LEFT JOIN best ON best.instance_id = db.instance_id
"""


# --------------------------------------------------------------------------
# backup_compliance


def backup_compliance(
    db_snapshots: DataFrame,
    backup_history: DataFrame,
    as_of=None,
    full_hours: int = 168,
    log_hours: int = 24,
) -> DataFrame:
    """Age of each database's latest full, differential and log backup at
    ``as_of`` (default: each server's latest capture) with policy breaches."""
    now = server_now(db_snapshots, as_of)
    last = (
        _keyed(backup_history)
        .filter(~F.col("is_copy_only"))
        .join(per_server(now), "instance_id")
        .filter(F.col("backup_finish_date") <= F.col("as_of"))
        .groupBy("instance_id", "db_key")
        .agg(
            F.max(F.when(F.col("type") == "D", F.col("backup_finish_date"))).alias("last_full"),
            F.max(F.when(F.col("type") == "I", F.col("backup_finish_date"))).alias("last_diff"),
            F.max(F.when(F.col("type") == "L", F.col("backup_finish_date"))).alias("last_log"),
        )
    )
    dbs = (
        _catalog(db_snapshots, as_of)
        .filter((F.col("database_id") != 2) & F.col("source_database_id").isNull())
        .join(per_server(now), "instance_id")
    )
    full_limit = F.col("as_of") - F.make_dt_interval(hours=F.lit(full_hours))
    log_limit = F.col("as_of") - F.make_dt_interval(hours=F.lit(log_hours))
    return dbs.join(last, ["instance_id", "db_key"], "left").select(
        "instance_id",
        "database_id",
        F.col("name").alias("database_name"),
        "recovery_model",
        "last_full",
        "last_diff",
        "last_log",
        (F.col("last_full").isNull() | (F.col("last_full") < full_limit)).alias("full_breach"),
        (
            F.col("recovery_model").isin(1, 2)
            & (F.col("last_log").isNull() | (F.col("last_log") < log_limit))
        ).alias("log_breach"),
    )


def backup_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backup_compliance(t.db_snapshots, t.backup_history)


BACKUP_COMPLIANCE_SQL = """
WITH cap AS (SELECT instance_id, max(captured_at) AS as_of FROM db_snapshots GROUP BY instance_id),
db AS (SELECT d.*, cap.as_of FROM db_snapshots d JOIN cap ON d.instance_id = cap.instance_id AND d.captured_at = cap.as_of
       WHERE d.database_id <> 2 AND d.source_database_id IS NULL),
b AS (SELECT DISTINCT ON (instance_id, backup_set_id) * FROM backup_history),
last AS (SELECT b.instance_id, lower(rtrim(b.database_name)) AS k,
                max(CASE WHEN type = 'D' THEN backup_finish_date END) AS last_full,
                max(CASE WHEN type = 'I' THEN backup_finish_date END) AS last_diff,
                max(CASE WHEN type = 'L' THEN backup_finish_date END) AS last_log
         FROM b JOIN cap ON b.instance_id = cap.instance_id
         WHERE NOT b.is_copy_only AND b.backup_finish_date <= cap.as_of GROUP BY ALL)
SELECT db.instance_id, db.database_id, db.name AS database_name, db.recovery_model,
       last.last_full, last.last_diff, last.last_log,
       (last.last_full IS NULL OR last.last_full < db.as_of - INTERVAL 168 HOUR) AS full_breach,
       (db.recovery_model IN (1, 2) AND (last.last_log IS NULL OR last.last_log < db.as_of - INTERVAL 24 HOUR)) AS log_breach
FROM db LEFT JOIN last ON last.instance_id = db.instance_id AND last.k = lower(rtrim(db.name))
"""


# --------------------------------------------------------------------------
# log_chain_gaps


# Log backups per range when the chain of one database is split for ordering.
CHAIN_RANGE_ROWS = 4096


_CHAIN_ORDER = ["first_lsn", "backup_set_id"]


def _linked_logs(backups: DataFrame) -> DataFrame:
    """Log backups, each beside the id and last LSN of the one before it in its database.

    A database's chain is split into LSN ranges (``_range``) of about
    ``CHAIN_RANGE_ROWS`` backups, so that one busy database is not one task."""
    logs = backups.filter(F.col("type") == "L").select(
        *_DATABASE, "backup_set_id", "first_lsn", "last_lsn", "backup_start_date"
    )
    spans = logs.groupBy(*_DATABASE).agg(
        F.min("first_lsn").alias("_lo"),
        (
            (F.max("first_lsn") - F.min("first_lsn") + 1)
            / F.ceil(F.count(F.lit(1)) / F.lit(CHAIN_RANGE_ROWS))
        ).cast("decimal(25,0)").alias("_width"),
    )
    ranged = logs.join(spans, _DATABASE).withColumn(
        "_range", F.call_function("div", F.col("first_lsn") - F.col("_lo"), F.greatest(F.col("_width"), F.lit(1)))
    )
    return with_previous(ranged, _DATABASE, _CHAIN_ORDER, ["backup_set_id", "last_lsn"], "_range")


def chained_logs(backups: DataFrame, **counted: Column) -> DataFrame:
    """Log backups with the number (``chain_no``) of their unbroken chain within the database.

    For each further condition given by name, a column counts the log backups
    up to this one that meet it."""
    starts = F.col("prev_backup_set_id").isNull() | (F.col("first_lsn") != F.col("prev_last_lsn"))
    return running_counts(_linked_logs(backups), _DATABASE, _CHAIN_ORDER, {"chain_no": starts, **counted}, "_range")


def log_chain_gaps(backup_history: DataFrame) -> DataFrame:
    """Log backups that do not start where the previous log backup of the same
    database (by first LSN, then id) ended."""
    return _linked_logs(_keyed(backup_history)).filter(
        F.col("prev_backup_set_id").isNotNull() & (F.col("first_lsn") != F.col("prev_last_lsn"))
    ).select(
        "instance_id",
        F.col("db_key").alias("database_key"),
        "prev_backup_set_id",
        "backup_set_id",
        "prev_last_lsn",
        "first_lsn",
        "backup_start_date",
    )


def log_chain_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return log_chain_gaps(Tables(spark, root).backup_history)


LOG_CHAIN_GAPS_SQL = """
WITH b AS (SELECT DISTINCT ON (instance_id, backup_set_id) *, lower(rtrim(database_name)) AS k FROM backup_history),
l AS (SELECT instance_id, k, backup_set_id, first_lsn, backup_start_date,
             lag(backup_set_id) OVER w AS prev_backup_set_id, lag(last_lsn) OVER w AS prev_last_lsn
      FROM b WHERE type = 'L'
      WINDOW w AS (PARTITION BY instance_id, k ORDER BY first_lsn, backup_set_id))
SELECT instance_id, k AS database_key, prev_backup_set_id, backup_set_id, prev_last_lsn, first_lsn, backup_start_date
FROM l WHERE prev_backup_set_id IS NOT NULL AND first_lsn <> prev_last_lsn
"""


# --------------------------------------------------------------------------
# recovery_windows


def recovery_windows(backup_history: DataFrame, backup_files: DataFrame) -> DataFrame:
    """Spans of time within which a database can be restored to any instant.

    Log backups that each start where the previous one ended form a chain.  A
    full backup fits a chain that still covers the end of the backup; the
    window opens when the earliest such backup finished and closes at the
    start of the chain's latest log backup.  Backups whose files are lost
    count for neither, so they break a chain.  Chains without a fitting full
    backup give no row."""
    backups = usable_backups(backup_history, backup_files)
    end = F.struct("first_lsn", "backup_set_id", "last_lsn")
    chains = (
        chained_logs(backups)
        .groupBy(*_DATABASE, "chain_no")
        .agg(
            F.min(end).alias("first"),
            F.max(end).alias("last"),
            F.max("backup_start_date").alias("window_end"),
            F.count(F.lit(1)).alias("log_backup_count"),
        )
    )
    fulls = backups.filter(F.col("type") == "D").select(
        *_DATABASE, F.col("last_lsn").alias("full_lsn"), F.struct("backup_finish_date", "backup_set_id").alias("full")
    )
    return (
        chains.join(fulls, _DATABASE)
        .filter((F.col("full_lsn") >= F.col("first.first_lsn")) & (F.col("full_lsn") < F.col("last.last_lsn")))
        .groupBy(*_DATABASE, "first", "last", "window_end", "log_backup_count")
        .agg(F.min("full").alias("full"))
        .filter(F.col("full.backup_finish_date") <= F.col("window_end"))
        .select(
            "instance_id",
            F.col("db_key").alias("database_key"),
            F.col("full.backup_finish_date").alias("window_start"),
            "window_end",
            F.col("full.backup_set_id").alias("full_backup_set_id"),
            F.col("first.backup_set_id").alias("first_log_backup_set_id"),
            F.col("last.backup_set_id").alias("last_log_backup_set_id"),
            "log_backup_count",
        )
    )


def recovery_windows_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recovery_windows(t.backup_history, t.backup_files)


RECOVERY_WINDOWS_SQL = """
WITH b AS (SELECT DISTINCT ON (instance_id, backup_set_id) *, lower(rtrim(database_name)) AS k FROM backup_history
           WHERE NOT EXISTS (SELECT 1 FROM backup_files f WHERE f.is_lost AND f.instance_id = backup_history.instance_id
                             AND f.backup_set_id = backup_history.backup_set_id)),
l AS (SELECT *, coalesce(first_lsn <> lag(last_lsn) OVER w, true) AS starts FROM b WHERE type = 'L'
      WINDOW w AS (PARTITION BY instance_id, k ORDER BY first_lsn, backup_set_id)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY instance_id, k ORDER BY first_lsn, backup_set_id) AS chain_no,
             row_number() OVER (PARTITION BY instance_id, k ORDER BY first_lsn, backup_set_id) AS pos FROM l),
c AS (SELECT instance_id, k, chain_no, min(first_lsn) AS lo, arg_max(last_lsn, pos) AS hi,
             max(backup_start_date) AS window_end, arg_min(backup_set_id, pos) AS first_id,
             arg_max(backup_set_id, pos) AS last_id, count(*) AS n FROM n GROUP BY ALL)
SELECT DISTINCT ON (c.instance_id, c.k, c.chain_no) c.instance_id, c.k AS database_key,
       d.backup_finish_date AS window_start, c.window_end, d.backup_set_id AS full_backup_set_id,
       c.first_id AS first_log_backup_set_id, c.last_id AS last_log_backup_set_id, c.n AS log_backup_count
FROM c JOIN b d ON d.type = 'D' AND d.instance_id = c.instance_id AND d.k = c.k AND d.last_lsn >= c.lo AND d.last_lsn < c.hi
WHERE d.backup_finish_date <= c.window_end
ORDER BY c.instance_id, c.k, c.chain_no, d.backup_finish_date, d.backup_set_id
"""


# --------------------------------------------------------------------------
# backup_throughput


def backup_throughput(backup_history: DataFrame) -> DataFrame:
    """Per server, day and backup type: count, total MB and the MB per second
    of the backups finishing that day (total bytes over total seconds), to
    spot slow backup devices and plan backup windows."""
    secs = F.timestamp_diff("SECOND", F.col("backup_start_date"), F.col("backup_finish_date"))
    per = (
        distinct_backups(backup_history)
        .groupBy("instance_id", F.to_date("backup_finish_date").alias("finish_date"), "type")
        .agg(
            F.count(F.lit(1)).alias("backup_count"),
            F.sum(F.col("backup_size")).alias("_bytes"),
            F.sum(F.greatest(secs, F.lit(0))).alias("total_seconds"),
        )
    )
    return per.select(
        "instance_id",
        "finish_date",
        "type",
        "backup_count",
        bytes_to_mb2(F.col("_bytes"), 18).alias("total_mb"),
        "total_seconds",
        hundredths_to_decimal(
            F.call_function("div", F.col("_bytes").cast("decimal(38,0)") * 200 + F.col("total_seconds") * MB,
                            F.nullif(F.col("total_seconds"), F.lit(0)).cast("decimal(38,0)") * (2 * MB)), 18
        ).alias("mb_per_second"),
    )


def backup_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    return backup_throughput(Tables(spark, root).backup_history)


BACKUP_THROUGHPUT_SQL = f"""
WITH b AS (SELECT DISTINCT ON (instance_id, backup_set_id) * FROM backup_history),
p AS (SELECT instance_id, CAST(backup_finish_date AS DATE) AS finish_date, type, count(*) AS backup_count,
             sum(CAST(backup_size AS HUGEINT)) AS bytes,
             CAST(sum(greatest(date_sub('second', backup_start_date, backup_finish_date), 0)) AS BIGINT) AS total_seconds
      FROM b GROUP BY ALL)
SELECT instance_id, finish_date, type, backup_count,
       {_sql_mb2("bytes", 18)} AS total_mb,
       total_seconds,
       CASE WHEN total_seconds = 0 THEN NULL ELSE
         CAST(CAST((bytes * 200 + total_seconds * 1048576) // (2 * 1048576 * total_seconds) AS DECIMAL(38,0)) / 100
              AS DECIMAL(18,2)) END AS mb_per_second
FROM p
"""


# --------------------------------------------------------------------------
# slow_backups


def slow_backups(backup_history: DataFrame, factor: float = 3.0, min_seconds: int = 60) -> DataFrame:
    """Backups that ran at least ``min_seconds`` and more than ``factor``
    times the mean duration of the same database's backups of the same type,
    with that mean and the ratio: the outliers of the backup duration trend
    (a slow device, a blocked log backup, a database that grew)."""
    secs = F.timestamp_diff("SECOND", F.col("backup_start_date"), F.col("backup_finish_date"))
    b = _keyed(backup_history).withColumn("duration_seconds", secs)
    group = ["instance_id", "db_key", "type"]
    stats = b.groupBy(*group).agg(F.avg("duration_seconds").alias("mean_seconds"))
    return (
        b.join(stats, group)
        .filter((F.col("duration_seconds") >= min_seconds)
                & (F.col("duration_seconds") > F.lit(factor) * F.col("mean_seconds")))
        .select(
            "instance_id",
            "database_name",
            backup_type_label("type").alias("backup_type"),
            "backup_set_id",
            "backup_start_date",
            "duration_seconds",
            "mean_seconds",
            (F.col("duration_seconds") / F.col("mean_seconds")).alias("ratio"),
        )
    )


def slow_backups_job(spark: SparkSession, root: str) -> DataFrame:
    return slow_backups(Tables(spark, root).backup_history)


SLOW_BACKUPS_SQL = """
WITH b AS (SELECT DISTINCT ON (instance_id, backup_set_id) *, lower(rtrim(database_name)) AS k,
                  date_sub('second', backup_start_date, backup_finish_date) AS duration_seconds FROM backup_history),
m AS (SELECT instance_id, k, type, avg(duration_seconds) AS mean_seconds FROM b GROUP BY ALL)
SELECT b.instance_id, b.database_name,
       CASE b.type WHEN 'D' THEN 'Full Database' WHEN 'I' THEN 'Differential database'
                   WHEN 'L' THEN 'Transaction Log' WHEN 'F' THEN 'File or filegroup'
                   WHEN 'G' THEN 'Differential file' WHEN 'P' THEN 'Partial'
                   WHEN 'Q' THEN 'Differential partial' END AS backup_type,
       b.backup_set_id, b.backup_start_date, b.duration_seconds, m.mean_seconds,
       b.duration_seconds / m.mean_seconds AS ratio
FROM b JOIN m ON b.instance_id = m.instance_id AND b.k = m.k AND b.type = m.type
WHERE b.duration_seconds >= 60 AND b.duration_seconds > 3.0 * m.mean_seconds
"""
