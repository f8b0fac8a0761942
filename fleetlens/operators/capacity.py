"""Storage capacity, file space, I/O latency and growth.

Catalog jobs read each server's latest file capture.  Sizes are 8 KB pages;
MB with two decimals are rounded half up in scaled integers, whole MB
truncate.  Percentages are computed from the already rounded MB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import (
    drive_letter,
    hundredths_to_decimal,
    idiv,
    job_hex_from_program,
    name_key,
    ratio_hundredths,
    round_div_hundredths,
)
from fleetlens.plans.snapshots import latest, per_server
from fleetlens.sources import Tables

MB = 1048576
GB = 1073741824

# Names of the system databases, which growth reports leave out.
SYSTEM_DATABASES = ("master", "tempdb", "model", "msdb")

# Trace event classes of automatic file growth and their labels.
AUTOGROWTH_LABELS = {92: "Data file auto-growth", 93: "Log file auto-growth"}


def _div(a, b) -> Column:
    return F.call_function("div", a, b)


def _eligible(db: DataFrame) -> DataFrame:
    """Online, multi-user databases that are not snapshots."""
    return db.filter(
        (F.col("state_desc") == "ONLINE")
        & (F.col("user_access_desc") == "MULTI_USER")
        & F.col("source_database_id").isNull()
    )


def _mb_hundredths(pages: Column, whole_mb: bool) -> Column:
    if whole_mb:
        return _div(pages, F.lit(128)) * 100
    return round_div_hundredths(pages, F.lit(128))


def growth_label(whole_mb: bool = False, zero_disabled: bool = True) -> Column:
    """``DISABLED`` (growth 0), ``n %`` or ``n MB``."""
    mb = hundredths_to_decimal(_mb_hundredths(F.col("growth"), False))
    mb_text = _div(F.col("growth"), F.lit(128)).cast("string") if whole_mb else mb.cast("string")
    label = F.when(F.col("is_percent_growth"), F.concat(F.col("growth").cast("string"), F.lit(" %"))).otherwise(
        F.concat(mb_text, F.lit(" MB"))
    )
    if zero_disabled:
        label = F.when(F.col("growth") == 0, F.lit("DISABLED")).otherwise(label)
    return label


# --------------------------------------------------------------------------
# file_space


def file_space(file_snapshots: DataFrame, whole_mb: bool = False) -> DataFrame:
    """Per file: filegroup, growth and maximum labels, size, used and free MB
    and percent of the latest capture."""
    f = latest(file_snapshots)
    size_h = _mb_hundredths(F.col("size_pages"), whole_mb)
    used_h = _mb_hundredths(F.col("used_pages"), whole_mb)
    max_h = _mb_hundredths(F.col("max_size"), whole_mb)
    max_text = _div(F.col("max_size"), F.lit(128)).cast("string") if whole_mb else hundredths_to_decimal(max_h).cast("string")
    return (
        f.select(
            "instance_id",
            "database_id",
            "file_id",
            "logical_name",
            F.coalesce(F.col("filegroup_name"), F.lit("TRANSACTION_LOG")).alias("filegroup"),
            growth_label(whole_mb).alias("growth_label"),
            F.when(F.col("max_size") == -1, F.lit("UNLIMITED"))
            .when(F.col("max_size") == 0, F.lit("DISABLED"))
            .otherwise(F.concat(max_text, F.lit(" MB")))
            .alias("max_label"),
            size_h.alias("_s"),
            used_h.alias("_u"),
        )
        .withColumn("_f", F.col("_s") - F.col("_u"))
        .select(
            "instance_id",
            "database_id",
            "file_id",
            "logical_name",
            "filegroup",
            "growth_label",
            "max_label",
            hundredths_to_decimal("_s").alias("size_mb"),
            hundredths_to_decimal("_u").alias("used_mb"),
            hundredths_to_decimal("_f").alias("free_mb"),
            hundredths_to_decimal(ratio_hundredths("_u", "_s")).alias("used_pct"),
            hundredths_to_decimal(ratio_hundredths("_f", "_s")).alias("free_pct"),
        )
    )


def file_space_job(spark: SparkSession, root: str) -> DataFrame:
    return file_space(Tables(spark, root).file_snapshots)


_LATEST_FILES = """fcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM file_snapshots GROUP BY instance_id),
lf AS (SELECT f.* FROM file_snapshots f JOIN fcap ON f.instance_id = fcap.instance_id AND f.captured_at = fcap.captured_at)"""

_LATEST_DBS = """dcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
ld AS (SELECT d.* FROM db_snapshots d JOIN dcap ON d.instance_id = dcap.instance_id AND d.captured_at = dcap.captured_at)"""

# Round-half-up helpers in DuckDB integer arithmetic: MB hundredths of a page count,
# and hundredths of a percent from two hundredths values.
_MB_H = "(CASE WHEN ({p}) < 0 THEN -((-({p}) * 200 + 128) // 256) ELSE ((({p}) * 200 + 128) // 256) END)"
_PCT_H = ("CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
          "((abs({n}) * 20000 + abs({d})) // (2 * abs({d}))) END")


def _h2d(expr: str, p: int = 14) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) / 100 AS DECIMAL({p},2))"


FILE_SPACE_SQL = f"""
WITH {_LATEST_FILES},
x AS (SELECT *, {_MB_H.format(p='size_pages')} AS s, {_MB_H.format(p='used_pages')} AS u FROM lf)
SELECT instance_id, database_id, file_id, logical_name, coalesce(filegroup_name, 'TRANSACTION_LOG') AS filegroup,
       CASE WHEN growth = 0 THEN 'DISABLED' WHEN is_percent_growth THEN CAST(growth AS VARCHAR) || ' %'
            ELSE CAST({_h2d(_MB_H.format(p='growth'))} AS VARCHAR) || ' MB' END AS growth_label,
       CASE WHEN max_size = -1 THEN 'UNLIMITED' WHEN max_size = 0 THEN 'DISABLED'
            ELSE CAST({_h2d(_MB_H.format(p='max_size'))} AS VARCHAR) || ' MB' END AS max_label,
       {_h2d('s')} AS size_mb, {_h2d('u')} AS used_mb, {_h2d('s - u')} AS free_mb,
       {_h2d(_PCT_H.format(n='u', d='s'))} AS used_pct, {_h2d(_PCT_H.format(n='s - u', d='s'))} AS free_pct
FROM x
"""


# --------------------------------------------------------------------------
# file_io


def file_io(file_snapshots: DataFrame) -> DataFrame:
    """Integer I/O ratios per file from cumulative counters of the latest
    capture.  A zero divisor counts as 1, except in the two read/write ratios,
    which are NULL then."""
    f = latest(file_snapshots).filter(F.col("num_of_reads").isNotNull())

    def one_if_zero(c: Column) -> Column:
        return F.when(c == 0, F.lit(1)).otherwise(c)

    reads = F.col("num_of_reads")
    writes = F.col("num_of_writes")
    return f.select(
        "instance_id",
        "database_id",
        "file_id",
        _div(F.col("io_stall_read_ms"), one_if_zero(reads)).alias("read_latency_ms"),
        _div(F.col("io_stall_write_ms"), one_if_zero(writes)).alias("write_latency_ms"),
        _div(F.col("io_stall"), one_if_zero(reads + writes)).alias("total_latency_ms"),
        _div(F.col("num_of_bytes_read"), one_if_zero(reads)).alias("bytes_per_read"),
        _div(F.col("num_of_bytes_written"), one_if_zero(writes)).alias("bytes_per_write"),
        _div(reads, one_if_zero(writes)).alias("reads_per_write"),
        idiv("num_of_bytes_read", "num_of_bytes_written").alias("read_write_bytes_ratio"),
        idiv("io_stall_read_ms", "io_stall_write_ms").alias("read_write_stall_ratio"),
    )


def file_io_job(spark: SparkSession, root: str) -> DataFrame:
    return file_io(Tables(spark, root).file_snapshots)


def _nz(c: str) -> str:
    return f"CASE WHEN {c} = 0 THEN 1 ELSE {c} END"


FILE_IO_SQL = f"""
WITH {_LATEST_FILES}
SELECT instance_id, database_id, file_id,
       CAST(io_stall_read_ms // {_nz('num_of_reads')} AS BIGINT) AS read_latency_ms,
       CAST(io_stall_write_ms // {_nz('num_of_writes')} AS BIGINT) AS write_latency_ms,
       CAST(io_stall // {_nz('(num_of_reads + num_of_writes)')} AS BIGINT) AS total_latency_ms,
       CAST(num_of_bytes_read // {_nz('num_of_reads')} AS BIGINT) AS bytes_per_read,
       CAST(num_of_bytes_written // {_nz('num_of_writes')} AS BIGINT) AS bytes_per_write,
       CAST(num_of_reads // {_nz('num_of_writes')} AS BIGINT) AS reads_per_write,
       CAST(num_of_bytes_read // nullif(num_of_bytes_written, 0) AS BIGINT) AS read_write_bytes_ratio,
       CAST(io_stall_read_ms // nullif(io_stall_write_ms, 0) AS BIGINT) AS read_write_stall_ratio
FROM lf WHERE num_of_reads IS NOT NULL
"""


# --------------------------------------------------------------------------
# file_health


def file_health(
    db_snapshots: DataFrame,
    file_snapshots: DataFrame,
    file_type: str = "ROWS",
    drive: str | None = None,
    user_only: bool = True,
) -> DataFrame:
    """File space joined with I/O latency and recovery model, for files of
    eligible databases, optionally on one drive."""
    dbs = _eligible(latest(db_snapshots))
    if user_only:
        dbs = dbs.filter(F.col("database_id") > 4)
    files = latest(file_snapshots).filter(F.col("type_desc") == file_type)
    if drive is not None:
        files = files.filter(drive_letter("physical_name") == drive.upper())
    space = file_space(file_snapshots).select("instance_id", "database_id", "file_id", "size_mb", "used_pct")
    io = file_io(file_snapshots).select("instance_id", "database_id", "file_id", "read_latency_ms", "write_latency_ms")
    keys = ["instance_id", "database_id", "file_id"]
    return (
        files.select("instance_id", "captured_at", "database_id", "file_id", "physical_name")
        .join(dbs.select("instance_id", "captured_at", "database_id", F.col("name").alias("database_name"),
                         "recovery_model_desc"), ["instance_id", "database_id"])
        .join(space, keys)
        .join(io, keys, "left")
        .select("instance_id", "database_id", "file_id", "database_name", "recovery_model_desc", "physical_name",
                "size_mb", "used_pct", "read_latency_ms", "write_latency_ms")
    )


def file_health_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return file_health(t.db_snapshots, t.file_snapshots)


FILE_HEALTH_SQL = f"""
WITH {_LATEST_FILES}, {_LATEST_DBS},
sp AS (SELECT instance_id, database_id, file_id, size_mb, used_pct FROM ({FILE_SPACE_SQL.replace('WITH', 'WITH', 1)})),
io AS (SELECT instance_id, database_id, file_id, read_latency_ms, write_latency_ms FROM ({FILE_IO_SQL}))
SELECT f.instance_id, f.database_id, f.file_id, d.name AS database_name, d.recovery_model_desc, f.physical_name,
       sp.size_mb, sp.used_pct, io.read_latency_ms, io.write_latency_ms
FROM lf f JOIN ld d ON d.instance_id = f.instance_id AND d.captured_at = f.captured_at AND d.database_id = f.database_id
JOIN sp ON sp.instance_id = f.instance_id AND sp.database_id = f.database_id AND sp.file_id = f.file_id
LEFT JOIN io ON io.instance_id = f.instance_id AND io.database_id = f.database_id AND io.file_id = f.file_id
WHERE f.type_desc = 'ROWS' AND d.state_desc = 'ONLINE' AND d.user_access_desc = 'MULTI_USER'
  AND d.source_database_id IS NULL AND d.database_id > 4
"""


# --------------------------------------------------------------------------
# database_size, database_inventory, database_free_space


def database_size(file_snapshots: DataFrame) -> DataFrame:
    """Data MB per database: summed pages of its ROWS files, then ``div 128``."""
    return (
        latest(file_snapshots)
        .filter(F.col("type_desc") == "ROWS")
        .groupBy("instance_id", "database_id")
        .agg(_div(F.sum("size_pages"), F.lit(128)).alias("data_mb"))
    )


def database_size_job(spark: SparkSession, root: str) -> DataFrame:
    return database_size(Tables(spark, root).file_snapshots)


DATABASE_SIZE_SQL = f"""
WITH {_LATEST_FILES}
SELECT instance_id, database_id, CAST(sum(size_pages) // 128 AS BIGINT) AS data_mb
FROM lf WHERE type_desc = 'ROWS' GROUP BY instance_id, database_id
"""


def database_inventory(db_snapshots: DataFrame, file_snapshots: DataFrame) -> DataFrame:
    """Data size with owner, recovery model, compatibility level and page
    verification of user databases with a known owner."""
    dbs = latest(db_snapshots).filter(
        (F.col("database_id") > 4) & ~F.col("is_distributor") & F.col("owner_name").isNotNull()
    )
    return dbs.join(database_size(file_snapshots), ["instance_id", "database_id"]).select(
        "instance_id",
        "database_id",
        F.col("name").alias("database_name"),
        "owner_name",
        "recovery_model_desc",
        "compatibility_level",
        "page_verify_option_desc",
        "data_mb",
    )


def database_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return database_inventory(t.db_snapshots, t.file_snapshots)


DATABASE_INVENTORY_SQL = f"""
WITH {_LATEST_DBS}, sz AS ({DATABASE_SIZE_SQL})
SELECT d.instance_id, d.database_id, d.name AS database_name, d.owner_name, d.recovery_model_desc,
       d.compatibility_level, d.page_verify_option_desc, sz.data_mb
FROM ld d JOIN sz ON sz.instance_id = d.instance_id AND sz.database_id = d.database_id
WHERE d.database_id > 4 AND NOT d.is_distributor AND d.owner_name IS NOT NULL
"""


def database_free_space(db_snapshots: DataFrame, file_snapshots: DataFrame) -> DataFrame:
    """Total, used and free data MB of online, non-snapshot databases except
    the temp one.  Total sums pages first; used truncates per file."""
    dbs = latest(db_snapshots).filter(
        (F.col("state_desc") == "ONLINE") & F.col("source_database_id").isNull() & (F.col("database_id") != 2)
    )
    sizes = (
        latest(file_snapshots)
        .filter(F.col("type_desc") == "ROWS")
        .groupBy("instance_id", "captured_at", "database_id")
        .agg(
            _div(F.sum("size_pages"), F.lit(128)).alias("total_mb"),
            F.sum(F.coalesce(_div(F.col("used_pages"), F.lit(128)), F.lit(0))).alias("used_mb"),
        )
    )
    return dbs.join(sizes, ["instance_id", "database_id"]).select(
        "instance_id",
        "database_id",
        F.col("name").alias("database_name"),
        "total_mb",
        F.col("used_mb").cast("long"),
        (F.col("total_mb") - F.col("used_mb")).cast("long").alias("free_mb"),
    )


def database_free_space_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return database_free_space(t.db_snapshots, t.file_snapshots)


DATABASE_FREE_SPACE_SQL = f"""
WITH {_LATEST_FILES}, {_LATEST_DBS},
s AS (SELECT instance_id, captured_at, database_id, sum(size_pages) // 128 AS total_mb,
             sum(coalesce(used_pages // 128, 0)) AS used_mb
      FROM lf WHERE type_desc = 'ROWS' GROUP BY ALL)
SELECT d.instance_id, d.database_id, d.name AS database_name, CAST(s.total_mb AS BIGINT) AS total_mb,
       CAST(s.used_mb AS BIGINT) AS used_mb, CAST(s.total_mb - s.used_mb AS BIGINT) AS free_mb
FROM ld d JOIN s ON s.instance_id = d.instance_id AND s.captured_at = d.captured_at AND s.database_id = d.database_id
WHERE d.state_desc = 'ONLINE' AND d.source_database_id IS NULL AND d.database_id <> 2
"""


# --------------------------------------------------------------------------
# volume_usage, volume_file_counts


def volume_usage(file_snapshots: DataFrame) -> DataFrame:
    """Total and free GB (truncated) of every listed volume holding a file."""
    return (
        latest(file_snapshots)
        .filter(F.col("volume_mount_point").isNotNull())
        .groupBy("instance_id", "volume_mount_point")
        .agg(
            _div(F.max("volume_total_bytes"), F.lit(GB)).alias("total_gb"),
            _div(F.max("volume_available_bytes"), F.lit(GB)).alias("free_gb"),
        )
    )


def volume_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_usage(Tables(spark, root).file_snapshots)


VOLUME_USAGE_SQL = f"""
WITH {_LATEST_FILES}
SELECT instance_id, volume_mount_point, CAST(max(volume_total_bytes) // 1073741824 AS BIGINT) AS total_gb,
       CAST(max(volume_available_bytes) // 1073741824 AS BIGINT) AS free_gb
FROM lf WHERE volume_mount_point IS NOT NULL GROUP BY ALL
"""


def volume_file_counts(file_snapshots: DataFrame) -> DataFrame:
    """File count per drive letter and file type, with the drive's free MB."""
    f = latest(file_snapshots).withColumn("drive_letter", drive_letter("physical_name"))
    free = f.groupBy("instance_id", "drive_letter").agg(
        _div(F.max("volume_available_bytes"), F.lit(MB)).alias("free_mb")
    )
    counts = f.groupBy("instance_id", "drive_letter", "type_desc").agg(F.count(F.lit(1)).alias("file_count"))
    return counts.join(free, ["instance_id", "drive_letter"], "left").select(
        "instance_id", "drive_letter", "type_desc", "file_count", "free_mb"
    )


def volume_file_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_file_counts(Tables(spark, root).file_snapshots)


VOLUME_FILE_COUNTS_SQL = f"""
WITH {_LATEST_FILES},
x AS (SELECT *, upper(substr(physical_name, 1, 1)) AS drive_letter FROM lf),
fr AS (SELECT instance_id, drive_letter, CAST(max(volume_available_bytes) // 1048576 AS BIGINT) AS free_mb FROM x GROUP BY ALL)
SELECT x.instance_id, x.drive_letter, x.type_desc, count(*) AS file_count, any_value(fr.free_mb) AS free_mb
FROM x LEFT JOIN fr ON fr.instance_id = x.instance_id AND fr.drive_letter = x.drive_letter
GROUP BY x.instance_id, x.drive_letter, x.type_desc
"""


# --------------------------------------------------------------------------
# monthly_growth, mean_monthly_growth


def monthly_growth(size_audit: DataFrame, database: str | None = None) -> DataFrame:
    """Monthly mean of daily size per database, drive and file type, with
    the growth to the next month present.  Several samples of a day add up."""
    a = size_audit.filter(F.col("file_size_kb").isNotNull()).withColumn("database_key", name_key("database_name"))
    a = a.filter(~F.col("database_key").isin(*SYSTEM_DATABASES))
    if database is not None:
        a = a.filter(F.col("database_key") == database.rstrip().lower())
    keys = ["instance_id", "database_key", "drive_letter", "file_type"]
    daily = (
        a.withColumn("drive_letter", drive_letter("physical_name"))
        .withColumn("day", F.to_date("log_date_time"))
        .groupBy(*keys, "day")
        .agg(_div(F.sum("file_size_kb"), F.lit(1024)).alias("daily_mb"))
    )
    monthly = daily.groupBy(*keys, F.trunc("day", "month").alias("month")).agg(
        _div(F.sum("daily_mb"), F.count(F.lit(1))).alias("month_mean_mb")
    )
    w = Window.partitionBy(*keys).orderBy("month")
    return monthly.withColumn("next_mean_mb", F.lead("month_mean_mb").over(w)).withColumn(
        "growth_mb", F.col("next_mean_mb") - F.col("month_mean_mb")
    )


def monthly_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_growth(Tables(spark, root).size_audit)


MONTHLY_GROWTH_SQL = """
WITH a AS (SELECT *, lower(rtrim(database_name)) AS database_key, upper(substr(physical_name, 1, 1)) AS drive_letter,
                  CAST(log_date_time AS DATE) AS day
           FROM size_audit WHERE file_size_kb IS NOT NULL),
daily AS (SELECT instance_id, database_key, drive_letter, file_type, day, sum(file_size_kb) // 1024 AS daily_mb
          FROM a WHERE database_key NOT IN ('master', 'tempdb', 'model', 'msdb') GROUP BY ALL),
m AS (SELECT instance_id, database_key, drive_letter, file_type, CAST(date_trunc('month', day) AS DATE) AS month,
             CAST(sum(daily_mb) // count(*) AS BIGINT) AS month_mean_mb FROM daily GROUP BY ALL)
SELECT *, lead(month_mean_mb) OVER w AS next_mean_mb, lead(month_mean_mb) OVER w - month_mean_mb AS growth_mb
FROM m WINDOW w AS (PARTITION BY instance_id, database_key, drive_letter, file_type ORDER BY month)
"""


def mean_monthly_growth(growth: DataFrame) -> DataFrame:
    """Mean of the non-NULL monthly growths per database, drive and file type,
    truncated toward zero."""
    return (
        growth.filter(F.col("growth_mb").isNotNull())
        .groupBy("instance_id", "database_key", "drive_letter", "file_type")
        .agg(_div(F.sum("growth_mb"), F.count("growth_mb")).alias("mean_growth_mb"))
    )


def mean_monthly_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_monthly_growth(monthly_growth(Tables(spark, root).size_audit))


MEAN_MONTHLY_GROWTH_SQL = f"""
SELECT instance_id, database_key, drive_letter, file_type, CAST(sum(growth_mb) // count(growth_mb) AS BIGINT) AS mean_growth_mb
FROM ({MONTHLY_GROWTH_SQL}) WHERE growth_mb IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# autogrowth_events, autogrowth_by_job


def autogrowth_events(trace_events: DataFrame) -> DataFrame:
    """Distinct data-file and log-file auto-growth events."""
    label = F.when(F.col("event_class") == 92, AUTOGROWTH_LABELS[92]).when(
        F.col("event_class") == 93, AUTOGROWTH_LABELS[93]
    )
    return (
        trace_events.filter(F.col("event_class").isin(*AUTOGROWTH_LABELS))
        .distinct()
        .select(
            "instance_id",
            "event_class",
            label.alias("event_label"),
            "database_id",
            "database_name",
            "file_name",
            "start_time",
            "end_time",
            "duration",
            "spid",
            "application_name",
            "host_name",
            "login_name",
        )
    )


def autogrowth_events_job(spark: SparkSession, root: str) -> DataFrame:
    return autogrowth_events(Tables(spark, root).trace_events)


AUTOGROWTH_EVENTS_SQL = """
SELECT instance_id, event_class,
       CASE event_class WHEN 92 THEN 'Data file auto-growth' WHEN 93 THEN 'Log file auto-growth' END AS event_label,
       database_id, database_name, file_name, start_time, end_time, duration, spid, application_name, host_name, login_name
FROM (SELECT DISTINCT * FROM trace_events WHERE event_class IN (92, 93))
"""


def agent_jobs(fleet_servers: DataFrame) -> DataFrame:
    """(instance_id, job_hex, job_name): agent jobs keyed by their id as 32
    upper-case hex digits."""
    return fleet_servers.select("instance_id", F.explode("agent_jobs").alias("j")).select(
        "instance_id",
        F.upper(F.regexp_replace("j.job_id", "-", "")).alias("job_hex"),
        F.col("j.name").alias("job_name"),
    )


def _growth_settings(file_snapshots: DataFrame) -> DataFrame:
    """(instance_id, database_id, lname, g): each file's growth setting in
    the latest capture, keyed by lower-case logical name (the name a trace
    event gives); one row per file, so a small side."""
    return (
        latest(file_snapshots)
        .groupBy("instance_id", "database_id", F.lower("logical_name").alias("lname"))
        .agg(F.min_by(F.struct("growth", "is_percent_growth"), F.col("file_id")).alias("g"))
    )


def _grown_mb() -> Column:
    """``event_count`` growths of a fixed size in MB; NULL for percent growth."""
    return F.when(~F.col("g.is_percent_growth"), hundredths_to_decimal(
        round_div_hundredths(F.col("event_count") * F.col("g.growth"), F.lit(128)), 18))


def autogrowth_by_job(trace_events: DataFrame, file_snapshots: DataFrame, fleet_servers: DataFrame) -> DataFrame:
    """Auto-growth events per file and client with the agent job's name and
    the MB grown (count times the file's growth; NULL for percent growth)."""
    ev = autogrowth_events(trace_events)
    per = ev.groupBy("instance_id", "database_id", "file_name", "application_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        _div(F.sum("duration"), F.count("duration")).alias("mean_duration"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    files = _growth_settings(file_snapshots)
    jobs = agent_jobs(fleet_servers)
    return (
        per.withColumn("job_hex", F.nullif(job_hex_from_program("application_name"), F.lit("")))
        .withColumn("lname", F.lower("file_name"))
        .join(jobs, ["instance_id", "job_hex"], "left")
        .join(files, ["instance_id", "database_id", "lname"], "left")
        .select(
            "instance_id",
            "database_id",
            "file_name",
            "application_name",
            "event_count",
            "mean_duration",
            "first_start",
            "last_start",
            "job_name",
            _grown_mb().alias("grown_mb"),
        )
    )


def autogrowth_by_job_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return autogrowth_by_job(t.trace_events, t.file_snapshots, t.fleet_servers)


AUTOGROWTH_BY_JOB_SQL = f"""
WITH {_LATEST_FILES},
ev AS (SELECT DISTINCT * FROM trace_events WHERE event_class IN (92, 93)),
per AS (SELECT instance_id, database_id, file_name, application_name, count(*) AS event_count,
               CAST(sum(duration) // count(duration) AS BIGINT) AS mean_duration,
               min(start_time) AS first_start, max(start_time) AS last_start
        FROM ev GROUP BY ALL),
jobs AS (SELECT instance_id, upper(replace(j.job_id, '-', '')) AS job_hex, j.name AS job_name
         FROM (SELECT instance_id, unnest(agent_jobs) AS j FROM fleet_servers)),
files AS (SELECT instance_id, database_id, lower(logical_name) AS lname, arg_min(growth, file_id) AS growth,
                 arg_min(is_percent_growth, file_id) AS pct FROM lf GROUP BY ALL),
p2 AS (SELECT *, nullif(upper(regexp_extract(application_name, 'Job 0x([0-9A-Fa-f]{{32}})', 1)), '') AS job_hex FROM per)
SELECT p2.instance_id, p2.database_id, p2.file_name, p2.application_name, p2.event_count, p2.mean_duration,
       p2.first_start, p2.last_start, jobs.job_name,
       CASE WHEN NOT files.pct THEN {_h2d('((p2.event_count * files.growth) * 200 + 128) // 256', 18)} END AS grown_mb
FROM p2 LEFT JOIN jobs ON jobs.instance_id = p2.instance_id AND jobs.job_hex = p2.job_hex
LEFT JOIN files ON files.instance_id = p2.instance_id AND files.database_id = p2.database_id
     AND files.lname = lower(p2.file_name)
"""


def autogrowth_daily(trace_events: DataFrame, file_snapshots: DataFrame) -> DataFrame:
    """Auto-growth events per file and day: count, summed duration, first
    and last start, and MB grown (count times the file's fixed growth; NULL
    for percent growth).  Many growths of one file in a day point to a
    growth increment that is too small for the file's write rate."""
    ev = autogrowth_events(trace_events)
    per = ev.groupBy(
        "instance_id", "database_id", "file_name", "event_label", F.to_date("start_time").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("duration").alias("total_duration"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    return (
        per.withColumn("lname", F.lower("file_name"))
        .join(_growth_settings(file_snapshots), ["instance_id", "database_id", "lname"], "left")
        .select(
            "instance_id",
            "database_id",
            "file_name",
            "event_label",
            "day",
            "event_count",
            "total_duration",
            "first_start",
            "last_start",
            _grown_mb().alias("grown_mb"),
        )
    )


def autogrowth_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return autogrowth_daily(t.trace_events, t.file_snapshots)


AUTOGROWTH_DAILY_SQL = f"""
WITH {_LATEST_FILES},
ev AS (SELECT DISTINCT * FROM trace_events WHERE event_class IN (92, 93)),
per AS (SELECT instance_id, database_id, file_name,
               CASE event_class WHEN 92 THEN 'Data file auto-growth' ELSE 'Log file auto-growth' END AS event_label,
               CAST(start_time AS DATE) AS day, count(*) AS event_count, sum(duration) AS total_duration,
               min(start_time) AS first_start, max(start_time) AS last_start
        FROM ev GROUP BY ALL),
files AS (SELECT instance_id, database_id, lower(logical_name) AS lname, arg_min(growth, file_id) AS growth,
                 arg_min(is_percent_growth, file_id) AS pct FROM lf GROUP BY ALL)
SELECT per.instance_id, per.database_id, per.file_name, per.event_label, per.day, per.event_count,
       CAST(per.total_duration AS BIGINT) AS total_duration, per.first_start, per.last_start,
       CASE WHEN NOT files.pct THEN {_h2d('((per.event_count * files.growth) * 200 + 128) // 256', 18)} END AS grown_mb
FROM per LEFT JOIN files ON files.instance_id = per.instance_id AND files.database_id = per.database_id
     AND files.lname = lower(per.file_name)
"""


# --------------------------------------------------------------------------
# temp database files


def temp_space_usage(file_snapshots: DataFrame) -> DataFrame:
    """Page usage of each temp database data file."""
    return (
        latest(file_snapshots)
        .filter(
            (F.col("database_id") == 2)
            & (F.col("type_desc") == "ROWS")
            & F.col("unallocated_extent_page_count").isNotNull()
        )
        .select(
            "instance_id",
            "file_id",
            "logical_name",
            F.col("size_pages").alias("total_pages"),
            F.col("unallocated_extent_page_count").alias("unallocated_pages"),
            F.col("user_object_reserved_page_count").alias("user_object_pages"),
            F.col("internal_object_reserved_page_count").alias("internal_object_pages"),
            F.col("mixed_extent_page_count").alias("mixed_extent_pages"),
        )
    )


def temp_space_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return temp_space_usage(Tables(spark, root).file_snapshots)


TEMP_SPACE_USAGE_SQL = f"""
WITH {_LATEST_FILES}
SELECT instance_id, file_id, logical_name, size_pages AS total_pages, unallocated_extent_page_count AS unallocated_pages,
       user_object_reserved_page_count AS user_object_pages, internal_object_reserved_page_count AS internal_object_pages,
       mixed_extent_page_count AS mixed_extent_pages
FROM lf WHERE database_id = 2 AND type_desc = 'ROWS' AND unallocated_extent_page_count IS NOT NULL
"""


def temp_file_config(file_snapshots: DataFrame, fleet_servers: DataFrame) -> DataFrame:
    """Temp data files with size, maximum and growth in whole MB, beside the
    server's online CPU count."""
    cpus = fleet_servers.select("instance_id", "online_cpu_slots")
    return (
        latest(file_snapshots)
        .filter((F.col("database_id") == 2) & (F.col("type_desc") == "ROWS"))
        .join(per_server(cpus), "instance_id", "left")
        .select(
            "instance_id",
            "file_id",
            "logical_name",
            "physical_name",
            _div(F.col("size_pages"), F.lit(128)).alias("size_mb"),
            F.when(F.col("max_size") != -1, _div(F.col("max_size"), F.lit(128))).alias("max_mb"),
            F.when(~F.col("is_percent_growth"), _div(F.col("growth"), F.lit(128))).alias("growth_mb"),
            F.when(F.col("is_percent_growth"), F.col("growth")).alias("growth_pct"),
            "online_cpu_slots",
        )
    )


def temp_file_config_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return temp_file_config(t.file_snapshots, t.fleet_servers)


TEMP_FILE_CONFIG_SQL = f"""
WITH {_LATEST_FILES}
SELECT f.instance_id, f.file_id, f.logical_name, f.physical_name, CAST(f.size_pages // 128 AS BIGINT) AS size_mb,
       CASE WHEN f.max_size <> -1 THEN CAST(f.max_size // 128 AS BIGINT) END AS max_mb,
       CASE WHEN NOT f.is_percent_growth THEN CAST(f.growth // 128 AS BIGINT) END AS growth_mb,
       CASE WHEN f.is_percent_growth THEN f.growth END AS growth_pct, s.online_cpu_slots
FROM lf f LEFT JOIN fleet_servers s ON s.instance_id = f.instance_id
WHERE f.database_id = 2 AND f.type_desc = 'ROWS'
"""


def misplaced_temp_files(file_snapshots: DataFrame, wanted_drive: str = "T") -> DataFrame:
    """Temp database files off the wanted drive, with MB and the path they
    should move to (same folder and file name on the wanted drive)."""
    letter = wanted_drive[:1].upper()
    return (
        latest(file_snapshots)
        .filter((F.col("database_id") == 2) & ~F.upper("physical_name").startswith(letter + ":"))
        .select(
            "instance_id",
            "file_id",
            "logical_name",
            "physical_name",
            _div(F.col("size_pages"), F.lit(128)).alias("size_mb"),
            F.concat(F.lit(letter + ":"), F.expr("substring(physical_name, 3)")).alias("target_path"),
        )
    )


def misplaced_temp_files_job(spark: SparkSession, root: str) -> DataFrame:
    return misplaced_temp_files(Tables(spark, root).file_snapshots)


MISPLACED_TEMP_FILES_SQL = f"""
WITH {_LATEST_FILES}
SELECT instance_id, file_id, logical_name, physical_name, CAST(size_pages // 128 AS BIGINT) AS size_mb,
       'T:' || substr(physical_name, 3) AS target_path
FROM lf WHERE database_id = 2 AND NOT starts_with(upper(physical_name), 'T:')
"""


# --------------------------------------------------------------------------
# table_placement


def table_placement(index_catalog: DataFrame, name_regex: str | None = None) -> DataFrame:
    """Filegroup of each table's heap or clustered index, optionally for
    tables whose name fully matches a regular expression."""
    t = index_catalog.filter(F.col("index_id").isin(0, 1))
    if name_regex is not None:
        t = t.filter(F.col("table_name").rlike(f"^(?:{name_regex})$"))
    return t.select(
        "instance_id",
        "database_id",
        "object_id",
        "schema_name",
        "table_name",
        "index_id",
        "index_name",
        F.col("data_space_name").alias("filegroup"),
    ).distinct()


def table_placement_job(spark: SparkSession, root: str) -> DataFrame:
    return table_placement(Tables(spark, root).index_catalog)


TABLE_PLACEMENT_SQL = """
SELECT DISTINCT instance_id, database_id, object_id, schema_name, table_name, index_id, index_name,
       data_space_name AS filegroup
FROM index_catalog WHERE index_id IN (0, 1)
"""


# --------------------------------------------------------------------------
# suspect_page_report

# Event types of the suspect page list and their labels.
SUSPECT_EVENT_LABELS = {
    1: "CRC check error",
    2: "Bad checksum",
    3: "Torn page",
    4: "Restored",
    5: "Repaired by DBCC",
    7: "Deallocated by DBCC",
}


def suspect_page_report(suspect_pages: DataFrame, db_snapshots: DataFrame, file_snapshots: DataFrame) -> DataFrame:
    """Damaged pages with database and file names, error count, last update
    and event label.  ``suspect_pages`` holds (instance_id, database_id,
    file_id, page_id, event_type, error_count, last_update_date)."""
    label = F.when(F.lit(False), F.lit(None).cast("string"))
    for k, v in SUSPECT_EVENT_LABELS.items():
        label = label.when(F.col("event_type") == k, v)
    dbs = latest(db_snapshots).select("instance_id", "database_id", F.col("name").alias("database_name"))
    files = latest(file_snapshots).select("instance_id", "database_id", "file_id", "physical_name")
    return (
        suspect_pages.join(dbs, ["instance_id", "database_id"], "left")
        .join(files, ["instance_id", "database_id", "file_id"], "left")
        .select(
            "instance_id",
            "database_id",
            "database_name",
            "file_id",
            "physical_name",
            "page_id",
            "event_type",
            label.alias("event_label"),
            "error_count",
            "last_update_date",
        )
    )


def suspect_page_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Damaged pages of every server, including those of dropped databases."""
    t = Tables(spark, root)
    return suspect_page_report(t.suspect_pages, t.db_snapshots, t.file_snapshots)


# --------------------------------------------------------------------------
# capacity_runway


def capacity_runway(size_audit: DataFrame, file_snapshots: DataFrame, window_days: int = 30) -> DataFrame:
    """Days until each volume fills: least-squares daily growth of the files
    on the drive over its last ``window_days`` days, against its free space
    in the latest capture."""
    a = size_audit.filter(F.col("file_size_kb").isNotNull()).withColumn("drive_letter", drive_letter("physical_name"))
    file_day = (
        a.withColumn("day", F.to_date("log_date_time"))
        .groupBy("instance_id", "drive_letter", name_key("database_name").alias("db_key"),
                 F.lower("file_logical_name").alias("lname"), "day")
        .agg(F.max_by("file_size_kb", F.struct("log_date_time", "audit_id")).alias("kb"))
    )
    daily = file_day.groupBy("instance_id", "drive_letter", "day").agg((F.sum("kb") / 1024.0).alias("daily_mb"))
    last_day = daily.groupBy("instance_id", "drive_letter").agg(F.max("day").alias("last_day"))
    recent = (
        daily.join(last_day, ["instance_id", "drive_letter"])
        .withColumn("x", F.datediff("day", "last_day").cast("double"))
        .filter(F.col("x") > -window_days)
    )
    fit = recent.groupBy("instance_id", "drive_letter").agg(
        F.count(F.lit(1)).cast("int").alias("days_used"),
        F.regr_slope("daily_mb", "x").alias("slope_mb_per_day"),
    ).filter(F.col("days_used") >= 2)
    free = (
        latest(file_snapshots)
        .filter(F.col("volume_available_bytes").isNotNull())
        .groupBy("instance_id", drive_letter("physical_name").alias("drive_letter"))
        .agg((F.max("volume_available_bytes") / float(MB)).alias("free_mb"))
    )
    return fit.join(free, ["instance_id", "drive_letter"]).select(
        "instance_id",
        "drive_letter",
        "days_used",
        "slope_mb_per_day",
        "free_mb",
        F.when(F.col("slope_mb_per_day") > 0, F.col("free_mb") / F.col("slope_mb_per_day")).alias("days_to_full"),
    )


def capacity_runway_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capacity_runway(t.size_audit, t.file_snapshots)


CAPACITY_RUNWAY_SQL = f"""
WITH {_LATEST_FILES},
a AS (SELECT *, upper(substr(physical_name, 1, 1)) AS drive_letter, CAST(log_date_time AS DATE) AS day
      FROM size_audit WHERE file_size_kb IS NOT NULL),
fd AS (SELECT instance_id, drive_letter, lower(rtrim(database_name)) AS k, lower(file_logical_name) AS lname, day,
              arg_max(file_size_kb, (log_date_time, audit_id)) AS kb FROM a GROUP BY ALL),
daily AS (SELECT instance_id, drive_letter, day, sum(kb) / 1024.0 AS daily_mb FROM fd GROUP BY ALL),
ld2 AS (SELECT instance_id, drive_letter, max(day) AS last_day FROM daily GROUP BY ALL),
r AS (SELECT daily.*, CAST(date_diff('day', ld2.last_day, daily.day) AS DOUBLE) AS x
      FROM daily JOIN ld2 USING (instance_id, drive_letter)
      WHERE date_diff('day', ld2.last_day, daily.day) > -30),
fit AS (SELECT instance_id, drive_letter, CAST(count(*) AS INTEGER) AS days_used, regr_slope(daily_mb, x) AS slope_mb_per_day
        FROM r GROUP BY ALL HAVING count(*) >= 2),
fr AS (SELECT instance_id, upper(substr(physical_name, 1, 1)) AS drive_letter, max(volume_available_bytes) / 1048576.0 AS free_mb
       FROM lf WHERE volume_available_bytes IS NOT NULL GROUP BY ALL)
SELECT fit.instance_id, fit.drive_letter, fit.days_used, fit.slope_mb_per_day, fr.free_mb,
       CASE WHEN fit.slope_mb_per_day > 0 THEN fr.free_mb / fit.slope_mb_per_day END AS days_to_full
FROM fit JOIN fr USING (instance_id, drive_letter)
"""


# --------------------------------------------------------------------------
# io_latency_delta


def io_latency_delta(file_snapshots: DataFrame) -> DataFrame:
    """Per file, I/O done and latency between consecutive captures.  When a
    counter went down (a restart), the later values are the deltas."""
    keys = ["instance_id", "database_id", "file_id"]
    cols = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]
    w = Window.partitionBy(*keys).orderBy("captured_at")
    f = file_snapshots.select(*keys, "captured_at", *cols)
    f = f.select(
        *keys,
        F.lag("captured_at").over(w).alias("from_capture"),
        F.col("captured_at").alias("to_capture"),
        *cols,
        *[F.lag(c).over(w).alias("prev_" + c) for c in cols],
    ).filter(F.col("from_capture").isNotNull() & F.col("num_of_reads").isNotNull()
             & F.col("prev_num_of_reads").isNotNull())
    deltas = {c: F.col(c) - F.col("prev_" + c) for c in cols}
    reset = F.lit(False)
    for d in deltas.values():
        reset = reset | (d < 0)
    f = f.withColumn("reset", reset)
    out = {c: F.when(F.col("reset"), F.col(c)).otherwise(deltas[c]) for c in cols}
    f = f.select(
        *keys,
        "from_capture",
        "to_capture",
        out["num_of_reads"].alias("delta_reads"),
        out["num_of_writes"].alias("delta_writes"),
        out["io_stall_read_ms"].alias("delta_read_stall_ms"),
        out["io_stall_write_ms"].alias("delta_write_stall_ms"),
        "reset",
    )
    return f.select(
        *keys,
        "from_capture",
        "to_capture",
        "delta_reads",
        "delta_writes",
        "delta_read_stall_ms",
        "delta_write_stall_ms",
        (F.col("delta_read_stall_ms") / F.nullif(F.col("delta_reads"), F.lit(0))).cast("double").alias("read_latency_ms"),
        (F.col("delta_write_stall_ms") / F.nullif(F.col("delta_writes"), F.lit(0))).cast("double").alias("write_latency_ms"),
        "reset",
    )


def io_latency_delta_job(spark: SparkSession, root: str) -> DataFrame:
    return io_latency_delta(Tables(spark, root).file_snapshots)


IO_LATENCY_DELTA_SQL = """
WITH l AS (
  SELECT instance_id, database_id, file_id, captured_at AS to_capture,
         lag(captured_at) OVER w AS from_capture,
         num_of_reads r, num_of_writes wr, io_stall_read_ms sr, io_stall_write_ms sw,
         lag(num_of_reads) OVER w AS pr, lag(num_of_writes) OVER w AS pw,
         lag(io_stall_read_ms) OVER w AS psr, lag(io_stall_write_ms) OVER w AS psw
  FROM file_snapshots WINDOW w AS (PARTITION BY instance_id, database_id, file_id ORDER BY captured_at)),
d AS (SELECT *, (r - pr < 0 OR wr - pw < 0 OR sr - psr < 0 OR sw - psw < 0) AS reset FROM l
      WHERE from_capture IS NOT NULL AND r IS NOT NULL AND pr IS NOT NULL),
e AS (SELECT instance_id, database_id, file_id, from_capture, to_capture,
             CASE WHEN reset THEN r ELSE r - pr END AS delta_reads,
             CASE WHEN reset THEN wr ELSE wr - pw END AS delta_writes,
             CASE WHEN reset THEN sr ELSE sr - psr END AS delta_read_stall_ms,
             CASE WHEN reset THEN sw ELSE sw - psw END AS delta_write_stall_ms, reset FROM d)
SELECT instance_id, database_id, file_id, from_capture, to_capture, delta_reads, delta_writes,
       delta_read_stall_ms, delta_write_stall_ms,
       CAST(delta_read_stall_ms AS DOUBLE) / nullif(delta_reads, 0) AS read_latency_ms,
       CAST(delta_write_stall_ms AS DOUBLE) / nullif(delta_writes, 0) AS write_latency_ms, reset
FROM e
"""
