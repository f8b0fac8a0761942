"""Sessions, requests, waits and query-plan profiles.

Session captures are hourly; sample tables are polled and may deliver a
sample twice or late.  A redelivered sample is dropped by keeping, per
sample identity, the first delivery (smallest ``received_at``), as an
aggregate with a partial step so duplicates collapse before the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import hms_label, job_hex_from_program, name_key, round_div_hundredths, statement_slice
from fleetlens.functions import hundredths_to_decimal
from fleetlens.operators.capacity import agent_jobs
from fleetlens.plans.ranking import running_max
from fleetlens.plans.snapshots import capture_list, latest
from fleetlens.sources import Tables

WAIT_SAMPLE_KEY = ["instance_id", "captured_at", "waiting_task_address", "blocking_task_address"]
PROFILE_SAMPLE_KEY = ["instance_id", "session_id", "request_start_time", "node_id", "thread_id", "captured_at"]
REQUEST_KEY = ["instance_id", "session_id", "request_start_time"]

# What the wait reports use of a sample besides its identity, and the profile report besides its thread.
WAIT_COLUMNS = ["session_id", "request_start_time", "wait_type", "wait_duration_ms"]
PROFILE_COLUMNS = [
    "database_id", "physical_operator_name", "object_id", "index_id", "row_count", "elapsed_time_ms", "cpu_time_ms",
    "logical_read_count", "first_active_time", "last_active_time",
]

_EPOCH = "1970-01-01 00:00:00"


def first_delivery(samples: DataFrame, identity: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per sample identity (NULLs equal), the earliest delivery.

    With ``columns`` only the identity and these are read and shuffled."""
    others = [c for c in (columns or samples.columns) if c not in identity]
    return (
        samples.groupBy(*identity)
        .agg(F.min_by(F.struct(*others), F.col("received_at")).alias("_s"))
        .select(*identity, "_s.*")
        .select(*[c for c in samples.columns if c in (*identity, *others)])
    )


def _catalog_names(db_snapshots: DataFrame) -> DataFrame:
    return latest(db_snapshots).select("instance_id", "database_id", F.col("name").alias("database_name"))


# --------------------------------------------------------------------------
# session_detail, database_sessions


def session_detail(session_snapshots: DataFrame, db_snapshots: DataFrame, session_id: int | None = None) -> DataFrame:
    """Each session of the latest capture with its running request, text,
    database name and client address; idle sessions are kept."""
    s = latest(session_snapshots)
    if session_id is not None:
        s = s.filter(F.col("session_id") == session_id)
    return s.join(_catalog_names(db_snapshots), ["instance_id", "database_id"], "left").select(
        "instance_id",
        "session_id",
        "login_name",
        "host_name",
        "program_name",
        "status",
        F.col("request.status").alias("request_status"),
        F.col("request.command").alias("command"),
        F.col("request.sql_text").alias("sql_text"),
        "database_name",
        "client_net_address",
    )


def session_detail_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return session_detail(t.session_snapshots, t.db_snapshots)


_LATEST = """scap AS (SELECT instance_id, max(captured_at) AS captured_at FROM session_snapshots GROUP BY instance_id),
ls AS (SELECT s.* FROM session_snapshots s JOIN scap ON s.instance_id = scap.instance_id AND s.captured_at = scap.captured_at),
dcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
ld AS (SELECT d.* FROM db_snapshots d JOIN dcap ON d.instance_id = dcap.instance_id AND d.captured_at = dcap.captured_at)"""

SESSION_DETAIL_SQL = f"""
WITH {_LATEST}
SELECT s.instance_id, s.session_id, s.login_name, s.host_name, s.program_name, s.status,
       s.request.status AS request_status, s.request.command AS command, s.request.sql_text AS sql_text,
       d.name AS database_name, s.client_net_address
FROM ls s LEFT JOIN ld d ON d.instance_id = s.instance_id AND d.database_id = s.database_id
"""


def database_sessions(session_snapshots: DataFrame, db_snapshots: DataFrame, database: str | None = None) -> DataFrame:
    """Sessions of the latest capture in a database (all databases when
    none is named) with their last input batch and client address."""
    names = _catalog_names(db_snapshots)
    if database is not None:
        names = names.filter(name_key("database_name") == database.rstrip().lower())
    return (
        latest(session_snapshots)
        .filter(F.col("input_buffer").isNotNull())
        .join(names, ["instance_id", "database_id"])
        .select("instance_id", "session_id", "database_name", "login_name", "input_buffer", "client_net_address")
    )


def database_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return database_sessions(t.session_snapshots, t.db_snapshots)


DATABASE_SESSIONS_SQL = f"""
WITH {_LATEST}
SELECT s.instance_id, s.session_id, d.name AS database_name, s.login_name, s.input_buffer, s.client_net_address
FROM ls s JOIN ld d ON d.instance_id = s.instance_id AND d.database_id = s.database_id
WHERE s.input_buffer IS NOT NULL
"""


# --------------------------------------------------------------------------
# request_progress, background_requests


def request_progress(session_snapshots: DataFrame, fleet_servers: DataFrame) -> DataFrame:
    """Requests reporting progress in every capture: blocker, elapsed time,
    expected finish, statement, program label and statistics target."""
    r = F.col("request")
    jobs = agent_jobs(fleet_servers).select(
        "instance_id", F.substring("job_hex", 17, 16).alias("job_tail"), "job_name"
    )
    program_hex = job_hex_from_program("program_name")
    stats = F.regexp_replace(F.regexp_extract(r["sql_text"], r"(\[dbo\][^ ]*)", 1), r"[\[\]]", "")
    return (
        session_snapshots.filter(r["percent_complete"] > 0)
        .withColumn("job_tail", F.when(program_hex != "", F.substring(program_hex, 17, 16)))
        .join(jobs, ["instance_id", "job_tail"], "left")
        .select(
            "instance_id",
            "captured_at",
            "session_id",
            r["blocking_session_id"].alias("blocking_session_id"),
            r["command"].alias("command"),
            r["percent_complete"].alias("percent_complete"),
            hms_label(F.call_function("div", r["total_elapsed_time"], F.lit(1000))).alias("elapsed"),
            F.timestamp_add("MILLISECOND", r["estimated_completion_time"], F.col("captured_at")).alias(
                "expected_finish"
            ),
            statement_slice(r["sql_text"], r["statement_start_offset"], r["statement_end_offset"]).alias("statement"),
            F.when(F.col("job_tail").isNotNull(), F.concat(F.lit("Job : "), F.col("job_name")))
            .otherwise(F.col("program_name"))
            .alias("program_label"),
            F.when(
                (r["command"] == "UPDATE STATISTIC") & (stats != ""), F.concat(F.lit("Updating stats on "), stats)
            ).alias("stats_target"),
        )
    )


def request_progress_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return request_progress(t.session_snapshots, t.fleet_servers)


_STMT = """CASE WHEN request.sql_text IS NULL OR request.statement_start_offset IS NULL THEN NULL
     ELSE substr(request.sql_text, request.statement_start_offset // 2 + 1,
                 CASE WHEN request.statement_end_offset = -1 THEN greatest(length(request.sql_text), 0)
                      ELSE greatest((request.statement_end_offset - request.statement_start_offset) // 2 + 1, 0) END) END"""

REQUEST_PROGRESS_SQL = f"""
WITH jobs AS (SELECT instance_id, substr(upper(replace(j.job_id, '-', '')), 17, 16) AS job_tail, j.name AS job_name
              FROM (SELECT instance_id, unnest(agent_jobs) AS j FROM fleet_servers)),
s AS (SELECT *, nullif(upper(regexp_extract(program_name, 'Job 0x([0-9A-Fa-f]{{32}})', 1)), '') AS hex,
             regexp_replace(regexp_extract(request.sql_text, '(\\[dbo\\][^ ]*)', 1), '[\\[\\]]', '', 'g') AS stats
      FROM session_snapshots WHERE request.percent_complete > 0)
SELECT s.instance_id, s.captured_at, s.session_id, s.request.blocking_session_id AS blocking_session_id,
       s.request.command AS command, s.request.percent_complete AS percent_complete,
       (s.request.total_elapsed_time // 1000 // 3600) || ':' || lpad(CAST((s.request.total_elapsed_time // 1000 % 3600) // 60 AS VARCHAR), 2, '0')
         || ':' || lpad(CAST(s.request.total_elapsed_time // 1000 % 60 AS VARCHAR), 2, '0') AS elapsed,
       s.captured_at + to_milliseconds(s.request.estimated_completion_time) AS expected_finish,
       {_STMT.replace('request.', 's.request.')} AS statement,
       CASE WHEN s.hex IS NOT NULL THEN 'Job : ' || jobs.job_name ELSE s.program_name END AS program_label,
       CASE WHEN s.request.command = 'UPDATE STATISTIC' AND s.stats <> '' THEN 'Updating stats on ' || s.stats END AS stats_target
FROM s LEFT JOIN jobs ON jobs.instance_id = s.instance_id AND jobs.job_tail = substr(s.hex, 17, 16)
"""


def background_requests(session_snapshots: DataFrame) -> DataFrame:
    """Lazy writer, checkpoint and ghost cleanup requests of every capture."""
    cmd = F.upper(F.col("request.command"))
    return session_snapshots.filter(cmd.isin("LAZY WRITER", "CHECKPOINT") | cmd.contains("GHOST")).select(
        "instance_id",
        "captured_at",
        "session_id",
        F.col("request.command").alias("command"),
        F.col("request.wait_type").alias("wait_type"),
        F.col("request.last_wait_type").alias("last_wait_type"),
        F.col("request.wait_time").alias("wait_time"),
        F.col("request.cpu_time").alias("cpu_time"),
        F.col("request.reads").alias("reads"),
        F.col("request.writes").alias("writes"),
    )


def background_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return background_requests(Tables(spark, root).session_snapshots)


BACKGROUND_REQUESTS_SQL = """
SELECT instance_id, captured_at, session_id, request.command AS command, request.wait_type AS wait_type,
       request.last_wait_type AS last_wait_type, request.wait_time AS wait_time, request.cpu_time AS cpu_time,
       request.reads AS reads, request.writes AS writes
FROM session_snapshots
WHERE upper(request.command) IN ('LAZY WRITER', 'CHECKPOINT') OR upper(request.command) LIKE '%GHOST%'
"""


# --------------------------------------------------------------------------
# query_workload


def query_workload(session_snapshots: DataFrame) -> DataFrame:
    """Per server and query text: how many user requests ran it and what they
    used, to find what loads the server.

    A request seen in several captures counts once, with its latest counters.
    Requests without text in that capture are left out."""
    r = F.col("request")
    requests = (
        session_snapshots.filter(F.col("is_user_process") & r.isNotNull())
        .groupBy("instance_id", "session_id", r["start_time"].alias("start_time"), r["request_id"].alias("request_id"))
        .agg(
            F.max(
                F.struct("captured_at", r["total_elapsed_time"].alias("elapsed"), r["cpu_time"].alias("cpu"),
                         r["logical_reads"].alias("logical_reads"), r["writes"].alias("writes"),
                         r["sql_text"].alias("sql_text"))
            ).alias("q")
        )
        .select("instance_id", "q.*")
    )
    return requests.filter(F.col("sql_text").isNotNull()).groupBy("instance_id", "sql_text").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("cpu").alias("cpu_ms"),
        F.sum("elapsed").alias("elapsed_ms"),
        F.max("elapsed").alias("max_elapsed_ms"),
        F.sum("logical_reads").alias("logical_reads"),
        F.sum("writes").alias("writes"),
        F.max("captured_at").alias("last_seen"),
    )


def query_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return query_workload(Tables(spark, root).session_snapshots)


QUERY_WORKLOAD_SQL = """
WITH r AS (SELECT instance_id, session_id, captured_at, request AS q FROM session_snapshots
           WHERE is_user_process AND request IS NOT NULL),
l AS (SELECT DISTINCT ON (instance_id, session_id, q.start_time, q.request_id) * FROM r
      ORDER BY instance_id, session_id, q.start_time, q.request_id, captured_at DESC, q.total_elapsed_time DESC NULLS LAST)
SELECT instance_id, q.sql_text AS sql_text, count(*) AS request_count, CAST(sum(q.cpu_time) AS BIGINT) AS cpu_ms,
       CAST(sum(q.total_elapsed_time) AS BIGINT) AS elapsed_ms, max(q.total_elapsed_time) AS max_elapsed_ms,
       CAST(sum(q.logical_reads) AS BIGINT) AS logical_reads, CAST(sum(q.writes) AS BIGINT) AS writes,
       max(captured_at) AS last_seen
FROM l WHERE q.sql_text IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# waits


def session_waits(wait_samples: DataFrame, session_id: int | None = None) -> DataFrame:
    """Accumulated waits per session and wait type, longest first.

    A wait seen in several polls grows from poll to poll; one wait is a
    (request, execution context, waiting task, wait type), and its length is
    the longest duration sampled for it.  ``wait_time_ms`` sums the waits,
    ``waiting_tasks_count`` counts them."""
    s = first_delivery(wait_samples, WAIT_SAMPLE_KEY, [*WAIT_COLUMNS, "exec_context_id"])
    if session_id is not None:
        s = s.filter(F.col("session_id") == session_id)
    waits = s.groupBy(
        "instance_id", "session_id", "request_start_time", "exec_context_id", "waiting_task_address", "wait_type"
    ).agg(F.max("wait_duration_ms").alias("ms"))
    return (
        waits.groupBy("instance_id", "session_id", "wait_type")
        .agg(
            F.count(F.lit(1)).alias("waiting_tasks_count"),
            F.sum("ms").alias("wait_time_ms"),
            F.max("ms").alias("max_wait_time_ms"),
        )
        .orderBy(F.col("wait_time_ms").desc(), "instance_id", "session_id", "wait_type")
    )


def session_waits_job(spark: SparkSession, root: str) -> DataFrame:
    return session_waits(Tables(spark, root).wait_samples)


_DEDUP_WAITS = """ws AS (SELECT DISTINCT ON (instance_id, captured_at, waiting_task_address, blocking_task_address) *
       FROM wait_samples ORDER BY instance_id, captured_at, waiting_task_address, blocking_task_address, received_at)"""

SESSION_WAITS_SQL = f"""
WITH {_DEDUP_WAITS},
w AS (SELECT instance_id, session_id, request_start_time, exec_context_id, waiting_task_address, wait_type,
             max(wait_duration_ms) AS ms FROM ws GROUP BY ALL)
SELECT instance_id, session_id, wait_type, count(*) AS waiting_tasks_count, CAST(sum(ms) AS BIGINT) AS wait_time_ms,
       max(ms) AS max_wait_time_ms
FROM w GROUP BY ALL
"""


def top_waits(wait_samples: DataFrame, top_n: int = 5) -> DataFrame:
    """Per server and day, the ``top_n`` wait types by total wait time, with
    the count of waits, the longest wait and the share of the day's wait
    time (percent).  A wait is counted once, at its longest sampled
    duration, on the day of its first sample.

    Waits are aggregated (with a partial step) before anything is ranked;
    the ranking and the day's total are windows over the wait types of one
    server-day, a group bounded by the number of wait types."""
    s = first_delivery(wait_samples, WAIT_SAMPLE_KEY, [*WAIT_COLUMNS, "exec_context_id"])
    waits = s.groupBy(
        "instance_id", "session_id", "request_start_time", "exec_context_id", "waiting_task_address", "wait_type"
    ).agg(F.max("wait_duration_ms").alias("ms"), F.to_date(F.min("captured_at")).alias("day"))
    per_type = waits.groupBy("instance_id", "day", "wait_type").agg(
        F.count(F.lit(1)).alias("wait_count"),
        F.sum("ms").alias("wait_time_ms"),
        F.max("ms").alias("max_wait_time_ms"),
    )
    day = Window.partitionBy("instance_id", "day")
    ranked = day.orderBy(F.col("wait_time_ms").desc(), "wait_type")
    return (
        per_type.withColumn("share_pct", 100.0 * F.col("wait_time_ms") / F.nullif(F.sum("wait_time_ms").over(day),
                                                                                    F.lit(0)))
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= top_n)
        .select("instance_id", "day", "rank", "wait_type", "wait_count", "wait_time_ms", "max_wait_time_ms",
                "share_pct")
    )


def top_waits_job(spark: SparkSession, root: str) -> DataFrame:
    return top_waits(Tables(spark, root).wait_samples)


TOP_WAITS_SQL = f"""
WITH {_DEDUP_WAITS},
w AS (SELECT instance_id, session_id, request_start_time, exec_context_id, waiting_task_address, wait_type,
             max(wait_duration_ms) AS ms, CAST(min(captured_at) AS DATE) AS day FROM ws GROUP BY ALL),
t AS (SELECT instance_id, day, wait_type, count(*) AS wait_count, CAST(sum(ms) AS BIGINT) AS wait_time_ms,
             max(ms) AS max_wait_time_ms FROM w GROUP BY ALL),
r AS (SELECT *, 100.0 * wait_time_ms / nullif(sum(wait_time_ms) OVER (PARTITION BY instance_id, day), 0) AS share_pct,
             row_number() OVER (PARTITION BY instance_id, day ORDER BY wait_time_ms DESC, wait_type) AS rank FROM t)
SELECT instance_id, day, CAST(rank AS INTEGER) AS rank, wait_type, wait_count, wait_time_ms, max_wait_time_ms,
       CAST(share_pct AS DOUBLE) AS share_pct
FROM r WHERE rank <= 5
"""


def wait_summary(wait_samples: DataFrame, session_id: int | None = None) -> DataFrame:
    """Per request and wait type: summed sampled wait duration, sample count
    and mean.  A wait seen in several polls adds each time."""
    s = first_delivery(wait_samples, WAIT_SAMPLE_KEY, WAIT_COLUMNS)
    if session_id is not None:
        s = s.filter(F.col("session_id") == session_id)
    return summarize_waits(s)


def summarize_waits(samples: DataFrame) -> DataFrame:
    return (
        samples.groupBy(*REQUEST_KEY, "wait_type")
        .agg(F.sum("wait_duration_ms").alias("total_wait_ms"), F.count(F.lit(1)).alias("sample_count"))
        .withColumn(
            "mean_wait_ms",
            hundredths_to_decimal(round_div_hundredths(F.col("total_wait_ms"), F.col("sample_count")), 18),
        )
    )


def wait_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return wait_summary(Tables(spark, root).wait_samples)


WAIT_SUMMARY_SQL = f"""
WITH {_DEDUP_WAITS}
SELECT instance_id, session_id, request_start_time, wait_type, CAST(sum(wait_duration_ms) AS BIGINT) AS total_wait_ms,
       count(*) AS sample_count,
       CAST(CAST((CASE WHEN sum(wait_duration_ms) < 0 THEN -((-sum(wait_duration_ms) * 200 + count(*)) // (2 * count(*)))
                       ELSE (sum(wait_duration_ms) * 200 + count(*)) // (2 * count(*)) END) AS DECIMAL(38,0)) / 100
            AS DECIMAL(18,2)) AS mean_wait_ms
FROM ws GROUP BY ALL
"""


def wait_type_percentiles(wait_samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of sampled wait durations per
    server, wait type and day (rank error at most 1/``accuracy`` of a group)."""
    s = first_delivery(wait_samples, WAIT_SAMPLE_KEY, ["wait_type", "wait_duration_ms"])
    q = F.percentile_approx("wait_duration_ms", [0.5, 0.95], accuracy)
    return (
        s.groupBy("instance_id", "wait_type", F.to_date("captured_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("sample_count"), q.alias("q"))
        .select(
            "instance_id",
            "wait_type",
            "day",
            "sample_count",
            F.col("q")[0].cast("long").alias("p50_ms"),
            F.col("q")[1].cast("long").alias("p95_ms"),
        )
    )


def wait_type_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return wait_type_percentiles(Tables(spark, root).wait_samples)


# --------------------------------------------------------------------------
# operator_profile


def index_names(index_catalog: DataFrame) -> DataFrame:
    """(instance_id, database_id, object_id, index_id) -> table and index name."""
    return index_catalog.groupBy("instance_id", "database_id", "object_id", "index_id").agg(
        F.max("table_name").alias("table_name"), F.max("index_name").alias("index_name")
    )


def reduce_profile(latest_per_thread: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """Per request and plan node, from each thread's latest sample: summed
    rows, CPU and reads, the longest elapsed time, and active time from the
    first activity to the last, with object and index names."""
    per_node = latest_per_thread.groupBy(*REQUEST_KEY, "node_id").agg(
        F.max("physical_operator_name").alias("physical_operator_name"),
        F.sum("row_count").alias("row_count"),
        F.sum("cpu_time_ms").alias("cpu_time_ms"),
        F.sum("logical_read_count").alias("logical_read_count"),
        F.max("elapsed_time_ms").alias("elapsed_time_ms"),
        (F.max("last_active_time") - F.min("first_active_time")).alias("active_ms"),
        F.max("database_id").alias("database_id"),
        F.max("object_id").alias("object_id"),
        F.max("index_id").alias("index_id"),
    )
    return per_node.join(
        index_names(index_catalog), ["instance_id", "database_id", "object_id", "index_id"], "left"
    ).select(
        *REQUEST_KEY,
        "node_id",
        "physical_operator_name",
        "row_count",
        "cpu_time_ms",
        "logical_read_count",
        "elapsed_time_ms",
        "active_ms",
        "table_name",
        "index_name",
    )


def latest_per_thread(profile_samples: DataFrame) -> DataFrame:
    """The sample with the latest capture per request, plan node and thread;
    of several deliveries of that sample, the first."""
    key = [*REQUEST_KEY, "node_id", "thread_id"]
    earlier_first = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.lit(_EPOCH).cast("timestamp_ntz"))
    return (
        profile_samples.groupBy(*key)
        .agg(F.max_by(F.struct(*PROFILE_COLUMNS), F.struct("captured_at", earlier_first)).alias("_s"))
        .select(*key, "_s.*")
    )


def operator_profile(profile_samples: DataFrame, index_catalog: DataFrame, session_id: int | None = None) -> DataFrame:
    """Last observed counters per request and plan node."""
    s = profile_samples
    if session_id is not None:
        s = s.filter(F.col("session_id") == session_id)
    return reduce_profile(latest_per_thread(s), index_catalog)


def operator_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return operator_profile(t.profile_samples, t.index_catalog)


OPERATOR_PROFILE_SQL = """
WITH ps AS (SELECT DISTINCT ON (instance_id, session_id, request_start_time, node_id, thread_id, captured_at) *
            FROM profile_samples
            ORDER BY instance_id, session_id, request_start_time, node_id, thread_id, captured_at, received_at),
lt0 AS (SELECT instance_id, session_id, request_start_time, node_id, thread_id,
                   arg_max({'op': physical_operator_name, 'row_count': row_count, 'cpu_time_ms': cpu_time_ms,
                            'lr': logical_read_count, 'el': elapsed_time_ms, 'fa': first_active_time,
                            'la': last_active_time, 'database_id': database_id, 'object_id': object_id,
                            'index_id': index_id}, captured_at) AS s
            FROM ps GROUP BY ALL),
lt AS (SELECT instance_id, session_id, request_start_time, node_id, thread_id, s.* FROM lt0),
n AS (SELECT instance_id, session_id, request_start_time, node_id, max(op) AS physical_operator_name,
             CAST(sum(row_count) AS BIGINT) AS row_count, CAST(sum(cpu_time_ms) AS BIGINT) AS cpu_time_ms,
             CAST(sum(lr) AS BIGINT) AS logical_read_count, max(el) AS elapsed_time_ms, max(la) - min(fa) AS active_ms,
             max(database_id) AS database_id, max(object_id) AS object_id, max(index_id) AS index_id
      FROM lt GROUP BY ALL),
ix AS (SELECT instance_id, database_id, object_id, index_id, max(table_name) AS table_name, max(index_name) AS index_name
       FROM index_catalog GROUP BY ALL)
SELECT n.instance_id, n.session_id, n.request_start_time, n.node_id, n.physical_operator_name, n.row_count, n.cpu_time_ms,
       n.logical_read_count, n.elapsed_time_ms, n.active_ms, ix.table_name, ix.index_name
FROM n LEFT JOIN ix ON ix.instance_id = n.instance_id AND ix.database_id = n.database_id AND ix.object_id = n.object_id
     AND ix.index_id = n.index_id
"""


# --------------------------------------------------------------------------
# restore_blockers


def restore_blockers(
    session_snapshots: DataFrame, db_snapshots: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """User sessions connected to each database due for restore, as a count
    and an ascending id list.  ``targets`` holds (instance_id, database_name);
    by default every database of each server's latest catalog capture."""
    catalog = latest(db_snapshots).select("instance_id", "database_id", name_key("name").alias("db_key"))
    if targets is None:
        targets = latest(db_snapshots).select("instance_id", F.col("name").alias("database_name"))
    targets = targets.select("instance_id", "database_name").withColumn("db_key", name_key("database_name"))
    sessions = latest(session_snapshots).filter(F.col("is_user_process")).select(
        "instance_id", "database_id", "session_id"
    )
    connected = catalog.join(sessions, ["instance_id", "database_id"])
    return (
        targets.join(connected, ["instance_id", "db_key"], "left")
        .groupBy("instance_id", "database_name")
        .agg(
            F.count("session_id").alias("session_count"),
            F.sort_array(F.collect_set("session_id")).alias("session_ids"),
        )
    )


def restore_blockers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restore_blockers(t.session_snapshots, t.db_snapshots)


RESTORE_BLOCKERS_SQL = f"""
WITH {_LATEST},
cat AS (SELECT instance_id, database_id, lower(rtrim(name)) AS k FROM ld),
c AS (SELECT cat.instance_id, cat.k, s.session_id FROM cat JOIN ls s ON s.instance_id = cat.instance_id
      AND s.database_id = cat.database_id WHERE s.is_user_process)
SELECT t.instance_id, t.name AS database_name, count(c.session_id) AS session_count,
       coalesce(list_sort(list_distinct(list(c.session_id))), []) AS session_ids
FROM ld t LEFT JOIN c ON c.instance_id = t.instance_id AND c.k = lower(rtrim(t.name))
GROUP BY t.instance_id, t.name
"""


# --------------------------------------------------------------------------
# blocking_chains

_CHAIN_SCHEMA = (
    "instance_id BIGINT, captured_at TIMESTAMP_NTZ, session_id SMALLINT, blocking_session_id SMALLINT, "
    "head_session_id SMALLINT, depth INT, is_cycle BOOLEAN"
)


def _walk_chains(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow blocker edges of one capture from every blocked session."""
    edges = dict(zip(pdf["session_id"].tolist(), pdf["blocker"].tolist()))
    rows = []
    for start, first in edges.items():
        seen = {start}
        cur, depth, head, cycle = start, 0, None, False
        while True:
            nxt = edges.get(cur)
            if nxt is None:
                head = cur
                break
            depth += 1
            if nxt in seen:
                cycle = True
                break
            seen.add(nxt)
            cur = nxt
        rows.append((start, first, head, depth, cycle))
    out = pd.DataFrame(rows, columns=["session_id", "blocking_session_id", "head_session_id", "depth", "is_cycle"])
    out.insert(0, "captured_at", pdf["captured_at"].iloc[0])
    out.insert(0, "instance_id", pdf["instance_id"].iloc[0])
    out["head_session_id"] = out["head_session_id"].astype("Int16")
    return out


def blocking_chains(session_snapshots: DataFrame) -> DataFrame:
    """For each blocked session of each capture, the head of its blocking
    chain and the chain's depth; chains that loop are flagged.

    Each capture of a server is one group (its session ids are bounded by
    the server), walked by a small pandas function."""
    edges = _blocking_edges(session_snapshots)
    return edges.groupBy("instance_id", "captured_at").applyInPandas(_walk_chains, _CHAIN_SCHEMA)


def _blocking_edges(session_snapshots: DataFrame) -> DataFrame:
    """(instance_id, captured_at, session_id, blocker) of blocked sessions."""
    blocker = F.col("request.blocking_session_id")
    return (
        session_snapshots.filter(blocker.isNotNull() & (blocker != 0) & (blocker != F.col("session_id")))
        .select("instance_id", "captured_at", "session_id", blocker.alias("blocker"))
        .distinct()
    )


def blocking_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return blocking_chains(Tables(spark, root).session_snapshots)


BLOCKING_CHAINS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT instance_id, captured_at, session_id AS s, request.blocking_session_id AS b FROM session_snapshots
  WHERE request.blocking_session_id IS NOT NULL AND request.blocking_session_id <> 0
    AND request.blocking_session_id <> session_id),
walk(instance_id, captured_at, start, blocker, cur, depth, path, cyc) AS (
  SELECT instance_id, captured_at, s, b, b, 1, [s], false FROM e
  UNION ALL
  SELECT w.instance_id, w.captured_at, w.start, w.blocker, e.b, w.depth + 1, list_append(w.path, w.cur),
         list_contains(list_append(w.path, w.cur), e.b)
  FROM walk w JOIN e ON e.instance_id = w.instance_id AND e.captured_at = w.captured_at AND e.s = w.cur
  WHERE NOT w.cyc),
last AS (SELECT *, row_number() OVER (PARTITION BY instance_id, captured_at, start ORDER BY depth DESC) AS rn FROM walk)
SELECT instance_id, captured_at, start AS session_id, blocker AS blocking_session_id,
       CASE WHEN cyc THEN NULL ELSE cur END AS head_session_id, CAST(depth AS INTEGER) AS depth, cyc AS is_cycle
FROM last WHERE rn = 1
"""


def blocking_summary(session_snapshots: DataFrame) -> DataFrame:
    """Per capture and head blocker: how many sessions wait behind it and
    how deep its longest chain is, with the head's login, host, program and
    status (a sleeping head usually holds an open transaction).  Sessions
    caught in a loop have no head and are counted under a NULL head."""
    chains = blocking_chains(session_snapshots)
    per_head = chains.groupBy("instance_id", "captured_at", "head_session_id").agg(
        F.count(F.lit(1)).alias("blocked_count"),
        F.max("depth").alias("max_depth"),
    )
    key = ["instance_id", "captured_at", "head_session_id"]
    # Only rows of sessions that block another session are looked up (a
    # semi-join on the blocker ids, a superset of the heads), and only those
    # are deduplicated.
    blockers = _blocking_edges(session_snapshots).select(
        "instance_id", "captured_at", F.col("blocker").alias("head_session_id")
    )
    heads = (
        session_snapshots.select(
            "instance_id",
            "captured_at",
            F.col("session_id").alias("head_session_id"),
            F.col("login_name").alias("head_login_name"),
            F.col("host_name").alias("head_host_name"),
            F.col("program_name").alias("head_program_name"),
            F.col("status").alias("head_status"),
        )
        .join(blockers, key, "left_semi")
        .dropDuplicates(key)
    )
    return per_head.join(heads, key, "left").select(
        "instance_id",
        "captured_at",
        "head_session_id",
        "head_login_name",
        "head_host_name",
        "head_program_name",
        "head_status",
        "blocked_count",
        "max_depth",
    )


def blocking_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return blocking_summary(Tables(spark, root).session_snapshots)


BLOCKING_SUMMARY_SQL = f"""
WITH c AS ({BLOCKING_CHAINS_SQL}),
h AS (SELECT instance_id, captured_at, head_session_id, count(*) AS blocked_count, max(depth) AS max_depth
      FROM c GROUP BY ALL),
s AS (SELECT DISTINCT ON (instance_id, captured_at, session_id) instance_id, captured_at, session_id, login_name,
             host_name, program_name, status FROM session_snapshots)
SELECT h.instance_id, h.captured_at, h.head_session_id, s.login_name AS head_login_name, s.host_name AS head_host_name,
       s.program_name AS head_program_name, s.status AS head_status, h.blocked_count, h.max_depth
FROM h LEFT JOIN s ON s.instance_id = h.instance_id AND s.captured_at = h.captured_at AND s.session_id = h.head_session_id
"""


# --------------------------------------------------------------------------
# wait_context


def wait_context(wait_samples: DataFrame, session_snapshots: DataFrame) -> DataFrame:
    """Each wait sample with the login, host and program of the waiting session
    and of its blocker, to see who waits for whom.

    Both come from the server's latest session capture at or before the sample
    (``context_at``).  A session missing there stays null: its id may have
    belonged to someone else in older captures."""
    samples = first_delivery(
        wait_samples, WAIT_SAMPLE_KEY, ["session_id", "wait_type", "wait_duration_ms", "blocking_session_id"]
    )
    # The capture in force is looked up once per poll, day by day, not per sample.
    captures = capture_list(session_snapshots).withColumn("taken", F.col("captured_at"))
    times = capture_list(wait_samples).unionByName(captures, allowMissingColumns=True)
    times = times.groupBy("instance_id", "captured_at").agg(F.max("taken").alias("taken"))
    times = times.withColumn("day", F.to_date("captured_at"))
    context = running_max(times, ["instance_id"], "captured_at", "taken", "day", "context_at")
    sessions = session_snapshots.select(
        "instance_id", F.col("captured_at").alias("context_at"), "session_id", "login_name", "host_name", "program_name"
    ).dropDuplicates(["instance_id", "context_at", "session_id"])
    blockers = sessions.select(
        "instance_id",
        "context_at",
        F.col("session_id").alias("blocking_session_id"),
        F.col("login_name").alias("blocking_login_name"),
        F.col("program_name").alias("blocking_program_name"),
    )
    return (
        samples.join(context.select("instance_id", "captured_at", "context_at"), ["instance_id", "captured_at"])
        .join(sessions, ["instance_id", "context_at", "session_id"], "left")
        .join(blockers, ["instance_id", "context_at", "blocking_session_id"], "left")
        .select(
            "instance_id",
            "captured_at",
            "waiting_task_address",
            "blocking_task_address",
            "session_id",
            "wait_type",
            "wait_duration_ms",
            "context_at",
            "login_name",
            "host_name",
            "program_name",
            "blocking_session_id",
            "blocking_login_name",
            "blocking_program_name",
        )
    )


def wait_context_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wait_context(t.wait_samples, t.session_snapshots)


WAIT_CONTEXT_SQL = """
WITH w AS (SELECT DISTINCT ON (instance_id, captured_at, waiting_task_address, blocking_task_address) * FROM wait_samples
           ORDER BY instance_id, captured_at, waiting_task_address, blocking_task_address, received_at),
c AS (SELECT DISTINCT instance_id, captured_at AS context_at FROM session_snapshots),
s AS (SELECT DISTINCT ON (instance_id, captured_at, session_id) * FROM session_snapshots),
x AS (SELECT w.*, c.context_at FROM w ASOF LEFT JOIN c ON w.instance_id = c.instance_id AND w.captured_at >= c.context_at)
SELECT x.instance_id, x.captured_at, x.waiting_task_address, x.blocking_task_address, x.session_id, x.wait_type,
       x.wait_duration_ms, x.context_at, s.login_name, s.host_name, s.program_name, x.blocking_session_id,
       b.login_name AS blocking_login_name, b.program_name AS blocking_program_name
FROM x LEFT JOIN s ON s.instance_id = x.instance_id AND s.captured_at = x.context_at AND s.session_id = x.session_id
LEFT JOIN s b ON b.instance_id = x.instance_id AND b.captured_at = x.context_at AND b.session_id = x.blocking_session_id
"""
