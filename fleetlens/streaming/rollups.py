"""Stateful streams: wait totals, counter windows, plan-operator state and
auto-growth events.

The stream twins of the batch reports: each reads the exported samples as a
stream, keeps its state in the checkpoint, and reading its table back gives
the batch report's rows (minus samples later than the allowed delay).
"""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlens.operators.activity import REQUEST_KEY, reduce_profile
from fleetlens.operators.audit import DEFAULT_WATCH_LIST, _check_every, counter_rollup, watch_filter
from fleetlens.operators.capacity import AUTOGROWTH_LABELS
from fleetlens.functions import hundredths_to_decimal, round_div_hundredths
from fleetlens.plans.snapshots import latest
from fleetlens.sources import Tables
from fleetlens.streaming.ingest import (
    COUNTER_IDENTITY,
    WAIT_IDENTITY,
    _EPOCH,
    event_time,
    read_stream,
    run_keyed_stream,
    stream_paths,
    to_ntz,
)


# --------------------------------------------------------------------------
# wait_summary_stream

WINDOW_MINUTES = 60


def wait_summary_stream(
    spark: SparkSession,
    samples: DataFrame,
    path: str,
    checkpoint: str,
    delay_minutes: int = 10,
    every_minutes: int | None = None,
) -> DataFrame:
    """Wait totals per request and wait type kept current from the sample
    stream.  Redeliveries within ``delay_minutes`` are dropped; samples later
    than that behind the newest capture seen may be dropped too.

    Totals are kept per tumbling window of the capture time, and a window's
    state is dropped once the watermark passes its end, which keeps the state
    bounded on a stream that never stops.  With ``every_minutes`` the result has
    these windows (``bucket_start`` is added to the key); without it, the stored
    windows of an hour are added up over each request's whole life."""
    keyed = (
        samples.withColumn("event_time", event_time("captured_at"))
        .withWatermark("event_time", f"{delay_minutes} minutes")
        .dropDuplicatesWithinWatermark(WAIT_IDENTITY)
    )
    width = WINDOW_MINUTES if every_minutes is None else every_minutes
    _check_every(width)
    group = [*REQUEST_KEY, "wait_type"]
    totals = (
        keyed.groupBy(*group, F.window("event_time", f"{width} minutes"))
        .agg(F.sum("wait_duration_ms").alias("total_wait_ms"), F.count(F.lit(1)).alias("sample_count"))
        .select(*group, to_ntz(F.col("window.start")).alias("bucket_start"), "total_wait_ms", "sample_count")
    )
    windows = [*group, "bucket_start"]
    table = run_keyed_stream(spark, totals, path, checkpoint, windows, "request_start_time", mode="update")
    if every_minutes is None:
        table = table.groupBy(*group).agg(
            F.sum("total_wait_ms").alias("total_wait_ms"), F.sum("sample_count").alias("sample_count")
        )
    else:
        group = windows
    return table.select(
        *group,
        "total_wait_ms",
        "sample_count",
        hundredths_to_decimal(round_div_hundredths(F.col("total_wait_ms"), F.col("sample_count")), 18).alias(
            "mean_wait_ms"
        ),
    )


def wait_summary_stream_job(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = stream_paths(spark, "wait_summary_stream", root)
    return wait_summary_stream(spark, read_stream(spark, root, "wait_samples"), path, ckpt)


# --------------------------------------------------------------------------
# counter_rollup_stream


def with_open_windows(
    closed: DataFrame, samples: DataFrame, watch_list=DEFAULT_WATCH_LIST, every_minutes: int = 5
) -> DataFrame:
    """The closed windows and those that started later, rolled up from their
    samples only.  Windows close in order of time, so each comes from one side."""
    last = closed.agg(F.max("bucket_start")).first()[0]
    if last is not None:
        start = (last + timedelta(minutes=every_minutes)).isoformat()
        samples = samples.filter(F.col("captured_at") >= F.lit(start).cast("timestamp_ntz"))
    return closed.unionByName(counter_rollup(samples, watch_list, every_minutes))


def counter_rollup_stream(
    spark: SparkSession,
    samples: DataFrame,
    path: str,
    checkpoint: str,
    watch_list=DEFAULT_WATCH_LIST,
    every_minutes: int = 5,
    delay_minutes: int = 10,
) -> DataFrame:
    """Counter rollup emitted once per closed window (append mode); windows
    still open when the stream stops are emitted by a later run, and
    ``with_open_windows`` adds them to the result until then."""
    _check_every(every_minutes)
    s = (
        watch_filter(samples, watch_list)
        .withColumn("event_time", event_time("captured_at"))
        .withWatermark("event_time", f"{delay_minutes} minutes")
        .dropDuplicatesWithinWatermark(COUNTER_IDENTITY)
        .filter(F.col("value").isNotNull())
    )
    windows = s.groupBy(
        "instance_id", "counter_name", "instance_name", F.window("event_time", f"{every_minutes} minutes")
    ).agg(
        F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("sample_count"),
    ).select(
        "instance_id",
        "counter_name",
        "instance_name",
        to_ntz(F.col("window.start")).alias("bucket_start"),
        "min_value",
        "avg_value",
        "max_value",
        "sample_count",
    )
    keys = ["instance_id", "counter_name", "instance_name", "bucket_start"]
    return run_keyed_stream(spark, windows, path, checkpoint, keys, "bucket_start", mode="append")


def counter_rollup_stream_job(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = stream_paths(spark, "counter_rollup_stream", root)
    closed = counter_rollup_stream(spark, read_stream(spark, root, "counter_samples"), path, ckpt)
    return with_open_windows(closed, Tables(spark, root).counter_samples)


# --------------------------------------------------------------------------
# operator_profile_stream


def operator_profile_stream(
    spark: SparkSession,
    samples: DataFrame,
    index_catalog: DataFrame,
    path: str,
    checkpoint: str,
    idle_minutes: int | None = None,
    delay_minutes: int = 10,
) -> DataFrame:
    """The latest sample per request, plan node and thread, kept in a table; an
    older sample arriving late never replaces a newer one.  Read back and reduced
    per node as in ``operator_profile``.

    Without ``idle_minutes`` the stream holds no state: each batch is merged into
    the table, where the newest sample of a key stays, however late it came.
    With it, keys are kept in a state and only their newest samples are written;
    a key whose newest capture is ``idle_minutes`` behind the watermark (the
    newest capture seen less ``delay_minutes``) is dropped from the state, since
    its request has ended; samples behind the watermark are dropped, so an ended
    request is never reopened by a late sample."""
    key = [*REQUEST_KEY, "node_id", "thread_id"]
    if idle_minutes is None:
        first_delivered = F.struct("captured_at", -_micros("received_at"))
        table = run_keyed_stream(
            spark, samples, path, checkpoint, key, "request_start_time", mode="append", newest=first_delivered
        )
        return reduce_profile(table, index_catalog)
    state = _latest_sample_with_timeout(samples, key, idle_minutes, delay_minutes)
    table = run_keyed_stream(spark, state, path, checkpoint, key, "request_start_time", mode="update")
    return reduce_profile(table, index_catalog)


def _micros(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(c))


def _latest_sample_with_timeout(samples: DataFrame, key: list[str], idle_minutes: int, delay_minutes: int) -> DataFrame:
    """Rows that become the newest sample of their key, from a per-key state
    of (capture, delivery) instants that expires ``idle_minutes`` after the
    key's newest capture, in event time."""
    columns = samples.columns
    out_schema = samples.select(*columns).schema
    idle_ms = idle_minutes * 60 * 1000

    def newest(group_key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(frames), ignore_index=True)
        top = pdf.sort_values(["_cap", "_rcv"], ascending=[False, True]).iloc[[0]]
        cap, rcv = int(top["_cap"].iloc[0]), int(top["_rcv"].iloc[0])
        if state.exists:
            kept_cap, kept_rcv = state.get
            if (cap, -rcv) <= (kept_cap, -kept_rcv):
                state.setTimeoutTimestamp(kept_cap // 1000 + idle_ms)
                return
        state.update((cap, rcv))
        state.setTimeoutTimestamp(cap // 1000 + idle_ms)
        yield top[columns]

    timed = (
        samples.withColumn("event_time", event_time("captured_at"))
        .withWatermark("event_time", f"{delay_minutes} minutes")
        .withColumn("_cap", _micros("captured_at"))
        .withColumn("_rcv", _micros("received_at"))
    )
    return timed.groupBy(*key).applyInPandasWithState(
        newest, out_schema, "cap LONG, rcv LONG", "update", GroupStateTimeout.EventTimeTimeout
    )


def operator_profile_stream_job(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = stream_paths(spark, "operator_profile_stream", root)
    return operator_profile_stream(
        spark, read_stream(spark, root, "profile_samples"), Tables(spark, root).index_catalog, path, ckpt
    )


# --------------------------------------------------------------------------
# autogrowth_stream

def autogrowth_stream(
    spark: SparkSession, trace_events: DataFrame, file_snapshots: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Auto-growth events of each new trace export, each distinct event once,
    with the settings of the file in the latest capture.

    The table holds the events alone, so a later run shows the settings of its
    own time.  It also tells which events are new; the stream holds no state."""
    growths = trace_events.filter(F.col("event_class").isin(*AUTOGROWTH_LABELS))
    events = run_keyed_stream(spark, growths, path, checkpoint, growths.columns, "start_time", mode="append")
    files = (
        latest(file_snapshots)
        .groupBy("instance_id", "database_id", F.lower("logical_name").alias("lname"))
        .agg(F.min_by(F.struct("growth", "is_percent_growth", "max_size"), F.col("file_id")).alias("f"))
        .select("instance_id", "database_id", "lname", "f.*")
    )
    return (
        events.withColumn("lname", F.lower("file_name"))
        .join(files, ["instance_id", "database_id", "lname"], "left")
        .select(
            "instance_id", "event_class", "database_id", "file_name", "start_time", "duration", "application_name",
            "growth", "is_percent_growth", "max_size",
        )
    )


def autogrowth_stream_job(spark: SparkSession, root: str) -> DataFrame:
    path, ckpt = stream_paths(spark, "autogrowth_stream", root)
    return autogrowth_stream(
        spark, read_stream(spark, root, "trace_events"), Tables(spark, root).file_snapshots, path, ckpt
    )


AUTOGROWTH_STREAM_SQL = """
WITH fcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM file_snapshots GROUP BY instance_id),
f AS (SELECT f.instance_id, f.database_id, lower(f.logical_name) AS lname,
             arg_min({'growth': growth, 'pct': is_percent_growth, 'mx': max_size}, file_id) AS s
      FROM file_snapshots f JOIN fcap USING (instance_id, captured_at) GROUP BY ALL),
e AS (SELECT DISTINCT * FROM trace_events WHERE event_class IN (92, 93))
SELECT e.instance_id, e.event_class, e.database_id, e.file_name, e.start_time, e.duration, e.application_name,
       f.s.growth AS growth, f.s.pct AS is_percent_growth, f.s.mx AS max_size
FROM e LEFT JOIN f ON f.instance_id = e.instance_id AND f.database_id = e.database_id AND f.lname = lower(e.file_name)
"""
