import pytest
from pyspark.sql import functions as F

from fleetlens.operators import activity, capacity
from fleetlens.sources import Tables
from fleetlens.streaming import ingest, rollups
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (ingest.wait_sample_ingest_job, ingest.WAIT_SAMPLE_INGEST_SQL),
        (ingest.profile_sample_ingest_job, ingest.PROFILE_SAMPLE_INGEST_SQL),
        (ingest.counter_sample_ingest_job, ingest.COUNTER_SAMPLE_INGEST_SQL),
        (rollups.autogrowth_stream_job, rollups.AUTOGROWTH_STREAM_SQL),
    ],
    ids=["wait", "profile", "counter", "autogrowth"],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_tables_match_sql_and_restart_adds_nothing(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    first = spark_rows(job(spark, root))
    assert_same(job(spark, root), duck(root), sql)
    assert spark_rows(job(spark, root)) == first


def test_operator_profile_stream_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    stream = rollups.operator_profile_stream_job(spark, sf001)
    assert spark_rows(stream) == spark_rows(activity.operator_profile(t.profile_samples, t.index_catalog))


def test_wait_summary_stream_matches_batch_on_timely_samples(spark, sf001):
    t = Tables(spark, sf001)
    stream = {tuple(r[:4]): tuple(r[4:]) for r in rollups.wait_summary_stream_job(spark, sf001).collect()}
    batch = {tuple(r[:4]): tuple(r[4:]) for r in activity.wait_summary(t.wait_samples).collect()}
    assert stream and set(stream) <= set(batch)
    # The whole table arrives in one micro-batch, so no sample is late here.
    assert stream == batch


def test_wait_summary_stream_windows_match_batch_buckets(spark, sf001, tmp_path):
    samples = ingest.read_stream(spark, sf001, "wait_samples")
    got = rollups.wait_summary_stream(spark, samples, str(tmp_path / "t"), str(tmp_path / "c"), every_minutes=15)
    stream = {tuple(r[:5]): (r.total_wait_ms, r.sample_count) for r in got.collect()}
    bucket = F.timestamp_seconds(F.floor(F.unix_timestamp("captured_at") / 900) * 900)
    firsts = activity.first_delivery(Tables(spark, sf001).wait_samples, activity.WAIT_SAMPLE_KEY)
    batch = {
        tuple(r[:5]): (r.t, r.n)
        for r in firsts.groupBy(*activity.REQUEST_KEY, "wait_type", bucket.cast("timestamp_ntz").alias("b"))
        .agg(F.sum("wait_duration_ms").alias("t"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert stream and len({k[4] for k in stream}) > 1
    # The whole table arrives in one micro-batch, so no sample is late here.
    assert stream == batch


def test_ingest_resumes_after_stop_without_gaps_or_repeats(spark, sf001, tmp_path):
    """Samples arrive as two exports; the stream stops after the first and
    resumes for the second, including late and redelivered samples."""
    import os
    from fleetlens.sources.schemas import schema_of

    samples = Tables(spark, sf001).wait_samples
    cut = samples.selectExpr("percentile_approx(received_at, 0.5) AS t").collect()[0].t
    src = tmp_path / "exports"
    export = src / "wait_samples.parquet"
    samples.filter(F.col("received_at") <= cut).write.parquet(str(export / "part1"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(schema_of("wait_samples")).option("recursiveFileLookup", "true").parquet(
            str(export))
        return ingest.ingest_samples(spark, stream, ingest.WAIT_IDENTITY, table, ckpt)

    run()
    samples.filter(F.col("received_at") > cut).write.parquet(str(export / "part2"))
    out = run().drop("capture_date")
    batch = activity.first_delivery(samples, ingest.WAIT_IDENTITY)
    assert spark_rows(out.select(*batch.columns)) == spark_rows(batch)
    assert os.path.isdir(ckpt)


def test_operator_profile_stream_with_idle_timeout_equals_batch(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    samples = ingest.read_stream(spark, sf001, "profile_samples")
    stream = rollups.operator_profile_stream(spark, samples, t.index_catalog, str(tmp_path / "t"),
                                             str(tmp_path / "c"), idle_minutes=60)
    # The whole table arrives in one micro-batch, so no sample is late here.
    assert spark_rows(stream) == spark_rows(activity.operator_profile(t.profile_samples, t.index_catalog))


def test_operator_profile_stream_expired_request_is_not_reopened_by_a_late_sample(spark, tmp_path):
    """Three exports: a request's samples, then a sample of another request
    hours later (the first request's state expires), then a late, older
    sample of the first request, which must not replace its newest one."""
    from fleetlens.sources.schemas import schema_of
    from tests.builders import frame, ts

    def sample(session_id, captured, received, rows):
        return dict(instance_id=1, captured_at=ts(captured), received_at=ts(received), session_id=session_id,
                    request_start_time=ts("2026-01-01 00:00:00"), database_id=5, node_id=0, thread_id=0,
                    physical_operator_name="Table Scan", row_count=rows, elapsed_time_ms=rows,
                    first_active_time=0, last_active_time=rows)
    exports = tmp_path / "profile_samples.parquet"
    parts = [
        [sample(60, "2026-01-01 00:01:00", "2026-01-01 00:01:01", 10),
         sample(60, "2026-01-01 00:02:00", "2026-01-01 00:02:01", 20)],
        [sample(61, "2026-01-01 05:00:00", "2026-01-01 05:00:01", 5)],
        # A made-up late delivery of an older poll of session 60.
        [sample(60, "2026-01-01 00:01:30", "2026-01-01 05:10:00", 15)],
    ]
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    index_catalog = frame(spark, "index_catalog", [])
    for i, rows in enumerate(parts):
        frame(spark, "profile_samples", rows).write.parquet(str(exports / f"part{i}"))
        stream = spark.readStream.schema(schema_of("profile_samples")).option("recursiveFileLookup", "true") \
            .parquet(str(exports))
        out = rollups.operator_profile_stream(spark, stream, index_catalog, table, ckpt, idle_minutes=30)
    got = {r.session_id: r.row_count for r in out.collect()}
    assert got == {60: 20, 61: 5}
    state = spark.read.format("statestore").load(ckpt)
    assert {r.key.session_id for r in state.collect()} == {61}


def test_state_table_keeps_one_row_per_key_across_runs(spark, sf001, tmp_path):
    """Two exports and two runs: keys updated by the second run are replaced
    in place, so the stored table never holds a key twice."""
    from fleetlens.sources.schemas import schema_of

    samples = Tables(spark, sf001).wait_samples
    cut = samples.selectExpr("percentile_approx(received_at, 0.5) AS t").collect()[0].t
    export = tmp_path / "wait_samples.parquet"
    samples.filter(F.col("received_at") <= cut).write.parquet(str(export / "part1"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(schema_of("wait_samples")).option("recursiveFileLookup", "true") \
            .parquet(str(export))
        return rollups.wait_summary_stream(spark, stream, table, ckpt)

    first_count = run().count()
    samples.filter(F.col("received_at") > cut).write.parquet(str(export / "part2"))
    second = run()
    key = [*activity.REQUEST_KEY, "wait_type"]
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select(*key, "bucket_start").distinct().count()
    assert second.count() == stored.select(*key).distinct().count() > first_count
    batch = activity.wait_summary(samples)
    assert second.join(batch, key, "left_anti").count() == 0


def test_profile_table_keeps_the_newest_sample_in_any_order(spark, tmp_path):
    """Three exports: a poll, a late delivery of an older one, and a newer one that itself comes a day late."""
    from fleetlens.sources.schemas import schema_of
    from tests.builders import frame, ts

    # Made-up polls of one request.
    polls = [("00:02:00", "2026-01-01 00:02:01", 20), ("00:01:00", "2026-01-01 05:00:00", 10),
             ("00:03:00", "2026-01-02 09:00:00", 30)]
    exports = tmp_path / "profile_samples.parquet"
    seen = []
    for i, (captured, received, rows) in enumerate(polls):
        frame(spark, "profile_samples", [dict(
            instance_id=1, captured_at=ts(f"2026-01-01 {captured}"), received_at=ts(received), session_id=60,
            request_start_time=ts("2026-01-01 00:00:00"), database_id=5, node_id=0, thread_id=0,
            physical_operator_name="Table Scan", row_count=rows, elapsed_time_ms=1, first_active_time=0,
            last_active_time=1)]).write.parquet(str(exports / f"part{i}"))
        stream = spark.readStream.schema(schema_of("profile_samples")).option("recursiveFileLookup", "true").parquet(str(exports))
        out = rollups.operator_profile_stream(
            spark, stream, frame(spark, "index_catalog", []), str(tmp_path / "table"), str(tmp_path / "ckpt"))
        seen.append([r.row_count for r in out.collect()])
    assert seen == [[20], [20], [30]]


def test_autogrowth_stream_shows_the_settings_of_its_run(spark, tmp_path):
    """The second run adds an event, repeats one and finds the file's growth changed."""
    from fleetlens.sources.schemas import schema_of
    from tests.builders import frame, ts

    def event(minute):
        return dict(instance_id=1, trace_file="log_1.trc", event_class=92, database_id=5, file_name="Sales",
                    start_time=ts(f"2026-01-01 00:{minute}:00"), duration=7)

    def settings(captured, growth):
        return dict(instance_id=1, captured_at=ts(captured), database_id=5, file_id=1, logical_name="sales",
                    physical_name="D:\\s.mdf", type_desc="ROWS", size_pages=1, max_size=-1, growth=growth, is_percent_growth=False)

    exports = tmp_path / "trace_events.parquet"
    files = [settings("2026-01-01", 128)]
    for i, events in enumerate([[event(10), event(10)], [event(10), event(20)]]):
        frame(spark, "trace_events", events).write.parquet(str(exports / f"part{i}"))
        stream = spark.readStream.schema(schema_of("trace_events")).option("recursiveFileLookup", "true").parquet(str(exports))
        out = rollups.autogrowth_stream(
            spark, stream, frame(spark, "file_snapshots", files), str(tmp_path / "table"), str(tmp_path / "ckpt"))
        got = sorted((r.start_time.minute, r.growth) for r in out.collect())
        files.append(settings("2026-01-02", 256))
    assert got == [(10, 256), (20, 256)]
