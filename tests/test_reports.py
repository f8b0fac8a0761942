import datetime

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import backups, capacity, health, txlog
from fleetlens.plans.snapshots import server_now
from fleetlens.sources import Tables, captures
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scorecard_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(health.database_health_scorecard_job(spark, root), duck(root), health.DATABASE_HEALTH_SCORECARD_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_as_of_latest_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(captures.snapshot_as_of_job(spark, root), duck(root), captures.SNAPSHOT_AS_OF_SQL)


def test_snapshot_as_of_skips_later_captures_and_keeps_empty_ones(spark, sf001):
    db = Tables(spark, sf001).db_snapshots
    caps = sorted({r.captured_at for r in db.filter("instance_id = 1").select("captured_at").collect()})
    as_of = caps[1] + datetime.timedelta(minutes=1)
    got = captures.snapshot_as_of(db, as_of).filter("instance_id = 1")
    assert {r.captured_at for r in got.collect()} == {caps[1]}
    # A capture taken after caps[1] that returned no rows hides the older rows.
    taken = db.select("instance_id", "captured_at").distinct().unionByName(
        spark.createDataFrame([(1, caps[1] + datetime.timedelta(seconds=30))], "instance_id BIGINT, captured_at TIMESTAMP_NTZ")
    )
    assert captures.snapshot_as_of(db, as_of, taken).filter("instance_id = 1").count() == 0


def test_combine_captures_fills_missing_columns(spark, sf001):
    db = Tables(spark, sf001).db_snapshots
    old = db.filter("instance_id = 1").drop("replica", "log_segment_count")
    new = db.filter("instance_id <> 1")
    both = captures.combine_captures([old, new], "db_snapshots")
    assert both.columns == db.columns
    assert both.count() == db.count()
    assert both.filter("instance_id = 1 AND log_segment_count IS NOT NULL").count() == 0
    assert spark_rows(both.filter("instance_id <> 1")) == spark_rows(new)
    other = captures.combine_captures([old, new.withColumn("extra", F.lit(1))], "db_snapshots")
    assert other.columns == [*db.columns, "extra"]
    assert other.filter("extra = 1").count() == new.count()


def test_combined_captures_match_sql(spark, sf001):
    assert_same(captures.combine_captures_job(spark, sf001), duck(sf001), captures.COMBINE_CAPTURES_SQL)


@pytest.mark.parametrize(
    "job,table", [(capacity.suspect_page_report_job, "suspect_pages")]
)
def test_every_listed_page_and_function_is_reported(spark, sf001, job, table):
    rows = getattr(Tables(spark, sf001), table).count()
    assert rows > 0 and job(spark, sf001).count() == rows


@pytest.mark.parametrize("report", [txlog.log_occupancy, capacity.database_free_space, backups.backup_target])
def test_server_without_its_last_file_capture_stays(spark, sf001, report):
    t = Tables(spark, sf001)
    last = t.file_snapshots.filter("instance_id = 1").agg(F.max("captured_at")).first()[0]
    files = t.file_snapshots.filter((F.col("instance_id") != 1) | (F.col("captured_at") < F.lit(last)))
    assert report(t.db_snapshots, files).filter("instance_id = 1").count() > 0


def test_scorecards_of_two_days_stay_apart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    path = str(tmp_path / "scorecard")

    def report(dbs):
        card = health.database_health_scorecard(dbs, t.file_snapshots, t.backup_history)
        return card, spark_rows(health.write_scorecard(spark, card, server_now(dbs), path))

    last = t.db_snapshots.agg(F.max("captured_at")).first()[0]
    today = F.lit(last.date().isoformat()).cast("date")
    earlier = t.db_snapshots.filter(F.to_date("captured_at") < today)
    # On the second day server 1 is still on its earlier capture.
    later = t.db_snapshots.filter((F.col("instance_id") != 1) | (F.to_date("captured_at") < today))
    for dbs in (earlier, later, later):
        card, stored = report(dbs)
        assert stored == spark_rows(card)
    days = spark.read.parquet(path).groupBy("instance_id").agg(F.countDistinct("report_date").alias("n"))
    assert {r.instance_id: r.n for r in days.collect()}[1] == 1
    assert max(r.n for r in days.collect()) == 2
