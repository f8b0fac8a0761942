"""Daily fleet health scorecard: one row per database combining size, log
use, reuse wait, backup ages and replica health, stored per report date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.backups import BACKUP_COMPLIANCE_SQL, backup_compliance
from fleetlens.plans.snapshots import latest, server_now, per_server
from fleetlens.sources import Tables
from fleetlens.sources.sinks import in_partitions_of, read_stored, replace_rows, table_location

# A log fuller than this (percent) needs attention.
LOG_USED_LIMIT = 80


def database_health_scorecard(
    db_snapshots: DataFrame, file_snapshots: DataFrame, backup_history: DataFrame, as_of=None
) -> DataFrame:
    """Scorecard at ``as_of`` (default: each server's latest capture)."""
    dbs = latest(db_snapshots, as_of).filter(F.col("source_database_id").isNull())
    sizes = (
        latest(file_snapshots, as_of)
        .filter(F.col("type_desc") == "ROWS")
        .groupBy("instance_id", "database_id")
        .agg(F.call_function("div", F.sum("size_pages"), F.lit(128)).alias("data_mb"))
    )
    backups = backup_compliance(db_snapshots, backup_history, as_of).select(
        "instance_id", "database_id", "last_full", "last_log", "full_breach", "log_breach"
    )
    health = F.col("replica.synchronization_health_desc")
    attention = (
        (F.col("state_desc") != "ONLINE")
        | F.coalesce(F.col("log_used_pct") > LOG_USED_LIMIT, F.lit(False))
        | F.coalesce(F.col("full_breach"), F.lit(False))
        | F.coalesce(F.col("log_breach"), F.lit(False))
        | F.coalesce(health != "HEALTHY", F.lit(False))
    )
    return (
        dbs.join(sizes, ["instance_id", "database_id"], "left")
        .join(backups, ["instance_id", "database_id"], "left")
        .select(
            "instance_id",
            "database_id",
            F.col("name").alias("database_name"),
            "state_desc",
            "data_mb",
            "log_used_pct",
            "log_reuse_wait_desc",
            "last_full",
            "last_log",
            health.alias("synchronization_health"),
            attention.alias("needs_attention"),
        )
    )


def write_scorecard(spark: SparkSession, scorecard: DataFrame, now: DataFrame, path: str) -> DataFrame:
    """Store the scorecard by report date (the date of each server's
    ``as_of``) and return it as stored.

    A rerun replaces the report of each server it covers on that server's
    date; other servers' and other days' reports stay."""
    dates = per_server(now.select("instance_id", F.to_date("as_of").alias("report_date")))
    dated = scorecard.join(dates, "instance_id")
    replace_rows(spark, dated, path, ["instance_id", "report_date"], ["report_date"])
    stored = read_stored(spark, path, dated.schema).filter(in_partitions_of(dates, ["report_date"]))
    return stored.join(dates, ["instance_id", "report_date"], "left_semi").select(*scorecard.columns)


def database_health_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    card = database_health_scorecard(t.db_snapshots, t.file_snapshots, t.backup_history)
    return write_scorecard(spark, card, server_now(t.db_snapshots), table_location(spark, "scorecard", root))


DATABASE_HEALTH_SCORECARD_SQL = f"""
WITH dcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id),
ld AS (SELECT d.* FROM db_snapshots d JOIN dcap USING (instance_id, captured_at) WHERE d.source_database_id IS NULL),
fcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM file_snapshots GROUP BY instance_id),
sz AS (SELECT f.instance_id, f.database_id, CAST(sum(f.size_pages) // 128 AS BIGINT) AS data_mb
       FROM file_snapshots f JOIN fcap USING (instance_id, captured_at) WHERE f.type_desc = 'ROWS' GROUP BY ALL),
bc AS ({BACKUP_COMPLIANCE_SQL})
SELECT d.instance_id, d.database_id, d.name AS database_name, d.state_desc, sz.data_mb, d.log_used_pct,
       d.log_reuse_wait_desc, bc.last_full, bc.last_log, d.replica.synchronization_health_desc AS synchronization_health,
       (d.state_desc <> 'ONLINE' OR coalesce(d.log_used_pct > 80, false) OR coalesce(bc.full_breach, false)
        OR coalesce(bc.log_breach, false) OR coalesce(d.replica.synchronization_health_desc <> 'HEALTHY', false))
         AS needs_attention
FROM ld d LEFT JOIN sz ON sz.instance_id = d.instance_id AND sz.database_id = d.database_id
LEFT JOIN bc ON bc.instance_id = d.instance_id AND bc.database_id = d.database_id
"""
