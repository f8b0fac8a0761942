"""Catalog captures: stacking exports of different layouts and choosing the
capture in force at an instant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.plans.snapshots import latest
from fleetlens.sources.schemas import schema_of
from fleetlens.sources.tables import Tables, table_path


def combine_captures(frames: list[DataFrame], table: str) -> DataFrame:
    """Stack captures whose layouts differ by server version.

    Columns bind by name; a column a layout lacks is NULL.  The result has the
    table's declared columns, in their order and types, followed by columns
    that only some layout has."""
    if not frames:
        raise ValueError("no captures to combine")
    schema = StructType.fromDDL(schema_of(table))
    others = sorted({c for f in frames for c in f.columns} - set(schema.fieldNames()))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.select(
        *[
            (F.col(f.name) if f.name in stacked.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ],
        *others,
    )


def combine_captures_job(spark: SparkSession, root: str) -> DataFrame:
    """The catalog captures of the older and of the current layout as one table."""
    older = spark.read.parquet(table_path(root, "db_snapshots_v1"))
    return combine_captures([older, Tables(spark, root).db_snapshots], "db_snapshots")


COMBINE_CAPTURES_SQL = """
SELECT instance_id, captured_at, database_id, name, source_database_id, recovery_model, recovery_model_desc,
       state_desc, user_access_desc, log_reuse_wait_desc, page_verify_option_desc, compatibility_level, owner_sid,
       owner_name, is_distributor, log_size_mb, log_used_pct, log_segment_count, active_log_mb, replica,
       is_auto_shrink_on
FROM (SELECT * FROM db_snapshots UNION ALL BY NAME SELECT * FROM db_snapshots_v1)
"""


SNAPSHOT_COLUMNS = [
    "instance_id", "captured_at", "database_id", "name", "state_desc", "recovery_model", "user_access_desc",
    "source_database_id",
]


def snapshot_as_of(db_snapshots: DataFrame, as_of=None, captures: DataFrame | None = None) -> DataFrame:
    """Each server's database catalog as of ``as_of``: every row of its latest
    capture at or before that instant (each server's latest when None).
    ``captures`` lists the captures taken, so that an empty capture is not
    skipped in favour of older rows."""
    return latest(db_snapshots, as_of, captures).select(*SNAPSHOT_COLUMNS)


def snapshot_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_as_of(Tables(spark, root).db_snapshots)


SNAPSHOT_AS_OF_SQL = """
WITH c AS (SELECT instance_id, max(captured_at) AS captured_at FROM db_snapshots GROUP BY instance_id)
SELECT d.instance_id, d.captured_at, d.database_id, d.name, d.state_desc, d.recovery_model, d.user_access_desc,
       d.source_database_id
FROM db_snapshots d JOIN c ON d.instance_id = c.instance_id AND d.captured_at = c.captured_at
"""
