"""Properties: results do not depend on partitioning, servers do not leak
into each other, and sizes add up."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import  capacity
from fleetlens.sources import Tables

OTHER = 1000


def shifted(df):
    """The same rows as if exported by another server with the same ids and names."""
    return df.withColumn("instance_id", F.col("instance_id") + OTHER)
TABLES = ["db_snapshots", "backup_history", "size_audit", "log_records", "wait_samples", "session_snapshots",
          "index_catalog", "trace_events", "file_snapshots"]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    t = Tables(spark, sf001)
    return {name: getattr(t, name) for name in TABLES}


def test_used_plus_free_is_size(spark, sf001):
    fs = capacity.file_space(Tables(spark, sf001).file_snapshots)
    bad = fs.filter(F.col("used_mb").isNotNull() & (F.col("used_mb") + F.col("free_mb") != F.col("size_mb")))
    assert fs.count() > 0 and bad.count() == 0
    pct = fs.filter(F.col("used_pct").isNotNull()).select((F.col("used_pct") + F.col("free_pct")).alias("p"))
    assert all(abs(float(r.p) - 100) <= 0.011 for r in pct.collect())
