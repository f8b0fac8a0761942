"""Round trips through the sources and sinks."""

import pytest
from pyspark.sql import functions as F

from fleetlens.sources import Tables, read_table
from fleetlens.sources.sinks import merge_by_key, overwrite_partitions, read_stored, write_table
from tests.oracle import spark_rows


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet"])
def test_flat_table_round_trips_through_each_format(spark, sf001, tmp_path, fmt):
    audit = Tables(spark, sf001).size_audit
    root = str(tmp_path)
    writer = audit.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(f"{root}/size_audit.{fmt}")
    back = read_table(spark, root, "size_audit", fmt)
    assert back.schema == audit.schema
    assert spark_rows(back) == spark_rows(audit)


def test_unknown_format_and_table_are_rejected(spark, sf001):
    with pytest.raises(ValueError):
        read_table(spark, sf001, "size_audit", "xml")
    with pytest.raises(ValueError):
        read_table(spark, sf001, "no_such_table")


def test_missing_columns_read_as_null(spark, sf001, tmp_path):
    audit = Tables(spark, sf001).size_audit
    audit.drop("file_size_kb").write.parquet(str(tmp_path / "size_audit.parquet"))
    back = read_table(spark, str(tmp_path), "size_audit")
    assert back.columns == audit.columns
    assert back.filter(F.col("file_size_kb").isNotNull()).count() == 0


def test_overwrite_replaces_only_written_partitions(spark, sf001, tmp_path):
    audit = Tables(spark, sf001).size_audit.withColumn("audit_date", F.to_date("log_date_time"))
    path = str(tmp_path / "t")
    write_table(audit, path, ["audit_date"])
    day = audit.select("audit_date").first()[0]
    one_day = audit.filter(F.col("audit_date") == day).limit(1)
    overwrite_partitions(one_day, path, ["audit_date"])
    stored = read_stored(spark, path, audit.schema)
    assert stored.filter(F.col("audit_date") == day).count() == 1
    assert stored.filter(F.col("audit_date") != day).count() == audit.filter(F.col("audit_date") != day).count()


def test_merge_by_key_upserts(spark, sf001, tmp_path):
    audit = Tables(spark, sf001).size_audit.withColumn("audit_date", F.to_date("log_date_time"))
    path = str(tmp_path / "m")
    merge_by_key(spark, audit, path, ["audit_id"], ["audit_date"])
    changed = audit.limit(5).withColumn("file_size_kb", F.lit(-1).cast("long"))
    merge_by_key(spark, changed, path, ["audit_id"], ["audit_date"])
    stored = read_stored(spark, path, audit.schema)
    assert stored.count() == audit.count()
    assert stored.filter(F.col("file_size_kb") == -1).count() == 5
