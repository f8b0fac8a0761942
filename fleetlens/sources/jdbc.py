"""Parallel pull of a history table from a server's own database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    instance_id: int,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` from one server in ``partitions`` parallel range queries
    on ``split_column`` (a numeric id such as ``backup_set_id``) and tag each
    row with the server's ``instance_id``.  The bounds only split the work;
    rows outside them are read too."""
    if partitions < 1 or upper < lower:
        raise ValueError("need partitions >= 1 and lower <= upper")
    df = spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
    return df.withColumn("instance_id", F.lit(instance_id).cast("long"))
