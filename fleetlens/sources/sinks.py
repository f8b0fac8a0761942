"""Durable tables: partitioned Parquet written so that reruns are safe.

A load replaces rows by key in the partitions it touches and leaves all
others alone, so loading the same rows again leaves the table unchanged.
Only the touched partitions are read: their values are looked up first and
reach the scan of the stored table as literals.  Spark writes the new files
of a dynamic overwrite aside and swaps them in when the job has ended, so a
load may read the partitions that it replaces.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import shared_dir

_TABLES_CONF = "spark.fleetlens.tables.dir"


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a durable table built from the tables under ``source``.

    Tables live in the folder named by ``spark.fleetlens.tables.dir``, or in
    ``tables`` below the shared folder where it is unset; the source is part
    of the name, so loads from different sources never mix."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    folder = spark.conf.get(_TABLES_CONF, None) or f"{shared_dir(spark)}/tables"
    return f"{folder.rstrip('/')}/{name}-{tag}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_table(
    df: DataFrame, path: str, partition_by: list[str], mode: str = "append", rebalance: bool = True
) -> None:
    """Append to, or overwrite, a partitioned Parquet table.

    With ``rebalance`` the rows are first grouped by the partition columns
    with Spark's rebalance hint: adaptive execution splits a large table
    partition over several tasks and merges small ones, so each partition
    gets a few files of reasonable size instead of one per task."""
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replace the partitions present in ``df``; leave the others alone."""
    write_table(df, path, partition_by, mode="overwrite", rebalance=rebalance)


def in_partitions_of(rows: DataFrame, partition_by: list[str]) -> Column:
    """Filter that keeps the table partitions to which ``rows`` belong.

    The partitions' values (a few for each load) become literals, so the scan
    of a stored table lists and reads no other partition."""
    value = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in partition_by])
    return value.isin([r[0] for r in rows.select(value).distinct().collect()])


def replace_rows(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str],
    once: bool = False,
    file: Column | None = None,
) -> None:
    """Put ``incoming`` in place of the stored rows that share its ``keys``
    (NULLs equal); stored rows with other keys stay.

    With ``once`` each key is written once, else with all of its incoming
    rows.  Keys must not move between partitions.  ``file`` tells the rows of a
    partition's data files apart; ``incoming`` is then distributed by partition
    and file already."""
    new = incoming.dropDuplicates(keys) if once else incoming
    if exists(spark, path):
        stored = read_stored(spark, path, incoming.schema).filter(in_partitions_of(incoming, partition_by))
        replaced = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
        new = stored.join(replaced, same, "left_anti").unionByName(new)
        if file is not None:
            new = new.repartition(*partition_by, file)
    overwrite_partitions(new, path, partition_by, rebalance=file is None)


def merge_by_key(
    spark: SparkSession, incoming: DataFrame, path: str, keys: list[str], partition_by: list[str]
) -> None:
    """Upsert ``incoming`` into the table at ``path``: one row per key."""
    replace_rows(spark, incoming, path, keys, partition_by, once=True)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a durable table with the schema it was written with, so that
    partition columns keep their types."""
    return spark.read.schema(schema).parquet(path)
