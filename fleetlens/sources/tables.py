"""Typed scans of exported telemetry tables.

A table lives under a storage root as ``<root>/<table>.<format>`` (a file or
a folder of part files).  The declared schema is always applied, so columns
bind by name and a column missing from an export reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import schema_of

_FORMATS = ("parquet", "csv", "json", "orc")


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one exported table with its declared schema."""
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {_FORMATS}")
    reader = spark.read.schema(schema_of(table)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(root, table, fmt))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).backup_history``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.root, table, self.fmt)
