"""Small tables built by the tests, with the declared schemas."""

import datetime

from pyspark.sql.types import StructType

from fleetlens.sources.schemas import schema_of


def frame(spark, table, rows):
    """A DataFrame of ``table`` from dicts; missing columns are NULL."""
    schema = StructType.fromDDL(schema_of(table))
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text):
    return datetime.datetime.fromisoformat(text)
