"""Finding the span that covers a point, as an equi-join.

Spans of one key are cut into buckets as wide as the key's average span, so a
span lies in two buckets or so and a point meets only the spans near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covering_spans(points: DataFrame, spans: DataFrame, keys: list[str], at: str, start: str, end: str) -> DataFrame:
    """Each point beside every span of its ``keys`` with ``start <= at < end``.

    ``at``, ``start`` and ``end`` are ``decimal(25,0)``; apart from ``keys`` the
    two tables share no column name.  Points outside all spans drop out."""
    number = "decimal(25,0)"
    proper = spans.filter(F.col(end) > F.col(start))
    widths = proper.groupBy(*keys).agg(
        F.min(start).alias("_low"),
        F.max(end).alias("_high"),
        F.greatest(F.avg(F.col(end) - F.col(start)), F.lit(1)).cast(number).alias("_width"),
    )

    def bucket(c: Column) -> Column:
        return F.call_function("div", c - F.col("_low"), F.col("_width"))

    cut = proper.join(widths, keys).select(
        *spans.columns, F.explode(F.sequence(bucket(F.col(start)), bucket(F.col(end) - 1))).alias("_bucket")
    )
    placed = (
        points.join(widths, keys)
        .filter((F.col(at) >= F.col("_low")) & (F.col(at) < F.col("_high")))
        .select(*points.columns, bucket(F.col(at)).alias("_bucket"))
    )
    return placed.join(cut, [*keys, "_bucket"]).filter((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end))).drop("_bucket")
