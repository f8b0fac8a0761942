"""Connected components of a link table, by alternating star contraction.

Each step replaces links by links to the smallest neighbour, so that every
component turns into a star around its smallest node within a few steps.  All
steps are joins and aggregations; no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) rewritten as (other neighbour of a, smallest neighbour of a)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that is
    linked to a smaller one.  ``links`` has integer columns ``a`` and ``b``."""
    now = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links"
    )
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large)
        small = small.select("a", F.col("least").alias("b")).union(small.select("b", "least")).filter("a > b")
        now = stored(small.distinct(), "links")
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
