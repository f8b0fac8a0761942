"""Row numbers within groups that may be very large.

A plain ``row_number().over(partitionBy(key))`` sends a whole group to one
task.  When one database may hold a large share of the rows, the numbering is
done in two levels instead: rows are split into ranges of the ordering column,
each range is numbered on its own, and the ranges' sizes are summed up in
order (a window over one row per range, which is small) to give each range
its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_row_number(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    out: str = "row_no",
    bucket_width: int = 1 << 16,
    total: str | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... per ``keys`` in ascending ``order_col``, and,
    when ``total`` names a column, the group's row count.

    ``order_col`` is an integer column unique within a group (such as a
    backup set id).  ``bucket_width`` bounds the rows one task numbers at once.
    """
    bucket = F.call_function("div", F.col(order_col), F.lit(bucket_width))
    staged = df.withColumn("_bucket", bucket)
    sizes = staged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    if total is not None:
        offsets = offsets.withColumn(total, F.sum("_n").over(Window.partitionBy(*keys)).cast("int"))
    offsets = offsets.drop("_n")
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    return (
        staged.withColumn("_local", F.row_number().over(within))
        .join(offsets, [*keys, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket_col: str,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the values of the
    previous row in ``order`` within ``keys`` (NULL for the first row).

    ``bucket_col`` must not decrease along ``order``.  The previous row is
    found within each bucket; the first row of a bucket takes the last row of
    the nearest earlier bucket, from a table of one row per bucket."""
    inside = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    staged = df.select(
        "*",
        F.row_number().over(inside).alias("_pos"),
        *[F.lag(c).over(inside).alias("_lag_" + c) for c in carry],
    )
    lasts = df.groupBy(*keys, bucket_col).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(bucket_col)
    before = lasts.select(*keys, bucket_col, F.lag("_last").over(across).alias("_before"))
    out = staged.join(before, [*keys, bucket_col], "left")
    for c in carry:
        out = out.withColumn(
            "prev_" + c, F.when(F.col("_pos") == 1, F.col("_before")[c]).otherwise(F.col("_lag_" + c))
        )
    return out.drop("_pos", "_before", *["_lag_" + c for c in carry])


def running_counts(
    df: DataFrame, keys: list[str], order: list[str], flags: dict[str, Column], bucket_col: str
) -> DataFrame:
    """Add for each name in ``flags`` how many rows up to this one, in
    ``order`` within ``keys``, have its flag set.

    ``bucket_col`` must not decrease along ``order``.  Rows are counted within
    each bucket; earlier buckets add their totals from a table of one row per
    bucket."""
    flagged = df.select("*", *[flag.cast("int").alias(f"_flag_{name}") for name, flag in flags.items()])
    earlier = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        flagged.groupBy(*keys, bucket_col)
        .agg(*[F.sum(f"_flag_{name}").alias(f"_n_{name}") for name in flags])
        .select(*keys, bucket_col, *[F.coalesce(F.sum(f"_n_{n}").over(earlier), F.lit(0)).alias(f"_offset_{n}") for n in flags])
    )
    inside = Window.partitionBy(*keys, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.select("*", *[F.sum(f"_flag_{name}").over(inside).alias(f"_local_{name}") for name in flags])
        .join(offsets, [*keys, bucket_col])
        .select(*df.columns, *[(F.col(f"_offset_{name}") + F.col(f"_local_{name}")).alias(name) for name in flags])
    )


def running_max(df: DataFrame, keys: list[str], order: str, value: str, bucket_col: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the rows of ``keys`` up to this one's ``order``, ties included.

    ``bucket_col`` must not decrease along ``order``.  A bucket looks at its own
    rows and at a table of one row per bucket."""
    inside = Window.partitionBy(*keys, bucket_col).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    tops = df.groupBy(*keys, bucket_col).agg(F.max(value).alias("_top"))
    before = tops.select(*keys, bucket_col, F.max("_top").over(earlier).alias("_before"))
    return (
        df.select("*", F.max(value).over(inside).alias("_within"))
        .join(before, [*keys, bucket_col])
        .select(*df.columns, F.greatest("_within", "_before").alias(out))
    )
