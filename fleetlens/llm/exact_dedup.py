"""Exact deduplication that no group of copies can slow down.

Texts are equal when identical after each run of ASCII white space is
replaced by one space.  Copies are merged three times: within each scan task,
then per digest and salt, then per digest.  The full text is part of every
grouping key, so a digest shared by different texts never merges them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import documents, stored

SPACES = "[\\x20\\x09-\\x0D]+"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _prepared(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    content = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), content.alias("content")).withColumn(
        "digest", digest(F.col("content"))
    )


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> tuple[DataFrame, list[str]]:
    """One row per distinct text: ``digest``, ``keep_id`` (smallest id) and
    ``group_size``; with it the columns that identify a text.  These are the
    digest alone once all texts under each digest were found equal, else the
    digest and the text (``content``)."""
    texts = _prepared(docs, id_col, text_col, digest).select(
        "id", "content", "digest", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")
    )
    salted = texts.groupBy("digest", "salt", "content").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    whole = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    by_digest = stored(
        whole.groupBy("digest").agg(
            F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        ),
        "copy-groups",
    )
    if by_digest.filter("texts > 1").isEmpty():
        return by_digest.drop("texts"), ["digest"]
    return whole, ["digest", "content"]


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: ``id``, ``digest``, ``keep_id``, ``group_size``
    and ``kept``.

    A null text counts as empty.  A null id never stays while its group has
    another id; rows repeated with the same id are all marked as kept.
    """
    groups, key = copy_groups(docs, id_col, text_col, **options)
    texts = _prepared(docs, id_col, text_col, options.get("digest", sha256)).select("id", *key)
    return texts.join(groups, key).select(
        "id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without later copies of a
    text: of each group one row with the smallest id stays."""
    groups, key = copy_groups(docs, id_col, text_col, **options)
    winners = groups.select(*key, F.coalesce("keep_id", F.lit(0)).alias("kept_id"), F.isnull("keep_id").alias("no_id"))
    rows = _prepared(docs, id_col, text_col, options.get("digest", sha256)).select(
        "row", *key, F.coalesce("id", F.lit(0)).alias("kept_id"), F.isnull("id").alias("no_id")
    )
    found = [*key, "kept_id", "no_id"]
    return rows.join(winners, found, "left_semi").dropDuplicates(found).select("row.*")


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the copy that stays and its text's SHA-256."""
    return label_copies(documents(spark, root)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
