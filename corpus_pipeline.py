"""From raw documents to packed token sequences.

Each stage gets the documents its predecessor kept, as a stored table, and all
but the last return the same columns.  ``run`` applies them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.exact_dedup import drop_copies
from fleetlens.llm.near_dedup import drop_near_copies
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.personal_data import redact_documents
from fleetlens.llm.quality_rules import drop_poor_documents
from fleetlens.llm.storage import documents, stored


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_poor_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed token pieces of the documents that pass every stage."""
    docs = documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
