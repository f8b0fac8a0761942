"""Quality rules judged per host.

Each document is measured on its own (words, symbols, repeated lines and
repeated word windows).  The share of a host's documents that fail a rule is
then shrunk towards the fleet of hosts with a beta prior fitted to all hosts,
so that a host with few documents is not condemned by one of them.  The rate
decides how its documents are judged: a trusted host's failures are put down
to its subject (tables, code), other hosts lose the documents that fail, and a
condemned host loses all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.exact_dedup import SPACES
from fleetlens.llm.storage import documents, stored

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
MAX_HOST_FAILURES = 0.75
# A host is trusted when it fails less than this share as often as the mean host.
TRUSTED_SHARE = 0.5

_FAILED = f"""
    base_failed OR n_symbols > {MAX_SYMBOLS_PER_WORD} * n_words OR n_dup_lines > {MAX_DUPLICATE_LINES} * n_lines
"""


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the document) with its counts and rule outcomes.

    A null or blank text has no words and fails the base rule.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.expr("filter(split(flat, ' '), w -> w != '')")
    # Each three-word window as (hash, place); sorting brings equal windows together.
    windows = F.expr("""
        sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                             (w, i) -> struct(xxhash64(w, words[i + 1], words[i + 2]) AS h, i AS i)))
    """)
    repeated = F.expr("""
        size(array_distinct(flatten(transform(
            filter(windows, (w, k) -> w.h <=> get(windows, k - 1).h OR w.h <=> get(windows, k + 1).h),
            w -> array(w.i, w.i + 1, w.i + 2)))))
    """)
    return (
        docs.select(F.struct("*").alias("row"), text.alias("body"))
        .withColumn("flat", F.regexp_replace("body", SPACES, " "))
        .withColumn("words", words)
        .withColumn("lines", F.expr("filter(split(body, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"))
        .withColumn("windows", windows)
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            (F.length("flat") - F.length(F.regexp_replace("flat", " ", ""))).alias("spaces"),
            F.length("flat").alias("length"),
            (F.length("flat") - F.length(F.regexp_replace("flat", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated.cast("long").alias("n_repeat_words"),
        )
        .withColumn("word_chars", (F.col("length") - F.col("spaces")).cast("long"))
        .drop("length", "spaces")
        .withColumn(
            "base_failed",
            F.expr(f"n_words < {MIN_WORDS} OR n_repeat_words > {MAX_REPEATED_SHARE} * n_words"),
        )
        .withColumn("failed", F.expr(_FAILED))
    )


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures and the shrunk failure rate.

    The prior Beta(m*k, (1-m)*k) has the hosts' mean failure rate m and the
    strength k that explains how far their rates spread beyond chance.
    """
    hosts = (
        measured.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    fit = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("chance")
    ).first()
    mean = fit["mean"] or 0.0
    noise = mean * (1 - mean) * (fit["chance"] or 0.0)
    excess = max((fit["spread"] or 0.0) - noise, 1e-6)
    strength = max(mean * (1 - mean) / excess - 1, 1.0)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("*", rate.alias("failure_rate"), F.lit(mean).alias("mean_rate"))


def judge(measured: DataFrame, host: str, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``measured`` with ``failure_rate`` of the document's host and ``kept``.

    A document goes when it fails the base rule, when its host's shrunk
    failure rate exceeds ``max_failures``, or when it fails any other rule and
    its host isn't trusted.  Documents without a host are judged as those of
    an untrusted one.  ``measured`` should be a stored table: it is read twice.
    """
    rates = host_rates(measured, host).select("host", "failure_rate", "mean_rate")
    condemned = F.coalesce(F.col("failure_rate") > max_failures, F.lit(False))
    trusted = F.coalesce(F.col("failure_rate") < TRUSTED_SHARE * F.col("mean_rate"), F.lit(False))
    return (
        measured.join(rates, F.col(host) == F.col("host"), "left")
        .withColumn("kept", ~F.col("base_failed") & ~condemned & (trusted | ~F.col("failed")))
        .drop("host", "mean_rate")
    )


def drop_poor_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the rules keep."""
    measured = stored(measure(docs, text_col).select("row", "base_failed", "failed"), "measured-documents")
    return judge(measured, f"row.{host_col}").filter("kept").select("row.*")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rule and verdict of every document."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    measured = stored(measure(docs).withColumn("row", F.struct("row.doc_id", "row.source")), "measured-documents")
    return judge(measured, "row.source").select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.col("row.source").alias("source"),
        "failure_rate",
    )
