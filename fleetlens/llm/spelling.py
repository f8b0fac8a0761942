"""Spelling variants: rare words under the frequent word they are one edit from.

A word's bigrams are ordered by rarity.  One edit touches at most two bigrams,
so two words one edit apart share a bigram between the two *pivots* of one
(disjoint bigrams among its three rarest) and the *prefix* of the other (its
three rarest).  The edit lies behind or before the shared bigram, so it has
the same place from the start or from the end, and the word is the same up to
there.  Pivots are joined with prefixes on this, and the few pairs that meet
are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BUCKETS = 1 << 16
#: Bigrams that one edit can change, and how many disjoint ones can't all be changed by it.
_TOUCHED, _PIVOTS = 2, 2


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` of every run of Latin letters, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate(text_col, _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def rarest_grams(grams: list[str], cost: np.ndarray) -> tuple[list[int], list[int]]:
    """Places of a word's prefix (its rarest bigrams, ties included) and of its pivots.

    The pivots are the disjoint bigrams of the prefix with the least total
    cost, found by dynamic programming over the prefix in word order.
    """
    rank = list(zip(cost.tolist(), grams))
    last = sorted(rank)[min(_TOUCHED, len(rank) - 1)]
    prefix = [i for i, r in enumerate(rank) if r <= last]
    # best[k]: the cheapest k disjoint bigrams so far, and ended[place] the state of best before that place.
    best: list[tuple[float, tuple[int, ...]]] = [(0, ())] + [(np.inf, ())] * _PIVOTS
    ended = {}
    for place in range(len(grams) + 1):
        ended[place] = list(best)
        if place in prefix:
            before = ended[max(place - 1, 0)]
            for k in range(1, _PIVOTS + 1):
                total, chosen = before[k - 1]
                best[k] = min(best[k], (total + rank[place][0], (*chosen, place)))
    return prefix, list(best[_PIVOTS][1])


def _postings(words: DataFrame, held: np.ndarray) -> DataFrame:
    """``word``, ``n`` and, for each bigram of its prefix, ``place`` and ``pivot``.

    ``marks`` has one of 64 bits set for each bigram; one edit changes at most four.
    """

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for word, n, grams, buckets in part.itertuples(index=False):
                prefix, pivots = rarest_grams(list(grams), held[buckets])
                marks = int(np.bitwise_or.reduce(np.int64(1) << (buckets & 63)))
                rows += [(word, n, marks, i, i in pivots) for i in prefix]
            yield pd.DataFrame(rows, columns=["word", "n", "marks", "place", "pivot"])

    return words.select("word", "n", "grams", "buckets").mapInPandas(
        batches, "word string, n bigint, marks bigint, place int, pivot boolean"
    )


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n`` for every ordered pair of words one edit apart.

    ``counts`` holds distinct words of at least four characters with their ``n``.
    """
    words = counts.withColumn(
        "grams", F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")
    ).withColumn("buckets", F.expr(f"transform(grams, g -> pmod(xxhash64(g), {_BUCKETS}))"))
    held = np.zeros(_BUCKETS, dtype=np.int64)
    # One number per bucket, however many words there are.
    for bucket, n in words.select(F.explode("buckets").alias("b")).groupBy("b").count().toPandas().itertuples(index=False):
        held[bucket] = n
    # The word up to and with the bigram, or from it on: this fixes the bigram and its place from that end.
    sides = F.expr("""explode(array(
        (true, xxhash64(substring(word, 1, place + 2))), (false, xxhash64(substring(word, place + 1)))
    ))""")
    posted = stored(_postings(words, held).select("*", sides.alias("side")), "spelling-postings")
    pivots = posted.filter("pivot").select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("marks").alias("near_marks"), "side"
    )
    met = (
        posted.join(pivots, "side")
        .filter(F.bit_count(F.col("marks").bitwiseXOR(F.col("near_marks"))) <= 2 * _TOUCHED)
        .filter(F.levenshtein("word", "near", 1) == 1)
    )
    met = met.select("word", "n", "near", "near_n")
    return met.union(met.select("near", "near_n", "word", "n")).distinct()


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with its usual form.

    ``words`` has a row per occurrence in column ``word``; null words, and words
    shorter than ``min_length`` (at least 4) or rarer than ``min_count``, are
    left out.  A word's ``form`` is its most frequent near word (ties: the
    smallest), if that is at least ``ratio`` (over 1) times as frequent.
    Returns ``word``, ``form``, ``root`` (the end of the chain of forms, the
    word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    """
    if min_length < 4 or min_count < 1 or ratio <= 1:
        raise ValueError("min_length must be at least 4, min_count at least 1 and ratio over 1")
    counts = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.filter(F.col("n") >= min_count), "word-counts")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        counts.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Counts grow by the ratio at each link, which bounds a chain; each step doubles how far a word sees.
    most = formed.agg(F.max("n")).first()[0] or min_count
    links = max(log(most / min_count) / log(ratio), 1)
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(links)) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = stored(roots, "word-roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
