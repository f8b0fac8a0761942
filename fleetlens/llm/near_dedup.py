"""Near-duplicate documents: an inverted join on MinHash coordinates.

1. Every text gets a MinHash signature.  Texts with the same shingle set are
   one node from here on, however many copies there are.
2. Nodes are posted under their coordinate-value pairs.  Two nodes that agree
   on enough coordinates must share one of the first pairs of both, in any
   common order of the pairs, so only this prefix is posted, rarest pairs
   first; values that many texts have in common are skipped.
3. Nodes posted together whose signatures agree on enough coordinates form
   families, and within a family every link is confirmed on the full sets.
   A node that has joined a component is not compared again.

Long posting lists and large families are split into blocks, and each pair of
blocks is compared by a task of its own, which returns one link per node and
not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.graph import components
from fleetlens.llm.shingles import mix, shingle_sets
from fleetlens.llm.storage import documents, stored

COORDINATES = 32
MAX_LOSS = 2e-5
BLOCK = 512
_CROWD_BUCKETS = 1 << 18

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**64, COORDINATES, dtype=np.uint64) | np.uint64(1)
_TERMS = _random.integers(0, 2**64, COORDINATES, dtype=np.uint64)


def min_matches(percent: int) -> int:
    """Coordinates that two texts of ``percent`` similarity agree on in all but ``MAX_LOSS`` of the pairs."""
    p, lost = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        lost += comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if lost > MAX_LOSS:
            return matches
    return COORDINATES


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        part = (shingles[i : i + 4096, None] * _FACTORS + _TERMS) >> np.uint64(32)
        least = np.minimum(least, part.min(axis=0))
    return least.astype(np.uint32).view(np.int32)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and ``row_key``, which finds a text again even where ids are null or repeated."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key")
    )


def sign(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id``, ``row_key``, ``node`` (hash of the shingle set), ``n_shingles``
    and ``signature`` of every document."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            nodes, sizes, signatures = [], [], []
            for shingles in shingle_sets(part.column("text"), words):
                nodes.append(np.sum(mix(shingles + np.uint64(1))))
                sizes.append(len(shingles))
                signatures.append(_signature(shingles))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("row_key"),
                    pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)),
                    pa.array(sizes, pa.int64()),
                    pa.FixedSizeListArray.from_arrays(
                        np.concatenate([np.empty(0, np.int32), *signatures]), COORDINATES
                    ).cast(pa.list_(pa.int32())),
                ],
                names=["id", "row_key", "node", "n_shingles", "signature"],
            )

    source = _keyed(docs, id_col, text_col)
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(batches, f"id {id_type}, row_key bigint, node bigint, n_shingles bigint, signature array<int>")


def _post(nodes: DataFrame, crowd: np.ndarray, prefix: int) -> DataFrame:
    """``token`` and ``node``: each node under its rarest coordinate-value pairs."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            tokens = np.stack(part.column("tokens").to_numpy(zero_copy_only=False)) if len(part) else np.empty((0, 1), np.int64)
            held = crowd[tokens & (_CROWD_BUCKETS - 1)]
            first = np.lexsort((tokens, held), axis=1)[:, :prefix]
            posted = np.take_along_axis(tokens, first, axis=1)
            node = np.repeat(part.column("node").to_numpy(), posted.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(posted.ravel()), pa.array(node)], names=["token", "node"])

    return nodes.select("node", "tokens").mapInArrow(batches, "token bigint, node bigint")


def _in_blocks(rows: DataFrame, size: str, key: str) -> DataFrame:
    """Copy each row to every pair of blocks (``low``, ``high``) that its block is part of."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64(F.col("node"), F.lit(key)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "own", "other")
    )


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the smallest place connected to it by the links a-b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _matches(least: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Nodes of one share of the posting lists whose signatures agree, as links to one node per family."""
        rows = rows.sort_values(["token", "low", "high"], kind="stable")
        group = (rows[["token", "low", "high"]].diff() != 0).any(axis=1).cumsum().to_numpy()
        codes, node = np.unique(rows["node"].to_numpy(), return_inverse=True)[:2]
        signature = np.stack(rows["signature"].to_numpy())
        left, right = [], []
        for step in range(1, len(rows)):
            at = np.flatnonzero(group[:-step] == group[step:])
            if not len(at):
                break
            at = at[node[at] != node[at + step]]
            for i in range(0, len(at), 65536):
                part = at[i : i + 65536]
                part = part[(signature[part] == signature[part + step]).sum(axis=1) >= least]
                left.append(node[part])
                right.append(node[part + step])
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (left, right))
        root = _roots(len(codes), a, b)
        found = np.flatnonzero(root != np.arange(len(codes)))
        return pd.DataFrame({"a": codes[found], "b": codes[root[found]]})

    return links


def _confirm(percent: int, words: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of at least ``percent`` similarity within one pair of blocks, as a spanning forest.

        Starting from the largest component's likely centre, each node is
        compared with the nodes not yet connected to anything."""
        sets = list(shingle_sets(pa.array(rows["text"]), words))
        nodes = rows["node"].to_numpy()
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        held = np.bincount(codes)
        shared = np.add.reduceat(held[codes], ends - sizes) / sizes
        present = np.zeros(len(held), dtype=bool)
        waiting = np.argsort(-shared, kind="stable")
        parents, children = [], []
        queue: list[int] = []
        while len(waiting):
            if not queue:
                queue, waiting = [int(waiting[0])], waiting[1:]
            spot, flat = None, None
            while queue and len(waiting):
                here = queue.pop()
                if spot is not waiting:
                    spot = waiting
                    flat = np.concatenate([codes[ends[i] - sizes[i] : ends[i]] for i in waiting])
                    starts = np.cumsum(sizes[waiting]) - sizes[waiting]
                own = codes[ends[here] - sizes[here] : ends[here]]
                present[own] = True
                both = np.add.reduceat(present[flat].astype(np.int64), starts)
                present[own] = False
                near = 100 * both >= percent * (sizes[waiting] + sizes[here] - both)
                if near.any():
                    joined = waiting[near]
                    parents += [nodes[here]] * len(joined)
                    children += nodes[joined].tolist()
                    queue += joined.tolist()
                    waiting = waiting[~near]
            if not len(waiting):
                break
        return pd.DataFrame({"a": np.array(parents, dtype=np.int64), "b": np.array(children, dtype=np.int64)})

    return links


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, words: int = 3
) -> DataFrame:
    """One row per document: ``id``, ``row_key``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links of at least
    ``percent`` similarity) and ``kept``, true for one text of each component.

    Null and blank texts have no shingles and are linked with nothing; they
    are kept, with their own id as component.  Rows that repeat both id and
    text count as one document.
    """
    matches = min_matches(percent)
    signed = stored(sign(docs, id_col, text_col, words), "signatures")
    nodes = (
        signed.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("signature").alias("signature"))
        .withColumn("tokens", F.expr("transform(signature, (v, i) -> xxhash64(v, i))"))
    )
    crowd = np.zeros(_CROWD_BUCKETS, dtype=np.int64)
    buckets = nodes.select(F.explode("tokens").alias("token")).groupBy(
        F.col("token").bitwiseAND(_CROWD_BUCKETS - 1).alias("bucket")
    )
    for bucket, n in buckets.count().toPandas().itertuples(index=False):
        crowd[bucket] = n
    posted = stored(_post(nodes, crowd, COORDINATES - matches + 1), "postings")
    lists = posted.groupBy("token").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    together = _in_blocks(posted.join(lists, "token"), "size", "posting")
    together = stored(together.select("token", "low", "high", "node"), "shared-postings")
    shares = together.count() // 50_000 + 1
    share = F.pmod(F.xxhash64("token", "low", "high"), F.lit(shares))
    matched = (
        together.join(nodes.select("node", "signature"), "node")
        .groupBy(share.alias("share"))
        .applyInPandas(_matches(matches), "a bigint, b bigint")
    )
    families = components(matched)
    members = families.union(families.select("component", "component")).distinct()
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    wanted = members.join(sizes, "component").join(
        signed.groupBy("node").agg(F.min("row_key").alias("row_key")), "node"
    )
    texts = _keyed(docs, id_col, text_col).drop("id").join(wanted, "row_key").dropDuplicates(["row_key"])
    confirmed = (
        _in_blocks(texts, "size", "family")
        .groupBy("component", "low", "high")
        .applyInPandas(_confirm(percent, words), "a bigint, b bigint")
    )
    linked = components(confirmed)
    group = F.coalesce("component", "node")
    placed = signed.drop("signature").join(linked, "node", "left").withColumn("group", group)
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row_key")).alias("first")
    firsts = placed.filter("n_shingles > 0").groupBy("group").agg(first)
    alone = F.col("n_shingles") == 0
    return placed.join(firsts, "group", "left").select(
        "id",
        "row_key",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("row_key") == F.col("first.row_key"))).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, words: int = 5
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one document of each component."""
    kept = near_copies(docs, id_col, text_col, percent, words).filter("kept").select("row_key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def near_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-copy component; one document of each stays."""
    return near_copies(documents(spark, root)).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
