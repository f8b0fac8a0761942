"""Hard negatives: for an anchor and a positive, the best rows of other labels within a score window.

Anchors hang in spanning trees that grow from the zero vector and always take
the nearest anchor next.  Since ``a.c = p.c + (a - p).c``, a candidate's score at
an anchor differs from its score at the parent by at most the length of the
tree's edge times the candidate's norm.  Walking down a tree, these bounds tell
which candidates can fall into a window at all, and only these are scored.

The vectors are never shuffled.  A bounded number of anchors at a time visits
every partition of them, each partition returns its best rows per anchor, and
the final ranking is a window over those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored

#: Anchors of one tree on average, and trees that visit the vectors at once.
TREE, TREES_AT_ONCE = 1024, 8
#: Scaled components stay below this, so that sums of products are exact in double precision.
LIMIT = 1 << 20
_SLICE = 2048
_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def scaled(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector``, each component x as the integer floor(scale * x).

    Left out are rows with a null id, label or vector, with a null or
    non-finite component, or with one of a million or more after scaling.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(scale * x.cast("double")))
    exact = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(scale * x.cast("double")) < LIMIT, F.lit(False)))
    return vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), exact.alias("exact")
    ).filter("exact AND id IS NOT NULL AND label IS NOT NULL").select(
        "id", F.xxhash64("label").alias("label"), F.col("vector").cast("array<int>")
    )


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A row per vector, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < np.diff(vectors.offsets.to_numpy())[:, None]] = vectors.flatten().to_numpy()
    return out


def span(rows: np.ndarray) -> tuple[list[int], list[int], list[float]]:
    """The rows in the order of a walk down their spanning tree, with their depths (from 1) and edge lengths.

    The tree is the shortest one over the rows and the zero vector, its root."""
    away = np.sqrt((rows**2).sum(axis=1))
    parent = np.full(len(rows), -1)
    children: dict[int, list[int]] = {}
    edge, waiting = np.zeros(len(rows)), np.ones(len(rows), dtype=bool)
    for _ in range(len(rows)):
        new = int(np.argmin(np.where(waiting, away, np.inf)))
        waiting[new], edge[new] = False, away[new]
        children.setdefault(int(parent[new]), []).append(new)
        far = np.sqrt(((rows - rows[new]) ** 2).sum(axis=1))
        closer = waiting & (far < away)
        away[closer], parent[closer] = far[closer], new
    order, depths, stack = [], [], [(i, 1) for i in children.get(-1, [])]
    while stack:
        i, depth = stack.pop()
        order.append(i)
        depths.append(depth)
        stack += [(j, depth + 1) for j in children.get(i, [])]
    return order, depths, edge[order].tolist()


@dataclass
class Anchors:
    """Anchors in the order of their trees' walks.

    ``wanted`` has for each anchor its searches: a key and the lowest and
    highest score asked for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    depths: np.ndarray
    edges: np.ndarray
    wanted: list[list[tuple[int, float, float]]]


def _grow(size: int):
    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        order, depths, edges = span(_matrix(pa.array(rows["vector"], pa.list_(pa.int32())), size))
        return rows.iloc[order].assign(step=np.arange(len(rows)), depth=depths, edge=edges)

    return tree


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores with their ids, ties by smaller id, repeated pairs once."""
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (np.diff(ids) != 0) | (np.diff(scores) != 0)
    return scores[new][:top], ids[new][:top]


def search(vectors: DataFrame, anchors: Anchors, same_label: bool, top: int) -> DataFrame:
    """``anchor``, ``key``, ``score``, ``id`` and ``place`` (from 1): the
    ``top`` best rows in each wanted score range, of the anchor's own label or
    of all others.  An anchor never finds itself."""
    size = anchors.vectors.shape[1]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0), np.empty(0, np.int64)
        found = [[none] * len(w) for w in anchors.wanted]
        lowest = [[low for _, low, _ in w] for w in anchors.wanted]
        for part in parts:
            for at in range(0, len(part), _SLICE):
                piece = part.slice(at, _SLICE)
                ids, labels = piece.column("id").to_numpy(), piece.column("label").to_numpy()
                rows = _matrix(piece.column("vector"), size)
                # A hair above the norm, against rounding of the bounds.
                norms = np.sqrt((rows**2).sum(axis=1)) * (1 + 1e-9) + 1e-6
                bounds = [(np.zeros(len(ids)), np.zeros(len(ids)))]
                for i, wanted in enumerate(anchors.wanted):
                    del bounds[anchors.depths[i] :]
                    reach = anchors.edges[i] * norms
                    low, high = bounds[-1][0] - reach, bounds[-1][1] + reach
                    bounds.append((low, high))
                    if not wanted:
                        continue
                    fits = (high >= min(lowest[i])) & (low <= max(w[2] for w in wanted))
                    fits &= ((labels == anchors.labels[i]) == same_label) & (ids != anchors.ids[i])
                    fits = np.flatnonzero(fits)
                    if 2 * len(fits) > len(ids):
                        scores = (rows @ anchors.vectors[i])[fits]
                    else:
                        scores = rows[fits] @ anchors.vectors[i]
                    low[fits] = high[fits] = scores
                    for k, (_, _, highest) in enumerate(wanted):
                        new = (scores >= lowest[i][k]) & (scores <= highest)
                        if new.any():
                            old = found[i][k]
                            best = _best(np.append(old[0], scores[new]), np.append(old[1], ids[fits[new]]), top)
                            found[i][k] = best
                            if len(best[0]) == top:
                                lowest[i][k] = best[0][-1]
        for i, wanted in enumerate(anchors.wanted):
            for (key, _, _), (scores, best) in zip(wanted, found[i]):
                if len(best):
                    n = len(best)
                    columns = [np.full(n, anchors.ids[i]), np.full(n, key), scores.astype(np.int64), best]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "key", "score", "id"])

    partial = vectors.mapInArrow(batches, "anchor bigint, key bigint, score bigint, id bigint").distinct()
    order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id")
    return partial.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)


def mine_hard_negatives(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    anchor_every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Hard negatives of every row whose id is divisible by ``anchor_every``.

    An anchor's positives are its ``positives`` best other rows of the same
    label; for each, the ``negatives`` best rows of other labels that score
    between the two percentages of the positive's score are returned, ranked
    from 1.  Ties go to the smaller id.  Scores are integer inner products (see
    ``scaled`` for rows that take no part); vectors of unequal length are
    compared as if the shorter ones went on with zeros.  Ids are integers;
    rows that repeat an id and score count once.  Without anchors the result is
    empty.
    """
    spark = vectors.sparkSession
    rows = scaled(vectors, id_col, vector_col, label_col)
    chosen = rows.filter(F.col("id") % anchor_every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = stored(chosen.select("id", "row.*"), "anchors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    trees = ceil(chosen.count() / TREE)
    results = [spark.createDataFrame([], _RESULT)]
    if trees:
        tree = F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int")
        grown = chosen.withColumn("tree", tree).groupBy("tree").applyInPandas(
            _grow(size), "id bigint, label bigint, vector array<int>, tree int, step int, depth int, edge double"
        )
        grown = stored(grown, "anchor-trees")
    for first in range(0, trees, TREES_AT_ONCE):
        # At most about TREE * TREES_AT_ONCE anchors are here at a time.
        table = grown.filter(F.col("tree").between(first, first + TREES_AT_ONCE - 1)).orderBy("tree", "step").toArrow()
        table = table.combine_chunks()
        ids, labels, depths, edges = (table[c].to_numpy() for c in ("id", "label", "depth", "edge"))
        lists = pa.concat_arrays(table["vector"].chunks) if len(table) else pa.array([], pa.list_(pa.int32()))
        anchors = Anchors(ids, labels, _matrix(lists, size), depths, edges, [[(0, -np.inf, np.inf)] for _ in ids])
        near = search(rows, anchors, True, positives).select("anchor", "id", "score").toPandas()
        wanted: dict[int, list[tuple[int, float, float]]] = {}
        for anchor, positive, score in near.itertuples(index=False):
            low, high = -(-window[0] * score // 100), window[1] * score // 100
            if low <= high:
                wanted.setdefault(anchor, []).append((positive, low, high))
        anchors.wanted = [wanted.get(i, []) for i in ids.tolist()]
        pairs = spark.createDataFrame(near, "anchor bigint, key bigint, positive_score bigint")
        mined = search(rows, anchors, False, negatives).join(pairs, ["anchor", "key"])
        results.append(
            stored(
                mined.select(
                    F.col("anchor").alias("anchor_id"),
                    F.col("key").alias("positive_id"),
                    F.col("place").alias("rank"),
                    F.col("id").alias("negative_id"),
                    "positive_score",
                    F.col("score").alias("negative_score"),
                ),
                "hard-negatives",
            )
        )
    return reduce(DataFrame.union, results)
