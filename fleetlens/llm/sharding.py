"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id, so that
copies of a text stand together and every shard is a random sample.  Candidate
boundaries are probed: one pass counts the exact bytes and rows below each of
them, and the next pass probes only between the two candidates around each
target.  Once every boundary is close enough, the rows are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import documents, stored

PROBES = 16
_END = 1 << 128


def _keys(text_hash: np.ndarray, id_hash: np.ndarray) -> np.ndarray:
    """128-bit sort keys as byte strings, which numpy orders like numbers."""
    return np.ascontiguousarray(np.stack([text_hash, id_hash], axis=1).astype(">i8")).view("S16").ravel()


def _bounds(keys: list[int]) -> np.ndarray:
    return np.array([k.to_bytes(16, "big") for k in keys], dtype="S16")


def _below(rows: DataFrame, probes: list[int]) -> dict[int, tuple[int, int]]:
    """Exact bytes and rows below each probe."""
    bounds = _bounds(probes)

    def tally(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, count = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
        for part in parts:
            place = np.searchsorted(bounds, _keys(part["text_hash"].to_numpy(), part["id_hash"].to_numpy()), "right")
            np.add.at(size, place, part["size"].to_numpy())
            np.add.at(count, place, 1)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(size[held]), pa.array(count[held])], names=["at", "size", "n"])

    found = np.zeros((len(probes) + 1, 2), dtype=object)
    totals = rows.mapInArrow(tally, "at long, size long, n long").groupBy("at").agg(F.sum("size"), F.sum("n"))
    for at, size, n in totals.collect():
        found[at] = size, n
    return dict(zip(probes, map(tuple, np.cumsum(found, axis=0).tolist())))


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The keys at which shards 1, 2, ... begin.

    ``rows`` has ``text_hash``, ``id_hash`` and ``size``.  A boundary may miss
    its target by ``tolerance`` of a shard, or by half a row where rows are
    larger than that."""
    size, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    slack = tolerance * size / shards
    known = {0: (0, 0), _END: (size, n)}
    around = {i: (0, _END) for i in range(1, shards)}
    chosen: dict[int, int] = {}
    while around:
        probes = set()
        for low, high in around.values():
            step = max(1, (high - low) // PROBES)
            coarse = step >> 64 > 0  # between texts as long as there is room
            probes.update(k >> 64 << 64 if coarse else k for k in range(low + step, high, step))
        known |= _below(rows, sorted(probes - known.keys()))
        order = sorted(known)
        sizes = [known[k][0] for k in order]
        for i in list(around):
            target = size * i / shards
            at = max(1, int(np.searchsorted(np.array(sizes, dtype=float), target)))
            low, high = order[at - 1], order[min(at, len(order) - 1)]
            best = min(low, high, key=lambda k: abs(known[k][0] - target))
            if abs(known[best][0] - target) <= slack or known[high][1] - known[low][1] <= 1 or high - low <= 1:
                chosen[i] = best
                del around[i]
            else:
                around[i] = low, high
    return [chosen[i] for i in range(1, shards)]


def shard_rows(rows: DataFrame, id_col: str, text_hash: str, size: str, shards: int = 40, tolerance: float = 0.005) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows that share both id and text cannot be told apart and stay in one
    shard.  An empty table stays empty."""
    id_hash = F.xxhash64(id_col, text_hash)
    light = stored(rows.select(F.col(text_hash).alias("text_hash"), id_hash.alias("id_hash"), F.col(size).alias("size")), "shard-keys")
    starts = _bounds([min(k, _END - 1) for k in splitters(light, shards, tolerance)])

    @F.pandas_udf("int")
    def shard_of(texts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, _keys(texts.to_numpy(), ids.to_numpy()), "right"))

    shares = light.count() // (shards * 20_000) + 1
    order = "_order"
    placed = (
        rows.withColumn(order, id_hash)
        .withColumn("shard", shard_of(F.col(text_hash), F.col(order)))
        .withColumn("_share", F.pmod(F.col(order), F.lit(shares)))
    )
    # One exchange by (shard, share); the shares' sizes turn local into shard-wide numbers.
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("shard", "_share").orderBy(order)) - 1)
    sizes = placed.groupBy("shard", "_share").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return (
        local.join(firsts, ["shard", "_share"])
        .withColumn("slot", F.col("_first") + F.col("_local"))
        .drop(order, "_share", "_local", "_first")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder of Parquet files per shard."""
    sharded.write.partitionBy("shard").parquet(path)


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, by UTF-8 bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return shard_rows(rows, "doc_id", "text_hash", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
