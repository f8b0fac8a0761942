"""Packing documents into token sequences of one length with little waste.

Only the number of pieces of each length decides how full sequences can get,
and that is a table of at most ``capacity`` rows however many documents there
are.  It is packed by minimum bin slack: for one sequence after the other, a
subset-sum search over the lengths that are left finds the fullest
combination, which is then taken out as often as it is available.  The pieces
find their places in that plan by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import documents, stored
from fleetlens.llm.tokens import tokenizer_json, word_encoder

CAPACITY = 2048
_END = np.array([0], dtype="<u4").tobytes()
_SLICE_CHARS = 1 << 20


def token_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
) -> DataFrame:
    """Every document's token ids, ended by id 0, in pieces of at most ``capacity``.

    Columns: ``id``, ``piece``, ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian 32-bit).  A null text is empty: one piece that
    holds the end id.
    """
    definition = tokenizer_json(tokenizer)

    def encoded(ids: list, texts: list[str]) -> pa.RecordBatch:
        rows = []
        for key, found in zip(ids, word_encoder(definition).encode(texts)):
            found += _END
            for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                part = found[at : at + 4 * capacity]
                rows.append((key, piece, at // 4, len(part) // 4, part))
        columns = [list(c) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            names=["id", "piece", "start", "length", "ids"],
        )

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, texts, held = [], [], 0
            for key, text in zip(part.column("id").to_pylist(), part.column("text")):
                text = text.as_py() or ""
                ids.append(key)
                texts.append(text)
                held += len(text)
                if held >= _SLICE_CHARS:
                    yield encoded(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield encoded(ids, texts)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spark_type = source.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(spark_type)
    return source.mapInArrow(
        batches, f"id {spark_type.simpleString()}, piece int, start bigint, length bigint, ids binary"
    )


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths out of ``counts`` whose sum comes closest to ``room`` without exceeding it.

    Bit n of ``sums`` says whether some selection of the lengths seen so far
    adds up to n.
    """
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= (sums << length * take) & mask
            left -= take
            take *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go.

    Rows of (length, first rank, first sequence, pieces per sequence, offset),
    ordered by length and rank: from ``first rank`` on, the pieces of that
    length fill one sequence after the other.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest({n: c for n, c in others.items() if c}, capacity - longest)]
        per = {n: chosen.count(n) for n in chosen}
        times = min(left[n] // k for n, k in per.items())
        offset = 0
        for n, k in per.items():
            rows.append((n, used[n], sequence, k, offset))
            used[n] += k * times
            offset += k * n
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs a column
    ``length`` between 1 and ``capacity``.  An empty table stays empty."""
    pieces = stored(pieces.withColumn("place", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") == capacity
    counted = pieces.filter(~full).groupBy("length").count()
    plan = plan_sequences({r["length"]: r["count"] for r in counted.collect()}, capacity)
    sequences = int(counted.agg(F.sum("count")).first()[0] or 0)

    # Ranks within a length: shares of about 50,000 pieces are numbered on their own.
    share = F.pmod(F.xxhash64("place"), F.lit(sequences // 50_000 + 1))
    rest = pieces.filter(~full).withColumn("share", share)
    sizes = rest.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "share").orderBy("place")
    ranked = rest.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "share"])

    keys = plan[:, 0] << 40 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, (length.to_numpy() << 40) | rank.to_numpy(), "right") - 1]
        turn = rank.to_numpy() - row[:, 1]
        return pd.DataFrame(
            {"sequence_id": row[:, 2] + turn // row[:, 3], "offset": row[:, 4] + turn % row[:, 3] * length.to_numpy()}
        )

    names = [c for c in pieces.columns if c != "place"]
    seated = ranked.withColumn("seat", seat("length", F.col("first") + F.col("rank")))
    whole = pieces.filter(full).select(
        *names, (F.lit(sequences) + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return seated.select(*names, "seat.sequence_id", "seat.offset").union(whole)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Token pieces of all documents, ids included, with their place in a sequence."""
    return pack(token_pieces(docs, id_col, text_col, **options), options.get("capacity", CAPACITY))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its checksum and place."""
    pieces = token_pieces(documents(spark, root)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).withColumnRenamed("id", "doc_id")
