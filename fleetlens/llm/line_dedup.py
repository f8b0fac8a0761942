"""Passages that repeat across documents, found by windows of three lines.

Long lines are first split where their words say so, at least once in every
eight words, so that copies of a passage are split alike wherever they stand.
Every run of three consecutive lines or parts is hashed; runs with parts go on to
at least 16 words.  Any passage of over 50 words thus shares a window with its
copies.  Where a window occurs more than once in the corpus, its first occurrence
stays and what the later ones cover is removed; overlapping windows add up, so
that repeated lines of any length go as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.shingles import Powers, mix
from fleetlens.llm.storage import documents, stored

LINES = 3
LEAST_WORDS = 16
EVERY = 8
#: Ranges of hashes in which repeated windows are looked for.
_RANGES = 2048
#: Bits of the filter that spares most windows that occur once the sorting.
_LEAST_BITS, _MOST_BITS = 1 << 20, 1 << 30
_PART_CHARS = 1 << 19

_WORD = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+")
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def _run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``items`` from ``starts`` to before ``ends``, wherever they stand."""
    up, down = Powers.upto(len(items))
    total = np.concatenate([[np.uint64(0)], np.cumsum(items * up[: len(items)])])
    return mix((total[ends] - total[starts]) * down[starts])


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``texts``: how many each text has, and for all of them
    their hashes, first words and the words after their last."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
    space = np.concatenate([[True], _SPACE[data]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    if not len(starts):
        return np.zeros(len(texts), np.int64), np.empty(0, np.int64), starts, starts
    words = _run_hashes(_BYTE[data], starts, ends)
    line = np.cumsum(data == 10)[starts]
    opens = np.diff(line, prepend=-1) != 0
    begins = opens.copy()
    if len(words) >= EVERY:
        # The smallest hash of every few neighbours in a line starts a part: copies choose the same words.
        near = np.lib.stride_tricks.sliding_window_view(words, EVERY).argmin(axis=1) + np.arange(len(words) - EVERY + 1)
        begins[near[line[: len(near)] == line[EVERY - 1 :]]] = True
    first = np.flatnonzero(begins)
    after = np.append(first[1:], len(words))
    whole = opens[first] & np.append(opens, True)[after]
    last = np.arange(len(first)) + LINES - 1
    wholes = np.convolve(whole, np.ones(LINES, int))[LINES - 1 :] == LINES
    enough = np.searchsorted(after, first + LEAST_WORDS)
    last = np.where(wholes, last, np.maximum(last, enough))
    text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), starts, "right")
    inside = last < len(first)
    inside[inside] = text[first[inside]] == text[first[last[inside]]]
    first, after = first[inside], after[last[inside]]
    number = text[first]
    own = np.searchsorted(text, np.arange(len(texts)))[number]
    hashes = _run_hashes(words, first, after).view(np.int64)
    return np.bincount(number, minlength=len(texts)), hashes, first - own, after - own


def without(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], str]:
    """The places of lines that spans of words cover, and the text without these words."""
    data = np.frombuffer(f"{text}\n".encode("utf-8", "replace"), dtype=np.uint8)
    space = np.concatenate([[True], _SPACE[data]])
    line = np.cumsum(data == 10)[np.flatnonzero(space[:-1] & ~space[1:])]
    edges = np.zeros(len(line) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    gone = np.cumsum(edges)[:-1] > 0
    lines = text.split("\n")
    total = np.bincount(line, minlength=len(lines))
    lost = np.bincount(line[gone], minlength=len(lines))
    removed = np.flatnonzero((lost == total) & (total > 0))
    for place in np.flatnonzero((lost > 0) & (lost < total)).tolist():
        drop = gone[np.searchsorted(line, place) :].tolist()
        lines[place] = "".join(w for w, d in zip(_WORD.findall(lines[place]), drop) if not d).lstrip()
    for place in removed.tolist():
        lines[place] = None
    return removed.tolist(), "\n".join(found for found in lines if found is not None)


_WINDOWS = pa.struct({"hashes": pa.list_(pa.int64()), "starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32())})
_WINDOWS_DDL = "hashes array<long>, starts array<int>, ends array<int>"
_CLEAN = pa.struct({"removed": pa.list_(pa.int32()), "clean": pa.string()})


def _lists(counts: np.ndarray, columns: list[np.ndarray]) -> pa.StructArray:
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    lists = [
        pa.ListArray.from_arrays(offsets, pa.array(c.astype(t.type.value_type.to_pandas_dtype())))
        for c, t in zip(columns, _WINDOWS)
    ]
    return pa.StructArray.from_arrays(lists, fields=list(_WINDOWS))


def _find(texts: pa.Array) -> pa.Array:
    parts, waiting, size = [pa.array([], _WINDOWS)], [], 0
    for i, text in enumerate(texts.to_pylist()):
        waiting.append(text)
        size += len(text)
        if size > _PART_CHARS or i == len(texts) - 1:
            counts, *columns = windows(waiting)
            parts.append(_lists(counts, columns))
            waiting, size = [], 0
    return pa.concat_arrays(parts)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows, bounds = [], spans.offsets.to_numpy() - spans.offsets[0].as_py()
    starts, ends = np.divmod(spans.flatten().to_numpy(), 1 << 32)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        rows.append(dict(zip(("removed", "clean"), without(text.as_py(), starts[a:b], ends[a:b]))) if b > a else None)
    return pa.array(rows, _CLEAN)


def _repeated(found: DataFrame) -> DataFrame:
    """The hashes of windows that occur more than once.

    Hashes travel in lists, one for each batch and range of hashes."""
    edges = (np.arange(1, _RANGES, dtype=np.int64) - _RANGES // 2) * (2**64 // _RANGES)

    def dealt(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            hashes = np.sort(part.column("hashes").flatten().to_numpy())
            # Two of a kind tell as much as many.
            hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            bounds = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes))
            full = pa.array(np.flatnonzero(np.diff(bounds)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([full, lists.take(full)], names=["range", "hashes"])

    def twice(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.sort(np.concatenate([np.empty(0, np.int64), *(p.column("hashes").flatten().to_numpy() for p in parts)]))
        again = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        yield pa.RecordBatch.from_arrays([pa.array(again)], names=["hash"])

    lists = found.select("hashes").mapInArrow(dealt, "range int, hashes array<long>")
    return lists.repartition("range").mapInArrow(twice, "hash long")


def _filter(repeated: DataFrame) -> np.ndarray:
    """A bit for each of the ``repeated`` hashes, in a field that grows with their number."""
    size = min(max(8 * repeated.count(), _LEAST_BITS), _MOST_BITS)
    size = 1 << (size - 1).bit_length()
    bit = F.col("hash").bitwiseAND(size - 1)
    marks = (
        repeated.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND((1 << 15) - 1).alias("bit"))
        .repartition("part")
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .toArrow()
    )
    bits = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for part, found in zip(marks["part"].to_pylist(), marks["bits"]):
        bits[part] = np.frombuffer(found.as_buffer(), dtype=np.uint8)
    return bits.reshape(-1)


def _likely(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """``found`` with a row per window that may be among the ``repeated`` hashes.

    A filter tells: it lets through all that are and few others.  A window that an
    earlier document of the same batch has is ``later`` for sure; it needs no
    comparison and is dealt by its document, so that common windows spread."""
    shared = found.sparkSession.sparkContext.broadcast(_filter(repeated))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for part in parts:
            hashes, starts, ends = (part.column(c) for c in ("hashes", "starts", "ends"))
            row = np.repeat(np.arange(len(part)), np.diff(hashes.offsets.to_numpy()))
            values = hashes.flatten().to_numpy()
            at = values & (8 * len(bits) - 1)
            kept = np.flatnonzero((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1)
            row, values = row[kept], values[kept]
            keys = part.column("row_key").to_numpy()
            order = pa.compute.sort_indices(part, [("id", "ascending"), ("row_key", "ascending")]).to_numpy()
            rank = np.empty(len(part), np.int64)
            rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
            by_hash = np.lexsort((rank[row], values))
            opens = np.flatnonzero(np.concatenate([[True], np.diff(values[by_hash]) != 0])[: len(values)])
            earliest = np.repeat(rank[row[by_hash[opens]]], np.diff(opens, append=len(values)))
            later = np.empty(len(values), bool)
            later[by_hash] = rank[row[by_hash]] > earliest
            columns = [part.column("id").take(pa.array(row)), pa.array(keys[row]), pa.array(np.where(later, keys[row], values))]
            columns += [x.flatten().take(pa.array(kept)) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(later)], names=["id", "row_key", "hash", "start", "end", "later"])

    id_type = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(batches, f"id {id_type}, row_key long, hash long, start int, end int, later boolean")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (all its columns), ``n_lines``,
    ``removed`` (places of the lines removed as a whole, from 0) and ``clean``
    (the text without the repeated passages).

    The first occurrence is that with the smallest id, then place; a later one
    that overlaps it takes nothing from it.  Blank lines are not part of windows
    and stay.  Repeats of under three lines and under 16 words stay; of a longer
    repeat that starts or ends within a line, up to 15 words may stay at that
    end.  Rows that repeat both id and text are one document to this operator and
    are treated alike.
    """
    find, cut = F.arrow_udf(_find, _WINDOWS_DDL), F.arrow_udf(_cut, "removed array<int>, clean string")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, F.coalesce(text_col, F.lit(""))).alias("row_key"))
    body = F.coalesce(F.col("row")[text_col], F.lit(""))
    found = keyed.select(F.col("row")[id_col].alias("id"), "row_key", find(body).alias("w")).select("id", "row_key", "w.*")
    found = stored(found, "line-windows")
    repeated = stored(_repeated(found), "repeated-windows")
    places = Window.partitionBy("hash", "later").orderBy(F.isnull("id"), "id", "row_key", "start", "end")
    places = places.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    likely = _likely(found, repeated).select(
        "row_key", "start", "end", "later", *[F.first(c).over(places).alias(f"first_{c}") for c in ("row_key", "start", "end")]
    )
    # Within the document of the first occurrence, a later one takes only what lies behind it.
    own = ~F.col("later") & (F.col("row_key") == F.col("first_row_key"))
    later = likely.filter(~own | (F.col("start") != F.col("first_start")))
    start = F.when(own, F.greatest("start", "first_end")).otherwise(F.col("start"))
    # A span is one number: its start in the upper half, its end in the lower.
    span = F.shiftleft(start.cast("long"), 32) + F.col("end")
    covered = later.filter(start < F.col("end")).groupBy("row_key").agg(F.collect_set(span).alias("spans"))
    spans = F.coalesce("spans", F.array().cast("array<long>"))
    return (
        keyed.join(covered, "row_key", "left")
        .withColumn("cut", cut(body, spans))
        .select(
            "row",
            (F.octet_length(body) - F.octet_length(F.replace(body, F.lit("\n"), F.lit(""))) + 1).alias("n_lines"),
            F.coalesce("cut.removed", F.array().cast("array<int>")).alias("removed"),
            F.coalesce("cut.clean", body).alias("clean"),
        )
    )


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that occurred before."""
    return drop_repeated_lines(documents(spark, root).select("doc_id", "text")).select(
        "row.doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed", F.col("clean").alias("text")
    )
