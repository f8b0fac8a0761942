"""Sampled segmentations of whole texts into the pieces of a SentencePiece model.

A text has a lattice of segmentations; a piece weighs by its rank in the
vocabulary, as in a smoothed Zipf's law.  For every text the ``k`` segmentations with the
highest Gumbel-perturbed log-probabilities are found, which is sampling
without replacement.  The search starts from the best one and then always
opens the node with the highest bound: "the same pieces up to some word, then
another segmentation of that word, then anything".  Words, each with all spaces
before it, do not share pieces, so all words of a batch are drawn together.  All randomness comes from the
row's key, so results do not depend on how rows are batched.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.shingles import mix
from fleetlens.llm.storage import documents

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
# Below 1, less likely segmentations are drawn more often.
SMOOTHING = 0.2
# Other segmentations of a word count as impossible when they are less likely than this together.
RAREST = 1e-6
# No piece spans two of these: marks stand only at the start of pieces or fill them.
_UNITS = re.compile("▁*[^▁\n]+|▁+|\n")
_SLICE_CHARS = 1 << 17


def model_bytes(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _state(*parts, before: np.ndarray | None = None) -> np.ndarray:
    """64 random bits that depend on the given integers only; more parts may follow later."""
    h = np.zeros(1, dtype=np.uint64) if before is None else before
    for part in parts:
        h = mix((np.asarray(part).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) ^ h)
    return h


def _uniform(*parts, before: np.ndarray | None = None) -> np.ndarray:
    """Numbers in (0, 1) that depend on the given integers only."""
    return ((_state(*parts, before=before) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Pieces:
    """The vocabulary as a trie over characters, with a weight per piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        children: dict[tuple[int, int], int] = {}
        ids = [-1]
        for i in range(size):
            if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i):
                continue
            node = 0
            for c in processor.id_to_piece(i):
                node = children.setdefault((node, ord(c)), len(ids))
                if node == len(ids):
                    ids.append(-1)
            ids[node] = i
        rank = np.arange(1, size + 1)
        self.weight = -SMOOTHING * np.log(rank)
        # The last entry is for "no piece".
        self.share = np.append(np.exp(self.weight), 0.0)
        self._pack(*np.array(list(children)).T, np.array(ids))

    def _pack(self, parent: np.ndarray, char: np.ndarray, ids: np.ndarray) -> None:
        """Number the nodes so that a child's number is its parent's base plus its character's code."""
        known, code, uses = np.unique(char, return_inverse=True, return_counts=True)
        code = np.argsort(np.argsort(-uses))[code]
        self.code = np.full(0x110000, len(known), dtype=np.int32)
        self.code[char] = code
        order = np.argsort(parent, kind="stable")
        nodes, starts = np.unique(parent[order], return_index=True)
        families = sorted(zip(np.split(code[order], starts[1:]), nodes.tolist()), key=lambda f: -len(f[0]))
        base, taken, at, size = np.full(len(ids), -1), set(), 0, 0
        for codes, node in families:
            # Smaller families may fit into gaps that larger ones left.
            at, size = (at if len(codes) == size else 0), len(codes)
            codes = codes.tolist()
            while any(at + c in taken for c in codes):
                at += 1
            taken.update(at + c for c in codes)
            base[node] = at
        number = np.concatenate([[max(taken) + 1], base[parent] + code])
        self.root = int(number[0])
        self.base, self.parent, self.ids = np.full((3, self.root + len(known) + 1), -1, dtype=np.int32)
        self.base[number], self.ids[number] = base, ids
        self.parent[number[1:]] = number[parent]


class Lattice:
    """All segmentations of a list of words, ready for sampling.

    Places with equally many characters left in their word stand together,
    those with most first, and within them the longer words first.  So "one
    character on" is a shift for all of them, and each step works on whole blocks.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        self.pieces = pieces
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Words that are at least so long, and where their places with so many characters left begin.
        self.count = len(words) - np.cumsum(np.bincount(self.lengths, minlength=1))[:-1]
        self.first = len(chars) - np.concatenate([[0], np.cumsum(self.count)])
        self.rank = np.empty_like(self.lengths)
        self.rank[np.argsort(-self.lengths, kind="stable")] = np.arange(len(words))
        left = np.repeat(np.cumsum(self.lengths), self.lengths) - np.arange(len(chars))
        place = self.first[left] + np.repeat(self.rank, self.lengths)

        codes = pieces.code[chars]
        found, active, node = [], np.arange(len(chars)), np.full(len(chars), pieces.root, dtype=np.int32)
        depth = 0
        while len(active):
            child = pieces.base[node] + codes[active + depth]
            there = np.flatnonzero(pieces.parent[child] == node)
            active, node = active[there], child[there]
            depth += 1
            ids = pieces.ids[node]
            done = np.flatnonzero(ids >= 0)
            found.append((place[active[done]], ids[done]))
            on = np.flatnonzero((pieces.base[node] >= 0) & (left[active] > depth))
            active, node = active[on], node[on]
        by_length = np.full((max(depth, 1), len(chars)), -1, dtype=np.int32)
        for length, (at, ids) in enumerate(found):
            by_length[length, at] = ids
        self.ids = by_length.T
        # A character that is no piece is spelled in bytes: it weighs as the last piece
        # and is marked by -2 minus the character.
        spelled = np.flatnonzero(by_length[0, place] < 0)
        by_length[0, place[spelled]] = len(pieces.weight) - 1
        self._weigh()
        by_length[0, place[spelled]] = -2 - chars[spelled]

    def _weigh(self) -> None:
        """Find the chance of a piece up to each length, and the weight of each word."""
        # Weights of all ways to the word's end from the next places, the nearest first.
        by_length = self.ids.T
        self.upto = np.empty(by_length.shape, dtype=np.float32)
        after = np.zeros((len(by_length), len(self.lengths)))
        after[:1] = 1
        scale, self.total = np.zeros(len(self.lengths)), np.zeros(len(self.lengths))
        for left, (n, longer) in enumerate(pairwise([*self.count.tolist(), 0]), 1):
            here = slice(self.first[left], self.first[left] + n)
            block = self.pieces.share[by_length[:left, here]] * after[:left, :n]
            for i in range(1, len(block)):
                block[i] += block[i - 1]
            total = block[-1]
            self.upto[:left, here] = block / total
            self.total[longer:n] = np.log(total[longer:]) + scale[longer:n]
            after[1:, :longer] = after[:-1, :longer]
            after[0, :longer] = total[:longer]
            if left % 128 == 0:
                # Long words would leave the range of floating-point numbers.
                scale[:longer] += np.log(total[:longer])
                after[:, :longer] /= total[:longer]

    def draw(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A segmentation of each word: its log-probability, and the pieces of
        all words with the offsets of each word's."""
        rank, left, on = self.rank[word], self.lengths[word], np.arange(len(word))
        total = self.total[rank]
        size, upto, ids = self.upto.shape[1], self.upto.ravel(), self.ids.T.ravel()
        steps, n_pieces = [], np.zeros(len(word), dtype=np.int64)
        while len(on):
            u = _uniform(len(steps), before=state)
            cell = self.first[left] + rank
            longer = np.flatnonzero(upto[cell] < u)
            left -= 1
            while len(longer):
                cell[longer] += size
                left[longer] -= 1
                longer = longer[upto[cell[longer]] < u[longer]]
            steps.append((on, ids[cell]))
            n_pieces[on] = len(steps)
            more = np.flatnonzero(left)
            on, rank, left, state = on[more], rank[more], left[more], state[more]
        offsets = np.concatenate([[0], np.cumsum(n_pieces)])
        drawn = np.empty(offsets[-1], dtype=np.int32)
        for step, (on, found) in enumerate(steps):
            drawn[offsets[on] + step] = found
        score = np.add.reduceat(self.pieces.weight[np.maximum(drawn, -1)], offsets[:-1]) - total if len(word) else total
        return score, *self._spelled(drawn, offsets)

    def _spelled(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and offsets with byte-spelled characters written out."""
        marked = np.flatnonzero(ids < 0)
        if not len(marked):
            return ids, offsets
        chars = -2 - ids[marked]
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[marked] += (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
        out = np.repeat(ids, sizes)
        out[out < 0] = self.pieces.byte_ids[np.frombuffer("".join(map(chr, chars)).encode(), dtype=np.uint8)]
        return out, np.concatenate([[0], np.cumsum(sizes)])[offsets]


def _rest(taken: np.ndarray) -> np.ndarray:
    """Log of what is left of each word's segmentations, minus infinity for nothing."""
    return np.log(1 - taken, where=taken < 1 - RAREST, out=np.full(len(taken), -np.inf))


def _branch(location: np.ndarray, limit: float, noise: np.ndarray) -> np.ndarray:
    """Gumbel numbers around ``location`` that stay below ``limit``, from exponential ``noise``."""
    with np.errstate(over="ignore"):
        return location - np.log(np.exp(location - limit) + noise)


def sample_texts(pieces: Pieces, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[tuple]:
    """(text's index, sample, log-probability, log of the inclusion probability, ids).

    A text with fewer than ``k`` segmentations has as many rows as it has
    segmentations; an empty text has one, without pieces."""
    known: dict[str, int] = defaultdict(count().__next__)
    split = [_UNITS.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    word = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, lengths.sum())
    lattice = Lattice(pieces, list(known))
    place = np.arange(len(word)) - np.repeat(starts, lengths)
    state = _state(np.repeat(seeds, lengths), place)

    turns = []
    for turn in range(k):
        score, ids, offsets = lattice.draw(word, _state(turn, before=state))
        taken = np.exp(score)
        turns.append((score, taken, _rest(taken), -np.log(_uniform(1 << 41, turn, before=state)), ids, offsets))
    tops = -np.log(-np.log(_uniform(seeds, 1 << 40)))

    for text, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
        # A path has its words' scores and parts: (first word, end, turn or pieces of one redrawn word).
        paths, frontier = [], []
        opened = (float(tops[text]), None, 0, frozenset(), 0.0)
        while opened is not None and len(paths) < k:
            value, parent, at, barred, gone = opened
            turn = len(paths)
            score, taken, rest, noise, ids, offsets = turns[turn]
            score, rest, redrawn, parts = score[a:b], rest[a + at : b], None, []
            if parent is not None:
                score = np.concatenate([paths[parent][1][:at], score[at:]])
                parts = [(i, min(j, at), source) for i, j, source in paths[parent][2] if i < at]
                redrawn = ids[offsets[a + at] : offsets[a + at + 1]]
                many, attempt = 16, k + turn
                while redrawn.tobytes() in barred:
                    seed = seeds[text : text + 1] + np.arange(many, dtype=np.uint64)
                    s, tried, ends_at = lattice.draw(np.full(many, word[a + at]), _state(seed, at, attempt))
                    for i, (first, last) in enumerate(zip(ends_at[:-1], ends_at[1:])):
                        redrawn = tried[first:last]
                        if redrawn.tobytes() not in barred:
                            score[at] = s[i]
                            break
                    many, attempt = min(4 * many, 1 << 16), attempt + k
                parts.append((at, at + 1, redrawn))
                rest = rest.copy()
                rest[:1] = _rest(np.exp(score[at : at + 1]) + gone)
            parts.append((at + (parent is not None), b - a, turn))
            paths.append((value, score, parts))
            if b > a:
                # What is left at each word once the chosen segmentation is barred.
                bound = _branch((np.cumsum(score) - score)[at:] + rest, value, noise[a + at : b])
                for i in np.argpartition(-bound, min(k, len(bound) - 1))[: k + 1].tolist():
                    if bound[i] > -np.inf:
                        here = a + at + i
                        if i == 0 and parent is not None:
                            ban, lost = barred | {redrawn.tobytes()}, float(np.exp(score[at])) + gone
                        else:
                            ban, lost = frozenset([ids[offsets[here] : offsets[here + 1]].tobytes()]), float(taken[here])
                        frontier.append((float(bound[i]), turn, at + i, ban, lost))
            frontier.sort(key=lambda f: f[0])
            opened = frontier.pop() if frontier else None
        limit = opened[0] if opened is not None else -np.inf
        for number, (_, score, parts) in enumerate(paths):
            chosen = []
            for i, j, source in parts:
                if isinstance(source, int):
                    *_, ids, offsets = turns[source]
                    source = ids[offsets[a + i] : offsets[a + j]]
                chosen.append(source)
            total = float(score.sum())
            odds = np.exp(min(total - limit, 50.0))
            inclusion = total - limit if odds < 1e-9 else float(np.log(-np.expm1(-odds)))
            yield text, number, total, inclusion, np.concatenate(chosen)


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


@lru_cache(maxsize=2)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def decode_pieces(model: bytes, ids: np.ndarray) -> str:
    """The text that the pieces spell."""
    return _processor(model).decode(ids.tolist())


def sample_segmentations(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SAMPLES, model: str | None = None
) -> DataFrame:
    """``k`` distinct sampled segmentations of every text.

    Columns: ``id``, ``sample``, ``log_probability``, ``log_inclusion`` (log of
    the chance to be among the ``k``), ``ids`` (little-endian 32-bit),
    ``text_hash`` (Spark's ``xxhash64`` of the text) and ``restored`` (whether
    decoding the ids gives back the text; done here, where few texts are held at
    a time).  A null text is empty.  Rows with equal ids draw the same numbers.
    """
    definition = model_bytes(model)
    source = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col).alias("seed"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def sampled(part: pa.RecordBatch) -> pa.RecordBatch:
        seeds, texts = part.column("seed").to_numpy().view(np.uint64), part.column("text").to_pylist()
        rows = list(sample_texts(_pieces(definition), texts, seeds, k))
        text, number, total, inclusion, ids = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [
                part.column("id").take(pa.array(text)),
                pa.array(number, pa.int32()),
                pa.array(total, pa.float64()),
                pa.array(inclusion, pa.float64()),
                pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                part.column("text_hash").take(pa.array(text)),
                pa.array([decode_pieces(definition, i) == texts[t] for t, i in zip(text, ids)], pa.bool_()),
            ],
            names=["id", "sample", "log_probability", "log_inclusion", "ids", "text_hash", "restored"],
        )

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = np.cumsum(pa.compute.utf8_length(part.column("text")).to_numpy())
            start = 0
            while start < len(part):
                done = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + _SLICE_CHARS, "right")))
                yield sampled(part.slice(start, end - start))
                start = end

    return source.mapInArrow(
        batches,
        f"id {id_type}, sample int, log_probability double, log_inclusion double, ids binary, text_hash long, restored boolean",
    )


def decoder(model: str | None = None):
    """A column function from ``ids`` back to the text."""
    definition = model_bytes(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([decode_pieces(definition, np.frombuffer(i.as_py(), "<u4")) for i in ids], pa.string())

    return decode


def segmentation_job(spark: SparkSession, root: str) -> DataFrame:
    """Two sampled segmentations of every document with their scores, and
    whether decoding them gives back the text."""
    return sample_segmentations(documents(spark, root)).select(
        F.col("id").alias("doc_id"),
        "sample",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        "log_probability",
        "log_inclusion",
        "ids",
        "restored",
    )
