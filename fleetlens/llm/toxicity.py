"""Toxicity: subword vectors averaged into a linear softmax.

Every character n-gram of a word has a vector.  A bag of words is the average of
the vectors of its n-grams, and a linear softmax over this tells clean from toxic.
The bag that judges a document holds its few worst words, so that insults count as
much in a long text as in a short one, and several count for more than one.  Vectors and softmax are
trained jointly.  A misspelt word shares most n-grams with the word it comes from
and so is recognised without having been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import documents

MAX_LABELLED = 5000
MAX_CHARACTERS = 8000
WORST_WORDS = 6
GRAM_SIZES = (3, 4, 5, 6)
#: Fewer n-grams are averaged as if neutral ones filled them up to this number.
LEAST_GRAMS = 80
BITS = 18
DIMENSIONS = 8
#: Slows the first steps of each vector, so that n-grams seen once or twice count for little.
DAMPING = 1e-2
_PART = 1 << 20

_WORD = np.array([chr(c).isalnum() for c in range(1 << 16)])


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about a million characters, cut at a space where there is one."""
    at = 0
    while at < len(text):
        end = at + _PART
        if end < len(text):
            end = max(text.rfind(" ", at, end), text.rfind("\n", at, end)) + 1 or end
        yield text[at:end]
        at = end


def subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the words of ``text``, and the number of its word.

    Words are runs of letters and digits, lower-cased, with a mark at each end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _WORD[np.minimum(codes, len(_WORD) - 1)] | (codes >= len(_WORD))
    codes = np.where(letter, codes, np.uint32(1))
    word = np.cumsum(letter[1:] & ~letter[:-1]) - 1
    buckets, words = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    inside, value = np.ones(len(codes), dtype=bool), codes
    for size in range(2, min(max(GRAM_SIZES), len(codes)) + 1):
        last = len(codes) - size + 1
        value = value[:last] * np.uint32(0x01000193) + codes[size - 1 :]
        if size > 2:
            inside = inside[:last] & letter[size - 2 : size - 2 + last]
        if size in GRAM_SIZES:
            at = np.flatnonzero(inside[:last])
            mixed = (value[at] ^ (value[at] >> np.uint32(15))) * np.uint32(0x9E3779B1)
            buckets.append((mixed >> np.uint32(32 - BITS)).astype(np.int32))
            words.append(word[at])
    return np.concatenate(buckets), np.concatenate(words)


def _worst(sums: np.ndarray) -> np.ndarray:
    """Places of the highest sums; equal words have equal sums and count once."""
    return np.unique(sums, return_index=True)[1][-WORST_WORDS:]


@dataclass
class ToxicityModel:
    """``vectors`` of the n-gram buckets, and ``weights`` and ``bias`` of the softmax over (clean, toxic)."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of the toxic class for the worst words of each text.

        A text without words has no vectors to average and gets that of the bias alone."""
        # The average is linear, so each n-gram needs only its share of the toxic-to-clean margin.
        share = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        margins = np.zeros(len(texts))
        for i, text in enumerate(texts):
            sums, sizes = [np.empty(0)], [np.empty(0)]
            for part in _parts(text or ""):
                buckets, words = subwords(part)
                sums.append(np.bincount(words, share[buckets]))
                sizes.append(np.bincount(words))
            worst = _worst(np.concatenate(sums))
            margins[i] = np.concatenate(sums)[worst].sum() / max(np.concatenate(sizes)[worst].sum(), LEAST_GRAMS)
        return 1 / (1 + np.exp(-np.clip(margins + self.bias[1] - self.bias[0], -50, 50)))


def fit_toxicity(texts: list[str], toxic: np.ndarray, epochs: int = 6, rate: float = 1.5, seed: int = 11) -> ToxicityModel:
    """Vectors and softmax from labelled texts, by adaptive gradient steps on one text at a time.

    The first round learns from all words of a text, the others from its
    worst ones.  Without texts the model scores everything 0.5."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.1, 0.1, (1 << BITS, DIMENSIONS))
    weights, bias = random.uniform(-0.1, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    if len(texts):
        bias = np.log(np.clip([1 - toxic.mean(), toxic.mean()], 0.01, 1))
    vector_power, weight_power, bias_power = np.full(1 << BITS, DAMPING), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1.0)
    grams = []
    for text in texts:
        buckets, words = subwords(text)
        order = np.argsort(words, kind="stable")
        grams.append((buckets[order], np.searchsorted(words[order], np.arange(words.max(initial=-1) + 2))))
    for epoch in range(epochs):
        for i in random.permutation(len(texts)):
            buckets, bounds = grams[i]
            if not len(buckets):
                continue
            if epoch:
                share = vectors[buckets] @ (weights[:, 1] - weights[:, 0])
                worst = _worst(np.add.reduceat(share, bounds[:-1]))
                buckets = np.concatenate([buckets[bounds[k] : bounds[k + 1]] for k in worst])
            used, times = np.unique(buckets, return_counts=True)
            part = times / max(len(buckets), LEAST_GRAMS)
            mean = part @ vectors[used]
            logits = mean @ weights + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[int(toxic[i])] -= 1
            back = weights @ wrong
            vector_power[used] += part**2 * (back @ back)
            vectors[used] -= rate * (part / np.sqrt(vector_power[used]))[:, None] * back
            step = np.outer(mean, wrong)
            weight_power += step**2
            weights -= 0.1 * rate * step / np.sqrt(weight_power)
            bias_power += wrong**2
            bias -= 0.1 * rate * wrong / np.sqrt(bias_power)
    return ToxicityModel(vectors.astype(np.float32), weights, bias)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_characters: int = MAX_CHARACTERS
) -> tuple[list[str], np.ndarray]:
    """Texts and toxic marks of at most ``max_labelled`` labelled documents, chosen by a hash of the id.

    Learning uses only texts of up to ``max_characters``; scoring takes all."""
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    # At most max_labelled ids and marks, whatever the size of the tables.
    chosen = F.broadcast(marked.orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    texts = docs.select("doc_id", "text").filter(F.length("text") <= max_characters).join(chosen, "doc_id")
    table = texts.select("text", "toxic").toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])
    return table["text"].to_pylist(), table["toxic"].to_numpy()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``id``, ``score`` (0 to 1, higher means toxic is likelier) and ``predicted``
    (1 from ``threshold`` on) of every document.  Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = shared.value.scores(part.column("text").to_pylist())
            predicted = (scores >= threshold).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(scores), pa.array(predicted)], names=["id", "score", "predicted"]
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(batches, f"id {id_type}, score double, predicted int")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from ``labels`` outside the held-out quarter of the documents."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(*labelled_texts(docs, labels.filter(~held_out)))
    scored = score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
