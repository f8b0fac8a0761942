"""Document grades by ordinal regression on rated documents.

Raters' judgements make three grades: 0 toxic, 1 poor, 2 good.  A cumulative
link model has one weight per hashed text feature, shared by all grades, and
two ordered thresholds: P(grade > k) = sigmoid(score - threshold k).  It gives
every document an expected grade and the probability of each upper tail.

Features are the distinct words, the distinct runs of symbols, and how much of
the text is capitals, symbols and new words.  Only features whose weight
survives an absolute-value penalty are kept, with their full 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.shingles import mix, shingle_sets
from fleetlens.llm.storage import documents

MAX_RATED = 8000
MIN_DOCUMENTS = 5
GRADES = 3

_bytes = np.arange(256)
_LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in _bytes])
_SPACE = np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
_CAPITAL = (_bytes >= ord("A")) & (_bytes <= ord("Z"))


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed features of each text; a null or empty text has only its shares."""
    texts = texts.fill_null("")
    words = shingle_sets(texts, 1, ~_LETTER)
    symbols = shingle_sets(texts, 1, _LETTER | _SPACE)
    for text, word, symbol in zip(texts, words, symbols):
        data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
        size = max(len(data), 1)
        shares = (_CAPITAL[data].sum() / size, (~_LETTER & ~_SPACE)[data].sum() / size, min(1, 8 * len(word) / size))
        shares = np.array([100 * i + int(10 * share) for i, share in enumerate(shares)], dtype=np.uint64)
        yield np.concatenate([word, symbol ^ np.uint64(1), mix(shares + np.uint64(1 << 20))])


@dataclass
class GradeModel:
    """``features`` (sorted hashes) with their ``weights``, and the ordered ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > 0), P(grade > 1), ... per text."""
        scores = np.zeros(len(texts))
        for i, found in enumerate(text_features(texts)):
            if len(self.features):
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                scores[i] = self.weights[at][self.features[at] == found].sum()
        return 1 / (1 + np.exp(self.thresholds - scores[:, None]))


def fit_grades(
    rows: list[np.ndarray], grades: np.ndarray, penalty: float | None = None, rounds: int = 150, rate: float = 0.3
) -> GradeModel:
    """Maximum likelihood with an absolute-value penalty, by adaptive gradient steps.

    The default penalty grows with the number of rated documents, from 1 to 3,
    so that rare features can still be learnt from few.  Without ratings every
    document gets the highest grade."""
    if not len(rows):
        return GradeModel(np.empty(0, np.uint64), np.empty(0), np.full(GRADES - 1, -np.inf))
    if penalty is None:
        penalty = min(3.0, 1 + len(rows) / 4000)
    hashes, column = np.unique(np.concatenate([np.empty(0, np.uint64), *rows]), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    common = np.bincount(column, minlength=len(hashes)) >= MIN_DOCUMENTS
    number = np.cumsum(common) - 1
    column, row, hashes = number[column[common[column]]], row[common[column]], hashes[common]
    weights, power = np.zeros(len(hashes)), np.full(len(hashes), 1e-8)
    share = np.array([np.mean(grades <= k) for k in range(GRADES - 1)]).clip(0.01, 0.99)
    limits, limit_power = np.maximum.accumulate(np.log(share / (1 - share))), np.full(GRADES - 1, 1e-8)
    for _ in range(rounds):
        scores = np.bincount(row, weights[column], minlength=len(rows))
        below, above = np.concatenate([[-40.0], limits])[grades], np.concatenate([limits, [40.0]])[grades]
        upper, lower = 1 / (1 + np.exp(scores - above)), 1 / (1 + np.exp(scores - below))
        mass = np.maximum(upper - lower, 1e-9)
        by_score = upper * (1 - upper) / mass - lower * (1 - lower) / mass
        gradient = np.bincount(column, by_score[row], minlength=len(hashes))
        power += gradient**2
        step = rate / np.sqrt(power)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        by_limit = np.array(
            [
                np.sum((lower * (1 - lower) / mass)[grades == k + 1]) - np.sum((upper * (1 - upper) / mass)[grades == k])
                for k in range(GRADES - 1)
            ]
        )
        limit_power += by_limit**2
        limits = np.maximum.accumulate(limits - rate * by_limit / np.sqrt(limit_power) + np.arange(GRADES - 1) * 1e-6)
    used = weights != 0
    return GradeModel(hashes[used], weights[used], limits)


def rated_features(docs: DataFrame, labels: DataFrame, max_rated: int = MAX_RATED) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most ``max_rated`` rated documents, chosen by a hash of the id."""
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    rated = labels.select("doc_id", grade.cast("int").alias("grade")).dropna().dropDuplicates(["doc_id"])
    # At most max_rated ids and numbers, whatever the size of the tables.
    chosen = F.broadcast(rated.orderBy(F.xxhash64("doc_id")).limit(max_rated))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [f.view(np.int64) for f in text_features(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.array(found, pa.list_(pa.int64()))], names=["grade", "features"]
            )

    table = (
        docs.select("doc_id", "text").join(chosen, "doc_id").select("grade", "text")
        .mapInArrow(batches, "grade int, features array<bigint>").toArrow()
    )
    rows = [np.asarray(f.values).view(np.uint64) for f in table["features"]]
    return rows, table["grade"].to_numpy()


def grade_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``expected_grade`` (0 to 2), ``p_not_toxic``, ``p_good`` and
    ``kept``: whether the document is more likely good than not."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            tails = model.tails(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(x) for x in (tails.sum(axis=1), *tails.T, tails[:, -1] >= 0.5))],
                names=["id", "expected_grade", "p_not_toxic", "p_good", "kept"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        batches, f"id {id_type}, expected_grade double, p_not_toxic double, p_good double, kept boolean"
    )


def rated_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and selection of every document, learnt from ``labels``."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = fit_grades(*rated_features(docs, labels))
    return grade_documents(docs, model).withColumnRenamed("id", "doc_id")
