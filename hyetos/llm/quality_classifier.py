"""Document quality from text statistics, by regularised quadratic discriminant analysis.

Each document becomes a short vector of statistics of its whole text (shares of
character classes, line and word shape, repetition), transformed to be roughly
normal. Each class gets a mean and a covariance, shrunk towards the pooled
covariance and its diagonal. A document's score is the posterior probability of
the good class: the difference of the two log densities, whose Mahalanobis
distances come from Cholesky factors computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.llm.token_ids import text_slices
from hyetos.sources.tables import ship_package

# Byte classes whose shares of a text are features; all other bytes are class 0.
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\t\n\x0b\x0c\r", b".,;:'\"-()", b"!?", b"#$%&*+<=>@[\\]^_`{|}~/")
FEATURES = (
    "upper", "lower", "digit", "space", "breaks", "punctuation", "marks", "symbols",
    "mean_word", "repeated_lines", "line_length", "size", "packed",
)


def class_table() -> np.ndarray:
    """A row per byte value with a 1 in the column of its class."""
    table = np.zeros((256, len(BYTE_CLASSES) + 1))
    for i, members in enumerate(BYTE_CLASSES):
        table[list(members), i + 1] = 1
    table[table.sum(axis=1) == 0, 0] = 1
    return table


def text_features(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """A row of FEATURES for each text (null: as an empty text), over its whole length."""
    texts = pc.fill_null(texts, "")
    n = len(texts)
    sizes = np.asarray(pc.binary_length(texts)).astype(np.int64)
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), texts), "")[0].as_buffer() if n else b"", np.uint8)
    ends = np.cumsum(sizes).tolist()
    each = [data[a:b] for a, b in zip([0, *ends], ends)]
    # Counted text by text: numbers made for all bytes at once would take many times the room of the texts.
    counts = np.array([np.bincount(text, minlength=256) for text in each]).reshape(n, 256) @ table
    compressor = zstandard.ZstdCompressor(level=1)
    packed = np.array([len(compressor.compress(text)) for text in each])
    lines = pc.split_pattern(texts, "\n")
    per_text = np.asarray(pc.list_value_length(lines)).astype(np.int64)
    codes = np.asarray(lines.flatten().dictionary_encode().indices).astype(np.int64)
    pairs = np.unique(np.repeat(np.arange(n, dtype=np.int64), per_text) * (codes.max(initial=0) + 1) + codes)
    distinct = np.bincount(pairs // (codes.max(initial=0) + 1), minlength=n)
    total = np.maximum(sizes, 1)
    share = counts[:, 1:] / total[:, None]
    share = np.log(share + 0.002)  # small shares differ by factors, not by amounts
    words = counts[:, 4] + counts[:, 5] + 1
    return np.column_stack([
        share,
        np.log((total - counts[:, 4] - counts[:, 5] + 1) / words),
        np.log((per_text - distinct) / (per_text + 5.0) + 0.05),
        np.log(total / per_text),
        np.log(total + 10.0),
        np.log((packed + 50.0) / (total + 50.0)),
    ])


def add_features(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``features``; every input column stays."""
    ship_package(spark)
    table = class_table()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = text_features(batch["text"], table)
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES), values.ravel())
            yield pa.record_batch([batch["doc_id"], lists], names=["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): mean, lower Cholesky factor of the covariance, and log prior less half its log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(offset - 0.5 * (z * z).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_model(labelled: DataFrame, towards_pooled: float = 0.3, towards_diagonal: float = 0.1, floor: float = 1e-2) -> QualityModel:
    """Fit on all rows of ``labelled`` (features, quality 0 or 1).

    Only sums, squares and products of the features leave the executors. A class
    without rows takes the pooled moments and the smallest prior, so that scores
    stay defined. Without any rows, both classes are alike and every score is 0.5.
    """
    d = len(FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            x = np.asarray(batch["features"].flatten()).reshape(-1, d)
            x = np.column_stack([np.ones(len(x)), x])
            y = np.asarray(batch["quality"])
            for k in (0, 1):
                total[k] += x[y == k].T @ x[y == k]
        yield pa.record_batch([pa.array([0, 1], pa.int32()), pa.array([t.ravel().tolist() for t in total])], names=["quality", "sums"])

    parts = labelled.select("features", F.col("quality").cast("int").alias("quality")).mapInArrow(moments, "quality int, sums array<double>")
    cells = parts.select("quality", F.posexplode("sums").alias("cell", "value")).groupBy("quality", "cell").agg(F.sum("value").alias("value"))
    sums = np.zeros((2, (d + 1) ** 2))
    for r in cells.collect():  # 2 x 14 x 14 numbers
        sums[r.quality, r.cell] = r.value
    sums = sums.reshape(2, d + 1, d + 1)
    everything = sums.sum(axis=0)
    if not everything[0, 0]:
        return QualityModel(np.zeros((2, d)), np.array([np.eye(d)] * 2), np.zeros(2))

    def mean_and_spread(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = s[0, 1:] / s[0, 0]
        return mean, s[1:, 1:] / s[0, 0] - np.outer(mean, mean)

    classes = [mean_and_spread(s if s[0, 0] else everything) for s in sums]
    weights = np.maximum(sums[:, 0, 0], 0.5) / np.maximum(sums[:, 0, 0], 0.5).sum()
    pooled = sum(w * c for w, (_, c) in zip(weights, classes))
    factors, offsets = [], []
    for weight, (_, spread) in zip(weights, classes):
        shrunk = (1 - towards_pooled) * spread + towards_pooled * pooled
        shrunk = (1 - towards_diagonal) * shrunk + towards_diagonal * np.diag(np.diag(shrunk)) + floor * np.eye(d)
        factors.append(np.linalg.cholesky(shrunk))
        offsets.append(np.log(weight) - np.log(np.diag(factors[-1])).sum())
    return QualityModel(np.array([m for m, _ in classes]), np.array(factors), np.array(offsets))


def add_scores(features: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``features``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch["features"].flatten()).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch["doc_id"], pa.array(model.score(x))], names=["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(score, "doc_id long, score double")


def keep_good(spark: SparkSession, docs: DataFrame, model: QualityModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose own text scores ``least_score`` or more, whatever their ids."""
    ship_package(spark)
    table = class_table()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(model.score(text_features(batch["text"], table)) >= least_score))

    return docs.mapInArrow(select, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of all ids that training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """One quality label (0 or 1) per document outside the held-out third.

    Rows without a usable label are ignored; a document labelled both ways is bad.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    return usable.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
