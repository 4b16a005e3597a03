"""Toxic documents, by a bag of subwords under a linear softmax.

A word counts as itself and as its runs of three to six characters, its ends
marked, so a misspelt word shares most of its parts with the right one. Each part
has an embedding, found by a hash of its characters. The mean of a document's
embeddings goes through a linear layer with a softmax over two classes.
Embeddings and layer are trained together, in numpy, on a sample of bounded size.

Mean and layer are both linear. A part therefore adds a fixed amount to a
document's log odds, and a distinct word is scored once per slice of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.llm.near_dedup import mix
from hyetos.llm.token_ids import text_slices
from hyetos.llm.words import numbered_words
from hyetos.sources.tables import ship_package

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 16


def word_parts(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the parts of all words in a row, and where each word's begin (and the last ends)."""
    marked = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    sizes = np.asarray(pc.utf8_length(marked)).astype(np.int64)
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(sizes)
    word_of = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[word_of] - np.arange(len(letters))  # characters from here to the word's end
    rolled = mix(letters + np.uint64(1))
    owners, hashes = [], []
    for size in range(2, max(SIZES) + 1):
        moved = np.roll(letters, 1 - size)
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + moved)
        if size in SIZES:
            fits = left >= size
            owners.append(word_of[fits])
            hashes.append(rolled[fits])
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    if len(sizes):
        whole = np.add.reduceat(mix(letters) * powers[np.arange(len(letters)) - np.repeat(ends - sizes, sizes)], ends - sizes)
        owners.append(np.arange(len(sizes)))
        hashes.append(mix(whole ^ np.uint64(0x5DEECE66D)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(hashes)[order] % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.searchsorted(owner[order], np.arange(len(sizes) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """What a part in each bucket adds to the log odds of the toxic class, and from where they start.

    A text without words gets ``unknown``: the log odds of any document.
    """

    weights: np.ndarray
    bias: float
    unknown: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text (null: as an empty one) is toxic."""
        text, word, distinct = numbered_words(pc.utf8_lower(texts))
        total, parts = np.zeros(len(texts)), np.zeros(len(texts))
        if len(text):
            buckets, starts = word_parts(distinct)
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
            total = np.bincount(text, (sums[starts[1:]] - sums[starts[:-1]])[word], len(texts))
            parts = np.bincount(text, np.diff(starts)[word], len(texts))
        odds = np.where(parts > 0, self.bias + total / np.maximum(parts, 1), self.unknown)
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def part_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and share of the text's parts, for every bucket that a text has parts in."""
    text, word, distinct = numbered_words(pc.utf8_lower(texts))
    buckets, starts = word_parts(distinct)
    sizes = np.diff(starts)
    repeats = sizes[word]
    first = np.cumsum(repeats) - repeats
    place = np.repeat(starts[:-1][word] - first, repeats) + np.arange(repeats.sum())
    pairs, times = np.unique(np.repeat(text, repeats) * BUCKETS + buckets[place], return_counts=True)
    text = pairs // BUCKETS
    return text, pairs % BUCKETS, times / np.bincount(text, times, len(texts))[text]


def telling_parts(slices: list[pa.Array], toxic: np.ndarray, least: int, most: int) -> np.ndarray:
    """The ``most`` buckets whose presence parts toxic from other texts best (chi-squared), of those in ``least`` texts or more."""
    present, start = np.zeros((2, BUCKETS)), 0
    for texts in slices:
        text, bucket, _ = part_counts(texts)
        for k in (0, 1):
            present[k] += np.bincount(bucket[toxic[start + text] == k], minlength=BUCKETS)
        start += len(texts)
    found, share = present.sum(axis=0), toxic.mean()
    spread = np.sqrt(np.maximum(found * share * (1 - share) * (1 - found / len(toxic)), 1e-9))
    distance = np.where(found >= least, np.abs(present[1] - found * share) / (spread + 0.5), 0)
    best = np.argsort(-distance, kind="stable")[:most]
    return np.sort(best[distance[best] > 0])


def fit_texts(texts: pa.Array, toxic: np.ndarray, steps: int = 200, rate: float = 0.05, decay: float = 1e-6, least: int = 3, most: int = 500) -> ToxicityModel:
    """Train embeddings and softmax layer together, with Adam over all ``texts`` at each step.

    Only the parts that ``telling_parts`` selects get an embedding; the others count
    in the mean as zeros. Without texts, the model gives every document 0.5.
    """
    weights = np.zeros(BUCKETS, np.float32)
    if not len(texts):
        return ToxicityModel(weights, 0.0, 0.0)
    slices = [texts.slice(i, 200) for i in range(0, len(texts), 200)]
    used = telling_parts(slices, toxic, least, most)
    number = np.full(BUCKETS, -1)
    number[used] = np.arange(len(used))
    cells = []
    for i, part in enumerate(slices):
        text, bucket, share = part_counts(part)
        known = number[bucket] >= 0
        cells.append((text[known] + 200 * i, number[bucket[known]], share[known]))
    text, part, share = (np.concatenate(c) for c in zip(*cells))

    rng = np.random.default_rng(5)
    target = np.column_stack([1 - toxic, toxic]).astype(float)
    prior = (target.sum(axis=0) + 0.5) / (len(texts) + 1)
    values = [rng.normal(0, 0.1, (len(used), DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.log(prior)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        embedding, layer, bias = values
        # The layer comes before the mean: both are linear, and two columns are summed faster than all dimensions.
        by_part = embedding @ layer
        odds = bias + np.column_stack([np.bincount(text, share * by_part[part, k], len(texts)) for k in (0, 1)])
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(texts)
        back = np.column_stack([np.bincount(part, share * error[text, k], len(used)) for k in (0, 1)])
        slopes = [back @ layer.T + decay * embedding, embedding.T @ back + decay * layer, error.sum(axis=0)]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.999 * squares[k] + 0.001 * slope**2
            values[k] = values[k] - rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    embedding, layer, bias = values
    weights[used] = embedding @ (layer[:, 1] - layer[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]), float(np.log(prior[1] / prior[0])))


def fit_model(docs: DataFrame, labels: DataFrame, most: int = 4000, longest: int = 20_000) -> ToxicityModel:
    """Fit on the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) names.

    Training sees ``most`` labels at most, drawn by a hash of their ids, and no text
    longer than ``longest`` characters. This bounds the driver's memory; documents of
    any length are scored whole.
    """
    sample = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(most).select("text", "toxic").toArrow()
    return fit_texts(rows["text"].combine_chunks(), np.asarray(rows["toxic"]).astype(np.int64))


def add_scores(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, over its whole text (null: as an empty one)."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # a number per bucket, 1 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2_000_000):
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.score(batch["text"]))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of all ids that training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """One label (0 or 1) per document outside the held-out quarter; a document labelled both ways is toxic."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    return usable.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
