"""Words that differ by one letter, and the usual form of each rare one.

Each word is a point: how often each letter occurs in it. One inserted or deleted
letter moves the point by 1 in L1 distance, a replaced one by 2 at most. Words of
one length are therefore searched among those of the same length within distance 2
and among those one letter longer within distance 1, in k-d trees that skip every
box further away. The letters' order then decides.

The upper part of each tree is grown on the driver, from a sample of bounded size,
and deals the words over tasks: a word is stored in one leaf and searched in each
leaf that lies near enough. The sample only affects how even the leaves are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.llm.token_ids import text_slices
from hyetos.llm.words import numbered_words
from hyetos.sources.tables import ship_package, stored

COUNTERS = 32  # letters whose code points agree in the last five bits share a counter
LEAF_WORDS = 20_000
SAMPLE = 100_000


def word_counts(docs: DataFrame, noise: int = 97) -> DataFrame:
    """``word`` and its number of occurrences ``n``, over all texts of ``docs`` (doc_id, text).

    One in ``noise`` pairs of document and word, chosen by a hash, loses a letter: made-up
    misspellings in a known place, so that the grouping can be judged.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            text, word, distinct = numbered_words(batch["text"], latin=True)
            pairs, times = np.unique(text * max(len(distinct), 1) + word, return_counts=True)
            text, word = pairs // max(len(distinct), 1), pairs % max(len(distinct), 1)
            coded = [w.encode() for w in distinct.to_pylist()]
            salts = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch["doc_id"].to_pylist()]
            hashes = np.fromiter((zlib.crc32(coded[w], salts[t]) for t, w in zip(text.tolist(), word.tolist())), np.int64, len(text))
            hit = hashes % noise == 0
            total = np.bincount(word[~hit], times[~hit], len(distinct)).astype(np.int64)
            changed, extra = [], times[hit].tolist()
            for w, h in zip(word[hit].tolist(), hashes[hit].tolist()):
                letters = coded[w].decode()
                changed.append(letters[: h % len(letters)] + letters[h % len(letters) + 1 :])
            seen = np.flatnonzero(total)
            words = pa.concat_arrays([distinct.take(pa.array(seen)), pa.array(changed, pa.string())])
            yield pa.record_batch([words, pa.array([*total[seen].tolist(), *extra], pa.int64())], names=["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_codes(words: pa.Array, size: int) -> np.ndarray:
    """A row of ``size`` code points per word; all words have that length."""
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, size)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How many letters of each row fall in each counter."""
    rows = np.arange(len(codes))[:, None] * COUNTERS + codes % COUNTERS
    return np.bincount(rows.ravel(), minlength=len(codes) * COUNTERS).reshape(-1, COUNTERS).astype(np.int32)


@dataclass
class Box:
    """A node of a k-d tree: the box of its points, and two halves or the numbers of the points."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Box, Box] | None
    members: np.ndarray
    number: int = 0

    def near(self, points: np.ndarray, chosen: np.ndarray, radius: int) -> Iterator[tuple[Box, np.ndarray]]:
        """Each leaf with those of the ``chosen`` points that lie within ``radius`` of its box."""
        x = points[chosen]
        chosen = chosen[(np.maximum(self.low - x, 0) + np.maximum(x - self.high, 0)).sum(axis=1) <= radius]
        if len(chosen) and self.halves:
            for half in self.halves:
                yield from half.near(points, chosen, radius)
        elif len(chosen):
            yield self, chosen


def grow(points: np.ndarray, most: float, low: np.ndarray, high: np.ndarray, members: np.ndarray | None = None) -> Box:
    """A k-d tree over ``points`` inside the box from ``low`` to ``high``.

    Nodes of more than ``most`` points are split at the median of the counter that varies most; equal points stay together.
    """
    members = np.arange(len(points)) if members is None else members
    x = points[members]
    if len(members) <= most or (x == x[0]).all():
        return Box(low, high, None, members)
    axis = int(x.var(axis=0).argmax())
    cut = min(int(np.median(x[:, axis])), int(x[:, axis].max()) - 1)
    below = x[:, axis] <= cut
    ceiling, floor = high.copy(), low.copy()
    ceiling[axis], floor[axis] = cut, cut + 1
    return Box(low, high, (grow(points, most, low, ceiling, members[below]), grow(points, most, floor, high, members[~below])), members[:0])


def leaves(tree: Box) -> list[Box]:
    return leaves(tree.halves[0]) + leaves(tree.halves[1]) if tree.halves else [tree]


def one_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter or, if ``longer`` has one more column, by one inserted letter."""
    if shorter.shape[1] == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= shorter.shape[1]


def near_in_leaf(points: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows of ``queries`` and ``points`` (letter codes) that are one letter apart."""
    counts, wanted = letter_counts(points), letter_counts(queries)
    longer = points.shape[1] - queries.shape[1]
    width = np.full(COUNTERS, points.shape[1], np.int32)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for leaf, near in grow(counts, 256, np.zeros_like(width), width).near(wanted, np.arange(len(queries)), 2 - longer):
        # Two words share as many letters as there are pairs (letter, k) that both have k times or more: a matrix product.
        most = counts[leaf.members].max(axis=0)
        letter = np.repeat(np.arange(COUNTERS), most)
        times = np.arange(len(letter)) - np.repeat(np.cumsum(most) - most, most) + 1
        stored_letters = (counts[leaf.members][:, letter] >= times).astype(np.float32).T
        step = max(1, 4_000_000 // max(len(leaf.members), len(letter)))
        for start in range(0, len(near), step):
            some = near[start : start + step]
            shared = (wanted[some][:, letter] >= times).astype(np.float32) @ stored_letters
            a, b = np.nonzero(shared >= queries.shape[1] - 1 + longer)  # an L1 distance of 2, or of 1 between lengths
            same = one_apart(queries[some[a]], points[leaf.members[b]])
            found.append((some[a[same]], leaf.members[b[same]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def upper_trees(words: DataFrame) -> dict[int, Box]:
    """A tree for each length with more words than a leaf should hold, grown on a sample of the words."""
    total = words.count()
    if total <= LEAF_WORDS:
        return {}
    share = min(1.0, SAMPLE / total)
    sample = words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").toArrow()["word"].combine_chunks()
    sizes = np.asarray(pc.utf8_length(sample))
    trees = {}
    for size in np.unique(sizes).tolist():
        some = sample.filter(pa.array(sizes == size))
        if len(some) > LEAF_WORDS * share:
            width = np.full(COUNTERS, size, np.int32)
            trees[size] = grow(letter_counts(letter_codes(some, size)), LEAF_WORDS * share, np.zeros_like(width), width)
            for number, leaf in enumerate(leaves(trees[size])):
                leaf.number, leaf.members = number, leaf.members[:0]
    return trees


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """All pairs of distinct ``words`` (word, n) one letter apart, both ways round: word, n, other, other_n."""
    trees = spark.sparkContext.broadcast(upper_trees(words))  # a few numbers per 20,000 words of the sample

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.utf8_length(batch["word"])).astype(np.int64)
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                counts = letter_counts(letter_codes(rows["word"], size)) if {size, size + 1} & trees.value.keys() else None
                everyone = np.arange(rows.num_rows)
                for length, radius, stays in ((size, 0, True), (size, 2, False), (size + 1, 1, False)):
                    tree = trees.value.get(length)
                    for number, chosen in [(x.number, c) for x, c in tree.near(counts, everyone, radius)] if tree else [(0, everyone)]:
                        part = rows.take(pa.array(chosen))
                        fixed = [pa.repeat(pa.scalar(v, t), len(chosen)) for v, t in ((length, pa.int32()), (number, pa.int32()), (stays, pa.bool_()))]
                        yield pa.record_batch([*fixed, part["word"], part["n"]], names=["size", "leaf", "stored", "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        found = []
        points = group.filter(group["stored"])
        codes = letter_codes(points["word"], size)
        searched = group.filter(pc.invert(group["stored"]))
        lengths = pc.utf8_length(searched["word"])
        for length in (size - 1, size):
            queries = searched.filter(pc.equal(lengths, length))
            if not len(points) or not len(queries):
                continue
            a, b = near_in_leaf(codes, letter_codes(queries["word"], length))
            one, other = (x.select(["word", "n"]).take(pa.array(i)) for x, i in ((queries, a), (points, b)))
            for x, y in ((one, other), (other, one))[: 1 + (length < size)]:
                found.append(pa.table({"word": x["word"], "n": x["n"], "other": y["word"], "other_n": y["n"]}))
        return pa.concat_tables(found) if found else pa.schema([("word", pa.string()), ("n", pa.int64()), ("other", pa.string()), ("other_n", pa.int64())]).empty_table()

    dealt = words.select("word", "n").mapInArrow(deal, "size int, leaf int, stored boolean, word string, n long")
    return dealt.groupBy("size", "leaf").applyInArrow(search, "word string, n long, other string, other_n long")


def with_roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with the last form of the chain that starts at each word, as ``root``.

    A form is at least twice as frequent as its word, so chains end. Each round doubles the steps taken.
    """
    chains = stored(spark, forms.where("form is not null").select("word", F.col("form").alias("root")), "chains")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(spark, chains.join(further, "root", "left"), "chains")
        if moved.where("next is not null").isEmpty():
            break
        chains = moved.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(chains, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(spark: SparkSession, docs: DataFrame, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """The usual spelling of each word of ``docs`` (doc_id, text; further columns are ignored).

    Words are runs of ASCII letters, in lower case, and of characters from U+00C0 to
    U+00FF, with ``least_letters`` letters and ``least_times`` occurrences or more. Two are near if one
    inserted, deleted or replaced letter makes one the other. A word's form is its
    most frequent near word (the first in code-point order on ties), if that is at least twice as frequent.

    Returns word, form (or null), root (the last form reached from the word, or
    itself), n (occurrences), n_near (near words) and form_n. Null and empty texts have no words.
    """
    ship_package(spark)
    words = stored(spark, word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_times)), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(spark, words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    return with_roots(spark, stored(spark, forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
