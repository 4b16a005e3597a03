"""Packing of tokenised documents into as few fixed-length training sequences as possible.

The work on documents is distributed; the plan is made from the number of pieces
of each length alone, at most one row per length, whatever the corpus size:

1. Pieces longer than a fifth of a sequence are put into groups of equal size by
   length, and each length is rounded up to the longest of its group.
2. For these few lengths, column generation finds the sequence layouts
   (configurations) that hold all pieces in the fewest sequences.
3. The real lengths replace the rounded ones, which leaves gaps.
4. Everything else goes to the fullest sequence with room for it (best fit),
   longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyetos.llm.token_ids import encode_texts, text_slices, word_memory
from hyetos.sources.tables import ship_package, stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank_in_part long"
PLACES = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, at long"


def configurations(sizes: list[int], counts: list[int], capacity: int, most_steps: int = 600) -> list[tuple[dict[int, int], int]]:
    """Layouts (pieces of each size index) and how many sequences use them, for most of the pieces.

    The linear relaxation is solved by the simplex method with columns priced by
    a knapsack; its solution is rounded down. What that leaves over is less than
    one sequence per layout.
    """
    k = len(sizes)
    need = np.array(counts, float)
    basis = np.diag([float(capacity // s) for s in sizes])
    amount = need / np.diag(basis)
    for _ in range(most_steps):
        inverse = np.linalg.inv(basis)
        price = np.ones(k) @ inverse
        # best[c]: highest price of pieces within c tokens
        best, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        order = np.array(sizes)
        for c in range(min(sizes), capacity + 1):
            fits = np.flatnonzero(order <= c)
            worth = price[fits] + best[c - order[fits]]
            i = int(worth.argmax())
            best[c], take[c] = (worth[i], fits[i]) if worth[i] > best[c - 1] else (best[c - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        column, c = np.zeros(k), capacity
        while c > 0:
            if take[c] < 0:
                c -= 1
            else:
                column[take[c]] += 1
                c -= sizes[take[c]]
        step = inverse @ column
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leaves] * step, 0)
        amount[leaves], basis[:, leaves] = ratio[leaves], column
    return [({i: int(n) for i, n in enumerate(basis[:, j]) if n}, int(amount[j] + 1e-6)) for j in range(k)]


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 24, large: float = 0.2) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, as rows of ``PLACES``.

    ``histogram`` has the number of pieces by length (1 to ``capacity``). The
    pieces of a length with ranks from first_rank up to last_rank, exclusive, fill
    consecutive sequences, ``per_sequence`` in each, from offset ``at``.
    """
    left = {n: c for n, c in histogram.items() if c}
    used: Counter[int] = Counter()
    places: list[tuple[int, ...]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences
    free: list[int] = []
    opened = 0

    def put(length: int, pieces: int, first: int, each: int, at: int) -> None:
        places.append((length, used[length], used[length] + pieces, first, each, at))
        used[length] += pieces
        left[length] -= pieces

    def keep(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not room[gap]:
                insort(free, gap)
            room[gap].append((first, n))

    full = left.get(capacity, 0)
    if full:
        put(capacity, full, 0, 1, 0)
        opened = full
    long = sorted((n for n, c in left.items() if c and n >= max(2, capacity * large)), reverse=True)
    if long:
        share = max(1, -(-sum(left[n] for n in long) // groups))
        grouped: list[list[int]] = []
        size = share
        for n in long:  # all pieces of a length stay together
            if size >= share:
                grouped.append([])
                size = 0
            grouped[-1].append(n)
            size += left[n]
        layouts = configurations([g[0] for g in grouped], [sum(left[n] for n in g) for g in grouped], capacity)
        for layout, n_sequences in layouts:
            slots = [g for g, times in layout.items() for _ in range(times)]
            while n_sequences:
                lengths: list[int] = []
                taken: Counter[int] = Counter()
                for i, g in enumerate(slots):
                    # the last slot also gets the tokens that rounding had set aside
                    rest = capacity - sum(lengths)
                    choice = grouped[g] if i < len(slots) - 1 else long
                    n = next((n for n in choice if left[n] > taken[n] and n <= rest), 0)
                    if not n:
                        break
                    lengths.append(n)
                    taken[n] += 1
                if len(lengths) < len(slots):
                    break  # pieces of this layout are used up; best fit places the others
                # as many sequences as every length in this layout lasts for
                run = min([n_sequences, *(left[n] // t for n, t in taken.items())])
                at = 0
                for n in lengths:
                    put(n, run, opened, 1, at)
                    at += n
                keep(capacity - at, opened, run)
                opened, n_sequences = opened + run, n_sequences - run
    for n in sorted(left, reverse=True):
        while left[n]:
            k = bisect_left(free, n)
            if k == len(free):
                each = capacity // n
                run = max(1, left[n] // each)
                gap, first = capacity, opened
                opened += run
            else:
                gap = free[k]
                first, run = room[gap].pop()
                if not room[gap]:
                    free.pop(k)
            each = min(gap // n, left[n])
            whole = min(run, left[n] // each)
            put(n, whole * each, first, each, capacity - gap)
            keep(gap - each * n, first, whole)
            keep(gap, first + whole, run - whole)
    return places


def cut_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of all documents, numbered within their length and partition."""
    ship_package(spark)
    names = [f.split()[0] for f in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, part, seen = word_memory(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in text_slices(batches, "text", 1_000_000):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_texts(memory, batch["text"])):
                data, n = memoryview(np.append(ids, end_id).astype("<u4").tobytes()), len(ids) + 1
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(data[4 * a : 4 * b]), part, seen[b - a]))
                    seen[b - a] += 1
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    ``docs`` has doc_id and text; further columns are ignored. A document is its
    text's ids (none for a null text) and ``end_id``. Only longer ones are cut,
    into pieces of ``capacity`` tokens with the shorter rest in front. Repeated
    rows and repeated or null ids are packed like any other row.

    Returns a row per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit integers),
    sequence_id, and offset, its place in the sequence.
    """
    pieces = stored(spark, cut_pieces(spark, docs, tokenizer_path, capacity, end_id), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    places = spark.createDataFrame(plan_sequences(histogram, capacity), PLACES)
    rank = F.col("rank_in_part") + F.col("before")
    slot = rank - F.col("first_rank")
    # The plan has a few thousand rows for any corpus, since lengths and layouts are bounded.
    placed = pieces.join(ranks, ["part", "length"]).withColumn("rank", rank).join(
        F.broadcast(places.withColumnRenamed("length", "of_length")),
        (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")),
    )
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("at") + slot % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )
