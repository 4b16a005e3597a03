"""Near-duplicate documents: fast similarity sketches, banding, and exact confirmation.

A document's word shingles are placed in the bins of its sketch in rounds. Each
round hashes all shingles to bins anew, and a bin keeps the smallest hash of the
first round that reached it; after as many rounds as bins, a round puts every
shingle in one given bin, so no bin stays empty. Two sketches agree in a bin with
the probability of the sets' similarity, with tighter concentration than
independent minima give.

Documents that agree in all bins of some band are candidates. Every link is
confirmed on the full sets:

1. Documents with equal sets collapse to one representative.
2. In each band, the representative that shares bands with most others is the
   centre. Each other one is compared with the centre it shares most bands with, which
   joins large groups of copies with one comparison per member.
3. Only pairs that share a band and still lie in different groups are left, so each has
   a member outside the band's largest group. Sketches and bit maps of the sets tell which
   documents have an alike partner among them. The join that pairs those compares their full
   sets and returns the links alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.llm.components import connected_components
from hyetos.llm.token_ids import text_slices
from hyetos.sources.tables import ship_package, stored

BINS = 192
ROWS = 5
BANDS = BINS // ROWS
SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<bigint>, bits array<bigint>, bitmap array<bigint>"
# Of each bin's value, this many bits are kept to compare whole sketches.
KEPT_BITS = 4
# Pairs at the similarity threshold differ in 36 of 192 bins on average in these bits,
# with a standard deviation below 5.5; pairs beyond this bound are seven deviations away.
MOST_DIFFERENT_BINS = 75
COPY_PARTS = 16
# Each shingle sets one of so many bits of its set's map.
MAP_BITS = 512

_DIGITS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_DIGITS[65:91] = _DIGITS[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``width`` words.

    Words are runs of other characters than ASCII white space, with A-Z in lower
    case. A text with fewer words has one shingle of all its words; one without
    words, or null, has none.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if edges[-1] > edges[0] else np.empty(0, np.uint8)
    edges -= edges[0]
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = edges[:-1][edges[:-1] < len(data)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    text_of_word = np.searchsorted(edges, starts, side="right") - 1
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    places = np.flatnonzero(solid)
    first = np.searchsorted(places, starts)
    sizes = np.diff(first, append=len(places))
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    words = mix(np.add.reduceat(_DIGITS[data[places]] * powers[np.arange(len(places)) - np.repeat(first, sizes)], first))
    bounds = np.searchsorted(text_of_word, np.arange(len(texts) + 1)).tolist()
    rolled = words.copy()
    for k in range(1, width):
        rolled[: len(words) - k] = mix(rolled[: len(words) - k] * _BASE + words[k:])
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            out.append(np.array([hash_sequence(words[a:b])], np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def hash_sequence(words: np.ndarray) -> int:
    """One 64-bit hash of a short sequence that no full shingle shares but by chance."""
    return int.from_bytes(hashlib.blake2b(words.tobytes(), digest_size=8).digest(), "little")


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The fast similarity sketch of a non-empty set: ``bins`` 64-bit values, none unset."""
    unset = np.uint64(2**64 - 1)
    out = np.full(bins, unset)
    at = 0
    while at < 2 * bins and (out == unset).any():
        last = bins if at < bins else 2 * bins
        rounds = np.arange(at, min(last, at + max(1, 2 * bins // len(shingles))), dtype=np.uint64)
        value = mix(shingles[None, :] + mix(rounds + np.uint64(1))[:, None])
        if at < bins:
            place = ((value >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64)
        else:
            place = np.broadcast_to((rounds - np.uint64(bins)).astype(np.int64)[:, None], value.shape)
        value = (rounds[:, None] << np.uint64(54)) | (mix(value) >> np.uint64(10))
        np.minimum.at(out, place.ravel(), value.ravel())
        at += len(rounds)
    return out


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint, band hashes and sketch bits of each document."""
    band_factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2_000_000):
            rows = []
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width)):
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                bins = sketch(shingles)
                bands = mix((bins[: BANDS * ROWS].reshape(BANDS, ROWS) * band_factors).sum(axis=1, dtype=np.uint64))
                planes = mix(bins) >> np.arange(KEPT_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
                bits = np.packbits(planes.astype(np.uint8)).view(np.int64)
                key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                present = np.zeros(MAP_BITS, np.uint8)
                present[(mix(shingles) % np.uint64(MAP_BITS)).astype(np.int64)] = 1
                rows.append((doc_id, len(shingles), key, bands.view(np.int64), bits, np.packbits(present).view(np.int64)))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in SIGNATURE.split(", ")])

    return docs.mapInArrow(sign, SIGNATURE)


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets overlap by ``percent`` of their union or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", 2_000_000):
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").distinct()


def differing_bins(a: str, b: str) -> Column:
    """In how many bins the kept bits of two sketches differ."""
    words = BINS // 64
    changed = [[F.col(a)[i].bitwiseXOR(F.col(b)[i]) for i in range(word, KEPT_BITS * words, words)] for word in range(words)]
    return sum(F.bit_count(reduce(Column.bitwiseOR, planes)) for planes in changed)


def least_difference(a: str, b: str) -> Column:
    """How many shingles at least are in one of two sets alone: each differing bit of their maps stands for one."""
    return sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(MAP_BITS // 64))


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """The distinct shingles of each document, as ``rep`` and ``shingles``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2_000_000):
            sets = pa.array([x.view(np.int64) for x in shingle_sets(batch["text"], width)], pa.list_(pa.int64()))
            yield pa.record_batch([batch["doc_id"], sets], names=["rep", "shingles"])

    return docs.mapInArrow(collect, "rep long, shingles array<bigint>")


def _with_missing_ids(spark: SparkSession, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """near_duplicates of ``docs`` with null ids: groups rows by number, then names the groups by id."""
    rows = stored(spark, docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
    groups = near_duplicates(spark, rows.select(F.col("row").alias("doc_id"), "text"), width, percent)
    groups = groups.select(F.col("doc_id").alias("row"), "n_shingles", F.col("component_id").alias("node"))
    found = stored(spark, rows.select("row", "doc_id").join(groups, "row"), "groups")
    # Texts of one id belong together.
    least = found.where("doc_id is not null").groupBy("doc_id").agg(F.min("node").alias("a"))
    merged = connected_components(spark, found.join(least, "doc_id").select("a", F.col("node").alias("b")))
    found = found.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = found.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("row").alias("first"))
    kept = F.when(F.col("component_id").isNull(), F.col("row") == F.col("first")).otherwise(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return found.join(names, "component").select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Two documents are linked if their sets' intersection is at least ``percent``
    (80 or more) per cent of the union. A text without words, or a null text,
    is linked with nothing.

    ``docs`` has doc_id and text; further columns are ignored. Returns a row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (it is that document). Rows that repeat an id
    count as one document with several texts, each returned. A row without an id
    is a document of its own; a group of such rows alone has no component_id, and one is kept.

    A link of exactly 80 per cent that no other path replaces is missed with a
    probability of about 3 in 10 million, a closer one with less.
    """
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not docs.where("doc_id is null").isEmpty():
        return _with_missing_ids(spark, docs, width, percent)
    signed = stored(spark, signatures(docs, width), "signatures")
    # A set that a large part of all documents have is looked up in COPY_PARTS tasks.
    repeated = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n")).where("n > 1")
    repeated = repeated.select("set_key", "rep", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part"))
    each = signed.select("doc_id", "n_shingles", "set_key", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int").alias("part"))
    rep = F.when(F.col("n_shingles") > 0, F.coalesce("rep", "doc_id")).alias("rep")
    rows = stored(spark, each.join(repeated, ["set_key", "part"], "left").select("doc_id", "n_shingles", rep), "sets")
    own = signed.join(rows.select(F.col("rep").alias("doc_id")).where("doc_id is not null").distinct(), "doc_id", "left_semi")

    members = own.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("bucket")).distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(spark, members.join(sizes, "bucket"), "bands")
    # The text that others were copied from shares bands with more of them than any copy does.
    central = shared.join(shared.groupBy("rep").agg(F.sum("n").alias("company")), "rep")
    pivots = central.groupBy("bucket").agg((-F.max(F.struct("company", (-F.col("rep")).alias("p")))["p"]).alias("pivot"))
    together = shared.join(pivots, "bucket").where("rep != pivot").groupBy("rep", "pivot").agg(F.count("*").alias("n"))
    closest = together.groupBy("rep").agg(F.max(F.struct("n", (-F.col("pivot")).alias("p"))).alias("best"))
    links = stored(spark, confirmed(closest.select(F.col("rep").alias("a"), (-F.col("best.p")).alias("b")), docs, width, percent), "confirmed")

    # Texts of one id belong together.
    several = rows.where("rep is not null").groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("z")).where("a < z")
    links = links.unionByName(rows.join(several, "doc_id").select("a", F.col("rep").alias("b")).where("a != b"))
    groups = connected_components(spark, links)

    grouped = shared.select("bucket", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    # In each band the largest group needs no comparison within itself; only members outside it look for partners.
    counts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("k")).where("k > 1")
    apart = grouped.join(mixed, "bucket").select("bucket", "rep", "component", (F.col("component") != F.col("largest")).alias("outside"))
    apart = stored(spark, apart.join(own.select(F.col("doc_id").alias("rep"), "n_shingles", "bits", "bitmap"), "rep"), "apart")

    def side(members: DataFrame, name: str) -> DataFrame:
        return members.select("bucket", *[F.col(c).alias(f"{c}_{name}") for c in members.columns if c != "bucket"])

    sizes = F.col("n_shingles_a"), F.col("n_shingles_b")
    alike = (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing_bins("bits_a", "bits_b") <= MOST_DIFFERENT_BINS)
    alike &= (100 + percent) * least_difference("bitmap_a", "bitmap_b") <= (100 - percent) * (sizes[0] + sizes[1])
    # Sketches alone tell who has an alike partner in another group; only those fetch their full sets.
    rivals = F.col("component_a") != F.col("component_b")

    def with_partner(members: DataFrame, others: DataFrame) -> DataFrame:
        left, right = side(members, "a"), side(others, "b")
        found = left.join(right, (left.bucket == right.bucket) & rivals & alike, "left_semi")
        return found.select("bucket", *[F.col(c + "_a").alias(c) for c in members.columns if c != "bucket"])

    outside, inside = apart.where("outside"), apart.where("not outside")
    partnered = stored(spark, with_partner(outside, apart).unionByName(with_partner(inside, outside)), "partnered")
    sets = stored(spark, full_sets(docs.join(partnered.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi"), width), "full-sets")
    whole = partnered.join(own.select(F.col("doc_id").alias("rep"), "bands"), "rep").join(sets, "rep")
    left, right = side(whole.where("outside"), "a"), side(whole, "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    # The cheap tests come first, and a pair that shares several bands is compared in one of them.
    # Only confirmed links leave the join.
    linked = rivals & (~F.col("outside_b") | (F.col("component_a") < F.col("component_b"))) & alike & (F.col("bucket") == F.array_min(F.array_intersect("bands_a", "bands_b")))
    linked &= 100 * both >= percent * (sizes[0] + sizes[1] - both)
    found = stored(spark, left.join(right, "bucket").where(linked).select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")).distinct(), "confirmed")
    if not found.isEmpty():
        groups = connected_components(spark, links.unionByName(found))
    result = rows.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
