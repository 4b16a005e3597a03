"""How the word use of sources in one language differs, from exact counts.

Two passes over the documents:

1. In how many documents of its language does each term occur? Frequent terms are
   kept, split into shards of bounded size, and each shard gets a minimal perfect
   hash: its terms and no others fill the slots 0, 1, 2, ... without a gap.
2. The hashes are broadcast, and each task counts terms in dense arrays, one per
   source, with a number per slot. A word that is no kept term also falls in some
   slot, so the term stored there decides. If all hashes together exceed
   ``BROADCAST_BYTES``, the pass is repeated for each part of them that fits.

All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyetos.llm.near_dedup import mix
from hyetos.llm.token_ids import text_slices
from hyetos.llm.words import numbered_words
from hyetos.sources.tables import ship_package, stored

SHARD_TERMS = 4096
BROADCAST_BYTES = 64_000_000
COUNTER_BYTES = 64_000_000
UNIT = 1_000_000_000  # shares are counted in billionths
SEED = 42  # of Spark's xxhash64

# What ``divergence`` returns, for engines that can hold the count of every term.
DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT row, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
cells AS (
  SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n, sum(coalesce(n, 0)) OVER (PARTITION BY lang, source) AS total,
    sum(coalesce(n, 0)) OVER (PARTITION BY lang, term) AS n_all, sum(coalesce(n, 0)) OVER (PARTITION BY lang) AS total_all, v
  FROM groups JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // (total + 5 * v)::HUGEINT AS p,
    1 + 1000000000::HUGEINT * (n_all + 5)::HUGEINT // (total_all + 5 * v)::HUGEINT AS q
  FROM cells),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce((
    SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term) WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source),
terms AS (SELECT lang, source, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT AS rank FROM pairs
  UNION ALL
  SELECT lang, source, 'term', item, value::BIGINT, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT FROM terms)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def document_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and in how many documents of the language the term occurs (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            text, word, distinct = numbered_words(batch["text"])
            langs = batch["lang"].dictionary_encode()
            pairs = np.unique(text * max(len(distinct), 1) + word)
            cells = np.asarray(langs.indices).astype(np.int64)[pairs // max(len(distinct), 1)] * len(distinct) + pairs % max(len(distinct), 1)
            cells, n = np.unique(cells, return_counts=True)
            size = max(len(distinct), 1)
            yield pa.record_batch([langs.dictionary.take(cells // size), distinct.take(cells % size), pa.array(n)], names=["lang", "term", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))


def slots_of(hashes: np.ndarray, seeds: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """The slot that each hash has under its bucket's seed; a negative seed names the slot itself."""
    moved = mix(hashes ^ mix(np.abs(seeds).astype(np.uint64))) % np.asarray(size).astype(np.uint64)
    return np.where(seeds < 0, -seeds - 1, moved.astype(np.int64))


def bucket_of(hashes: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    """The bucket of each hash. Mixed first: the hashes of a shard already agree in their remainder."""
    return (mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.asarray(buckets).astype(np.uint64)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> np.ndarray:
    """A seed per bucket that sends distinct hashes to the slots 0 to n - 1, each to its own.

    Hashes fall in buckets of three on average. The largest buckets come first and
    try seeds until all their hashes find free slots; buckets of one take what is left.
    """
    n = len(hashes)
    buckets = max(1, n // 3)
    bucket = bucket_of(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    ends = np.cumsum(sizes)
    seeds, free = np.zeros(buckets, np.int64), np.ones(n, bool)
    for b in np.argsort(-sizes, kind="stable").tolist():
        members = hashes[order[ends[b] - sizes[b] : ends[b]]]
        if len(members) < 2:
            break
        if len(np.unique(members)) < len(members):
            raise ValueError("two terms have the same 64-bit hash")
        start = 1
        while not seeds[b]:
            tried = np.arange(start, start + 128)
            places = slots_of(members[None, :], tried[:, None], n)
            ordered = np.sort(places, axis=1)
            fits = free[places].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if fits.any():
                seeds[b] = tried[fits.argmax()]
                free[places[fits.argmax()]] = False
            start += 128
    alone = np.flatnonzero(sizes == 1)
    seeds[alone] = -np.flatnonzero(free)[: len(alone)] - 1
    return seeds


def hashed_shards(kept: DataFrame) -> DataFrame:
    """A row per shard of the kept terms: lang, shard, shards (of its language), seeds and terms, by slot."""
    count = F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards")
    placed = kept.join(kept.groupBy("lang").agg(count), "lang").withColumn("hash", F.xxhash64("term"))
    placed = placed.select("lang", "term", "hash", "shards", F.pmod("hash", "shards").cast("int").alias("shard"))

    def build(group: pa.Table) -> pa.Table:
        hashes = np.asarray(group["hash"]).view(np.uint64)
        seeds = perfect_hash(hashes)
        slots = slots_of(hashes, seeds[bucket_of(hashes, len(seeds))], len(hashes))
        terms = group["term"].combine_chunks().take(pa.array(np.argsort(slots)))
        row = {"lang": [group["lang"][0].as_py()], "shard": [group["shard"][0].as_py()], "shards": [group["shards"][0].as_py()]}
        return pa.table({**row, "seeds": [seeds.tolist()], "terms": [terms.to_pylist()]}, schema=shape)

    shape = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("shards", pa.int32()), ("seeds", pa.list_(pa.int64())), ("terms", pa.list_(pa.string()))])
    return placed.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, shards int, seeds array<long>, terms array<string>")


class TermTable:
    """Some shards of one language's terms, side by side: finds the slot of each word, counted through all of them."""

    def __init__(self, shards: list) -> None:
        self.shards = shards[0]["shards"]
        self.numbers = np.array([s["shard"] for s in shards])
        self.seeds = np.concatenate([np.array(s["seeds"], np.int64) for s in shards])
        self.terms = pa.array([t for s in shards for t in s["terms"]], pa.string())
        self.buckets, self.first_bucket = self._by_shard([len(s["seeds"]) for s in shards])
        self.sizes, self.first = self._by_shard([len(s["terms"]) for s in shards])

    def _by_shard(self, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        size, first = np.zeros(self.shards, np.int64), np.zeros(self.shards, np.int64)
        size[self.numbers] = lengths
        first[self.numbers] = np.cumsum(lengths) - lengths
        return size, first

    def look_up(self, words: pa.StringArray, hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The slot of each ``wanted`` word (by number), -1 for the others and for words that are no term of these shards."""
        shard = hashes[wanted].view(np.int64) % self.shards
        held = wanted[self.sizes[shard] > 0]
        hashes, shard = hashes[held], shard[self.sizes[shard] > 0]
        seeds = self.seeds[self.first_bucket[shard] + bucket_of(hashes, self.buckets[shard])]
        slots = self.first[shard] + slots_of(hashes, seeds, self.sizes[shard])
        same = np.asarray(pc.equal(self.terms.take(pa.array(slots)), words.take(pa.array(held)))).astype(bool)
        out = np.full(len(words), -1)
        out[held[same]] = slots[same]
        return out

    def place(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard number and slot within the shard."""
        begins = self.first[self.numbers]
        at = np.searchsorted(begins, slots, side="right") - 1
        return self.numbers[at], slots - begins[at]


def term_counts(spark: SparkSession, docs: DataFrame, shards: DataFrame) -> DataFrame:
    """How often each kept term occurs in each source: lang, source, shard, slot, n (above 0)."""
    size = F.aggregate("terms", F.lit(0).cast("long"), lambda total, t: total + F.octet_length(t) + 8) + 8 * F.size("seeds")
    before = Window.orderBy("lang", "shard").rowsBetween(Window.unboundedPreceding, 0)
    # A row of three numbers per shard, that is per 4,096 terms.
    sizes = shards.select("lang", "shard", size.alias("bytes")).withColumn("part", F.floor(F.sum("bytes").over(before) / BROADCAST_BYTES))
    sizes = stored(spark, sizes, "shard-parts")
    found = None
    for row in sizes.select("part").distinct().orderBy("part").collect():
        tables: dict[str, list] = {}
        for shard in shards.join(sizes.where(F.col("part") == row.part), ["lang", "shard"], "left_semi").orderBy("lang", "shard").toLocalIterator():
            tables.setdefault(shard.lang, []).append(shard)
        shared = spark.sparkContext.broadcast({lang: TermTable(rows) for lang, rows in tables.items()})
        counted = docs.select("lang", "source", "text").mapInArrow(_counter(shared), "lang string, source string, shard int, slot int, n long")
        found = counted if found is None else found.unionByName(counted)
    if found is None:
        return spark.createDataFrame([], "lang string, source string, shard int, slot int, n long")
    return found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def _counter(shared):
    """A task's count of terms in dense arrays, one per source, emptied whenever they grow too large."""

    def rows(tables: dict[str, TermTable], counts: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source), n in counts.items():
            slots = np.flatnonzero(n)
            shard, slot = tables[lang].place(slots)
            columns = [pa.array([x] * len(slots), pa.string()) for x in (lang, source)]
            yield pa.record_batch([*columns, pa.array(shard, pa.int32()), pa.array(slot, pa.int32()), pa.array(n[slots])], names=["lang", "source", "shard", "slot", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, counts, held = shared.value, {}, 0
        for batch in text_slices(batches, "text", 4_000_000):
            text, word, distinct = numbered_words(batch["text"])
            groups = pa.array(zip(batch["lang"].to_pylist(), batch["source"].to_pylist()), pa.list_(pa.string())).to_pylist()
            numbers = {g: k for k, g in enumerate(dict.fromkeys(map(tuple, groups)))}
            group = np.array([numbers[tuple(g)] for g in groups], np.int64)[text]
            order = np.argsort(group, kind="stable")
            ends = np.searchsorted(group[order], np.arange(len(numbers) + 1))
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in distinct.to_pylist()), np.uint64, len(distinct))
            lang_of = {lang: n for n, lang in enumerate(dict.fromkeys(lang for lang, _ in numbers))}
            spoken = np.array([lang_of[lang] for lang, _ in numbers], np.int64)[group]
            known: dict[str, np.ndarray] = {}
            for (lang, source), k in numbers.items():
                if lang not in tables:
                    continue
                if lang not in known:
                    known[lang] = tables[lang].look_up(distinct, hashes, np.flatnonzero(np.bincount(word[spoken == lang_of[lang]])))
                slots = known[lang][word[order[ends[k] : ends[k + 1]]]]
                if (lang, source) not in counts:
                    counts[lang, source] = np.zeros(len(tables[lang].terms), np.int64)
                    held += counts[lang, source].nbytes
                counts[lang, source] += np.bincount(slots[slots >= 0], minlength=len(tables[lang].terms))
                if held > COUNTER_BYTES:
                    yield from rows(tables, counts)
                    counts, held = {}, 0
        yield from rows(tables, counts)

    return count


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, and one more."""
    whole = F.lit(UNIT).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", whole, (total + 5 * terms).cast("decimal(20,0)"))


def source_distances(cells: DataFrame) -> DataFrame:
    """The summed differences of shares between all sources of a language: lang, source, item, value.

    ``cells`` has a row per source, shard and counted term (slot, p), and one per source
    and shard with a null slot, the shard's ``size`` and the share p of uncounted terms.
    """

    def compare(group: pa.Table) -> pa.Table:
        slot, p = np.asarray(group["slot"].fill_null(-1)), np.asarray(group["p"])
        coded = group["source"].combine_chunks().dictionary_encode()
        source, names = np.asarray(coded.indices).astype(np.int64), coded.dictionary
        default = slot < 0
        shares = np.zeros((len(names), int(group["size"][int(default.argmax())].as_py())), np.int64)
        shares[source[default]] = p[default][:, None]
        shares[source[~default], slot[~default]] = p[~default]
        away = np.array([np.abs(shares - one).sum(axis=1) for one in shares]).reshape(len(names), len(names))
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.repeat(group["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(away[a, b])})

    parts = cells.groupBy("lang", "shard").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(spark: SparkSession, docs: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """How far apart the sources of each language are, and which terms set each apart.

    Terms are runs of ASCII letters, in lower case, and of characters beyond ASCII. A
    language keeps those in ``least_documents`` of its documents or more. A source
    gives a kept term the share ``1 + floor(10^9 (n + 5) / (N + 5 V))``, for n
    occurrences of the term and N of all V kept terms there. Null texts, languages
    and sources count as empty ones; further columns are ignored.

    Returns lang, source, part, item, value and rank, by falling value, then item:

    * part ``pair``: the other source ``item`` and the sum of differences in share over all
      kept terms (0 if there are none);
    * part ``term``: the up to ``most_terms`` terms whose share in this source exceeds that in the
      whole language most, and by how much.
    """
    ship_package(spark)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = stored(spark, document_counts(docs).where(F.col("n") >= least_documents).select("lang", "term"), "terms")
    shards = stored(spark, hashed_shards(kept), "term-hashes")
    counts = stored(spark, term_counts(spark, docs, shards), "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(spark, docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "total"), "groups")
    langs = groups.groupBy("lang").agg(F.sum("total").alias("total_all")).join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, "terms")

    sized = groups.join(langs, "lang")
    cells = counts.join(sized, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    sizes = langs.select("lang").join(shards.select("lang", "shard", F.size("terms").alias("size")), "lang", "left").fillna(0, "size")
    uncounted = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    defaults = sized.join(sizes, "lang").select("lang", "source", "shard", F.lit(None).cast("int").alias("slot"), uncounted.alias("p"), "size")
    pairs = source_distances(cells.select("lang", "source", "shard", "slot", "p", F.lit(None).cast("int").alias("size")).unionByName(defaults))

    everywhere = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n_all"))
    names = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    over = F.col("p") - _share(F.col("n_all"), F.col("total_all"), F.col("terms"))
    terms = cells.join(everywhere.join(names, ["lang", "shard", "slot"]), ["lang", "shard", "slot"]).select("lang", "source", "item", over.alias("value")).where("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [x.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")) for x, part in ((pairs, "pair"), (terms, "term"))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))
