"""Compressed token-id archive: one zstandard frame per document, one shared dictionary.

Short documents compress badly on their own, and a common frame for many of them
would have to be unpacked to reach one. Here every document is its own frame, made
with a dictionary trained on serialised ids, so a single short document can be
read by its offset and still compresses like its neighbours.

An archive is a folder of two Parquet tables:

``dictionary``  one row: the dictionary's bytes and their SHA-256.
``shards``      rows of a few megabytes: ``data`` holds the frames end to end,
                ``doc_ids``, ``offsets`` (with the end appended) and ``n_tokens``
                say which frame is whose, ``dictionary_hash`` names the dictionary.
                ``part`` and ``shard`` order the shards by document id.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.llm.token_ids import encode_texts, text_slices, word_memory
from hyetos.sources.tables import ship_package

SHARD_SCHEMA = (
    "part int, shard int, dictionary_hash string, first_token long, total_tokens long, "
    "doc_ids array<bigint>, n_tokens array<int>, offsets array<int>, data binary"
)
SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("dictionary_hash", pa.string()), ("first_token", pa.int64()),
    ("total_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
    ("offsets", pa.list_(pa.int32())), ("data", pa.binary()),
])
SHARD_BYTES = 4_000_000


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, sample_docs: int = 2000, size: int = 65_536) -> bytes:
    """A zstandard dictionary from the ids of ``sample_docs`` documents.

    The documents are those with the smallest hash of their id, so the choice is
    repeatable and spread over the table. At most 16 KB of each are used. With
    too few samples to train on, the dictionary is their plain content.
    """
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id", "left_semi")

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(tokenizer_path)
        for batch in text_slices(batches, "text"):
            rows = [np.append(x[:8191], end_id).astype("<u2").tobytes() for x in encode_texts(memory, batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.binary())], names=["doc_id", "ids"])

    rows = chosen.mapInArrow(serialise, "doc_id long, ids binary").limit(sample_docs).collect()
    samples = [bytes(r.ids) for r in sorted(rows, key=lambda r: (r.doc_id, bytes(r.ids)))]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_archive(spark: SparkSession, docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, level: int = 3) -> None:
    """Encode every whole text, append ``end_id``, and write the archive in order of doc_id.

    ``docs`` has doc_id and text; further columns are ignored. A null text
    counts as empty and gets the end id alone. Null ids come first; repeated ids
    stay separate documents, ordered by a hash of their texts. Ids are stored in
    two bytes, so the vocabulary may have 65,536 entries.
    """
    if word_memory(tokenizer_path).tokenizer.get_vocab_size() > 65_536:
        raise ValueError("the vocabulary doesn't fit ids of two bytes")
    ship_package(spark)
    dictionary = train_dictionary(docs, tokenizer_path, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(tokenizer_path)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(dictionary), write_content_size=True)
        part, shard, before, total = TaskContext.get().partitionId(), 0, 0, 0
        ids: list[int | None] = []
        counts: list[int] = []
        frames: list[bytes] = []
        held = 0

        def row() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).tolist()
            values = [part, shard, name, before, total - before, ids, counts, offsets, b"".join(frames)]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, SHARD_ARROW)], schema=SHARD_ARROW)

        for batch in text_slices(batches, "text"):
            for doc_id, x in zip(batch["doc_id"].to_pylist(), encode_texts(memory, batch["text"])):
                frames.append(compressor.compress(np.append(x, end_id).astype("<u2").tobytes()))
                ids.append(doc_id)
                counts.append(len(x) + 1)
                total, held = total + len(x) + 1, held + len(frames[-1])
                if held >= SHARD_BYTES:
                    yield row()
                    ids, counts, frames, held = [], [], [], 0
                    shard, before = shard + 1, total
        if frames:
            yield row()

    tie = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id", tie)
    ordered.sortWithinPartitions("doc_id", tie, "text").mapInArrow(pack, SHARD_SCHEMA).write.parquet(f"{path}/shards")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an archive: doc_id, start (ids before it), n_tokens and ids as unsigned bytes.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    stored_dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, name = bytes(stored_dictionary["data"]), stored_dictionary["hash"]
    shards = spark.read.parquet(f"{path}/shards")
    # One small row per written partition; their running total places each partition.
    parts = shards.groupBy("part").agg(F.sum("total_tokens").alias("n")).orderBy("part").collect()
    base = dict(zip([r.part for r in parts], np.concatenate([[0], np.cumsum([r.n for r in parts])]).tolist()))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expander = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for i in range(batch.num_rows):
                r = {n: batch[n][i].as_py() for n in batch.schema.names if n != "data"}
                if r["dictionary_hash"] != name:
                    raise ValueError(f"a shard needs dictionary {r['dictionary_hash']}, the archive has {name}")
                data = memoryview(batch["data"][i].as_buffer())
                starts = base[r["part"]] + r["first_token"] + np.cumsum([0, *r["n_tokens"]])[:-1]
                for a in range(0, len(r["doc_ids"]), 1000):
                    b = min(a + 1000, len(r["doc_ids"]))
                    ids = [np.frombuffer(expander.decompress(data[r["offsets"][k] : r["offsets"][k + 1]]), "<u2").astype("<u4").tobytes() for k in range(a, b)]
                    yield pa.record_batch([pa.array(r["doc_ids"][a:b], pa.int64()), pa.array(starts[a:b], pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], schema=schema)

    return shards.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of one document (a list for each row with that id), unpacking no other frame."""
    stored_dictionary = spark.read.parquet(f"{path}/dictionary").first()
    expander = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(stored_dictionary["data"])))
    at = spark.read.parquet(f"{path}/shards").where(F.array_contains("doc_ids", F.lit(doc_id)))
    frames = at.select(F.posexplode("doc_ids").alias("k", "id"), "offsets", "data").where(F.col("id") == doc_id)
    cut = F.expr("substring(data, offsets[k] + 1, offsets[k + 1] - offsets[k])")
    return [np.frombuffer(expander.decompress(bytes(r.frame)), "<u2").tolist() for r in frames.select(cut.alias("frame")).collect()]


def id_checksums(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
