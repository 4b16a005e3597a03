"""SentencePiece vocabularies: segmentation of words, as the library does it, and decoding.

No piece goes on over the mark of a next word, so words are segmented on their own.
Distinct words are sorted, which visits the trie of their letters depth first: the
best last piece of each shared prefix is found once and kept for the next word.

- In a unigram model, the pieces of a text are those with the largest sum of scores.
- In a BPE model, they are what is left after merging neighbours in the order of their
  scores. A row of pieces is that result if and only if each two neighbours, joined and
  merged anew, come out as the same two pieces. So the last piece of a prefix is the one that
  holds out next to the last piece of what comes before it, and there is exactly one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hyetos.llm.token_ids import WordMemory, ids_by_word, text_slices
from hyetos.sources.tables import ship_package

MARK = "▁"
MARKED_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+$")


class PieceWords(WordMemory):
    """Words segmented by the pieces and scores of a model.

    ``merged`` says whether it is a BPE model; by default, one whose scores are all
    whole numbers is, as they are the ranks of its merges.
    """

    def __init__(self, model: SentencePieceProcessor, merged: bool | None = None) -> None:
        super().__init__()
        n = model.get_piece_size()
        normal = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in normal}
        # Every ending of a piece is a key, so a search leftwards from a letter stops as soon as no piece can fit.
        self.endings: dict[str, tuple[float, int] | tuple[()]] = {p[i:]: () for p in pieces for i in range(len(p))} | pieces
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in range(n) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.unknown_score = min((s for s, _ in pieces.values()), default=0.0) - 10.0
        self.merged = all(s.is_integer() for s, _ in pieces.values()) if merged is None else merged
        self.hold_out = lru_cache(maxsize=500_000)(lambda a, b: self.merge(a + b) == [a, b])

    def merge(self, text: str) -> list[str]:
        """The pieces left after joining neighbours, those of the highest score first, then leftmost."""
        parts = list(text)
        while True:
            joined = [(piece[0], -i) for i in range(len(parts) - 1) if (piece := self.endings.get(parts[i] + parts[i + 1]))]
            if not joined:
                return parts
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def last_merged(self, word: str, end: int, back: list[tuple[int, int]]) -> tuple[int, int]:
        """Start and id (-1: none) of the last piece that merging leaves in the first ``end`` letters."""
        for start in range(end - 1, -1, -1):
            piece = self.endings.get(word[start:end])
            if piece is None:
                break
            if piece and (not start or self.hold_out(word[back[start][0] : start], word[start:end])):
                return start, piece[1]
        return end - 1, -1

    def last_scored(self, word: str, end: int, best: list[float]) -> tuple[float, tuple[int, int]]:
        """The largest sum of scores of the first ``end`` letters, with the start and id (-1: none) of its last piece."""
        # a character outside the vocabulary can always stand alone
        top, origin = best[end - 1] + self.unknown_score, (end - 1, -1)
        for start in range(end - 1, -1, -1):
            piece = self.endings.get(word[start:end])
            if piece is None:
                break
            if piece and best[start] + piece[0] >= top:  # of equal sums, the longest last piece
                top, origin = best[start] + piece[0], (start, piece[1])
        return top, origin

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = [[]] * len(words)
        best, back, before = [0.0], [(0, 0)], ""
        for at in sorted(range(len(words)), key=words.__getitem__):
            word = words[at]
            same, most = 0, min(len(word), len(before))
            while same < most and word[same] == before[same]:
                same += 1
            del best[same + 1 :], back[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                if self.merged:
                    back.append(self.last_merged(word, end, back))
                    continue
                top, origin = self.last_scored(word, end, best)
                best.append(top)
                back.append(origin)
            ids, end = [], len(word)
            while end:
                start, number = back[end]
                if number >= 0:
                    ids.append(number)
                elif self.bytes:
                    ids.extend(self.bytes[b] for b in reversed(word[start:end].encode()))
                else:
                    ids.append(self.unknown)
                end = start
            found[at] = ids[::-1]
            before = word
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[SentencePieceProcessor, PieceWords]:
    model = SentencePieceProcessor(model_file=path)
    return model, PieceWords(model)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> pa.Array:
    """What each id stands for in a text, in UTF-8."""
    model = SentencePieceProcessor(model_file=path)

    def meaning(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        if model.is_control(i) or model.is_unknown(i):
            return model.decode([i]).encode()
        return model.id_to_piece(i).replace(MARK, " ").encode()

    return pa.array([meaning(i) for i in range(model.get_piece_size())], pa.binary())


def joined_pieces(meanings: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The bytes that each list of ids stands for, with the space that opens a text."""
    ends = np.cumsum(np.asarray(ids.value_lengths()), dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(np.append(np.int32(0), ends), meanings.take(ids.flatten())), b"")


def text_checksums(texts: pa.Array) -> pa.Array:
    """crc32 of each text, given in bytes, without the space that opens it."""
    return pa.array([zlib.crc32(t.removeprefix(b" ")) for t in texts.to_pylist()], pa.int64())


def encode_pieces(spark: SparkSession, docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_pieces, ids (in order) and text_crc32 (of the normalised text) of every whole text.

    Texts are normalised as the model says. A null or empty text has no ids. Each
    row is encoded on its own, so rows and ids may repeat or be null; further
    columns are ignored. Characters outside the vocabulary become their bytes, or
    the unknown id if the model has no bytes.
    """
    ship_package(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memory = load_pieces(model_path)
        for batch in text_slices(batches, "text"):
            marked = pa.array(model.normalize(pc.fill_null(batch["text"], "").to_pylist()), pa.string())
            # Every word starts with a mark, so the first part is empty and drops out.
            opening = pc.starts_with(marked, MARK)
            lists = pc.split_pattern(pc.if_else(opening, pc.utf8_slice_codeunits(marked, 1), marked), MARK)
            # Marks in a row belong to the word after them.
            irregular = ~np.asarray(opening) | np.asarray(pc.match_substring(marked, MARK * 2))
            encoded = ids_by_word(memory, lists, MARK, MARK)
            for i in np.flatnonzero(irregular).tolist():  # also empty texts, and models that mark no first word
                ids, starts, numbers = memory.look_up(MARKED_WORDS.findall(marked[i].as_py()))
                encoded[i] = np.concatenate([np.empty(0, np.uint32), *(ids[starts[k] : starts[k + 1]] for k in numbers)])
            sizes = np.array([len(x) for x in encoded], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint32), *encoded]).astype(np.int32)
            checksums = text_checksums(pc.replace_substring(marked, MARK, " ").cast(pa.binary()))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(offsets, flat), checksums], names=["doc_id", "n_pieces", "ids", "text_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, text_crc32 long")


def decode_pieces(spark: SparkSession, encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and the text that its ``ids`` stand for (null ids: an empty text)."""
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = load_pieces(model_path)
        for batch in batches:
            texts = [model.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def check_pieces(spark: SparkSession, encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (the result of encode_pieces) with ``intact``: its ids decode to the normalised text."""
    ship_package(spark)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meanings = piece_bytes(model_path)
        for batch in batches:
            # A few documents at a time, as their texts may be long.
            for part in (batch.slice(i, 50) for i in range(0, batch.num_rows, 50)):
                intact = pc.equal(text_checksums(joined_pieces(meanings, part["ids"])), part["text_crc32"])
                yield pa.record_batch([part["doc_id"], part["n_pieces"], part["ids"], intact], names=["doc_id", "n_pieces", "ids", "intact"])

    return encoded.select("doc_id", "n_pieces", "ids", "text_crc32").mapInArrow(check, "doc_id long, n_pieces long, ids array<int>, intact boolean")
