"""Token ids of whole text columns, computed once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACES = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# A text whose spaces each stand alone between two other characters falls into
# words that encode independently. Any other white space next to a space, at an
# end of the text, or a tab (the separator used below) rules that out.
UNSPLITTABLE = rf" [{SPACES}]|[{SPACES}] |^[{SPACES}]|[{SPACES}]$|\t|^$"
SLICE_BYTES = 6_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each slice take about ``limit`` bytes at most.

    Working memory then follows ``limit``, not the lengths of the texts in a
    batch; only a single longer text makes a slice larger.
    """
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
        share = np.cumsum(size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)  # the words that come here are new, a cache of them only costs time
    return tokenizer


def _plain(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordMemory:
    """Ids of the words met so far by this worker, for up to ``limit`` words.

    Words beyond the limit are encoded again in each slice that has them, so
    the limit bounds memory and changes no result.
    """

    def __init__(self, limit: int = 500_000) -> None:
        self.limit = limit
        self.number: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        raise NotImplementedError

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids in a row, their start for each known word, and the numbers of ``words`` in it."""
        numbers = np.fromiter((self.number.get(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        if not len(new):
            return self.ids, self.starts, numbers
        fresh = [words[i] for i in new.tolist()]
        ids, counts = self.encode(fresh)
        known = len(self.starts) - 1
        numbers[new] = known + np.arange(len(new))
        ids = np.concatenate([self.ids, ids])
        starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        room = max(0, self.limit - known)
        if room:
            kept = min(room, len(new))
            self.number.update(zip(fresh[:kept], range(known, known + kept)))
            self.starts = starts[: known + kept + 1].copy()
            self.ids = ids[: self.starts[-1]].copy()
        return ids, starts, numbers


class BytePairWords(WordMemory):
    """Words of a byte-level BPE vocabulary. Tabs part the words of one call to the library."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.tab = tokenizer.encode("\t", add_special_tokens=False).ids[0]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = ["\t".join(words[i : i + 200]) + "\t" for i in range(0, len(words), 200)]
        ids = np.concatenate(_plain(self.tokenizer, joined))
        ends = np.flatnonzero(ids == self.tab)
        if len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        each = _plain(self.tokenizer, words)
        return np.concatenate(each), np.array([len(x) for x in each])


@lru_cache(maxsize=2)
def word_memory(path: str) -> BytePairWords:
    return BytePairWords(load_tokenizer(path))


def ids_by_word(memory: WordMemory, lists: pa.ListArray, mark: str, first_mark: str) -> list[np.ndarray]:
    """The ids of each list of words in a row; a word counts with ``mark`` in front, the first with ``first_mark``."""
    offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    if not offsets[-1]:
        return [np.empty(0, np.uint32)] * len(lists)
    coded = lists.flatten().dictionary_encode()
    first = np.zeros(len(coded) + 1, np.int64)
    first[offsets[:-1]] = 1
    key = np.asarray(coded.indices).astype(np.int64) * 2 + first[:-1]
    used = np.flatnonzero(np.bincount(key))
    distinct = coded.dictionary.to_pylist()
    ids, starts, numbers = memory.look_up([(first_mark if k & 1 else mark) + distinct[k >> 1] for k in used.tolist()])
    place = np.zeros(int(used[-1]) + 1, np.int64)
    place[used] = numbers
    word = place[key]
    lengths = np.diff(starts)[word]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    flat = ids[np.repeat(starts[:-1][word] - ends[:-1], lengths) + np.arange(ends[-1])].astype(np.uint32)
    cut = ends[offsets].tolist()
    return [flat[a:b] for a, b in zip(cut, cut[1:])]


def encode_texts(memory: BytePairWords, texts: pa.Array) -> list[np.ndarray]:
    """The ids of each text (null: none), equal to encoding it whole with the library.

    For byte-level BPE vocabularies, which never merge across a single space.
    Most words repeat, so each distinct one is encoded once and the documents
    are put together from those ids.
    """
    texts = pc.fill_null(texts, "")
    odd = np.asarray(pc.match_substring_regex(texts, UNSPLITTABLE))
    out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
    if odd.any():
        at = np.flatnonzero(odd)
        for i, ids in zip(at, _plain(memory.tokenizer, texts.take(pa.array(at)).to_pylist())):
            out[i] = ids
    at = np.flatnonzero(~odd)
    if len(at):
        for i, ids in zip(at.tolist(), ids_by_word(memory, pc.split_pattern(texts.take(pa.array(at)), " "), " ", "")):
            out[i] = ids
    return out
