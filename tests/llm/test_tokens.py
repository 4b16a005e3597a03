"""Token ids, packing, the token archive and SentencePiece encoding."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from corpus_fixtures import make_docs, vocabulary  # fixtures
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hyetos.llm import piece_encoding, token_archive
from hyetos.llm.sequence_packing import pack_documents, plan_sequences
from hyetos.sources.tables import work_dir

# Made-up texts with every kind of white space that matters to the split into words.
TEXTS = ["", None, " a", "a ", "a  b", "a\tb c", "a\n b", "x  y", "it's 12 don't  ", "é\nè <|endoftext|> x", "a\x1cb c\x85d", "plain words, here.\nAnd there.", "word " * 3000]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "repeated id"), (None, "no id"), (3, "repeated id")]


@pytest.fixture(scope="module")
def reference(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_archive_round_trip(spark, make_docs, vocabulary, reference):
    path = work_dir(spark, "archive")
    token_archive.write_archive(spark, make_docs(ROWS), path, vocabulary("byte_bpe_50k.json"))
    rows = token_archive.id_checksums(token_archive.read_archive(spark, path)).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter((i, len(x := [*reference(t), 0]), crc(x)) for i, t in ROWS)
    ordered = sorted(rows, key=lambda r: r.start)
    assert [r.start for r in ordered] == [sum(x.n_tokens for x in ordered[:k]) for k in range(len(ordered))]
    ids = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)
    assert token_archive.read_document(spark, path, 5) == [[*reference(TEXTS[5]), 0]]


def test_archive_of_nothing(spark, make_docs, vocabulary):
    path = work_dir(spark, "archive")
    token_archive.write_archive(spark, make_docs([]), path, vocabulary("byte_bpe_50k.json"))
    assert token_archive.read_archive(spark, path).count() == 0


def test_packing_places_every_token(spark, make_docs, vocabulary, reference):
    rows = pack_documents(spark, make_docs(ROWS), vocabulary("byte_bpe_50k.json"), capacity=16).collect()
    expected = Counter()
    for i, t in ROWS:
        ids = [*reference(t), 2]
        edges = [0, *range(len(ids) % 16 or 16, len(ids) + 1, 16)]
        expected.update((i, k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 16
    assert pack_documents(spark, make_docs([]), vocabulary("byte_bpe_50k.json")).count() == 0


def test_plan_is_close_to_the_bound():
    rng = random.Random(5)
    for _ in range(30):
        capacity = rng.choice([5, 16, 50])
        sizes = Counter(rng.randint(1, capacity) for _ in range(rng.choice([1, 7, 400])))
        places = plan_sequences(dict(sizes), capacity)
        assert sum((Counter({n: b - a}) for n, a, b, *_ in places), Counter()) == sizes
    sizes = Counter(rng.randint(1, 1024) for _ in range(20_000))
    places = plan_sequences(dict(sizes), 1024)
    used = max(first + (b - a - 1) // each for _, a, b, first, each, _ in places) + 1
    assert used <= 1.01 * sum(n * c for n, c in sizes.items()) / 1024


def test_pieces_are_those_of_the_library(spark, make_docs, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    # Made-up words of all lengths, between spaces of all widths.
    mixed = ["".join(rng.choice("aeinrst" * 4 + "   \n.,1é日🙂") for _ in range(rng.randint(1, 3000))) for _ in range(60)]
    rows = [*ROWS, *enumerate([*mixed, "   ", " " * 70 + "x", "▁a ▁▁", "ab" * 4000], 100)]
    got = piece_encoding.encode_pieces(spark, make_docs(rows), path).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, tuple(model.encode(t or ""))) for i, t in rows)


def test_pieces_have_the_best_score_and_decode(spark, make_docs, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    encoded = piece_encoding.encode_pieces(spark, make_docs(ROWS), path)
    assert Counter((r.doc_id, r.text) for r in piece_encoding.decode_pieces(spark, encoded, path).collect()) == Counter((i, t or "") for i, t in ROWS)
    checked = piece_encoding.check_pieces(spark, encoded, path).collect()
    assert len(checked) == len(ROWS) and all(r.intact for r in checked)
    damaged = encoded.where("n_pieces > 1").withColumn("ids", F.slice("ids", 1, F.size("ids") - 1))
    assert not any(r.intact for r in piece_encoding.check_pieces(spark, damaged, path).collect())
    library = SentencePieceProcessor(model_file=path)
    ids = [library.encode(t or "") for _, t in ROWS]
    joined = piece_encoding.joined_pieces(piece_encoding.piece_bytes(path), pa.array([[5], *ids], pa.list_(pa.int32())).slice(1))
    assert [t.decode().removeprefix(" ") for t in joined.to_pylist()] == [library.decode(i) for i in ids]
    words = piece_encoding.PieceWords(library, merged=False)
    scores = {p: s[0] for p, s in words.endings.items() if s}

    def best(word):
        if not word:
            return 0.0
        return max((scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores), default=float("-inf"))

    sample = ["▁there", "▁therein", "▁the", "▁reader", "▁read", "▁x"]
    ids, counts = words.encode(sample)
    by_id = {i: s for s, i in (v for v in words.endings.values() if v)}
    at = 0
    for word, n in zip(sample, counts):
        assert sum(by_id[i] for i in ids[at : at + n].tolist()) == best(word)
        at += n
