"""Toxicity scores, word use of sources and spelling variants, against plain Python and SQL."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from corpus_fixtures import make_docs  # fixtures

from hyetos.llm import queries, source_divergence, spelling_variants, toxicity
from hyetos.sources.tables import read_table


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, folder).where("held_out")
    rows = scores.join(read_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == k] for k in (1, 0))
    assert len(toxic) > 80 and np.mean(toxic) >= 0.9
    assert np.mean(clean) <= 0.02


def test_toxicity_of_unseen_misspellings_and_odd_texts(spark, make_docs):
    # Made-up sentences; "blorgface" stands for an insult.
    rng = random.Random(3)
    plain = ["river", "stone", "green", "walks", "under", "seven", "light", "table", "quiet", "paper"]
    sentences = [" ".join(rng.choices(plain, k=20)) for _ in range(200)]
    toxic = np.arange(200) % 4 == 0
    texts = [f"{s} you blorgface" if bad else s for s, bad in zip(sentences, toxic)]
    model = toxicity.fit_texts(pa.array(texts), toxic.astype(int))
    odd = [(1, "Stone BLORGFACCE walks."), (1, "stone table walks"), (2, None), (3, ""), (4, "\n 12 !"), (None, "river " * 50_000), (5, "blorgfac")]
    got = toxicity.add_scores(spark, make_docs(odd), model).collect()
    assert [r.doc_id for r in got] == [i for i, _ in odd]
    assert [r.score >= 0.5 for r in got] == [True, False, False, False, False, False, True]
    assert all(0 <= r.score <= 1 for r in got)
    untaught = toxicity.fit_model(make_docs(odd), make_docs([]).selectExpr("doc_id", "0 AS toxic"))
    assert {r.score for r in toxicity.add_scores(spark, make_docs(odd), untaught).collect()} == {0.5}
    assert toxicity.add_scores(spark, make_docs([]), model).count() == 0


@pytest.mark.parametrize("bytes_at_once", [source_divergence.BROADCAST_BYTES, 3000])
def test_source_divergence_equals_sql(spark, monkeypatch, bytes_at_once):
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", 40)
    monkeypatch.setattr(source_divergence, "BROADCAST_BYTES", bytes_at_once)
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").select("text", "lang", "source")
    # Made-up rows: nulls, a source without terms, a language without frequent terms, repeated rows.
    odd = [(None, None, None), ("", "en", "silent"), ("Über alles. ÜBER x", "xx", "a"), (None, "xx", "b"), ("tie tie", "en", None)] + [("The tie", "en", "same")] * 40
    docs = docs.unionByName(spark.createDataFrame(odd, "text string, lang string, source string")).selectExpr("*", "1 AS shard", "2 AS n")
    got = source_divergence.divergence(spark, docs).toArrow()
    db = duckdb.connect()
    db.register("documents", docs.toArrow())
    expected = db.sql(source_divergence.DIVERGENCE_SQL).fetchall()
    assert len(expected) > 500
    assert sorted(expected) == sorted(zip(*got.to_pydict().values()))
    assert source_divergence.divergence(spark, docs.limit(0)).count() == 0


def test_perfect_hash_leaves_no_slot_empty():
    for n in (1, 2, 7, 3999, 4096):
        # Multiples of 12, as the hashes of one shard of twelve would be.
        hashes = np.random.default_rng(n).integers(0, 2**60, n, dtype=np.uint64) * np.uint64(12)
        seeds = source_divergence.perfect_hash(hashes)
        slots = source_divergence.slots_of(hashes, seeds[source_divergence.bucket_of(hashes, len(seeds))], n)
        assert sorted(slots.tolist()) == list(range(n))


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("leaf_words", [spelling_variants.LEAF_WORDS, 60])
def test_spelling_variants_match_all_pairs(spark, make_docs, monkeypatch, leaf_words):
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", leaf_words)
    monkeypatch.setattr(spelling_variants, "SAMPLE", 200)
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcdeéÿ×", k=rng.randint(4, 8))) for _ in range(60)]
    pool = list(stems)
    for word in stems * 6:
        i = rng.randrange(len(word))
        pool.append(word[:i] + rng.choice(["", "a", "é", word[i] + "b"]) + word[i + 1 :])
    texts = [" ".join(rng.choices(pool, k=400)).upper().replace("ÿ".upper(), "ÿ") + "āabcde1abcde" for _ in range(12)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0]), (20, None), (21, ""), (22, "abcde " * 9), (23, "q" * 5000 + " " + "q" * 5000 + " " + "q" * 5000)]
    times = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            times[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    times = {w: n for w, n in times.items() if len(w) >= 5 and n >= 3}
    neighbours = {w: [] for w in times}
    for a, b in itertools.permutations(times, 2):
        if near(a, b):
            neighbours[a].append(b)
    form = {}
    for word, around in neighbours.items():
        best = min(around, key=lambda o: (-times[o], o), default=None)
        form[word] = best if best and times[best] >= 2 * times[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(spark, make_docs(rows)).collect()}
    assert got == {w: (form[w], root(w), n, len(neighbours[w]), times.get(form[w])) for w, n in times.items()}
    assert len(times) > 200 and any(form.values())
    assert spelling_variants.spelling_variants(spark, make_docs([])).count() == 0
