"""Vector search, WARC archives, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hyetos.llm import vector_search, web_archive
from hyetos.sources.tables import work_dir


def brute_force(vectors, k):
    usable = {i: np.array(v, float) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    for q in (i for i in usable if i % 5 == 0):
        ranked = sorted((-float(usable[q] @ usable[j]), j) for j in usable if j != q)
        yield from ((q, n + 1, j) for n, (_, j) in enumerate(ranked[:k]))


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-9, 9, 8).astype(float).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[7][1]) for i in range(300)]  # ties
    rows += [(9000, None), (9005, [0.0] * 8), (9010, [1.0] * 7 + [None]), (9015, [float("nan")] * 8), (9020, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cell int")
    want = set(brute_force(rows, 5))
    exact = vector_search.nearest_vectors(spark, table, F.col("vec_id") % 5 == 0, k=5, share=1.0, centroids=8)
    assert {(r.query_id, r.rank, r.vec_id) for r in exact.collect()} == want
    quick = vector_search.nearest_vectors(spark, table, F.col("vec_id") % 5 == 0, k=5, centroids=8)
    pairs = {(q, v) for q, _, v in want}
    assert len(pairs & {(r.query_id, r.vec_id) for r in quick.collect()}) >= 0.9 * len(pairs)
    assert vector_search.nearest_vectors(spark, table.limit(0), F.lit(True)).count() == 0


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(4)
    for _ in range(50):
        runs = [sorted((rng.randint(0, 30),) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(0, 7))]
        assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archives_round_trip(spark):
    # Made-up pages; one looks like a record boundary.
    pages = [(1, "http://b.x/", "same"), (2, "http://a.x/p", "same"), (9, "http://www.a.x/p", "same"), (3, None, None), (4, "http://a.x", ""), (5, "http://a.x/é q", "é\r\n\r\nWARC/1.1\r\n" * 50), (5, "http://a.x/5", "other")]
    out = work_dir(spark, "warc")
    web_archive.write_archives(spark.createDataFrame([(*p, "?") for p in pages], "page_id long, url string, html string, digest string"), f"{out}/a")
    web_archive.write_runs(spark, f"{out}/a", f"{out}/r")
    rows = web_archive.capture_history(spark, f"{out}/r").collect()
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        last = max(j for j, _, h in pages if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "response" if i == last else "revisit", None if i == last else last))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == sorted(want)
    keys = [(r.url_key, r.captured_at) for r in rows]
    assert keys == sorted(keys)


def test_damaged_payload_is_noticed(spark):
    # Corrupted on purpose for the test: one letter of a payload changes, its length stays.
    out = work_dir(spark, "warc")
    web_archive.write_archives(spark.createDataFrame([(1, "http://a.x/", "<p>sound</p>")], "page_id long, url string, html string"), f"{out}/a")
    content = spark.read.option("lineSep", "\n").text(f"{out}/a").coalesce(1)
    content.select(F.replace("value", F.lit("sound"), F.lit("mound"))).write.option("compression", "gzip").text(f"{out}/b")
    with pytest.raises(Exception, match="is damaged"):
        web_archive.write_runs(spark, f"{out}/b", f"{out}/r")


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = packed.select("doc_id").distinct().join(labels, "doc_id").groupBy("quality").count().collect()
    counts = {r["quality"]: r["count"] for r in kept}
    total = labels.where("quality = 1").count()
    assert counts[1] >= 0.7 * total and counts.get(0, 0) <= 0.2 * labels.where("quality = 0").count()
