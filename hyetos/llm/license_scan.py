"""Licence notices in documents, by a trained passage classifier.

A sparse logistic regression over single words and word pairs names the licence
family of a passage, "unknown" for a licence it does not know, or "none". It learns from
known notices with words left out, from the same notices without the licence's name, and
from ordinary lines of the corpus. Its probabilities are calibrated on held-out notices and
on lines of the corpus that speak of licences but match no known notice. A family's name
stands if its probability is high enough and the passage has most of the words of a notice
of that family, with all words that name the licence. Scanning uses DataFrame functions only.

Notices are often wrapped, as in the headers of source files. Passages are therefore
single lines and all runs of neighbouring lines that a wrapped notice can cover.
Of passages that overlap, those that together match their notices best count.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyetos.sources.tables import stored

# Usual notices of each family.
NOTICES = (
    ("apache", "licensed under the apache license version 2.0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "released under the bsd 3 clause license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license version 2.1"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2.0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    ("cc-by", "licensed under cc by 4.0"),
    ("cc-by-sa", "licensed under cc by sa 4.0"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4.0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4.0"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"),
    ("public-domain", "this work is dedicated to the public domain under cc0 1.0 universal"),
    # titles
    ("apache", "apache license version 2.0"),
    ("mit", "mit license"),
    ("bsd", "bsd 2 clause license"),
    ("bsd", "bsd 3 clause license"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license version 2.0"),
    # SPDX identifiers
    ("apache", "spdx license identifier apache 2.0"),
    ("mit", "spdx license identifier mit"),
    ("bsd", "spdx license identifier bsd 2 clause"),
    ("bsd", "spdx license identifier bsd 3 clause"),
    ("gpl", "spdx license identifier gpl 2.0 only"),
    ("gpl", "spdx license identifier gpl 3.0 or later"),
    ("lgpl", "spdx license identifier lgpl 2.1 only"),
    ("lgpl", "spdx license identifier lgpl 3.0 or later"),
    ("mpl", "spdx license identifier mpl 2.0"),
    ("cc-by", "spdx license identifier cc by 4.0"),
    ("cc-by-sa", "spdx license identifier cc by sa 4.0"),
    ("cc-by-nc", "spdx license identifier cc by nc 4.0"),
    ("public-domain", "spdx license identifier cc0 1.0"),
)
# The words above that name a licence. A notice without them is of another licence.
NAMING = frozenset("apache mit bsd gpl lgpl gnu lesser mpl mozilla cc sa nc creative commons sharealike noncommercial cc0 domain".split())
# Wording that is no notice.
GENERAL = (
    "all rights reserved", "see the license for details",
    "he forgot the license at home", "the council gave the bar a license to sell beer to the public", "without a license the shop had to close", "to get a license you have to pass the test in this town",
    "they asked for permission to use the room in the evening", "the license of the driver was taken away by the police", "a license for the boat is free of charge",
    "a driving license is required", "permission is required", "terms of the contract", "the public library is free of charge", "version 2.0 of this software",
)
FAMILIES = ("none", "unknown", *dict.fromkeys(f for f, _ in NOTICES))
# Each notice has one of these; a passage without any has no licence notice.
KEY_WORDS = r"(?i)licen[sc]e|permission|redistribut|public[^\p{L}\p{N}]+domain|\bcc0?\b"
WORDS = r"[\p{L}\p{N}]+"
# Comment marks that are words; all others are no part of any word.
COMMENT_WORD = r"^[^\p{L}\p{N}]*(?i:rem|dnl)\s"
# One or more lines without a word part two paragraphs.
GAP = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"


def _python_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _python_grams(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in pairwise(words))}


def matches_notice(text: str, least_overlap: float) -> bool:
    """Whether ``text`` has that share of the words and word pairs of any known notice."""
    found = _python_grams(_python_words(text))
    return any(len(found & expected) >= least_overlap * len(expected) for expected in (_python_grams(_python_words(n)) for _, n in NOTICES))


LONGEST = max(len(_python_words(n)) for _, n in NOTICES)


def grams(words: Column) -> Column:
    """Distinct words and word pairs of a list of words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(F.concat(words, pairs), lambda g: g.isNotNull()))


def passages(paragraphs: DataFrame) -> DataFrame:
    """Single lines of each paragraph, and runs of lines that one wrapped notice can cover.

    ``paragraphs`` has row, paragraph and text. Returns row, paragraph, the numbers of the
    ``first`` and ``last`` line, and ``words``. A run has less than a notice's words
    between its first and last line, and of those two only the words next to the others.
    """
    lines = paragraphs.select("row", "paragraph", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    words = F.regexp_extract_all(F.lower(F.regexp_replace("text", COMMENT_WORD, "")), F.lit(WORDS), F.lit(0))
    lines = lines.select("row", "paragraph", "line", words.alias("words")).where(F.size("words") > 0)
    in_order = Window.partitionBy("row", "paragraph").orderBy("line")
    # Every line has a word, so no run has more lines than this.
    after = F.collect_list(F.struct("line", F.size("words").alias("n"), F.slice("words", 1, LONGEST).alias("words"))).over(in_order.rowsBetween(1, LONGEST))
    lines = lines.withColumn("after", after)
    run = "struct<last:int,words:array<string>>"
    tail = F.slice("words", F.greatest(F.size("words") - LONGEST + 1, F.lit(1)), LONGEST)
    start = F.struct(F.lit(0).alias("between"), tail.alias("words"), F.array().cast(f"array<{run}>").alias("runs"))

    def extend(state: Column, line: Column) -> Column:
        joined = F.concat(state["words"], line["words"])
        longer = F.struct((state["between"] + line["n"]).alias("between"), joined.alias("words"), F.concat(state["runs"], F.array(F.struct(line["line"].alias("last"), joined.alias("words")))).alias("runs"))
        return F.when(state["between"] < LONGEST, longer).otherwise(state)

    runs = F.aggregate("after", start, extend, lambda state: state["runs"])
    alone = F.array(F.struct(F.col("line").alias("last"), "words"))
    found = lines.select("row", "paragraph", F.col("line").alias("first"), F.explode(F.concat(alone, runs)).alias("run"))
    return found.select("row", "paragraph", "first", "run.*").where(F.regexp_like(F.array_join("words", " "), F.lit(KEY_WORDS)))


def best_notices(notices: Column) -> Column:
    """Number, most probable one and families of the notices that do not overlap and match best in total.

    ``notices`` are structs of last, shorter (the first line's number, negated), overlap,
    probability and family, in order.
    """
    none = "struct<last:int,total:double,n:long,best:struct<probability:double,family:string>,families:array<string>>"
    start = F.array(F.struct(F.lit(-1), F.lit(0.0), F.lit(0), F.lit(None), F.array()).cast(none))

    def choose(state: Column, notice: Column) -> Column:
        # The best choice up to each line; a notice extends the one that ends before it.
        before = F.element_at(F.filter(state, lambda s: s["last"] < -notice["shorter"]), -1)
        latest = F.element_at(state, -1)
        with_it = F.struct(
            notice["last"].alias("last"), (before["total"] + notice["overlap"]).alias("total"), (before["n"] + 1).alias("n"),
            F.greatest(before["best"], F.struct(notice["probability"].alias("probability"), notice["family"].alias("family"))).alias("best"),
            F.array_union(before["families"], F.array(notice["family"])).alias("families"),
        ).cast(none)
        # A run spans few lines, so older choices are not needed again.
        earlier = F.filter(state, lambda s: s["last"] < notice["last"])
        recent = F.slice(earlier, F.greatest(F.size(earlier) - LONGEST, F.lit(1)), LONGEST + 1)
        return F.when(with_it["total"] > latest["total"] + 1e-9, F.concat(recent, F.array(with_it))).otherwise(state)

    return F.aggregate(notices, start, choose, lambda state: F.element_at(state, -1))


def train_weights(ordinary: list[str], unlisted: list[str], rounds: int = 600, decay: float = 1e-4) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Calibrated weights by n-gram and the bias, a number per family.

    ``ordinary`` are lines that name no licence. ``unlisted`` are lines that speak of licences
    but match no known notice: whether they are notices is open, but no family may claim them.
    A quarter of the notices and all of ``unlisted`` are held out; all weights are divided
    by the number that makes these most likely.
    """
    rng = np.random.default_rng(3)
    examples: list[tuple[int, set[str]]] = []
    for family, notice in NOTICES:
        words = _python_words(notice)
        # Another licence's name is a word that no notice has.
        nameless = [w if w not in NAMING else "?" for w in words]
        for number, version in ((FAMILIES.index(family), words), (1, nameless)):
            if version is words or nameless != words:
                examples += [(number, _python_grams(version))] * 4
                examples += [(number, _python_grams([w for w in version if w in NAMING or rng.random() > 0.1])) for _ in range(20)]
    examples += [(0, _python_grams(_python_words(t))) for t in (*GENERAL * 10, *ordinary, "")]
    vocabulary = sorted(set().union(*(_python_grams(_python_words(n)) for _, n in NOTICES)))
    column = {g: i for i, g in enumerate(vocabulary)}

    def matrix(passages: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(passages), len(vocabulary) + 1))
        x[:, -1] = 1
        for row, found in enumerate(passages):
            x[row, [column[g] for g in found if g in column]] = 1
        return x

    def softmax(z: np.ndarray) -> np.ndarray:
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    allowed = np.eye(len(FAMILIES))[[f for f, _ in examples]]
    x, held_out = matrix([found for _, found in examples]), np.arange(len(examples)) % 4 == 3
    train, y = x[~held_out], allowed[~held_out]
    w = np.zeros((x.shape[1], len(FAMILIES)))
    for _ in range(rounds):
        w -= 0.5 * (train.T @ (softmax(train @ w) - y) / len(train) + decay * w)
    either = np.isin(FAMILIES, ("none", "unknown")).astype(float)
    tests = np.vstack([x[held_out], matrix([_python_grams(_python_words(t)) for t in unlisted])]) @ w
    allowed = np.vstack([allowed[held_out], np.tile(either, (len(unlisted), 1))])
    scales = np.geomspace(0.2, 5, 60)
    w /= min(scales, key=lambda scale: -np.log((softmax(tests / scale) * allowed).sum(axis=1) + 1e-12).sum())
    return {g: w[i] for g, i in column.items()}, w[-1]


def sample_lines(lines: DataFrame, sample: int, longest: int) -> list[str]:
    """The ``sample`` distinct lines with the smallest hashes, of up to ``longest`` characters."""
    some = lines.where(F.length("line") <= longest).select("line", F.xxhash64("line").alias("hash")).distinct()
    return [r.line for r in some.orderBy("hash", "line").limit(sample).collect()]


def scan_licenses(
    spark: SparkSession, docs: DataFrame, least_probability: float = 0.6, least_overlap: float = 0.6, sample: int = 1000, longest: int = 2000,
) -> DataFrame:
    """The licence notices of every document.

    ``docs`` has doc_id and text; further columns are ignored. A notice may be wrapped
    over several lines, with comment marks or not, but has no blank line inside. The classifier
    is trained and calibrated on up to ``sample`` lines each of ordinary text (one from each
    document) and of text that speaks of licences, of up to ``longest`` characters. Every
    line of every document is scanned.

    Returns a row per row of ``docs``: doc_id, license (the family of the most probable notice;
    "unknown" if there are only notices of licences that are not listed here; "none" without
    any), probability, n_notices (those with a family), and families (all, "unknown"
    included, sorted, joined by commas). A null or empty text has no notice.
    """
    text = F.coalesce("text", F.lit(""))
    paragraphs = F.when(F.regexp_like(text, F.lit(KEY_WORDS)), F.filter(F.split(text, GAP, -1), lambda p: F.regexp_like(p, F.lit(KEY_WORDS))))
    lines = F.split(text, "\n", -1)
    line = F.get(lines, F.pmod(F.xxhash64("doc_id", F.length(text)), F.size(lines)).cast("int"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), paragraphs.alias("paragraphs"), F.when(F.length(line) <= longest, line).alias("line"))
    rows = stored(spark, rows, "notices")

    ordinary = sample_lines(rows.select("line").where(~F.regexp_like("line", F.lit(KEY_WORDS))), sample, longest)
    speaking = rows.select(F.explode("paragraphs").alias("text")).select(F.explode(F.split("text", "\n", -1)).alias("line")).where(F.regexp_like("line", F.lit(KEY_WORDS)))
    unlisted = [t for t in sample_lines(speaking, sample, longest) if not matches_notice(t, least_overlap)]
    weights, bias = train_weights(ordinary, unlisted)
    table = spark.createDataFrame([(g, [float(v) for v in w]) for g, w in weights.items()], "gram string, weights array<double>")

    place = ["row", "paragraph", "first", "last"]
    found = passages(rows.select("row", F.posexplode("paragraphs").alias("paragraph", "text"))).select(*place, grams(F.col("words")).alias("grams"))
    hits = found.select(*place, F.explode("grams").alias("gram")).join(F.broadcast(table), "gram")
    sums = [(F.sum(F.get("weights", F.lit(i))) + float(b)).alias(f) for i, (f, b) in enumerate(zip(FAMILIES, bias))]
    scored = hits.groupBy(*place).agg(*sums, F.collect_set("gram").alias("grams"))
    top = F.greatest(*[F.struct(F.col(f"`{f}`").alias("score"), F.lit(f).alias("family")) for f in FAMILIES])
    total = sum(F.exp(F.col(f"`{f}`") - F.col("top.score")) for f in FAMILIES)
    noticed = (1 - F.exp(F.col("none") - F.col("top.score")) / total).alias("noticed")
    named = scored.withColumn("top", top).select(*place, F.col("top.family").alias("family"), (1 / total).alias("probability"), noticed, "grams")

    def overlap(family: str, notice: str) -> Column:
        words = _python_words(notice)
        expected = sorted(_python_grams(words))
        same = F.col("family") == family
        for word in sorted(NAMING.intersection(words)):
            same &= F.array_contains("grams", word)
        return F.when(same, F.size(F.array_intersect("grams", F.array(*map(F.lit, expected)))) / len(expected)).otherwise(0.0)

    judged = named.withColumn("overlap", F.greatest(*[overlap(f, n) for f, n in NOTICES]))
    listed = (F.col("probability") >= least_probability) & (F.col("overlap") >= least_overlap)
    notice = F.struct("last", (-F.col("first")).alias("shorter"), "overlap", "probability", "family")
    chosen = judged.groupBy("row", "paragraph").agg(F.sort_array(F.collect_list(F.when(listed, notice))).alias("notices"), F.max("noticed").alias("noticed"))
    chosen = chosen.select("row", "noticed", best_notices(F.col("notices")).alias("chosen")).select("row", "noticed", "chosen.*")
    # Parts of a wrapped notice name no licence, so only paragraphs without a listed one can have an unknown one.
    other = (F.col("n") == 0) & (F.col("noticed") >= least_probability)
    chosen = chosen.where((F.col("n") > 0) | other).withColumn("families", F.when(other, F.array(F.lit("unknown"))).otherwise(F.col("families")))
    families = F.array_join(F.sort_array(F.array_distinct(F.flatten(F.collect_list("families")))), ",")
    per_row = chosen.groupBy("row").agg(F.max("best").alias("best"), F.max(F.when(other, F.col("noticed"))).alias("other"), F.sum("n").alias("n"), families.alias("families"))
    license = F.coalesce("best.family", F.when(F.col("other").isNotNull(), "unknown"), F.lit("none"))
    return rows.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", license.alias("license"), F.coalesce("best.probability", "other").alias("probability"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_notices"), F.coalesce("families", F.lit("")).alias("families"),
    )
