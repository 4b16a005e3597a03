"""Document rules: base limits on words and repetition, then likeness to trusted text.

The likeness of a document is the mean log-likelihood ratio of its hashed word
pairs under two multinomial models, one of trusted documents and one of the whole
corpus. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.sources.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
# Letters and digits, or a run of one other character class, so that "word###" gives "word" and "###".
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
BUCKETS = 1 << 14


def _both(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def with_base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Words are runs of characters other than ASCII white space; a null text has
    none. n_dup_lines counts lines with a word that equal an earlier line,
    n_repeat_words the words in three-word windows that the text has twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE, -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept")
    docs = docs.drop(*names)
    first = docs.select("*", words.alias("_words"), lines.alias("_lines"))
    counted = first.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # Words as 64-bit numbers, so that windows of them compare as single numbers.
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    pairs = F.zip_with("_hashes", F.slice("_hashes", 2, F.greatest(F.size("_hashes"), F.lit(1))), _both)
    windows = F.zip_with(pairs, F.slice("_hashes", 3, F.greatest(F.size("_hashes"), F.lit(1))), _both)
    # zip_with pads the shorter side, so the last two entries are no full windows.
    full = F.slice(windows, 1, F.greatest(F.size("_hashes") - 2, F.lit(0)))
    hashed = counted.select("*", full.alias("_windows"))
    repeats = F.size("_windows") != F.size(F.array_distinct("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_windows = hashed.select("*", F.when(repeats, placed).alias("_placed"))
    return sorted_windows.select(
        *docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.col("_placed").isNotNull(), repeated_words("_placed")).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def repeated_words(placed: str) -> Column:
    """How many words the windows that occur more than once cover, from windows sorted by hash and place."""
    # Equal windows are next to each other; both places of such neighbours count.
    ends = F.zip_with(placed, F.slice(placed, 2, F.size(placed)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    at = F.sort_array(F.array_distinct(F.flatten(F.filter(ends, lambda e: e.isNotNull()))))
    covered = F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
    )
    return covered["n"]


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKENS), F.lit(0))


def _buckets(tokens: str) -> Column:
    """Buckets of all pairs of neighbouring tokens; the last token pairs with the end of the text."""
    after = F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1)))
    return F.zip_with(tokens, after, lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int"))


def gram_weights(docs: DataFrame, trusted_ids: DataFrame, prior: float = 0.01) -> DataFrame:
    """One row with ``weights``: the log-likelihood ratios of all buckets, trusted to raw, parted by commas.

    Raw counts cover every document, trusted ones every document in ``trusted_ids``
    (doc_id), whose ids alone are sent to all tasks. The trusted model is smoothed with
    the raw shares, weighing ``prior`` of its own size, so an n-gram that trusted text
    lacks costs the same at any size.
    """
    ids = trusted_ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct().withColumn("trusted", F.lit(1))
    tokens = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _tokens(F.col("text")).alias("tokens"))
    flagged = tokens.join(F.broadcast(ids), "doc_id", "left").select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(_buckets("tokens")).alias("bucket"))
    counts = flagged.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
    counts = stored(docs.sparkSession, counts, "token-pairs")
    all_raw, all_trusted = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    if all_trusted:
        share = F.col("raw") / all_raw
        weight = F.ln((F.col("trusted") + prior * all_trusted * share) / ((1 + prior) * all_trusted) / share)
    else:
        weight = F.lit(0.0)  # without trusted text, nothing speaks either way
    by_bucket = counts.select("bucket", weight.alias("weight"))
    every = docs.sparkSession.range(0, BUCKETS, 1, 1).select(F.col("id").cast("int").alias("bucket")).join(by_bucket, "bucket", "left")
    listed = F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("weight", F.lit(0.0)).alias("weight"))))
    return every.agg(F.array_join(F.transform(listed, lambda x: F.round(x["weight"], 3).cast("string")), ",").alias("weights"))


def apply_rules(spark: SparkSession, docs: DataFrame, trusted_ids: DataFrame, least_ratio: float = -0.07) -> DataFrame:
    """Every row of ``docs`` with its counts, ``ratio`` and the verdict ``kept``.

    ``ratio`` is the mean log-likelihood ratio of the text's n-grams, null for a
    text without any. A document is kept if the base rules pass and the ratio is at
    least ``least_ratio``. Counting columns replace input columns of the same name.
    Rows may repeat, and ids may repeat or be null; each row is judged by its text.
    """
    # One number per bucket for any corpus; as a literal it is looked up without a join.
    weights = F.split(F.lit(gram_weights(docs, trusted_ids).first()["weights"]), ",").cast("array<double>")
    judged = with_base_counts(docs).withColumn("_tokens", _tokens(F.col("text")))
    total = F.aggregate(_buckets("_tokens"), F.lit(0.0), lambda a, b: a + F.get(weights, b))
    return judged.withColumn("ratio", F.when(F.size("_tokens") > 0, total / F.size("_tokens"))).drop("_tokens").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("ratio", F.lit(0.0)) >= least_ratio)
    )
