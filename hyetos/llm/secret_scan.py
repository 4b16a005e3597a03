"""Credentials in documents, told apart by who else has them.

Candidates are found by pattern. Over the whole corpus, each candidate value is then
counted by distinct owners and repositories: one that many owners share is a
copied example from documentation, one that a single owner has looks live. All
steps are DataFrame functions; values leave the text as SHA-256 digests only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.sources.tables import stored

# Kinds in their order within a document, with pattern, the group that holds the
# value, and the characters it must have. The last kind is weak evidence: such a
# string counts only if no more than a few owners have it.
KINDS = (
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}", 0, 32),
)
BASE_KINDS = 3
SPAN = "struct<start:int,kind:int,end:int,secret:string>"


def _spans(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind in code points, in order of their start."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The text between the matches gives their places.
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.sha2(match["value"], 256).alias("secret"))
        enough = F.coalesce(F.length(match["value"]), F.lit(0)) >= least
        if number >= BASE_KINDS:
            enough &= F.regexp_like(match["value"], F.lit("[0-9]")) & F.regexp_like(match["value"], F.lit("[a-z]")) & F.regexp_like(match["value"], F.lit("[A-Z]"))
        return F.struct(end.alias("at"), F.when(enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """doc_id, digest of the text, owner, repository and candidate spans of every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    spans = [_spans(text, i, *kind[1:]) for i, kind in enumerate(KINDS)]
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.sha2("text", 256).alias("text_sha256"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.sort_array(F.concat(*spans)).alias("spans"),
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each candidate value."""
    each = candidates.select("owner", "repository", F.explode("spans.secret").alias("secret")).distinct()
    per_owner = each.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return per_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan_secrets(spark: SparkSession, docs: DataFrame, owner: str = "source", repository: str = "lang", most_owners: int = 2) -> DataFrame:
    """Secrets of each document, with ``live`` for those few owners have.

    ``docs`` has doc_id, text and the two columns that name a text's owner and, within
    an owner, its repository; further columns are ignored. Returns a row per row
    of ``docs``: doc_id, text_sha256 and ``spans``, an array of start, kind, end, secret (digest of the
    value), owners, repositories and live, in order. Offsets are code points, the
    end exclusive. A null or empty text has no spans; rows may repeat. A
    value is live if at most ``most_owners`` owners have it, and copied otherwise.
    """
    found = stored(spark, find_candidates(docs, owner, repository), "candidates")
    some = found.where(F.size("spans") > 0)
    judged = some.select("row", F.explode("spans").alias("s")).select("row", "s.*").join(ownership(some), "secret")
    judged = judged.withColumn("live", F.col("owners") <= most_owners).where((F.col("kind") < BASE_KINDS) | F.col("live"))
    fields = F.struct("start", "kind", "end", "secret", "owners", "repositories", "live")
    per_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(fields)).alias("judged"))
    none = F.array().cast(per_row.schema["judged"].dataType)
    return found.select("row", "doc_id", "text_sha256").join(per_row, "row", "left").select("doc_id", "text_sha256", F.coalesce("judged", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(scanned: DataFrame) -> DataFrame:
    """Counts by kind, the digest of the pattern spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return scanned.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def mask_secrets(docs: DataFrame, scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with the live secrets of ``scanned`` replaced by ``mask``; n_chars follows if present.

    Overlapping spans are replaced together. Each row gets the spans that its own
    text had, so ids may repeat or be null.
    """
    live = scanned.select(F.col("text_sha256").alias("_text"), F.filter("spans", lambda s: s["live"]).alias("_live")).where(F.size("_live") > 0)
    live = live.groupBy("_text").agg(F.first("_live").alias("_live"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        kept = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    rest = F.length("text")
    masked = F.aggregate("_live", start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, rest)))
    out = docs.join(live, F.sha2("text", 256) == F.col("_text"), "left").withColumn("text", F.when(F.col("_live").isNotNull() & F.col("text").isNotNull(), masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_live").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
