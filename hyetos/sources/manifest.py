"""The run manifest: one JSON line per station attempt, appended by every run.

A line counts only when its whole text is one JSON object whose
``station_id`` is a string and whose ``ok`` is the boolean true; torn,
empty and malformed lines are skipped. Parsing is a JVM-side variant parse,
so the log is read in parallel like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_manifest(manifest_log: DataFrame) -> DataFrame:
    """Well-formed records: entry_id, station_id, ok, config_hash, errors (malformed lines dropped)."""
    v = F.try_parse_json(F.col("line"))
    # The parser ignores text after a complete value. Inside brackets or a field such text is an
    # error, unless it closes them itself, which it can't do for both.
    alone = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]"))).isNotNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"line":'), F.col("line"), F.lit("}"))).isNotNull()
    parsed = manifest_log.where(alone).select("entry_id", v.alias("v"))
    sid = F.try_variant_get(F.col("v"), "$.station_id", "string")
    ok = F.try_variant_get(F.col("v"), "$.ok", "boolean")
    kind = F.schema_of_variant(F.col("v"))
    sid_kind = F.schema_of_variant(F.variant_get(F.col("v"), "$.station_id", "variant"))
    ok_kind = F.schema_of_variant(F.variant_get(F.col("v"), "$.ok", "variant"))
    return parsed.where(F.col("v").isNotNull() & kind.startswith("OBJECT")).select(
        "entry_id",
        F.when(sid_kind == "STRING", sid).alias("station_id"),
        F.when(ok_kind == "BOOLEAN", ok).alias("ok"),
        F.try_variant_get(F.col("v"), "$.config_hash", "string").alias("config_hash"),
        F.try_variant_get(F.col("v"), "$.errors", "array<variant>").alias("errors"),
    )


def manifest_scan(manifest_log: DataFrame) -> DataFrame:
    """Stations with at least one successful recorded attempt."""
    good = parse_manifest(manifest_log).where(F.col("station_id").isNotNull() & (F.col("ok") == F.lit(True)))
    return good.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_ok_lines"), F.max("entry_id").alias("last_entry_id")
    )


def failure_triage(manifest_log: DataFrame) -> DataFrame:
    """What made stations fail, per settings, stage and error class.

    The class is the error text before its first colon. Lines written twice are
    one attempt. ``n_unfinished`` counts the stations that no attempt, under any
    settings, has finished since or before. Counts are taken per station first,
    so an error that most stations share is spread over many tasks.
    """
    once = manifest_log.groupBy("line").agg(F.max("entry_id").alias("entry_id"))
    attempts = parse_manifest(once).where(F.col("station_id").isNotNull())
    errors = attempts.select("entry_id", "station_id", "config_hash", F.explode("errors").alias("e"))
    kinds = errors.select(
        "entry_id",
        "station_id",
        "config_hash",
        F.try_variant_get("e", "$.stage", "string").alias("stage"),
        F.substring_index(F.try_variant_get("e", "$.error", "string"), ":", 1).alias("error_class"),
    ).distinct()
    keys = ["config_hash", "stage", "error_class"]
    per_station = kinds.groupBy(*keys, "station_id").agg(F.count("*").alias("n"), F.max("entry_id").alias("last"))
    finished = manifest_scan(manifest_log).select("station_id", F.lit(True).alias("finished"))
    return per_station.join(finished, "station_id", "left").groupBy(*keys).agg(
        F.sum("n").alias("n_attempts"),
        F.count("*").alias("n_stations"),
        F.count_if(F.col("finished").isNull()).alias("n_unfinished"),
        F.max("last").alias("last_entry_id"),
    )


def manifest_records(runs: DataFrame) -> DataFrame:
    """JSON lines for run rows (station_id, ok, stages, errors, elapsed_s, config_hash)."""
    return runs.select(
        F.to_json(F.struct("station_id", "ok", "stages", "errors", "elapsed_s", "config_hash")).alias("line")
    )
