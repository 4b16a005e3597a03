"""Raw station files: a folder tree of ``<station_id>.csv`` files, one row per day.

Columns are found by name in each file's own header, so column order and
extra columns never matter, and a file lacking a column yields NULLs for it
(validation then rejects the file). Each file is read whole as one text row
(a station file is a few megabytes at most), split into lines inside its task,
and every line keeps its 1-based position in the file, which defines which
copy of a repeated day counts. The result has the shapes of the
``gauge_days`` and ``gauge_files`` tables, so every job runs on it unchanged.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.settings import DAY_FIELDS, HOUR_FIELDS

# Split on commas outside double quotes.
_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _field(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name))
    raw = F.when(idx > 0, F.element_at(fields, idx.cast("int")))
    return F.regexp_replace(F.trim(raw), '^"(.*)"$', "$1")


def read_station_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(gauge_days, gauge_files) for every ``*.csv`` below ``root``."""
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(root, wholetext=True)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    prefix = re.escape(os.path.abspath(root).rstrip("/")) + "/(.*)$"
    lines = F.split(F.col("value"), "\r?\n")
    base = files.select(
        F.regexp_extract("path", prefix, 1).alias("source_file"),
        F.regexp_extract("path", r"([^/]+)\.csv$", 1).alias("station_id"),
        F.element_at(lines, 1).alias("header"),
        "size_bytes",
        "modified_at",
        lines.alias("lines"),
    )
    gauge_files = base.select("source_file", "station_id", "header", "size_bytes", "modified_at")
    body = base.select(
        "station_id",
        "source_file",
        F.split("header", ",").alias("names"),
        F.posexplode_outer(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1)))).alias("pos", "line"),
    ).where(F.col("line").isNotNull() & (F.length(F.trim("line")) > 0))
    fields = F.split(F.col("line"), _FIELD_SPLIT)
    names = F.col("names")
    gauge_days = body.select(
        "station_id",
        "source_file",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        *[_field(fields, names, c).try_cast("int").alias(c) for c in DAY_FIELDS],
        *[_field(fields, names, c).try_cast("double").alias(c) for c in HOUR_FIELDS],
        _field(fields, names, "remarks").alias("remarks"),
    )
    return gauge_days, gauge_files
