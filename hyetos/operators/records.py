"""From raw day rows to the cleaned, dense record of every station.

Pipeline (all stations at once, keyed by ``station_id``)::

    gauge_files ─┐
                 ├─ file_validation ── valid_rows ── dedup_readings ── station_days
    gauge_days ──┘                                                     │
                                            hourly_unpivot / qc_mask / hourly_series

Layout for scale. The raw day rows are shuffled once, by station and span of a
few years: a gauge whose archive was re-delivered many times (a third of all rows)
is still spread over many tasks, and the copies collapse there. The number of tasks
follows the number of rows, so that a task's share stays the same. Everything after
that works on one row per station-day, 24 times fewer rows than hours; the
hourly series is produced by a narrow ``posexplode`` only where hours are the
output. Missing days are found from the dates alone.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyetos.functions.columns import clean_double
from hyetos.settings import DEFAULTS, HOUR_FIELDS, REQUIRED_COLUMNS, Settings

# Rain is summed as whole numbers, at the 12 decimals that values may have, so that
# sums, ties and dry tests are exact and independent of partitioning and row order. A
# year at the highest plausible rain still fits in 64 bits.
UNITS_PER_MM = 1_000_000_000_000
# Years of a station that one task handles together.
SPAN = 5


def _day_of(year: Column, month: Column, dom: Column) -> Column:
    """The calendar date, NULL for impossible dates (never an ANSI error)."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, dom, F.lit(0), F.lit(0), F.lit(0)))


def span_of(day: Column, years: int = SPAN) -> Column:
    """The number of the span of calendar years that a day lies in."""
    return F.floor(F.year(day) / years).cast("int")


def dealt(rows: DataFrame, n_tasks: int | None, *keys: str) -> DataFrame:
    """Rows spread over tasks by their keys; as many tasks as Spark finds fit, if no number is given."""
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


def first_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Of rows with equal keys, the first in source order."""
    first = Window.partitionBy(*keys).orderBy("source_file", "line_no")
    return rows.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def file_records(gauge_days: DataFrame) -> DataFrame:
    """What one reading of all day rows tells about each file: its rows, faulty ones, first and last day."""
    day = _day_of(F.col("year"), F.col("month"), F.col("date"))
    bad_values = F.sum("n_bad_values") if "n_bad_values" in gauge_days.columns else F.lit(0)
    return gauge_days.withColumn("day", day).groupBy("source_file", "station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # A date with a blank part is no date either.
        F.count_if(F.col("day").isNull()).alias("n_bad"),
        bad_values.cast("long").alias("n_bad_values"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def file_validation(gauge_files: DataFrame, found: DataFrame) -> DataFrame:
    """Station files rejected whole, with the first failing reason; ``found`` are their ``file_records``.

    Reasons in order: ``missing_column`` (header lacks a required column,
    compared exactly), ``no_rows`` (no data line), ``bad_date`` (a row whose
    year, month or day is blank or not a real date; ``n_bad_dates`` counts
    them). Rain values are no reason, but for rows read from text, which count
    in ``n_bad_values`` the fields that hold no number: ``bad_value``.
    """
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    per_file = found.groupBy("source_file").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_bad", "n_bad_values")])
    files = gauge_files.select(
        "source_file",
        "station_id",
        (F.size(F.array_except(required, F.split("header", ",", -1))) > 0).alias("missing"),
    )
    joined = files.join(per_file, "source_file", "left")
    reason = (
        F.when(F.col("missing"), "missing_column")
        .when(F.col("n_rows").isNull(), "no_rows")
        .when(F.col("n_bad") > 0, "bad_date")
        .when(F.col("n_bad_values") > 0, "bad_value")
    )
    return (
        joined.select(
            "source_file",
            "station_id",
            reason.alias("reason"),
            F.when(reason == "bad_date", F.col("n_bad")).otherwise(F.lit(0)).cast("long").alias("n_bad_dates"),
        )
        .where(F.col("reason").isNotNull())
    )


def valid_files(gauge_files: DataFrame, rejected: DataFrame) -> DataFrame:
    """Files that pass validation: (source_file, station_id)."""
    return gauge_files.select("source_file", "station_id").join(
        rejected.select("source_file"), "source_file", "left_anti"
    )


def file_collisions(gauge_files: DataFrame) -> DataFrame:
    """Station ids that stem from two or more files, valid or not."""
    return (
        gauge_files.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("source_file")).alias("files"))
        .where(F.col("n_files") >= 2)
        .select("station_id", "n_files", "files", F.element_at("files", 1).alias("first_file"))
    )


def valid_rows(gauge_days: DataFrame, valid: DataFrame) -> DataFrame:
    """Day rows of valid files, with their calendar date.

    The list of files, a short row for each, goes to every task, so that no day row is moved for it.
    """
    rows = gauge_days.join(F.broadcast(valid.select("source_file")), "source_file", "left_semi")
    return rows.withColumn("day", _day_of(F.col("year"), F.col("month"), F.col("date")))


def thin_out(rows: DataFrame, stations: list[str], n_tasks: int | None = None) -> DataFrame:
    """All rows, but of these stations only the first copy of each day.

    A station delivered again and again has more rows for a few years than one task should
    get. Its rows are dealt by day here, so that their number may grow.
    """
    if not stations:
        return rows
    crowded = F.col("station_id").isin(stations)
    firsts = first_copies(dealt(rows.where(crowded), n_tasks, "station_id", "day"), "station_id", "day")
    return rows.where(~F.coalesce(crowded, F.lit(False))).unionByName(firsts)


def dedup_readings(rows: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Keep, per station and day, the first row in source order.

    Source order is ``source_file`` (binary order) then ``line_no``. The kept
    row wins whole, even when its hours are blank or sentinels; later copies
    are dropped, never merged hour by hour. Rows are dealt by station and span of years
    before any is sorted, so re-delivered archives spread over many tasks, no task has to
    sort all that it read, and most of a station's equal values meet in one task.
    """
    spans = dealt(rows.withColumn("span", span_of(F.col("day"))), n_tasks, "station_id", "span")
    return first_copies(spans, "station_id", "span", "day").drop("span")


def revised_days(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Days whose repeated readings disagree, and the rain that the kept one misses.

    Equal readings collapse before days are compared, so a record delivered many
    times costs one row per version of a day. Blank and NaN hours are alike.
    """
    hours = F.array(*[clean_double(F.col(c)) for c in HOUR_FIELDS])
    place = F.struct("source_file", "line_no")
    read = rows.select("station_id", "day", hours.alias("hours"), place.alias("place"))
    versions = read.groupBy("station_id", "day", "hours").agg(F.count("*").alias("n"), F.min("place").alias("place"))
    valid = F.filter("hours", lambda v: v.between(settings.valid_min, settings.max_plausible_hourly_mm))
    same_day = Window.partitionBy("station_id", "day")
    compared = versions.select(
        "*",
        F.when(F.size(valid) > 0, units(valid) / float(UNITS_PER_MM)).alias("mm"),
        F.count("*").over(same_day).alias("n_versions"),
        F.first("hours").over(same_day.orderBy("place")).alias("kept"),
    ).where("n_versions > 1")
    differs = [F.when(F.col("hours")[i].eqNullSafe(F.col("kept")[i]), 0).otherwise(1 << i) for i in range(24)]
    found = compared.withColumn("differing", sum(differs[1:], differs[0])).groupBy("station_id", "day").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.bit_count(F.bit_or("differing")).alias("n_hours_differing"),
        F.min(F.struct("place", "mm")).alias("first"),
        F.max("mm").alias("max_mm"),
    )
    return found.select(
        "station_id", "day", "n_rows", "n_versions", "n_hours_differing",
        F.col("first.place.source_file").alias("kept_file"), F.col("first.mm").alias("kept_mm"), "max_mm",
    )


def hours_of(rows: DataFrame, *more: str, brief: bool = False) -> DataFrame:
    """Day rows as station_id, day, ``raw``, the 24 hourly values as read (NaN as NULL), and ``more`` columns.

    With ``brief``, a day whose hours are all alike has that one value. Most days are dry, so
    far less is then moved and sorted.
    """
    first, *others = HOUR_FIELDS
    raw = F.array(*[clean_double(F.col(c)) for c in HOUR_FIELDS])
    if brief:
        alike = reduce(and_, [F.col(c).eqNullSafe(F.col(first)) for c in others])
        raw = F.when(alike, F.array(clean_double(F.col(first)))).otherwise(raw)
    return rows.select("station_id", "day", raw.alias("raw"), *more)


def station_days(kept: DataFrame, rows: DataFrame) -> DataFrame:
    """The dense day grid: one row per station and calendar day from its first to its last day.

    ``kept`` has the day rows that count, ``rows`` all of them. Days without a row
    (``is_gap``) have all 24 hours missing. They are found from the dates alone, so no
    hourly value takes part in a sort by station.
    """
    dates = rows.select("station_id", "day").distinct()
    after = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    holes = dates.select("station_id", F.date_add("day", 1).alias("begin"), F.date_sub(after, 1).alias("end")).where("begin <= end")
    missing = holes.select(
        "station_id",
        F.explode(F.sequence("begin", "end")).alias("day"),
        F.array_repeat(F.lit(None).cast("double"), 24).alias("raw"),
        F.lit(True).alias("is_gap"),
    )
    return hours_of(kept).withColumn("is_gap", F.lit(False)).unionByName(missing)


def observed(settings: Settings = DEFAULTS) -> Column:
    """The valid ones of a day's 24 values ``raw``."""
    return F.filter("raw", lambda v: v.between(settings.valid_min, settings.max_plausible_hourly_mm))


def units(values: Column) -> Column:
    """Sum of hourly values, in whole units."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + F.floor(v * UNITS_PER_MM + 0.5))


def gap_days(days: DataFrame) -> DataFrame:
    """Days inside each record that had no kept row."""
    return days.where("is_gap").select("station_id", "day")


def hourly(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The day grid as hours: station_id, ts, raw_mm, precip_mm (valid rain only) and qc_flag."""
    # The times of a day are made at once: adding hours to a time costs more than all else that an hour needs.
    midnight = F.col("day").cast("timestamp_ntz")
    times = F.sequence(midnight, midnight + F.expr("interval 23 hours"), F.expr("interval 1 hour"))
    timed = days.select("station_id", "is_gap", "raw", times.alias("times"))
    hours = timed.select("station_id", "is_gap", "times", F.posexplode("raw").alias("hour", "raw_mm"))
    lo, hi, raw = settings.valid_min, settings.max_plausible_hourly_mm, F.col("raw_mm")
    flag = (
        F.when(F.col("is_gap"), "absent")
        .when(raw.isNull(), "missing")
        .when(raw < lo, "sentinel")
        .when(raw > hi, "implausible")
        .otherwise("valid")
    )
    return hours.select(
        "station_id",
        F.get("times", F.col("hour")).alias("ts"),
        "raw_mm",
        F.when(raw.between(lo, hi), raw).alias("precip_mm"),
        flag.alias("qc_flag"),
    )


def hourly_unpivot(days: DataFrame) -> DataFrame:
    """Raw hourly readings of kept days (no mask, no gap filling)."""
    return hourly(days.where(~F.col("is_gap"))).select("station_id", "ts", "raw_mm")


def qc_mask(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Quality class and masked value of every raw hourly reading of kept days."""
    return hourly(days.where(~F.col("is_gap")), settings).select("station_id", "ts", "precip_mm", "qc_flag")


def hourly_series(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The dense, cleaned hourly series: missing days give 24 'absent' hours."""
    return hourly(days, settings).select("station_id", "ts", "precip_mm", "qc_flag")


def dedup_output(kept: DataFrame) -> DataFrame:
    """The kept row of each station-day, as (station_id, day, source_file, line_no)."""
    return kept.select("station_id", "day", "source_file", "line_no")


def daily_totals(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Daily rain totals with no completeness rule; NULL only when no hour is observed."""
    found = days.select("station_id", "day", observed(settings).alias("seen"))
    total = F.when(F.size("seen") > 0, units(F.col("seen")) / float(UNITS_PER_MM))
    return found.select("station_id", "day", total.alias("total_mm"), F.size("seen").alias("n_observed"))
