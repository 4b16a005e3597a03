"""Year completeness, annual maxima and their summaries, from the station-year rows of ``windows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyetos.operators.records import UNITS_PER_MM
from hyetos.settings import DEFAULTS, Settings


def year_completeness(years: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Complete years: observed share >= threshold and every required month observed.

    A required month counts only if it occurs somewhere in the station's
    record; if none of them does, every year of the station fails.
    """
    completeness = F.col("n_observed") / F.col("n_hours")
    ok = completeness >= settings.min_year_completeness
    if settings.require_months:
        required = 0
        for m in settings.require_months:
            required |= 1 << m
        rec = F.bit_or("rec_months").over(Window.partitionBy("station_id"))
        needed = rec.bitwiseAND(F.lit(required))
        ok = ok & (needed != 0) & (F.col("obs_months").bitwiseAND(needed) == needed)
    return years.select(
        "*",
        completeness.alias("completeness"),
        ok.alias("is_complete"),
    )


def year_completeness_output(classified: DataFrame) -> DataFrame:
    return classified.select(
        "station_id",
        "year",
        F.col("n_hours").cast("long").alias("n_hours"),
        F.col("n_observed").cast("long").alias("n_observed"),
        "completeness",
        "is_complete",
    )


def window_maxima(classified: DataFrame) -> DataFrame:
    """Best window of every station, duration and year (complete or not).

    Columns: station_id, duration_hr, year, is_complete, depth_mm,
    window_completeness, end_time.
    """
    return classified.select("station_id", "year", "is_complete", F.explode("maxima").alias("m")).select(
        "station_id",
        "m.duration_hr",
        "year",
        "is_complete",
        (F.col("m.units") / float(UNITS_PER_MM)).alias("depth_mm"),
        (F.col("m.n_observed") / F.col("m.n_window")).alias("window_completeness"),
        "m.end_time",
    )


def descriptive_ok(years: DataFrame) -> DataFrame:
    """Stations whose descriptive stage succeeds: at least 4 observed hours."""
    return (
        years.groupBy("station_id")
        .agg(F.sum("n_observed").alias("n_valid"))
        .where(F.col("n_valid") >= 4)
        .select("station_id")
    )


def year_gate(maxima: DataFrame, ok_stations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per station and duration: years with a window, complete ones, and whether enough remain."""
    grid = ok_stations.select("station_id", F.explode(F.array(*[F.lit(d) for d in settings.durations_hr])).alias("duration_hr"))
    counts = maxima.groupBy("station_id", "duration_hr").agg(
        F.count(F.lit(1)).alias("n_years_with_window"),
        F.count_if("is_complete").alias("n_years"),
    )
    return grid.join(counts, ["station_id", "duration_hr"], "left").select(
        "station_id",
        "duration_hr",
        F.coalesce("n_years_with_window", F.lit(0)).cast("long").alias("n_years_with_window"),
        F.coalesce("n_years", F.lit(0)).cast("long").alias("n_years"),
        (F.coalesce("n_years", F.lit(0)) >= settings.min_years).alias("passes"),
    )


def ams_ok(gate: DataFrame) -> DataFrame:
    """Stations passing the year gate at every duration."""
    return gate.groupBy("station_id").agg(F.bool_and("passes").alias("ok")).where("ok").select("station_id")


def annual_maxima(maxima: DataFrame, passing: DataFrame) -> DataFrame:
    """Maxima of complete years for stations whose ams stage succeeds."""
    return maxima.where("is_complete").join(passing, "station_id", "left_semi").select(
        "station_id", "duration_hr", "year", "depth_mm", "window_completeness", "end_time"
    )


def ams_summary(ams: DataFrame) -> DataFrame:
    return ams.groupBy("station_id", "duration_hr").agg(
        F.max("depth_mm").alias("record_max_mm"),
        F.count(F.lit(1)).alias("n_years"),
        F.min("window_completeness").alias("min_window_completeness"),
    )


def ams_monotonic_check(ams: DataFrame) -> DataFrame:
    """Flag record maxima that fall from a shorter to a longer duration."""
    summary = ams_summary(ams)
    w = Window.partitionBy("station_id").orderBy("duration_hr")
    pairs = summary.select(
        "station_id",
        "duration_hr",
        "record_max_mm",
        F.lead("duration_hr").over(w).alias("next_d"),
        F.lead("record_max_mm").over(w).alias("next_m"),
    )
    violation = F.when(
        F.col("next_m") < F.col("record_max_mm"),
        F.format_string("%dh=%.1f > %dh=%.1f", "duration_hr", "record_max_mm", "next_d", "next_m"),
    )
    per_station = pairs.groupBy("station_id").agg(
        F.array_sort(
            F.collect_list(F.when(violation.isNotNull(), F.struct(F.col("duration_hr"), violation.alias("t"))))
        ).alias("v")
    )
    stats = ams.groupBy("station_id").agg(
        F.count_if(F.col("duration_hr") == 1).alias("n_years"),
        F.min("window_completeness").alias("min_window_completeness_used"),
    )
    texts = F.transform(F.col("v"), lambda s: s["t"])
    return per_station.join(stats, "station_id").select(
        "station_id",
        (F.size("v") == 0).alias("ams_monotonic"),
        F.when(F.size("v") > 0, F.array_join(texts, "; ")).alias("ams_violations"),
        F.col("n_years").cast("long").alias("n_years"),
        "min_window_completeness_used",
    )


def ams_partial_windows(ams: DataFrame, duration_hr: int = 1) -> DataFrame:
    return ams.where(F.col("duration_hr") == duration_hr).select(
        "station_id", "year", "depth_mm", "window_completeness", (F.col("window_completeness") < 1).alias("partial")
    )


def ams_histogram(ams: DataFrame, duration_hr: int = 1, bins: int = 12) -> DataFrame:
    """Density histogram of the maxima in ``bins`` equal bins from min to max."""
    x = ams.where(F.col("duration_hr") == duration_hr)
    bounds = x.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("depth_mm").alias("mn"), F.max("depth_mm").alias("mx")
    )
    bounds = bounds.select(
        "station_id",
        "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    near = F.floor((F.col("depth_mm") - F.col("lo")) / F.col("w")).cast("int") + 1
    # Rounding can put a value on an edge one bin off; the edges as returned decide.
    below = F.col("depth_mm") < F.col("lo") + (near - 1) * F.col("w")
    above = F.col("depth_mm") >= F.col("lo") + near * F.col("w")
    idx = F.least(near - below.cast("int") + above.cast("int"), F.lit(bins))
    counted = (
        x.join(bounds, "station_id")
        .select("station_id", F.greatest(idx, F.lit(1)).alias("bin"))
        .groupBy("station_id", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counted, ["station_id", "bin"], "left").select(
        "station_id",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    )
