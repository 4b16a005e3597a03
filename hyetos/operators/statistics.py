"""Descriptive statistics of the hourly series and of its block totals.

Hourly values are recorded at a fixed resolution, so a station has at most a
few thousand distinct values. Statistics that need the sorted sample
(L-moments) or a second pass (variance) are computed from the per-station
value histogram ``(station_id, value, count)``, which a partial aggregate
builds map-side from the day grid; the histogram, not the hours, is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyetos.functions.columns import pearson_from_sums
from hyetos.operators.records import UNITS_PER_MM, observed, units
from hyetos.operators.windows import day_series, record_bounds
from hyetos.settings import DEFAULTS, SCALES, Settings
from hyetos.sources.tables import ship_package

_DEC = "decimal(38,0)"


def value_counts(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Histogram of observed hourly values: station_id, x, c."""
    hours = days.where(~F.col("is_gap")).select("station_id", F.explode(observed(settings)).alias("x"))
    return hours.groupBy("station_id", "x").agg(F.count(F.lit(1)).alias("c"))


def scale_counts(years: DataFrame, blocks: DataFrame) -> DataFrame:
    """Histogram of the non-null values at each scale: station_id, scale, x, c.

    ``years`` are station-years with their series, ``blocks`` those longer than a day.
    """
    short = years.select("station_id", F.explode("counts").alias("v")).select("station_id", "v.*")
    long = blocks.where("total_mm is not null").select("station_id", "scale", F.col("total_mm").alias("x"), F.lit(1).cast("long").alias("c"))
    return short.unionByName(long).groupBy("station_id", "scale", "x").agg(F.sum("c").alias("c"))


def moments_from_counts(vc: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean, sample variance, std, cv and dry share from a value histogram (x, c)."""
    # Equal values are their own mean; rounding in the sums must not give them some spread.
    mean = F.when(F.min("x") == F.max("x"), F.min("x")).otherwise(F.sum(F.col("x") * F.col("c")) / F.sum("c"))
    first = vc.groupBy(*keys).agg(
        F.sum("c").alias("n_valid"),
        mean.alias("mean_mm"),
        (F.sum(F.when(F.col("x") == 0, F.col("c")).otherwise(0)) / F.sum("c")).alias("prob_dry"),
    )
    second = (
        vc.join(first, keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("c") * F.pow(F.col("x") - F.col("mean_mm"), 2)).alias("ss"))
    )
    out = first.join(second, keys).select(
        *keys,
        F.col("n_valid").cast("long").alias("n_valid"),
        "mean_mm",
        F.when(F.col("n_valid") >= 2, F.col("ss") / (F.col("n_valid") - 1)).alias("variance"),
        "prob_dry",
    )
    return out.select(
        *keys,
        "n_valid",
        "mean_mm",
        "variance",
        F.sqrt("variance").alias("std_mm"),
        F.when(F.col("mean_mm") != 0, F.sqrt("variance") / F.col("mean_mm")).alias("cv"),
        "prob_dry",
    )


def descriptive_stats(bounds: DataFrame, vc: DataFrame) -> DataFrame:
    """Statistics of each station's observed hours; all NULL but n_valid = 0 when none.

    ``bounds`` has a row per station with a record.
    """
    m = moments_from_counts(vc, ["station_id"])
    return bounds.select("station_id").join(m, "station_id", "left").select(
        "station_id",
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        "mean_mm",
        "variance",
        "std_mm",
        "cv",
        "prob_dry",
    )


def _falling(m: Column, k: int) -> Column:
    """m (m-1) ... (m-k+1) as an exact decimal."""
    out = m.cast(_DEC)
    for i in range(1, k):
        out = out * (m - i).cast(_DEC)
    return out


def l_moments_from_counts(vc: DataFrame, keys: list[str], min_n: int = 4) -> DataFrame:
    """Sample L-moments l1..l4 and ratios from a histogram (x, c), ties in any order.

    With ranks j = R+1..R+c for a value of count c after R smaller ones,
    sum_j C(j-1, r) = C(R+c, r+1) - C(R, r+1), computed exactly in decimals.
    """
    w = Window.partitionBy(*keys).orderBy("x")
    ranked = vc.select(
        *keys,
        "x",
        "c",
        (F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("c")).alias("R"),
        F.sum("c").over(Window.partitionBy(*keys)).alias("n"),
    )
    fact = {1: 1.0, 2: 2.0, 3: 6.0, 4: 24.0}
    terms = {}
    for r in (1, 2, 3):
        hi = _falling(F.col("R") + F.col("c"), r + 1)
        lo = _falling(F.col("R"), r + 1)
        terms[r] = F.col("x") * ((hi - lo).cast("double") / fact[r + 1])
    agg = ranked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        (F.sum(F.col("x") * F.col("c")) / F.first("n")).alias("b0"),
        *[F.sum(terms[r]).alias(f"s{r}") for r in (1, 2, 3)],
        F.min("x").alias("least"),
        (F.min("x") == F.max("x")).alias("constant"),
    )
    n = F.col("n").cast("double")
    binom = {1: n - 1, 2: (n - 1) * (n - 2) / 2.0, 3: (n - 1) * (n - 2) * (n - 3) / 6.0}
    b = {0: F.col("b0")}
    for r in (1, 2, 3):
        b[r] = F.col(f"s{r}") / binom[r] / n
    l1, l2 = b[0], 2 * b[1] - b[0]
    l3 = 6 * b[2] - 6 * b[1] + b[0]
    l4 = 20 * b[3] - 30 * b[2] + 12 * b[1] - b[0]
    # Equal values have no spread at all; rounding in the sums must not give them some.
    l1 = F.when(F.col("constant"), F.col("least")).otherwise(l1)
    l2, l3, l4 = (F.when(F.col("constant"), 0.0).otherwise(x) for x in (l2, l3, l4))
    out = agg.where(F.col("n") >= min_n).select(
        *keys, F.col("n").cast("long").alias("n"), l1.alias("l1"), l2.alias("l2"), l3.alias("l3"), l4.alias("l4")
    )
    return out.select(
        "*",
        F.when(F.col("l1") != 0, F.col("l2") / F.col("l1")).alias("lcv"),
        F.when(F.col("l2") != 0, F.col("l3") / F.col("l2")).alias("t3_lskew"),
        F.when(F.col("l2") != 0, F.col("l4") / F.col("l2")).alias("t4_lkurt"),
    )


def l_moments(vc: DataFrame) -> DataFrame:
    return l_moments_from_counts(vc, ["station_id"]).select(
        "station_id", "n", "l1", "l2", "l3", "l4", "lcv", "t3_lskew", "t4_lkurt"
    )


BLOCKS = "station_id string, scale string, block_start timestamp_ntz, n_slots int, n_observed int, total_mm double"


def _short_blocks(days: DataFrame, settings: Settings) -> DataFrame:
    """Blocks of up to a day, which never cross midnight."""
    ship_package(days.sparkSession)
    lo, hi, least = settings.valid_min, settings.max_plausible_hourly_mm, settings.min_window_completeness
    scales = [(label, w) for label, w in SCALES if 1 < w <= 24]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rain = batch["raw"].flatten().to_numpy(zero_copy_only=False)
            valid = (rain >= lo) & (rain <= hi)
            rain = np.rint(np.where(valid, rain, 0) * UNITS_PER_MM).astype(np.int64)
            midnight = batch["day"].to_numpy(zero_copy_only=False).astype("M8[us]")
            for label, w in scales:
                seen, total = valid.reshape(-1, w).sum(axis=1), rain.reshape(-1, w).sum(axis=1) / UNITS_PER_MM
                start = midnight[:, None] + np.arange(0, 24, w).astype("m8[h]")
                station = batch["station_id"].take(pa.array(np.repeat(np.arange(len(batch)), 24 // w)))
                columns = [station, pa.repeat(label, len(seen)), pa.array(start.ravel()), pa.repeat(pa.scalar(w, pa.int32()), len(seen)), pa.array(seen.astype(np.int32)), pa.array(total, mask=seen / w < least)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in BLOCKS.split(", ")])

    return days.select("station_id", "day", "raw").mapInArrow(totals, BLOCKS)


def _long_blocks(parts: DataFrame, settings: Settings) -> DataFrame:
    """Blocks longer than a day, from shares of them: station_id, first_dn, last_dn, scale, block, n_observed and units."""
    width = F.create_map(*[F.lit(x) for label, w in SCALES if w > 24 for x in (label, w // 24)])[F.col("scale")]
    n_days = F.col("last_dn") - F.col("first_dn") + 1
    summed = parts.groupBy("station_id", "first_dn", "last_dn", "scale", "block").agg(F.sum("n_observed").cast("int").alias("n_observed"), F.sum("units").alias("units"))
    sized = summed.select("*", width.alias("width"), (F.least(width, n_days - F.col("block") * width) * 24).cast("int").alias("n_slots"))
    # The station's longest block is a whole one, unless its record is shorter.
    valid = (F.col("n_slots") == F.least("width", n_days) * 24) & (F.col("n_observed") / F.col("n_slots") >= settings.min_window_completeness)
    return sized.select(
        "station_id",
        "scale",
        F.date_from_unix_date((F.col("first_dn") + F.col("block") * F.col("width")).cast("int")).cast("timestamp_ntz").alias("block_start"),
        "n_slots",
        "n_observed",
        F.when(valid, F.col("units") / float(UNITS_PER_MM)).alias("total_mm"),
    )


def long_blocks(years: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The blocks of 7 and 15 days, from station-years with their series."""
    return _long_blocks(years.select("station_id", "first_dn", "last_dn", F.explode("parts").alias("p")).select("*", "p.*").drop("p"), settings)


def block_aggregate(days: DataFrame, settings: Settings = DEFAULTS, bounds: DataFrame | None = None) -> DataFrame:
    """Non-overlapping block totals from 3 h to 15 days, anchored at the first midnight.

    Sub-daily and daily blocks never cross midnight and are read off each day;
    7- and 15-day blocks group whole days by ``(day - first_day) div width``. A total is
    NULL when the block is gappy (observed share below the threshold) or shorter than
    the station's longest block of that scale; gappy totals are never scaled up.
    ``bounds`` are the records' first and last days, found from ``days`` if not given.
    """
    bounds = record_bounds(days.where(~F.col("is_gap"))) if bounds is None else bounds
    ends = F.broadcast(bounds.select("station_id", F.unix_date("first_day").alias("first_dn"), F.unix_date("last_day").alias("last_dn")))
    daily = days.select("station_id", F.unix_date("day").alias("dn"), observed(settings).alias("seen"))
    daily = daily.select("station_id", "dn", F.size("seen").alias("n_observed"), units(F.col("seen")).alias("units")).join(ends, "station_id")
    since = F.col("dn") - F.col("first_dn")
    shares = F.array(*[F.struct(F.lit(label).alias("scale"), F.floor(since / (w // 24)).cast("int").alias("block")) for label, w in SCALES if w > 24])
    parts = daily.select("station_id", "first_dn", "last_dn", "n_observed", "units", F.explode(shares).alias("p")).select("*", "p.*").drop("p")
    return _short_blocks(days, settings).unionByName(_long_blocks(parts, settings))


def scale_stats(counts: DataFrame) -> DataFrame:
    """Statistics of the non-null values at each of the seven scales, from ``scale_counts``."""
    cols = ["station_id", "scale", "n_valid", "mean_mm", "variance", "std_mm", "cv", "prob_dry"]
    return moments_from_counts(counts, ["station_id", "scale"]).select(*cols)


_SUMS = ("sx", "sy", "sxx", "syy", "sxy")


def lag1_autocorrelation(days: DataFrame, blocks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Lag-one Pearson correlation of consecutive non-null values at each scale, from the day grid and its blocks."""
    return lag1_of_years(day_series(days, settings), blocks)


def lag1_of_years(years: DataFrame, blocks: DataFrame) -> DataFrame:
    """As :func:`lag1_autocorrelation`, from station-years with their series.

    Nulls are dropped first, so pairs bridge gaps. Scales up to one day are paired
    inside each year; the last value of the years before is then paired with the first
    of the next. The 7- and 15-day series are short, and each of their values is taken as such a year.
    """
    short = years.select("station_id", F.col("year").cast("long").alias("at"), F.explode("pairs").alias("p")).select("station_id", "at", "p.*")
    value = F.col("total_mm")
    alone = blocks.where(F.col("scale").isin("7D", "15D") & value.isNotNull()).select(
        "station_id",
        F.unix_date(F.to_date("block_start")).cast("long").alias("at"),
        "scale",
        F.lit(1).cast("long").alias("n_values"),
        *[F.lit(0.0).alias(c) for c in _SUMS],
        *[F.lit(None).cast("double").alias(c) for c in ("x_min", "x_max", "y_min", "y_max")],
        value.alias("first"),
        value.alias("last"),
    )
    before = F.lag("last").over(Window.partitionBy("station_id", "scale").orderBy("at"))
    runs = short.unionByName(alone).withColumn("x", before).withColumn("y", F.when(F.col("x").isNotNull(), F.col("first")))
    x, y = F.coalesce("x", F.lit(0.0)), F.coalesce("y", F.lit(0.0))
    across = dict(zip(_SUMS, (x, y, x * x, y * y, x * y)))
    sums = runs.groupBy("station_id", "scale").agg(
        F.sum("n_values").alias("n_values"),
        (F.sum("n_values") - 1).cast("double").alias("n"),
        *[F.sum(F.col(c) + pair).alias(c) for c, pair in across.items()],
        *[F.min(F.least(f"{c}_min", c)).alias(f"{c}_min") for c in "xy"],
        *[F.max(F.greatest(f"{c}_max", c)).alias(f"{c}_max") for c in "xy"],
    )
    varies = (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    r1 = pearson_from_sums(F.col("n"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    present = years.select("station_id").distinct().select("station_id", F.explode(F.array(*[F.lit(s) for s, _ in SCALES])).alias("scale"))
    return present.join(sums, ["station_id", "scale"], "left").select(
        "station_id",
        "scale",
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.when((F.col("n_values") > 2) & varies, r1).alias("r1"),
    )


def qc_report(years: DataFrame) -> DataFrame:
    """Per station: hours expected and present, masked counts, bounds and year lists."""
    agg = years.groupBy("station_id", "first_dn", "last_dn").agg(
        F.sum("n_hours").cast("long").alias("n_hours_expected"),
        F.sum("n_observed").cast("long").alias("n_hours_present"),
        F.sum("n_sentinel").cast("long").alias("n_sentinel_masked"),
        F.sum("n_implausible").cast("long").alias("n_implausible_masked"),
        F.array_sort(F.collect_list(F.when(F.col("is_complete"), F.col("year")))).alias("complete_years"),
        F.array_sort(F.collect_list(F.when(~F.col("is_complete"), F.col("year")))).alias("rejected_years"),
    )
    return agg.select(
        "station_id",
        "n_hours_expected",
        "n_hours_present",
        "n_sentinel_masked",
        "n_implausible_masked",
        (100.0 * (1.0 - F.col("n_hours_present") / F.col("n_hours_expected"))).alias("pct_missing"),
        F.date_from_unix_date("first_dn").cast("timestamp_ntz").alias("first_ts"),
        F.timestamp_add("HOUR", F.lit(23), F.date_from_unix_date("last_dn").cast("timestamp_ntz")).alias("last_ts"),
        "complete_years",
        "rejected_years",
    )
