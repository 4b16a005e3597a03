"""Moving-window rain depths of any length, and each year's largest.

Day rows are dealt to the calendar years that need them: their own, and later ones
whose first windows reach back to them. Each station-year then has its hours, and
enough hours before them, in one short array. With running totals T over that array,
the window of d hours that ends at hour i holds ``T[i + 1] - T[i + 1 - d]``: one
subtraction, whatever d is. Totals are whole numbers, so depths and ties are exact.

Tasks hold some years of one station at a time, so a long record is spread over many tasks.
Repeated days may still be among the rows; they are dropped in the same tasks, so that day
rows move only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyetos.operators.records import SPAN, UNITS_PER_MM, dealt, first_copies, span_of
from hyetos.settings import DEFAULTS, SCALES, Settings
from hyetos.sources.tables import ship_package

WINDOW = "duration_hr int, units long, n_observed int, n_window int"
YEARS = (
    "station_id string, year int, first_dn int, last_dn int, n_hours long, n_observed long, n_sentinel long, n_implausible long, "
    f"obs_months int, rec_months int, maxima array<struct<{WINDOW.replace(' ', ':').replace(',:', ', ')}, end_time:timestamp_ntz>>"
)
HOURS = f"station_id string, ts timestamp_ntz, {WINDOW}"
# What a span of years adds to its station's statistics at each scale: how often each value occurs;
# sums over pairs of consecutive values, with the first and last value to pair across spans; and
# the span's share of each block longer than a day. The first year of a span holds them for all.
COUNTS = "scale string, x double, c long"
PAIRS = "scale string, n_values long, sx double, sy double, sxx double, syy double, sxy double, x_min double, x_max double, y_min double, y_max double, first double, last double"
PARTS = "scale string, block int, n_observed long, units long"
SERIES = {"counts": COUNTS, "pairs": PAIRS, "parts": PARTS}
# Hours written for one duration before the next follows: times then repeat within short reach, which compresses well.
STRETCH = 168
# Calendar years whose hours one task writes, of many stations each. Parquet numbers a column's distinct
# values, and writes the numbers, only while they are few: some 15 years of hours.
YEARS_WRITTEN = 8


@dataclass
class StationYear:
    """One year of a station's record, after ``lead`` hours of the time before it."""

    station_id: str
    year: int
    first_dn: int  # day numbers, from 1970-01-01, of the whole record's ends
    last_dn: int
    start: int  # day number of the first hour in ``rain``
    lead: int
    rain: np.ndarray  # mm per hour as read, NaN where missing
    valid: np.ndarray
    totals: np.ndarray  # running totals before each hour and after the last: units of rain, and valid hours
    seen: np.ndarray

    def _within(self, totals: np.ndarray, duration: int) -> np.ndarray:
        """What running totals gain in the window that ends at each hour of the year."""
        first, n = self.lead + 1, len(totals)
        # Windows that begin with the record have nothing before them to subtract.
        before = slice(max(first - duration, 0), max(n - duration, 0))
        gained = totals[first:].copy()
        gained[n - first - (before.stop - before.start) :] -= totals[before]
        return gained

    def windows(self, duration: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Units of rain, observed hours and hours inside the record, for the window that ends at each hour of the year."""
        length = np.minimum(np.arange(self.lead + 1, len(self.rain) + 1), duration)
        return self._within(self.totals, duration), self._within(self.seen, duration), length

    def deepest(self, duration: int) -> tuple[int, int, int, int] | None:
        """The window with most rain, the first on ties: its last hour of the year, units of rain, observed hours and hours inside the record."""
        units = self._within(self.totals, duration)
        best = int(units.argmax())
        if not units[best]:  # Without rain, it is the first window with an observed hour.
            best = int((self._within(self.seen, duration) > 0).argmax())
        end = self.lead + best + 1
        length = min(end, duration)
        seen = int(self.seen[end] - self.seen[end - length])
        return (best, int(units[best]), seen, length) if seen else None

    def times(self) -> np.ndarray:
        """When each hour of the year begins."""
        return (np.arange(self.lead, len(self.rain)) + self.start * 24).astype("M8[h]")


def _listed(parts: list[tuple], schema: str, n_years: int) -> pa.Array:
    """A list of structs per year, all in the first, from equally long columns of each part; text is given as the number of its scale."""
    kinds = {"double": pa.float64(), "int": pa.int32(), "long": pa.int64()}
    fields = [c.split() for c in schema.split(", ")]
    columns = [np.concatenate(c) for c in zip(*parts)] or [[]] * len(fields)
    labels = pa.array([label for label, _ in SCALES])
    values = [labels.take(pa.array(c, pa.int32())) if k == "string" else pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)]
    ends = [0, *[len(columns[0])] * n_years]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, [name for name, _ in fields]))


def _series(years: list[StationYear], settings: Settings) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """What consecutive years add to the ``SERIES`` columns."""
    rain, valid = (np.concatenate([getattr(y, name)[y.lead :] for y in years]) for name in ("rain", "valid"))
    # Totals run on from one year to the next, whose first is the last of the year before.
    totals, observed = (np.concatenate([getattr(y, name)[y.lead + (y is not years[0]) :] for y in years]) for name in ("totals", "seen"))
    counts, pairs, parts = [], [], []
    for scale, (_, width) in enumerate(SCALES):
        if width <= 24:
            seen = np.diff(observed[::width])
            whole = seen / width >= settings.min_window_completeness if width > 1 else valid
            v = np.diff(totals[::width])[whole] / UNITS_PER_MM if width > 1 else rain[whole]
            if len(v):
                x, y = v[:-1], v[1:]
                ends = [x.min(), x.max(), y.min(), y.max()] if len(x) else [None] * 4
                pairs.append((scale, len(v), x.sum(), y.sum(), x @ x, y @ y, x @ y, *ends, v[0], v[-1]))
                # Most hours are dry: only the others have to be sorted.
                wet = v[v != 0]
                values, n = np.unique(wet, return_counts=True)
                if len(wet) < len(v):
                    values, n = np.append(values, 0.0), np.append(n, len(v) - len(wet))
                counts.append((np.repeat(scale, len(values)), values, n))
        else:
            first, n_days, days = years[0].start + years[0].lead // 24 - years[0].first_dn, len(rain) // 24, width // 24
            block = np.arange(first // days, (first + n_days - 1) // days + 1)
            edges = np.clip(np.append(block, block[-1] + 1) * days - first, 0, n_days) * 24
            parts.append((np.repeat(scale, len(block)), block, np.diff(observed[edges]), np.diff(totals[edges])))
    return counts, [tuple([v] for v in p) for p in pairs], parts


def _read_years(group: pa.Table, span: int, days_back: int, settings: Settings) -> list[StationYear]:
    """The station-years in ``group``, which holds ``span`` calendar years of a station; none beyond its record."""
    dn = np.asarray(group["dn"].fill_null(0))
    marks = np.asarray(group["first_dn"].is_valid())
    if not marks.any():
        return []
    mark = int(marks.argmax())
    station, first, last, begin = (group[c][mark].as_py() for c in ("station_id", "first_dn", "last_dn", "span"))
    ends = np.array([first, last]).astype("M8[D]").astype("M8[Y]").astype(int) + 1970
    years = np.arange(max(begin * span, ends[0]), min(begin * span + span - 1, ends[1]) + 2)
    new_years = (years - 1970).astype("M8[Y]").astype("M8[D]").astype(int).tolist()
    start, end = max(first, new_years[0] - days_back), min(last, new_years[-1] - 1)
    grid = np.full((end - start + 1, 24), np.nan)
    read = group["raw"].filter(pa.array(~marks)).combine_chunks()
    values, place = read.flatten().to_numpy(zero_copy_only=False), dn[~marks] - start
    size = np.asarray(read.value_lengths())
    alike, whole = size == 1, np.repeat(size, size) > 1
    grid[place[alike]] = values[~whole, None]
    grid[place[~alike]] = values[whole].reshape(-1, 24)
    valid = (grid >= settings.valid_min) & (grid <= settings.max_plausible_hourly_mm)
    # Totals are summed once for all years. They may pass 64 bits and wrap; their differences are right all the same.
    totals, seen = np.zeros((2, grid.size + 1), np.int64)
    np.cumsum(np.rint(np.where(valid, grid, 0) * UNITS_PER_MM).astype(np.int64), out=totals[1:])
    np.cumsum(valid, out=seen[1:])
    found = []
    for year, new_year, next_year in zip(years.tolist(), new_years, new_years[1:]):
        begin = max(first, new_year - days_back)
        at, end = (begin - start) * 24, (min(last, next_year - 1) - start + 1) * 24
        hours = [v[at:end] for v in (grid.ravel(), valid.ravel())]
        found.append(StationYear(station, year, first, last, begin, max(new_year - begin, 0) * 24, *hours, totals[at : end + 1], seen[at : end + 1]))
    return found


def _each_year(
    days: DataFrame,
    bounds: DataFrame,
    durations: tuple[int, ...],
    settings: Settings,
    make: Callable[[list[StationYear]], pa.Table],
    schema: str,
    span: int = 1,
    n_tasks: int | None = None,
    shares: int | None = None,
) -> DataFrame:
    """The rows that ``make`` gives for every station and calendar year of its record, ``span`` years at a time.

    ``days`` hold in ``raw`` 24 values, or one if all are alike. Where they name their
    source_file and line_no, the first copy of each day counts.
    With ``shares``, the stations of a span are kept together in so many parts.
    """
    ship_package(days.sparkSession)
    source = [c for c in ("source_file", "line_no") if c in days.columns]
    days_back = math.ceil((max(durations, default=1) - 1) / 24)

    def spans(first: Column, last: Column) -> Column:
        """Every span from that of one day to that of another."""
        return F.explode(F.sequence(span_of(first, span), span_of(last, span))).alias("span")

    rows = days.select(
        "station_id", spans(F.col("day"), F.date_add("day", days_back)), F.unix_date("day").alias("dn"), "raw",
        F.lit(None).cast("int").alias("first_dn"), F.lit(None).cast("int").alias("last_dn"), *source,
    )
    # A row for each span of a record tells where the record ends, and stands for years without any kept day.
    marks = bounds.select(
        "station_id", spans(F.col("first_day"), F.col("last_day")), F.lit(None).cast("int").alias("dn"),
        F.lit(None).cast("array<double>").alias("raw"), F.unix_date("first_day").alias("first_dn"), F.unix_date("last_day").alias("last_dn"),
    )
    empty = make([StationYear("", 1970, 0, 0, 0, 0, np.zeros(24), np.zeros(24, bool), np.zeros(25, int), np.zeros(25, int))]).slice(0, 0)

    def summarise(group: pa.Table) -> pa.Table:
        years = _read_years(group, span, days_back, settings)
        return make(years) if years else empty

    # Years first: a task then writes the same year of many stations in a row, whose times are alike.
    together, keys = rows.unionByName(marks, allowMissingColumns=True), ["span", "station_id"]
    if shares:
        together, keys = together.withColumn("share", F.pmod(F.hash("station_id"), F.lit(shares))), ["span", "share", "station_id"]
    together = dealt(together, n_tasks, *keys[:2])
    if source:
        together = first_copies(together, *keys, "dn").drop(*source)
    return together.groupBy(*keys).applyInArrow(summarise, schema)


def record_bounds(rows: DataFrame) -> DataFrame:
    """First and last day of every station's record."""
    return rows.groupBy("station_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def station_years(
    days: DataFrame, bounds: DataFrame, settings: Settings = DEFAULTS, durations: tuple[int, ...] | None = None, series: bool = False, n_tasks: int | None = None
) -> DataFrame:
    """One row per station and calendar year of its record.

    ``days`` have their hours (``raw``) and, if some are repeated, their place in the
    source; ``bounds`` are the ends of each record. Returned
    are n_hours, n_observed, n_sentinel, n_implausible, the months (as bits) with
    observed hours and those in the record, and ``maxima``: for each of ``durations``
    (those of the settings, if not given) the window with most rain that ends in this year, the
    earliest on ties, if any hour of a window was observed. With ``series``, the columns of
    ``SERIES`` follow, from which the statistics of all scales are summed.
    """
    durations = settings.durations_hr if durations is None else durations
    window = pa.struct([("duration_hr", pa.int32()), ("units", pa.int64()), ("n_observed", pa.int32()), ("n_window", pa.int32()), ("end_time", pa.timestamp("us"))])
    kinds = [pa.string(), *[pa.int32()] * 3, *[pa.int64()] * 4, *[pa.int32()] * 2, pa.list_(window)]

    def values(year: StationYear) -> tuple:
        rain, valid = year.rain[year.lead :], year.valid[year.lead :]
        maxima = []
        for d in durations:
            if found := year.deepest(d):
                best, units, seen, length = found
                end_time = np.datetime64(year.start * 24 + year.lead + best, "h").astype("M8[us]").item()
                maxima.append({"duration_hr": d, "units": units, "n_observed": seen, "n_window": length, "end_time": end_time})
        day = np.arange(len(rain) // 24) + year.start + year.lead // 24
        month = 1 << (day.astype("M8[D]").astype("M8[M]").astype(int) % 12 + 1)
        bits = [int(np.bitwise_or.reduce(m, initial=0)) for m in (month[np.diff(year.seen[year.lead :: 24]) > 0], month)]
        counts = len(rain), int(valid.sum()), int((rain < settings.valid_min).sum()), int((rain > settings.max_plausible_hourly_mm).sum())
        return year.station_id, year.year, year.first_dn, year.last_dn, *counts, *bits, maxima

    def summarise(years: list[StationYear]) -> pa.Table:
        columns = [pa.array(c, k) for c, k in zip(zip(*map(values, years)), kinds)]
        more = [_listed(c, fields, len(years)) for c, fields in zip(_series(years, settings), SERIES.values())] if series else []
        return pa.table([*columns, *more], names=[*[c.split()[0] for c in YEARS.split(", ")[:11]], *list(SERIES)[: len(more)]])

    more = [f"{name} array<struct<{', '.join(c.replace(' ', ':') for c in fields.split(', '))}>>" for name, fields in SERIES.items()] if series else []
    return _each_year(days, bounds, durations, settings, summarise, ", ".join([YEARS, *more]), SPAN, n_tasks)


def day_series(days: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Station-years with their series alone, from the day grid."""
    kept = days.where(~F.col("is_gap"))
    return station_years(kept, record_bounds(kept), settings, (), series=True)


def hourly_windows(days: DataFrame, bounds: DataFrame, settings: Settings = DEFAULTS, n_tasks: int | None = None) -> DataFrame:
    """One row per station, hour ``ts`` and duration: units of rain, observed hours and hours inside the record."""

    def in_stretches(values: np.ndarray) -> np.ndarray:
        """A row per duration, as one series: all durations for some hours, then for the next ones."""
        n, whole = len(values), values.shape[1] // STRETCH * STRETCH
        return np.concatenate([values[:, :whole].reshape(n, -1, STRETCH).swapaxes(0, 1).ravel(), values[:, whole:].ravel()])

    def spread(year: StationYear) -> pa.Table:
        durations = np.array(settings.durations_hr, np.int32)
        times = year.times().astype("M8[us]")
        units, seen, length = (np.stack(c) for c in zip(*[year.windows(int(d)) for d in durations]))
        shape = units.shape
        columns = [np.broadcast_to(times, shape), np.broadcast_to(durations[:, None], shape), units, seen.astype(np.int32), length.astype(np.int32)]
        found = pa.table([in_stretches(c) for c in columns], names=["ts", "duration_hr", "units", "n_observed", "n_window"])
        return found.add_column(0, "station_id", pa.repeat(year.station_id, len(found)))

    # Records span about a century. Few tasks would each get too many years of it.
    n_tasks = max(n_tasks or 0, 2 * 100 // YEARS_WRITTEN)
    shares = max(n_tasks * YEARS_WRITTEN // 100, 1)
    return _each_year(days, bounds, settings.durations_hr, settings, lambda years: pa.concat_tables(map(spread, years)), HOURS, 1, n_tasks, shares)


def rolling_depth(hours: DataFrame) -> DataFrame:
    """Right-labelled depths from ``hourly_windows``; one observed hour suffices, none gives NULL."""
    return hours.select("station_id", "ts", "duration_hr", F.when(F.col("n_observed") > 0, F.col("units") / float(UNITS_PER_MM)).alias("depth_mm"))


def strict_need(d: int, threshold: float) -> int:
    """Observed hours a strict window of d hours needs: max(1, ceil(d * threshold))."""
    return max(1, math.ceil(round(d * threshold, 9)))


def rolling_depth_strict(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """As :func:`rolling_depth`, but NULL unless nearly the whole window is observed."""
    need = F.create_map(*[F.lit(x) for d in settings.durations_hr for x in (d, strict_need(d, settings.min_window_completeness))])
    depth = F.when(F.col("n_observed") >= need[F.col("duration_hr")], F.col("units") / float(UNITS_PER_MM))
    return hours.select("station_id", "ts", "duration_hr", "n_observed", depth.alias("depth_mm"))


def window_completeness(hours: DataFrame) -> DataFrame:
    """Observed share of every moving window (denominator: window hours inside the record)."""
    return hours.select("station_id", "ts", "duration_hr", (F.col("n_observed") / F.col("n_window")).alias("completeness"))
