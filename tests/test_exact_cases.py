"""Small samples whose results rounding could spoil."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import day_row, record, tables
from pyspark.sql import functions as F

from hyetos.operators.extremes import ams_histogram
from hyetos.operators.statistics import l_moments_from_counts
from hyetos.plans.network import Network
from hyetos.settings import Settings
from hyetos.sources.manifest import manifest_scan


def test_equal_values_have_no_spread(spark):
    rows = [(f"S{i}", i / 10 + 0.1, 17) for i in range(300)]
    got = l_moments_from_counts(spark.createDataFrame(rows, "station_id string, x double, c long"), ["station_id"])
    assert got.where("l2 != 0 or l3 != 0 or l4 != 0 or t3_lskew is not null").count() == 0


def test_manifest_lines_are_one_object_each(spark):
    good = '{"station_id": "A", "ok": true}'
    lines = [good, f"  {good} ", f"{good} xyz", good + good, f"{good}] xyz", f"{good}}} xyz", f"{good},{good}", good[:-1], "", None]
    log = spark.createDataFrame(list(enumerate(lines)), "entry_id long, line string")
    assert [tuple(r) for r in manifest_scan(log).collect()] == [("A", 2, 1)]


def test_histogram_bins_follow_their_edges(spark):
    depths = [21.2, 43.4, *[round(21.2 + k * 0.1, 1) for k in range(1, 222)]]
    rows = [("S", 1900 + i, 1, d, True) for i, d in enumerate(depths)]
    ams = spark.createDataFrame(rows, "station_id string, year int, duration_hr int, depth_mm double, passes boolean")
    bins = ams_histogram(ams).orderBy("bin").collect()
    last = bins[-1].bin
    for b in bins:
        inside = [d for d in depths if b.bin_lo <= d and (d < b.bin_hi or b.bin == last)]
        assert b["count"] == len(inside)


def test_constant_rain_has_no_autocorrelation(spark):
    days, files = tables(spark, record("S1", dt.date(2001, 1, 1), 40, 0.1))
    r1 = Network(spark, days, files).lag1
    assert r1.where(F.col("r1").isNotNull()).count() == 0


def test_constant_rain_has_no_variance_at_any_scale(spark):
    days, files = tables(spark, record("S1", dt.date(2001, 1, 1), 45, 0.1))
    got = Network(spark, days, files).scale_stats.collect()
    assert len(got) == 7 and {r.variance for r in got} == {0.0}


def test_settings_reject_impossible_windows():
    with pytest.raises(ValueError, match="durations_hr"):
        Settings(durations_hr=(0, 24))


def test_windows_of_any_length_are_exact(spark):
    # Rain at 12 decimals, over two new years and a missing day.
    rain = [[round((7 * i + h) % 50 / 3, 12) if (i + h) % 5 else None for h in range(24)] for i in range(420)]
    start = dt.date(1999, 12, 1)
    rows = [day_row("A", start + dt.timedelta(days=i), v, line=i + 1) for i, v in enumerate(rain) if i != 33]
    days, files = tables(spark, rows)
    durations = (1, 24, 96, 168, 9000)
    net = Network(spark, days, files, settings=Settings(durations_hr=durations, storm_duration_hr=24))
    series = [None if i == 33 or v is None else Decimal(str(v)) for i, day in enumerate(rain) for v in day]
    best = {}
    for d in durations:
        for end in range(len(series)):
            inside = [v for v in series[max(0, end + 1 - d) : end + 1] if v is not None]
            at = dt.datetime(1999, 12, 1) + dt.timedelta(hours=end)
            if inside and (key := (d, at.year)) and (key not in best or sum(inside) > best[key][0]):
                best[key] = sum(inside), len(inside) / min(d, end + 1), at
    got = {(r.duration_hr, r.year): (r.depth_mm, r.window_completeness, r.end_time) for r in net.maxima.collect()}
    assert got == {k: (float(depth), share, at) for k, (depth, share, at) in best.items()}
