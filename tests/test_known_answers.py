"""Reports on small hand-made inputs, whose answers follow from plain arithmetic."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import day_row, record, tables

from hyetos.operators import basins, extremes, frequency, records, scaling
from hyetos.plans.network import Network
from hyetos.settings import DEFAULTS

AMS = "station_id string, duration_hr int, year int, depth_mm double, window_completeness double"
FITS = "station_id string, duration_hr int, n_years long, mu double, sigma double, xi double"


def gumbel_depth(mu, sigma, period):
    return mu - sigma * math.log(-math.log(1 - 1 / period))


@pytest.fixture(scope="module")
def maxima(spark):
    rows = [
        ("A", 1, 2001, 10.0, 1.0), ("A", 1, 2002, 30.0, 0.5), ("A", 3, 2001, 20.0, 1.0), ("A", 3, 2002, 25.0, 1.0), ("A", 6, 2001, 40.0, 1.0), ("A", 6, 2002, 22.0, 0.9),
        ("B", 1, 2001, 5.0, 1.0), ("B", 3, 2001, 5.0, 1.0), ("B", 6, 2001, 8.0, 1.0),
    ]
    return spark.createDataFrame(rows, AMS)


def test_summary_of_annual_maxima(maxima):
    got = {(r.station_id, r.duration_hr): (r.record_max_mm, r.n_years, r.min_window_completeness) for r in extremes.ams_summary(maxima).collect()}
    assert got == {("A", 1): (30.0, 2, 0.5), ("A", 3): (25.0, 2, 1.0), ("A", 6): (40.0, 2, 0.9), ("B", 1): (5.0, 1, 1.0), ("B", 3): (5.0, 1, 1.0), ("B", 6): (8.0, 1, 1.0)}


def test_records_that_fall_with_duration_are_named(maxima):
    got = {r.station_id: tuple(r)[1:] for r in extremes.ams_monotonic_check(maxima).collect()}
    assert got == {"A": (False, "1h=30.0 > 3h=25.0", 2, 0.5), "B": (True, None, 1, 1.0)}


def test_windows_with_missing_hours_are_partial(maxima):
    got = {(r.station_id, r.year): (r.depth_mm, r.partial) for r in extremes.ams_partial_windows(maxima).collect()}
    assert got == {("A", 2001): (10.0, False), ("A", 2002): (30.0, True), ("B", 2001): (5.0, False)}
    assert extremes.ams_partial_windows(maxima, 6).where("partial").count() == 1


def test_design_depths_of_a_gumbel_law(spark):
    settings = DEFAULTS.with_(durations_hr=(1, 24), return_periods_yr=(2, 100), storm_duration_hr=24, design_return_period_yr=100)
    # B has no fit at 24 hours, so it has no table.
    fits = spark.createDataFrame([("A", 1, 30, 20.0, 5.0, 0.0), ("A", 24, 30, 60.0, 12.0, 0.0), ("B", 1, 30, 20.0, 5.0, 0.0)], FITS)
    got = {(r.station_id, r.duration_hr, r.return_period_yr): (r.depth_mm, r.intensity_mm_hr) for r in frequency.idf_table(fits, settings).collect()}
    assert set(got) == {("A", d, t) for d in (1, 24) for t in (2, 100)}
    for (_, duration, period), (depth, intensity) in got.items():
        expected = gumbel_depth(*((20.0, 5.0) if duration == 1 else (60.0, 12.0)), period)
        assert depth == pytest.approx(expected, rel=1e-12) and intensity == pytest.approx(expected / duration, rel=1e-12)


def test_density_curve_of_a_gumbel_law(spark, maxima):
    fits = spark.createDataFrame([("A", 1, 2, 20.0, 5.0, 0.0), ("A", 3, 2, 1.0, 1.0, 0.0)], FITS)
    curve = frequency.gev_density_curve(maxima, fits, points=2001).orderBy("point").collect()
    assert len(curve) == 2001 and curve[0].x == pytest.approx(7.0) and curve[-1].x == pytest.approx(42.0)
    for r in curve[::100]:
        t = math.exp(-(r.x - 20.0) / 5.0)
        assert r.density == pytest.approx(t * math.exp(-t) / 5.0, rel=1e-9)
    area = sum((a.density + b.density) / 2 * (b.x - a.x) for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(math.exp(-math.exp(-(42.0 - 20.0) / 5.0)) - math.exp(-math.exp(-(7.0 - 20.0) / 5.0)), abs=1e-6)


def test_diagnostics_flag_shapes_out_of_bounds(spark, maxima):
    low, high = DEFAULTS.xi_bounds
    fits = spark.createDataFrame([("A", 1, 2, 20.0, 5.0, high + 0.01), ("A", 3, 2, 20.0, 5.0, high), ("A", 6, 2, 20.0, 5.0, low - 0.01)], FITS)
    moments = spark.createDataFrame([("A", d, 0.1 * d, 0.2) for d in (1, 3, 6)], "station_id string, duration_hr int, t3_lskew double, t4_lkurt double")
    got = {r.duration_hr: r for r in frequency.gev_diagnostics(maxima, fits, moments).collect()}
    assert {d: r.xi_flagged for d, r in got.items()} == {1: True, 3: False, 6: True}
    assert got[3].ams_t3_lskew == pytest.approx(0.3) and got[3].ams_t4_lkurt == 0.2
    # With two values, the distance comes from the fitted probabilities of 20 and 25 mm.
    probability = [math.exp(-((1 + high * (x - 20.0) / 5.0) ** (-1 / high))) for x in (20.0, 25.0)]
    distance = max(max((j + 1) / 2 - p, p - j / 2) for j, p in enumerate(probability))
    assert got[3].ks_stat == pytest.approx(distance, rel=1e-12)


def test_top_stations_break_ties_by_name(spark):
    rows = [("C", 24, 100, 5.0), ("A", 24, 100, 7.0), ("B", 24, 100, 5.0), ("D", 24, 100, 1.0), ("D", 1, 100, 90.0), ("D", 24, 50, 90.0)]
    idf = spark.createDataFrame([(*r, r[3] * r[1]) for r in rows], "station_id string, duration_hr int, return_period_yr int, intensity_mm_hr double, depth_mm double")
    assert [tuple(r) for r in frequency.top_stations(idf, 3).orderBy("rank").collect()] == [(1, "A", 7.0, 168.0), (2, "B", 5.0, 120.0), (3, "C", 5.0, 120.0)]


def test_fitted_points_of_a_power_law_lie_on_the_line(spark):
    # Depths of 10 * d^0.4 scale with K_q = 0.4 q, so observed and fitted points agree.
    ams = spark.createDataFrame([("A", d, 2000, 10.0 * d**0.4, 1.0) for d in (1, 3, 6, 24)], AMS)
    moments = scaling.log_moments(ams)
    fit = scaling.moment_scaling(moments)
    points = scaling.scaling_fit_points(moments, fit, scaling.scaling_class(fit)).collect()
    assert len(points) == 4 * fit.count()
    for p in points:
        assert p.log_moment == pytest.approx(p.q * (math.log(10) + 0.4 * math.log(p.duration_hr)), rel=1e-9)
        assert p.log_moment_fit == pytest.approx(p.log_moment, rel=1e-9)
        assert p.k_q == pytest.approx(0.4 * p.q, rel=1e-9) and p.k_q_fit == pytest.approx(0.4 * p.q, rel=1e-9)


def test_concentration_time_from_area(spark):
    schema = "station_id string, region string, area_km2 double, cn double, tc_hr double, length_m double, slope double, label string"
    rows = [("A", None, 50.0, 75.0, None, None, None, None), ("B", None, 0.0, 75.0, None, None, None, None), ("C", None, 50.0, 75.0, 2.0, None, None, None)]
    got = {r.station_id: (r.tc_hr, r.tc_source) for r in basins.basin_tc_from_area(basins.basin_table_scan(spark.createDataFrame(rows, schema))).collect()}
    assert got == {"A": (pytest.approx(0.5 * 50.0**0.38), "area"), "B": (None, None)}


def test_each_gauge_finds_its_one_basin(spark):
    stations = spark.createDataFrame([(s,) for s in "ABCD"], "station_id string")
    rows = [("A", "a", 50.0, 75.0, 3.0, None), ("B", "b1", 50.0, 75.0, 3.0, None), ("B", "b2", 50.0, 75.0, 3.0, None), ("C", "c", 900.0, 75.0, 3.0, "area"), ("X", "x", 50.0, 75.0, 3.0, None)]
    valid = spark.createDataFrame(rows, "station_id string, basin string, area_km2 double, cn double, tc_hr double, reason string")
    got = {r.station_id: (r.basin, r.error) for r in basins.basin_lookup(stations, valid).collect()}
    assert got == {"A": ("a", None), "B": (None, "duplicate_basin"), "C": ("c", "area"), "D": (None, "no_basin")}


def test_every_gauge_gets_all_scenario_basins(spark):
    stations = spark.createDataFrame([("A",), ("B",)], "station_id string")
    rows = basins.basin_scenarios(stations, "scenarios", amc="II").collect()
    expected = {(s, b, area, tc) for s in "AB" for b, area, _, tc in basins.archetype_basins("scenarios")}
    assert {(r.station_id, r.basin, r.area_km2, r.tc_hr) for r in rows} == expected and len(rows) == 6
    with pytest.raises(ValueError, match="mode"):
        basins.archetype_basins("other")


def test_hours_and_quality_counts_of_a_short_record(spark):
    # Made-up readings: one missing hour, one day missing between two days.
    first = [0.0] * 5 + [None] + [float(h) for h in range(6, 24)]
    rows = [day_row("A", dt.date(2001, 12, 31), first), day_row("A", dt.date(2002, 1, 2), 1.5, line=2), *record("B", dt.date(2001, 1, 1), 365, 0.2)]
    net = Network(spark, *tables(spark, rows))
    hours = {r.ts: r.raw_mm for r in records.hourly_unpivot(net.days).where("station_id = 'A'").collect()}
    start = dt.datetime(2001, 12, 31)
    expected = {start + dt.timedelta(hours=h): v for h, v in enumerate(first)} | {start + dt.timedelta(hours=48 + h): 1.5 for h in range(24)}
    assert hours == expected
    report = {r.station_id: r for r in net.qc.collect()}
    a, b = report["A"], report["B"]
    assert (a.n_hours_expected, a.n_hours_present, a.n_sentinel_masked, a.n_implausible_masked) == (72, 47, 0, 0)
    assert a.pct_missing == pytest.approx(100 * 25 / 72) and (a.first_ts, a.last_ts) == (start, dt.datetime(2002, 1, 2, 23))
    assert (b.n_hours_expected, b.n_hours_present, b.pct_missing, b.complete_years, b.rejected_years) == (8760, 8760, 0.0, [2001], [])
