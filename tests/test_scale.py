"""How reports lay out their work, so that one task's share and the written bytes stay small."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow as pa
import pytest
from conftest import day_row, record, tables
from pyspark.sql import functions as F

from hyetos.operators import records, windows
from hyetos.plans import network
from hyetos.plans.network import Network


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_rows_are_dealt_before_they_are_sorted(spark):
    net = Network(spark, *tables(spark, record("A", dt.date(2000, 1, 1), 3, 1.0)))
    # Once, in the tasks that they are dealt to; not in those that read them.
    assert _plan(net.kept).count("Sort [station_id") == 1


def test_a_station_delivered_very_often_is_spread_by_day(spark, monkeypatch):
    monkeypatch.setattr(network, "ROWS_PER_TASK", 10)
    copies = [row for i in range(4) for row in record("A", dt.date(2000, 1, 1), 3, 1.0 + i, f"{i}/A.csv")]
    net = Network(spark, *tables(spark, [*copies, *record("B", dt.date(2000, 1, 1), 3, 9.0)]))
    assert net.crowded == ["A"]
    assert re.search(r"hashpartitioning\(station_id#\d+, day#\d+, \d+\), REPARTITION", _plan(net.kept))
    assert sorted((r.station_id, r.source_file, r.HRF01) for r in net.kept.collect()) == [("A", "0/A.csv", 1.0)] * 3 + [("B", "B.csv", 9.0)] * 3
    assert {r.station_id: r.maxima[0].units // records.UNITS_PER_MM for r in net.years.collect()} == {"A": 1, "B": 9}


def test_missing_days_are_found_from_dates_alone(spark):
    net = Network(spark, *tables(spark, record("A", dt.date(2000, 1, 1), 3, 1.0)))
    # Only distinct dates, not rows with hours, are sorted by station.
    assert re.search(r"Window \[lead\(day.*\n.*Sort .*\n.*Exchange .*\n.*HashAggregate\(keys=\[station_id#\d+, day#\d+\]", _plan(net.blocks))


@pytest.mark.parametrize("report", [windows.rolling_depth, windows.rolling_depth_strict, windows.window_completeness])
def test_times_repeat_within_short_reach(spark, report):
    net = Network(spark, *tables(spark, record("A", dt.date(2000, 1, 1), 20, 1.0)))
    times = [r.ts for r in report(net.hourly_windows).collect()]
    durations = len(net.settings.durations_hr)
    assert len(times) == 20 * 24 * durations
    # A week of every duration comes before the next week, so that files hold each time about once.
    assert len(set(times[: 168 * durations])) == 168


def test_years_of_a_station_are_summed_together(spark):
    net = Network(spark, *tables(spark, record("A", dt.date(2008, 12, 30), 1200, 1.0)))
    together = windows._each_year(net.hours, net.bounds, (), net.settings, lambda years: pa.table({"n": pa.array([len(years)], pa.int32())}), "n int", windows.SPAN)
    assert sorted(r.n for r in together.collect()) == [2, 3]  # 2008 and 2009, then 2010 to 2012


def test_days_of_equal_hours_travel_as_one_value(spark):
    # Made-up readings: a dry day, one with rain in a single hour, one without any reading.
    days = [day_row("A", dt.date(2000, 1, i), hours, line=i) for i, hours in enumerate((0.0, [0.0] * 23 + [1.0], None), 1)]
    net = Network(spark, *tables(spark, days))
    assert [len(r.raw) for r in net.readings.orderBy("day").collect()] == [1, 24, 1]
    year = net.years.first()
    assert (year.n_hours, year.n_observed, [m.units for m in year.maxima]) == (72, 48, [records.UNITS_PER_MM] * len(year.maxima))


def test_windows_reach_back_to_years_summed_elsewhere(spark):
    net = Network(spark, *tables(spark, record("A", dt.date(2009, 12, 30), 4, 1.0)))
    deepest = {(r.year, m.duration_hr): (m.units / records.UNITS_PER_MM, m.n_window, m.end_time) for r in net.years.collect() for m in r.maxima}
    assert deepest[2009, 72] == (48, 48, dt.datetime(2009, 12, 31, 23))
    assert deepest[2010, 72] == (72, 72, dt.datetime(2010, 1, 1, 23))


def test_hours_of_a_day_are_timed_at_once(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # The clocks of this zone skip an hour on that day; gauges do not.
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        series = records.hourly_series(Network(spark, *tables(spark, record("A", dt.date(2020, 3, 29), 1, 1.0))).days)
        assert "timestampadd" not in _plan(series).lower()
        assert sorted(r.ts for r in series.collect()) == [dt.datetime(2020, 3, 29, h) for h in range(24)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tasks_follow_the_number_of_day_rows(spark, monkeypatch):
    monkeypatch.setattr(network, "ROWS_PER_TASK", 10)
    net = Network(spark, *tables(spark, record("A", dt.date(2000, 1, 1), 200, 1.0)))
    assert net.n_tasks == 20
    # Dry hours compress to almost nothing, so Spark must not merge tasks by their bytes.
    assert re.search(r"hashpartitioning\(station_id#\d+, span#\d+, 20\), REPARTITION_BY_NUM", _plan(net.kept))


def test_day_rows_with_repeats_move_once_to_their_years(spark):
    first, again = record("A", dt.date(2000, 1, 1), 3, 1.0, "a.csv"), record("A", dt.date(2000, 1, 1), 3, 2.0, "b.csv")
    net = Network(spark, *tables(spark, again + first))
    assert _plan(net.hourly_windows).count("REPARTITION_BY") == 1
    assert not re.search(r"hashpartitioning\(station_id#\d+, day#\d+", _plan(net.hourly_windows))
    assert {(m.duration_hr, m.units / records.UNITS_PER_MM) for r in net.years.collect() for m in r.maxima} >= {(1, 1.0), (72, 72.0)}


def test_hours_of_one_year_are_written_together(spark):
    years = (1990, 2000, 2010)
    rows = [r for i in range(12) for y in years for r in record(f"{y}-{i}", dt.date(y, 1, 1), 1, 1.0)]
    hours = Network(spark, *tables(spark, rows)).hourly_windows
    places = hours.select(F.year("ts").alias("year"), F.spark_partition_id().alias("task")).distinct().collect()
    # Files with many years hold too many times for Parquet to number them.
    assert {r.year for r in places} == set(years)
    assert len(places) <= 2 * len(years)
