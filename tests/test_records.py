"""Reading, validation, de-duplication, masking and gap filling."""

from __future__ import annotations

import datetime as dt

from conftest import HEADER, day_row, record, tables
from pyspark.sql import functions as F

from hyetos.operators import records, statistics, windows
from hyetos.plans.network import Network


def _net(spark, rows, files=None):
    days, gf = tables(spark, rows, files)
    return Network(spark, days, gf, cut_lineage=False)


def test_sentinel_is_masked_and_never_summed(spark):
    vals = [1.0] * 24
    vals[5] = -99
    net = _net(spark, [day_row("A", dt.date(2000, 1, 1), vals)])
    daily = records.daily_totals(net.days).collect()[0]
    assert daily.total_mm == 23.0 and daily.n_observed == 23
    flags = [r.qc_flag for r in records.qc_mask(net.days).orderBy("ts").collect()]
    assert flags.count("sentinel") == 1 and flags[5] == "sentinel"


def test_quality_classes_at_the_bounds(spark):
    vals = [0.0, 250.0, 250.1, -0.1, float("nan")] + [0.0] * 19
    net = _net(spark, [day_row("A", dt.date(2000, 1, 1), vals)])
    rows = records.qc_mask(net.days).orderBy("ts").collect()[:5]
    assert [r.qc_flag for r in rows] == ["valid", "valid", "implausible", "sentinel", "missing"]
    assert [r.precip_mm for r in rows] == [0.0, 250.0, None, None, None]


def test_missing_day_becomes_24_missing_hours(spark):
    net = _net(spark, [day_row("A", dt.date(2000, 1, 1), 1.0, line=1), day_row("A", dt.date(2000, 1, 3), 1.0, line=2)])
    hours = records.hourly_series(net.days).collect()
    assert len(hours) == 72
    assert sum(1 for h in hours if h.precip_mm is None) == 24
    assert {h.qc_flag for h in hours if h.precip_mm is None} == {"absent"}
    gaps = records.gap_days(net.days).collect()
    assert [g.day for g in gaps] == [dt.date(2000, 1, 2)]


def test_first_copy_of_a_day_wins_even_when_all_sentinels(spark):
    rows = [
        day_row("A", dt.date(2000, 1, 1), -99, line=1),
        day_row("A", dt.date(2000, 1, 1), 2.0, line=2),
        day_row("A", dt.date(2000, 1, 2), 1.0, line=3),
    ]
    net = _net(spark, rows)
    kept = records.dedup_output(net.kept).orderBy("day").collect()
    assert [k.line_no for k in kept] == [1, 3]
    first_day = records.daily_totals(net.days).orderBy("day").collect()[0]
    assert first_day.total_mm is None and first_day.n_observed == 0


def test_files_are_rejected_whole_and_others_continue(spark):
    good = record("A", dt.date(2000, 1, 1), 3, 1.0)
    bad_date = [("B", "B.csv", 1, 2001, 2, 30, *[1.0] * 24, None)]
    no_hrf24 = record("C", dt.date(2000, 1, 1), 2, 1.0)
    files = [
        ("A.csv", "A", HEADER, 1, dt.datetime(2024, 1, 1)),
        ("B.csv", "B", HEADER, 1, dt.datetime(2024, 1, 1)),
        ("C.csv", "C", HEADER.replace(",HRF24", ""), 1, dt.datetime(2024, 1, 1)),
        ("D.csv", "D", HEADER, 1, dt.datetime(2024, 1, 1)),
    ]
    net = _net(spark, good + bad_date + no_hrf24, files)
    rejected = {r.source_file: (r.reason, r.n_bad_dates) for r in net.rejected_files.collect()}
    assert rejected == {"B.csv": ("bad_date", 1), "C.csv": ("missing_column", 0), "D.csv": ("no_rows", 0)}
    assert {r.station_id for r in net.days.select("station_id").distinct().collect()} == {"A"}


def test_reordered_header_with_extra_columns_is_valid(spark):
    header = "station,date,month,year," + ",".join(f"HRF{i:02d}" for i in range(1, 25)) + ",remarks"
    files = [("A.csv", "A", header, 1, dt.datetime(2024, 1, 1))]
    net = _net(spark, record("A", dt.date(2000, 1, 1), 2, 1.0), files)
    assert net.rejected_files.count() == 0
    assert records.daily_totals(net.days).count() == 2


def test_lenient_and_strict_windows(spark):
    vals = [1.0] * 20 + [None] * 4
    net = _net(spark, [day_row("A", dt.date(2000, 1, 1), 0.0, line=1), day_row("A", dt.date(2000, 1, 2), vals, line=2)])
    at = dt.datetime(2000, 1, 2, 23)
    lenient = windows.rolling_depth(net.hourly_windows).where((F.col("ts") == at) & (F.col("duration_hr") == 24)).collect()[0]
    strict = windows.rolling_depth_strict(net.hourly_windows).where((F.col("ts") == at) & (F.col("duration_hr") == 24)).collect()[0]
    comp = windows.window_completeness(net.hourly_windows).where((F.col("ts") == at) & (F.col("duration_hr") == 24)).collect()[0]
    assert lenient.depth_mm == 20.0
    assert strict.depth_mm is None and strict.n_observed == 20
    assert abs(comp.completeness - 20 / 24) < 1e-12


def test_window_at_record_start_counts_only_hours_so_far(spark):
    net = _net(spark, [day_row("A", dt.date(2000, 1, 1), 1.0)])
    first = windows.window_completeness(net.hourly_windows).where(
        (F.col("ts") == dt.datetime(2000, 1, 1, 0)) & (F.col("duration_hr") == 72)
    ).collect()[0]
    assert first.completeness == 1.0


def test_blocks_start_at_the_first_midnight(spark):
    net = _net(spark, record("A", dt.date(1969, 1, 1), 20, 1.0))
    seven = statistics.block_aggregate(net.days).where(F.col("scale") == "7D").orderBy("block_start").collect()
    assert [b.block_start.day for b in seven] == [1, 8, 15]
    assert seven[0].total_mm == 168.0 and seven[2].total_mm is None


def test_lag_one_autocorrelation_bridges_gaps(spark):
    vals = [0, 1, None, 5, 2, 0, 7] + [None] * 17
    net = _net(spark, [day_row("A", dt.date(2000, 1, 1), vals)])
    blocks = statistics.block_aggregate(net.days)
    r1 = statistics.lag1_autocorrelation(net.days, blocks).where(F.col("scale") == "1h").collect()[0]
    assert r1.n_values == 6
    assert abs(r1.r1 - (-0.3721678276)) < 1e-9


def test_all_dry_station_survives(spark):
    net = _net(spark, record("A", dt.date(2000, 1, 1), 3, 0.0))
    d = net.descriptive.collect()[0]
    assert d.mean_mm == 0.0 and d.variance == 0.0 and d.cv is None and d.prob_dry == 1.0
    r1 = statistics.lag1_autocorrelation(net.days, net.blocks).where(F.col("scale") == "1h").collect()[0]
    assert r1.r1 is None


def test_revised_days_compare_all_readings(spark):
    day = dt.date(2001, 5, 1)
    wet, rewritten = [1.0] * 24, [1.0] * 22 + [None, 3.5]
    rows = [
        day_row("A", day, -99, "a.csv", 1),
        day_row("A", day, wet, "a.csv", 2),
        day_row("A", day, wet, "b.csv", 1),
        day_row("B", day, wet, "c.csv", 1),
        day_row("B", day, rewritten, "d.csv", 1),
        day_row("C", day, [float("nan")] * 24, "e.csv", 1),
        day_row("C", day, [None] * 24, "e.csv", 2),
        day_row("D", day, wet, "f.csv", 1),
    ]
    days, files = tables(spark, rows)
    got = {tuple(r) for r in records.revised_days(records.valid_rows(days, files)).collect()}
    assert got == {("A", day, 3, 2, 24, "a.csv", None, 24.0), ("B", day, 2, 2, 2, "c.csv", 24.0, 25.5)}
