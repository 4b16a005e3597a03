"""Year completeness, annual maxima and their tie and boundary rules."""

from __future__ import annotations

import datetime as dt

from conftest import day_row, record, tables
from pyspark.sql import functions as F

from hyetos.plans.network import Network


def _net(spark, rows):
    days, gf = tables(spark, rows)
    return Network(spark, days, gf, cut_lineage=False)


def test_year_crossing_window_belongs_to_its_last_hour(spark):
    rows = record("A", dt.date(1999, 12, 30), 4, 0.0)
    rows[1] = day_row("A", dt.date(1999, 12, 31), [0.0] * 23 + [10.0], line=2)
    rows[2] = day_row("A", dt.date(2000, 1, 1), [10.0] + [0.0] * 23, line=3)
    net = _net(spark, rows)
    best = net.maxima.where((F.col("year") == 2000) & (F.col("duration_hr") == 3)).collect()[0]
    assert best.depth_mm == 20.0
    assert best.end_time == dt.datetime(2000, 1, 1, 0)


def test_earliest_window_wins_ties(spark):
    vals = [0.0] * 24
    vals[3] = 5.0
    vals[10] = 5.0
    net = _net(spark, [day_row("A", dt.date(2000, 6, 1), vals)])
    best = net.maxima.where(F.col("duration_hr") == 1).collect()[0]
    assert best.end_time == dt.datetime(2000, 6, 1, 3)


def test_sixteen_years_with_one_gappy_year_give_fifteen_maxima(spark):
    rows = []
    line = 1
    for year in range(1980, 1996):
        start = dt.date(year, 1, 1)
        n = (dt.date(year + 1, 1, 1) - start).days
        for i in range(n):
            day = start + dt.timedelta(days=i)
            gappy = year == 1985 and i < int(n * 0.2)
            rows.append(day_row("A", day, None if gappy else (1.0 if i % 7 == 0 else 0.0), line=line))
            line += 1
    net = _net(spark, rows)
    gate = {g.duration_hr: (g.n_years, g.passes) for g in net.gate.collect()}
    assert all(v == (15, True) for v in gate.values())
    ams = net.ams.where(F.col("duration_hr") == 24).collect()
    assert len(ams) == 15 and 1985 not in {a.year for a in ams}


def test_partial_first_year_can_be_complete(spark):
    net = _net(spark, record("A", dt.date(2000, 12, 1), 62, 0.5))
    years = {y.year: (y.n_hours, y.is_complete) for y in net.years.collect()}
    assert years[2000] == (31 * 24, True)
