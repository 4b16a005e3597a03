"""Whole runs: tables written, manifest appended last, reruns and stopped runs without duplicates."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from conftest import HEADER, day_row, tables
from pyspark.sql import functions as F

from hyetos.operators.basins import archetype_basins
from hyetos.operators.runoff import flood_frequency
from hyetos.plans import runs
from hyetos.plans.catalog import station_errors_of
from hyetos.plans.network import Network
from hyetos.settings import DEFAULTS
from hyetos.sources.tables import path_exists


@pytest.fixture(scope="module")
def long_record():
    """Sixteen years of made-up rain: a storm each month, larger in some years, with 12 decimals."""
    rows, line = [], 0
    for n in range(16 * 365 + 4):
        day = dt.date(1980, 1, 1) + dt.timedelta(days=n)
        rain = [0.0] * 24
        if day.day == 15:
            size = 1 + (day.year * 7 + day.month * 5) % 13 / 7
            rain = [round(size * x, 12) for x in [0] * 8 + [1, 2, 4, 9, 16, 8, 5, 3, 2, 1, 1, 1, 0.5, 0.5, 0.5, 0.254]]
        line += 1
        rows.append(day_row("A", day, rain, "data/x/A.csv", line))
    return rows


def test_rerun_skips_finished_and_leaves_no_duplicates(spark, long_record, monkeypatch):
    source = tempfile.mkdtemp(prefix="tables-")
    days, files = tables(spark, long_record + [day_row("B", dt.date(1990, 1, 1), 1.0)])
    basins = "station_id string, region string, area_km2 double, cn double, tc_hr double, length_m double, slope double, label string"
    given = {"gauge_days": days, "gauge_files": files, "basins": spark.createDataFrame([], basins), "manifest_log": spark.createDataFrame([], "entry_id long, line string")}
    for name, table in given.items():
        table.write.parquet(f"{source}/{name}.parquet")
    out = "file:" + tempfile.mkdtemp(prefix="run-")
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(runs, "summary_table", lambda net: (_ for _ in ()).throw(InterruptedError()))
        runs.station_run(spark, source, out_dir=out)
    assert path_exists(spark, f"{out}/ams") and not path_exists(spark, f"{out}/manifest")
    first = runs.station_run(spark, source, out_dir=out)
    assert {r.station_id: r.ok for r in first.collect()} == {"A": True, "B": False}
    assert set(first.columns) == {"station_id", "ok", "stages", "failed_stages", "config_hash", "elapsed_s"}
    # The plain tables hold no rows of the stopped run.
    ams = spark.read.parquet(f"{out}/ams")
    assert ams.count() == 7 * 16
    assert ams.groupBy("station_id", "duration_hr", "year").count().where(F.col("count") > 1).count() == 0
    assert {r.config_hash for r in ams.select("config_hash").distinct().collect()} == {first.first().config_hash}
    assert tuple(spark.read.parquet(f"{out}/run_summary").select("matched", "skipped", "ok", "failed").first()) == (2, 0, 1, 1)
    second = runs.station_run(spark, source, out_dir=out)
    assert [r.station_id for r in second.collect()] == ["B"]
    assert spark.read.parquet(f"{out}/ams").count() == 7 * 16


def test_delivery_equals_the_same_data_in_tables(spark, long_record):
    text = [(r[1], r[2] + 1, ",".join(map(str, [*r[3:6], *r[6:30]]))) for r in long_record]
    other = [
        ("data/x/A.csv", 1, HEADER), ("data/B.csv", 1, HEADER), ("data/B.csv", 2, "1990,1,1," + ",".join(["tr"] + ["0"] * 23)),
        ("data/y/B.csv", 1, HEADER.replace("HRF03", "hrf03")), ("data/C.csv", 1, HEADER), ("data/D.csv", 1, "  "), ("data/E.txt", 1, HEADER),
    ]
    lines = spark.createDataFrame(text + other, "source_file string, line_no int, text string")
    got = {r.station_id: r for r in runs.delivery_run(spark, lines).collect()}
    assert {s: (r.n_files, r.read_error) for s, r in got.items()} == {"A": (1, None), "B": (2, "bad_value"), "C": (1, "no_rows"), "D": (1, "missing_column")}
    net = Network(spark, *tables(spark, long_record))
    metrics = net.routed["metrics"].first()
    assert got["A"].ok and got["A"].failed_stages == [] and not got["B"].ok
    assert got["A"].design_rain_mm == pytest.approx(net.storm_metrics.first().design_rain_mm, rel=1e-12)
    assert got["A"].peak_q_cms == pytest.approx(metrics.peak_q_cms, rel=1e-9)

    # Flood peaks of all periods, in the default basin and others.
    basins = [("default", 50.0, 75.0, 3.0), ("gully", 0.9, 85.0, 0.4), ("wide", 400.0, 80.0, 5.0)]
    floods = flood_frequency(spark, net.idf, basins).orderBy("return_period_yr").collect()
    assert {(r.basin, r.error) for r in floods} == {("default", None), ("gully", "tp"), ("wide", "area")}
    usual = [r for r in floods if r.basin == "default"]
    assert [r.return_period_yr for r in usual] == [2, 5, 10, 25, 50, 100]
    assert [r.total_runoff_mm for r in usual] == sorted(r.total_runoff_mm for r in usual)
    assert (usual[4].peak_q_cms, usual[4].time_to_peak_hr) == pytest.approx((metrics.peak_q_cms, metrics.time_to_peak_hr), rel=1e-9)
    assert all(r.peak_q_cms is None for r in floods if r.error)


def test_summary_has_the_scalars_of_every_stage(spark, long_record):
    net = Network(spark, *tables(spark, long_record + [day_row("B", dt.date(1990, 1, 1), 1.0)]), settings=DEFAULTS.with_(basin_source="scenarios"), share_days=True)
    got = {r.station_id: r.asDict() for r in runs.summary_table(net).collect()}
    net.release()
    a, b = got["A"], got["B"]
    assert (a["descriptive__first_year"], a["descriptive__n_complete_years"], a["aggregate__n_scales"], a["ams__n_years"], a["gev__n_years"]) == (1980, 16, 7, 16, 16)
    largest = max(max(r[6:30]) for r in long_record)
    assert a["ams__ams_max_1h_mm"] == pytest.approx(largest) and a["gev__fit_method"] == "lmom"
    assert all(0 <= a[f"gev__gev_ks_p_{d}h"] <= 1 and a[f"gev__gev_sigma_{d}h"] > 0 for d in DEFAULTS.durations_hr)
    labels = [r[0] for r in archetype_basins("scenarios")]
    assert a["runoff__n_basins"] == len(labels) == 3
    for label, area, *_ in archetype_basins("scenarios"):
        assert a[f"runoff__{label}__area_km2"] == area and a[f"runoff__{label}__uh_ordinates"] > 1
        rain, runoff, losses = (a[f"runoff__{label}__{c}"] for c in ("total_rain_mm", "total_runoff_mm", "losses_mm"))
        assert rain == pytest.approx(a["design_storm__design_rain_mm"]) and runoff + losses == pytest.approx(rain)
    assert a["scaling__scaling_type"] in ("simple", "multiscaling") and a["processed_at"] is not None
    # A single day is no complete year: the station has a row, without maxima or floods.
    assert b["ams__n_years"] is None and b["runoff__n_basins"] is None


def test_missing_catchment_is_a_basin_error(spark, long_record):
    none = spark.createDataFrame([], "station_id string, region string, area_km2 double, cn double, tc_hr double, length_m double, slope double, label string")
    days, files = tables(spark, long_record + [day_row("B", dt.date(1990, 1, 1), 1.0)])
    net = Network(spark, days, files, none, settings=DEFAULTS.with_(basin_source="table"))
    got = {(r.station_id, r.stage): r.error_class for r in station_errors_of(net).collect()}
    assert got["A", "runoff"] == "BasinError" and got["B", "runoff"] == "SkippedError"


def test_export_has_one_folder_per_station_in_key_order(spark):
    out = tempfile.mkdtemp(prefix="export-") + "/csv"
    first = spark.createDataFrame([("007", 24, 1990, 2.5), ("007", 3, 1991, None), ("007", 3, 1990, 1.0), ("x", 1, 1990, 3.0)], "station_id string, d int, year int, mm double")
    other = spark.createDataFrame([("007", "b, c", 1), ("007", "a", 2)], "station_id string, basin string, n int")
    runs.export_csv({"ams": (first, ["d", "year"]), "floods": (other, ["basin", "n"])}, out)
    folders = sorted(p.name for p in Path(out).iterdir() if p.is_dir())
    assert folders == ["station_id=007", "station_id=x"]
    text = {p.parent.name: p.read_text() for p in Path(out, "station_id=007").glob("*/*.csv")}
    assert text == {"table=ams": "d,year,mm\n3,1990,1.0\n3,1991,\n24,1990,2.5\n", "table=floods": 'basin,n\na,2\n"b, c",1\n'}
