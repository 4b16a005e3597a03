"""Station files and catchment sheets given as text lines."""

from __future__ import annotations

import pytest
from conftest import HOURS

from hyetos.operators.basins import basin_table_scan
from hyetos.plans import catalog
from hyetos.sources import csv_lines


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], "source_file string, line_no int, text string")


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("", [""]),
        (",a,,", ["", "a", "", ""]),
        ('"x, ""y""",2', ['x, "y"', "2"]),
        ('"",b', ["", "b"]),
        ('5" pipe,1', ['5" pipe', "1"]),
        ('"' + 'long ""note"", ' * 3000 + '",1', ['long "note", ' * 3000, "1"]),
    ],
)
def test_fields_of_a_line(spark, line, fields):
    df = spark.createDataFrame([(line,)], "text string")
    assert df.select(csv_lines.csv_fields(df.text)).first()[0] == fields


def test_station_rows_by_column_name(spark):
    hours = ",".join(HOURS[1:])
    # Made-up station files with typical faults.
    lines = _lines(spark, {
        "data/n/007.csv": ["", f"remarks,date,month,year,HRF01,{hours}", '"wet, windy",3,2,2001,0.254,tr,-99,NaN', "  ", "NA,x,2.5,2001,0.4*,1e1"],
        "data/n/empty.csv": ["year,month,date"],
        "data/n/odd.csv": ["year,hrf01, HRF02,HRF03", "1999,1,2,3"],
        "data/n/007.csv.bak": ["year", "1"],
        "data/n/008.CSV": ["year", "1"],
    })
    got = {(r.source_file, r.line_no): r for r in csv_lines.station_rows(lines).collect()}
    assert set(got) == {("data/n/007.csv", 1), ("data/n/007.csv", 2), ("data/n/odd.csv", 1)}
    first, second, odd = got["data/n/007.csv", 1], got["data/n/007.csv", 2], got["data/n/odd.csv", 1]
    assert (first.station_id, first.year, first.month, first.date, first.remarks) == ("007", 2001, 2, 3, "wet, windy")
    assert (first.HRF01, first.HRF02, first.HRF03, first.HRF04, first.HRF05, first.n_bad_values) == (0.254, None, -99.0, None, None, 1)
    assert (second.remarks, second.date, second.month, second.HRF01, second.HRF02, second.n_bad_values) == (None, None, None, None, 10.0, 1)
    assert (odd.HRF01, odd.HRF02, odd.HRF03) == (None, None, 3.0)
    assert {r.station_id for r in csv_lines.station_files(lines).collect()} == {"007", "empty", "odd"}


def test_catchment_sheets(spark):
    lines = _lines(spark, {
        "catchments/a.csv": [" Area_KM2 ,STATION_ID,cn,Length_m,slope,label", '12 km2,007,70,,,"Weir, upper"', "5, 8 ,81,1000,0.01,"],
        "catchments/b.csv": ["station_id,area_km2", "1,2"],
    })
    rows = basin_table_scan(csv_lines.sheet_rows(lines), keep=("source_file", "line_no")).orderBy("line_no").collect()
    assert [(r.line_no, r.station_id, r.area_km2, r.cn, r.tc_source, r.basin) for r in rows] == [
        (1, "007", None, 70.0, None, "Weir, upper"), (2, " 8 ", 5.0, 81.0, "kirpich", " 8 "),
    ]
    assert [tuple(r) for r in csv_lines.rejected_sheets(lines).collect()] == [("catchments/b.csv", ["cn"])]


def test_scans_list_files_and_rejected_sheets(spark, tmp_path):
    # A made-up delivery: a station file without data and a sheet without cn.
    lines = _lines(spark, {"data/empty.csv": ["year,month,date"], "data/one.csv": ["year", "2001"], "catchments/b.csv": ["station_id,area_km2", "1,2"]})
    lines.write.parquet(f"{tmp_path}/raw_lines.parquet")
    out = f"{tmp_path}/out"
    assert [r.source_file for r in catalog.station_csv_scan(spark, str(tmp_path), out).collect()] == ["data/one.csv"]
    assert catalog.basin_csv_scan(spark, str(tmp_path), out).count() == 0
    listed = spark.read.parquet(f"{out}/station_files").collect()
    assert {tuple(r) for r in listed} == {("data/empty.csv", "empty", "year,month,date"), ("data/one.csv", "one", "year")}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/rejected_sheets").collect()] == [("catchments/b.csv", ["cn"])]


def test_one_step_reads_all_columns(spark):
    lines = spark.createDataFrame([("data/a/1.csv", 1, "year")], "source_file string, line_no int, text string")
    plan = csv_lines.station_rows(lines)._jdf.queryExecution().optimizedPlan().toString()
    # A pattern per hour would make code too long for the JVM to compile.
    assert plan.count("RLIKE") < 24
