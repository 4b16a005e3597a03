"""Reading raw station files by column name."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hyetos.operators import records
from hyetos.plans.network import Network
from hyetos.sources.station_csv import read_station_files

HOURS = [f"HRF{i:02d}" for i in range(1, 25)]


def _write(folder, rel, text):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_columns_are_found_by_name(spark):
    root = tempfile.mkdtemp(prefix="stations-")
    usual = ",".join(["year", "month", "date", *HOURS]) + "\n"
    usual += "2000,1,1," + ",".join(["1.0"] * 24) + "\n"
    usual += "2000,1,2," + ",".join(["2.0"] * 23 + [""]) + "\n"
    _write(root, "north/A.csv", usual)
    # Reordered columns, an extra station column and a quoted remark with a comma.
    odd = ",".join(["station", "date", "month", "year", *HOURS, "remarks"]) + "\r\n"
    odd += "B,1,1,2000," + ",".join(["0.5"] * 24) + ',"wet, windy"\r\n'
    _write(root, "south/B.csv", odd)
    _write(root, "south/C.csv", ",".join(["year", "month", "date", *HOURS]) + "\n")
    days, files = read_station_files(spark, root)
    got = {r.source_file: r.station_id for r in files.collect()}
    assert got == {"north/A.csv": "A", "south/B.csv": "B", "south/C.csv": "C"}
    rows = {(r.station_id, r.line_no): r for r in days.collect()}
    assert set(rows) == {("A", 1), ("A", 2), ("B", 1)}
    assert rows[("B", 1)].year == 2000 and rows[("B", 1)].date == 1 and rows[("B", 1)].HRF24 == 0.5
    assert rows[("B", 1)].remarks == "wet, windy"
    assert rows[("A", 2)].HRF24 is None
    net = Network(spark, days, files, cut_lineage=False)
    assert {r.source_file: r.reason for r in net.rejected_files.collect()} == {"south/C.csv": "no_rows"}
    totals = {(r.station_id, r.day.day): r.total_mm for r in records.daily_totals(net.days).collect()}
    assert totals == {("A", 1): 24.0, ("A", 2): 46.0, ("B", 1): 12.0}
    assert days.where(F.col("station_id") == "A").count() == 2
