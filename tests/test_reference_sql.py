"""The Spark jobs against plain SQL statements of the same definitions."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from hyetos.operators import extremes, reference_sql
from hyetos.plans.network import Network


def _duck(folder):
    con = duckdb.connect()
    for t in ("gauge_days", "gauge_files", "basins", "manifest_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _same(a: pd.DataFrame, b: pd.DataFrame, keys):
    assert len(a) == len(b)
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)[a.columns]
    for c in a.columns:
        if a[c].dtype.kind == "f" or b[c].dtype.kind == "f":
            assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=1e-9, equal_nan=True), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_annual_maxima_and_gate(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    net = Network.from_folder(spark, path)
    con = _duck(path)
    _same(net.rejected_files.toPandas(), con.execute(reference_sql.STATION_FILE_VALIDATION_SQL).df(), ["source_file"])
    _same(
        extremes.year_completeness_output(net.years).toPandas(),
        con.execute(reference_sql.YEAR_COMPLETENESS_SQL).df(),
        ["station_id", "year"],
    )
    _same(net.gate.toPandas(), con.execute(reference_sql.AMS_YEAR_GATE_SQL).df(), ["station_id", "duration_hr"])
    _same(net.ams.toPandas(), con.execute(reference_sql.ANNUAL_MAXIMA_SQL).df(), ["station_id", "duration_hr", "year"])


SIMPLE = {
    "daily_totals": ["station_id", "day"],
    "descriptive_stats": ["station_id"],
    "station_file_collisions": ["station_id"],
    "basin_table_scan": ["station_id", "basin", "area_km2"],
    "basin_validation": ["station_id", "basin", "area_km2"],
    "manifest_scan": ["station_id"],
    "incremental_stations": ["station_id"],
}


@pytest.mark.parametrize("name", sorted(SIMPLE))
def test_reports_match_sql(spark, data_dir, name):
    from hyetos.plans import catalog

    path = os.path.join(data_dir, "sf0.01")
    got = getattr(catalog, name)(spark, path).toPandas()
    want = _duck(path).execute(getattr(reference_sql, name.upper() + "_SQL")).df()
    if name == "station_file_collisions":
        got["files"] = got["files"].map(list)
        want["files"] = want["files"].map(list)
    _same(got, want, SIMPLE[name])
