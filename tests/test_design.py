"""Design storm, losses, unit hydrograph and routing against the sample station."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hyetos.operators import basins, design, runoff
from hyetos.settings import DEFAULTS

# The sample station's 50-year intensities (mm/h) at 1, 3, 6, 12, 24, 48, 72 h.
SAMPLE_I50 = [
    146.11516654737562, 71.73267718214869, 44.55975461413404, 24.622037269333052,
    13.096703873417681, 7.5581553974958995, 5.319484934267578,
]


@pytest.fixture(scope="module")
def sample_chain(spark):
    rows = [("S", d, 50, i, i * d) for d, i in zip((1, 3, 6, 12, 24, 48, 72), SAMPLE_I50)]
    idf = spark.createDataFrame(rows, "station_id string, duration_hr int, return_period_yr int, intensity_mm_hr double, depth_mm double")
    interp = design.idf_interpolation(idf)
    storm = design.design_storm(interp)
    stations = spark.createDataFrame([("S",)], "station_id string")
    basin = basins.basin_scenarios(stations, "single")
    return interp, storm, runoff.route(storm, basin)


def test_storm_total_and_peak(sample_chain):
    interp, storm, _ = sample_chain
    m = design.design_storm_metrics(storm, interp).collect()[0]
    assert abs(m.design_rain_mm - 314.32089296202435) < 1e-9 and m.mass_ok
    peak = storm.orderBy(F.desc("rain_mm")).first()
    assert abs(peak.rain_mm - 89.64425412604291) < 1e-9 and peak.hour == 12.0


def test_effective_rain_and_losses(sample_chain):
    _, _, routed = sample_chain
    eff = routed["effective"].where(F.col("step") == 48).collect()[0]
    assert abs(eff.eff_mm - 75.37959654927197) < 1e-9
    loss = routed["losses"].collect()[0]
    assert round(loss.total_runoff_mm, 1) == 231.5


def test_unit_hydrograph_and_peak_flow(sample_chain):
    _, _, routed = sample_chain
    uh = routed["uh"].collect()[0]
    assert uh.uh_ordinates == 40 and abs(uh.tp_hr - 1.925) < 1e-12 and round(uh.uh_volume_correction, 3) == 1.083
    assert abs(sum(uh.ordinates) - 1000 * 50 / (3600 * 0.25)) < 1e-9
    m = routed["metrics"].collect()[0]
    assert abs(m.peak_q_cms - 897.8589657666505) < 1e-6 and m.time_to_peak_hr == 14.0 and m.volume_ok
    assert routed["hydrograph"].count() == 135


def test_alternating_block_order(spark):
    rows = [("S", k, float(k), float(sum([5, 4, 3, 2, 1][:k])), float(sum([5, 4, 3, 2, 1][: k - 1]))) for k in range(1, 6)]
    interp = spark.createDataFrame(rows, "station_id string, step int, duration_hr double, cumulative_mm double, _prev double")
    settings = DEFAULTS.with_(dt_hr=24 / 5)
    storm = design.design_storm(interp, settings).orderBy("step").collect()
    assert [s.rain_mm for s in storm] == [1.0, 3.0, 5.0, 4.0, 2.0]


def test_basin_rules(spark):
    rows = [
        ("A", None, 50.0, 75.0, None, 8400.0, 0.021, "a"),
        ("B", None, 50.0, 75.0, None, 0.0, 0.02, None),
        ("C", None, 50.0, 75.0, 1.5, None, None, "c"),
        ("D", None, 300.0, 75.0, 3.0, None, None, "d"),
    ]
    table = spark.createDataFrame(
        rows, "station_id string, region string, area_km2 double, cn double, tc_hr double, length_m double, slope double, label string"
    )
    scan = {r.station_id: r for r in basins.basin_table_scan(table).collect()}
    assert abs(scan["A"].tc_hr - 1.5119031879) < 1e-9 and scan["A"].tc_source == "kirpich"
    assert scan["B"].load_error == "bad_length_slope" and scan["B"].basin == "B"
    reasons = {r.station_id: r.reason for r in basins.basin_validation(basins.basin_table_scan(table), DEFAULTS.with_(dt_hr=1.0)).collect()}
    assert reasons == {"A": "tp", "B": "bad_length_slope", "C": "tp", "D": "area"}
    cn = {r.amc: r.cn_adjusted for a in ("I", "III") for r in basins.basin_cn_amc(table.limit(1), a).collect()}
    assert abs(cn["I"] - 55.7522124) < 1e-6 and abs(cn["III"] - 87.3417722) < 1e-6
