"""Stage audit: failures, skips and stations that cannot be read."""

from __future__ import annotations

import datetime as dt

from conftest import HEADER, day_row, tables

from hyetos.plans.network import Network


def test_stage_status_and_errors(spark):
    few = [day_row("A", dt.date(2000, 1, 1), [1.0, 2.0, 3.0] + [None] * 21)]
    bad = [("B", "B.csv", 1, 2001, 13, 1, *[1.0] * 24, None)]
    files = [
        ("A.csv", "A", HEADER, 1, dt.datetime(2024, 1, 1)),
        ("B.csv", "B", HEADER, 1, dt.datetime(2024, 1, 1)),
    ]
    days, gf = tables(spark, few + bad, files)
    net = Network(spark, days, gf)
    status = {(r.station_id, r.stage): r.status for r in net.stage_status.collect()}
    assert status[("A", "read")] == "ok"
    assert status[("A", "descriptive")] == "failed"
    assert {status[("A", s)] for s in ("ams", "gev", "idf", "design_storm", "runoff", "scaling")} == {"skipped"}
    assert status[("B", "read")] == "failed"
    assert {status[("B", s)] for s in ("descriptive", "ams", "gev", "idf", "design_storm", "runoff", "scaling")} == {
        "not_run"
    }
    from hyetos.operators import status as status_ops

    reasons = spark.createDataFrame([], "station_id string, stage string, error_class string, message string")
    errors = {(r.station_id, r.stage): r.error_class for r in status_ops.station_errors(net.stage_status, reasons).collect()}
    assert errors[("A", "descriptive")] == "ValueError"
    assert errors[("A", "ams")] == "SkippedError"
    assert errors[("B", "read")] == "SchemaError"
    assert ("B", "ams") not in errors
