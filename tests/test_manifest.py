"""Manifest parsing and resume."""

from __future__ import annotations

import datetime as dt

from hyetos.plans import runs
from hyetos.sources.manifest import failure_triage, manifest_scan


def test_only_complete_ok_lines_count(spark):
    # Made-up manifest lines for the test: ok, failed, torn and malformed.
    lines = [
        (0, '{"station_id": "A", "ok": true, "stages": [], "errors": [], "elapsed_s": 1.0, "config_hash": "abc"}'),
        (1, '{"station_id": "B", "ok": false, "stages": [], "errors": [], "elapsed_s": 1.0, "config_hash": "abc"}'),
        (2, '{"station_id": "C", "ok": true, "stages": ["descr'),
        (3, ""),
        (4, '{"station_id": 7, "ok": true}'),
        (5, '{"station_id": "D", "ok": "true"}'),
        (6, '{"station_id": "A", "ok": true, "stages": [], "errors": [], "elapsed_s": 1.0, "config_hash": "abc"}'),
    ]
    log = spark.createDataFrame(lines, "entry_id long, line string")
    got = {r.station_id: (r.n_ok_lines, r.last_entry_id) for r in manifest_scan(log).collect()}
    assert got == {"A": (2, 6)}
    files = spark.createDataFrame(
        [(f"{s}.csv", s, "h", 1, dt.datetime(2024, 1, 1)) for s in "ABCD"],
        "source_file string, station_id string, header string, size_bytes long, modified_at timestamp",
    )
    todo = {r.station_id for r in runs.incremental_stations(files.select("source_file", "station_id"), log).collect()}
    assert todo == {"B", "C", "D"}


def test_failures_per_settings_stage_and_class(spark):
    # Made-up manifest lines for the test.
    def line(station, ok, errors, config='"x"'):
        return f'{{"station_id": "{station}", "ok": {ok}, "errors": [{errors}], "config_hash": {config}}}'

    no_years = '{"stage": "ams", "error": "TooFewYears: 3 of 15"}'
    lines = [
        line("A", "false", no_years),
        line("A", "false", no_years),
        line("A", "false", no_years + ', {"stage": "ams", "error": "TooFewYears: again"}'),
        line("B", "false", '{"stage": "ams", "error": "TooFewYears"}'),
        line("B", "true", ""),
        line("C", "false", '{"error": "Torn"}', "null"),
        line("D", "false", no_years)[:-1],
        "",
    ]
    log = spark.createDataFrame(list(enumerate(lines)), "entry_id long, line string")
    got = {tuple(r) for r in failure_triage(log).collect()}
    assert got == {("x", "ams", "TooFewYears", 3, 2, 1, 3), (None, None, "Torn", 1, 1, 1, 5)}


def test_first_n_files_in_path_order(spark):
    files = spark.createDataFrame([(f"{c}/x.csv", c) for c in "dcba"], "source_file string, station_id string")
    assert [r.source_file for r in runs.first_n_files(files, 2).collect()] == ["a/x.csv", "b/x.csv"]
    assert runs.first_n_files(files, 0).count() == 4


def test_sample_is_repeatable(spark):
    files = spark.createDataFrame([(f"{i}.csv", f"S{i}") for i in range(30)], "source_file string, station_id string")
    a = {r.station_id for r in runs.station_sample(files, 5, seed=3).collect()}
    b = {r.station_id for r in runs.station_sample(files, 5, seed=3).collect()}
    assert a == b and len(a) == 5
