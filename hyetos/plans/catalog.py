"""Every report of the library as a function of (spark, tables_dir).

``tables_dir`` holds the network's Parquet tables (``gauge_days``,
``gauge_files``, ``basins``, ``manifest_log``). Each function plans one
result over all stations and returns it as a DataFrame; nothing is collected
to the driver. Functions ending in ``_of`` take a prepared :class:`Network`
so that callers can combine several results over shared layers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.operators import basins as basin_ops
from hyetos.operators import extremes, frequency, records, runoff, scaling, windows
from hyetos.operators import status as status_ops
from hyetos.plans import runs
from hyetos.plans.network import Network
from hyetos.settings import DEFAULTS, SINGLE_BASIN, Settings
from hyetos.sources import csv_lines
from hyetos.sources.manifest import failure_triage as triage_failures
from hyetos.sources.manifest import manifest_scan as scan_manifest
from hyetos.sources.tables import read_table, work_dir

# Catchments of a made-up planning area: label, area km2, curve number, tc hours.
PLANNED_BASINS = (("weir", 18.0, 70.0, 2.0), ("estate", 4.5, 82.0, 0.8), ("valley", 210.0, 78.0, 9.0), ("gully", 0.9, 85.0, 0.4))


def _net(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS, share_days: bool = False) -> Network:
    return Network.from_folder(spark, tables_dir, settings, share_days=share_days)


# -- files and records ---------------------------------------------------------


def station_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).rejected_files


def station_csv_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The day rows of newly delivered station files, read by column name.

    Also lists every station file, those without data included, with station_id and header
    in the new Parquet folder ``<out_dir>/station_files``. Without ``out_dir``, the list
    goes to a fresh folder in the shared work folder.
    """
    lines = read_table(spark, tables_dir, "raw_lines")
    csv_lines.station_files(lines).write.parquet(f"{out_dir or work_dir(spark, 'delivery')}/station_files")
    return csv_lines.station_rows(lines)


def basin_csv_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catchments of newly delivered sheets, with derived times of concentration.

    Also reports each rejected sheet with the required columns it lacks in the new Parquet
    folder ``<out_dir>/rejected_sheets``. Without ``out_dir``, the report goes to a fresh
    folder in the shared work folder.
    """
    lines = read_table(spark, tables_dir, "raw_lines")
    csv_lines.rejected_sheets(lines).write.parquet(f"{out_dir or work_dir(spark, 'delivery')}/rejected_sheets")
    sheets = csv_lines.sheet_rows(lines)
    return basin_ops.basin_table_scan(sheets, keep=("source_file", "line_no"))


def station_file_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.file_collisions(read_table(spark, tables_dir, "gauge_files"))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.dedup_output(_net(spark, tables_dir).kept)


def revised_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On which days do repeated readings of a gauge disagree, and how much rain does the kept one miss?"""
    net = _net(spark, tables_dir)
    return records.revised_days(records.valid_rows(net.gauge_days, net.valid_files), net.settings)


def hourly_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.hourly_unpivot(_net(spark, tables_dir).days)


def qc_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.qc_mask(_net(spark, tables_dir).days)


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.gap_days(_net(spark, tables_dir).days)


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.hourly_series(_net(spark, tables_dir).days)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.daily_totals(_net(spark, tables_dir).days)


def year_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.year_completeness_output(_net(spark, tables_dir).calendar)


def qc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).qc


def station_inspect_of(net: Network) -> DataFrame:
    """Quality report of every station id, or the reason its files were all rejected."""
    readable = net.valid_files.select("station_id").distinct()
    first_reason = (
        net.rejected_files.join(readable, "station_id", "left_anti")
        .groupBy("station_id")
        .agg(F.min_by("reason", "source_file").alias("error"))
    )
    qc = net.qc.withColumn("pct_missing", F.round("pct_missing", 3))
    return (
        net.stations.join(qc, "station_id", "left")
        .join(first_reason, "station_id", "left")
        .select(
            "station_id",
            "n_hours_expected",
            "n_hours_present",
            "n_sentinel_masked",
            "n_implausible_masked",
            "pct_missing",
            "first_ts",
            "last_ts",
            "complete_years",
            "rejected_years",
            "error",
        )
    )


def station_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_inspect_of(_net(spark, tables_dir))


# -- windows -------------------------------------------------------------------


def rolling_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.rolling_depth(_net(spark, tables_dir).hourly_windows)


def rolling_depth_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.rolling_depth_strict(_net(spark, tables_dir).hourly_windows)


def window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_completeness(_net(spark, tables_dir).hourly_windows)


# -- descriptive statistics ----------------------------------------------------


def descriptive_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).descriptive


def l_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).l_moments


def block_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).blocks


def scale_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).scale_stats


def lag1_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).lag1


def descriptive_profile_of(net: Network) -> DataFrame:
    """The descriptive stage's scalars, one row per station whose stage succeeded."""
    qc = net.qc.select(
        "station_id",
        "pct_missing",
        "n_hours_expected",
        "n_hours_present",
        "n_sentinel_masked",
        F.size("complete_years").alias("n_complete_years"),
        F.size("rejected_years").alias("n_rejected_years"),
        F.when(F.size("rejected_years") > 0, F.array_join(F.col("rejected_years").cast("array<string>"), ",")).alias(
            "rejected_years"
        ),
        F.year("first_ts").alias("first_year"),
        F.year("last_ts").alias("last_year"),
    )
    lm = net.l_moments.select("station_id", "l1", "l2", "lcv", "l3", "t3_lskew", "l4", "t4_lkurt")
    r1 = net.lag1.groupBy("station_id").pivot("scale", ["1h", "3h", "6h", "12h", "1D", "7D", "15D"]).agg(F.first("r1"))
    r1 = r1.select("station_id", *[F.col(s).alias(f"r1_{s}") for s in ["1h", "3h", "6h", "12h", "1D", "7D", "15D"]])
    return (
        net.descriptive_ok.join(qc, "station_id")
        .join(net.descriptive, "station_id")
        .join(lm, "station_id", "left")
        .join(r1, "station_id", "left")
    )


def descriptive_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = _net(spark, tables_dir, share_days=True)
    net.years = net.station_years((), series=True)  # no column needs their largest windows
    return descriptive_profile_of(net)


# -- annual maxima -------------------------------------------------------------


def annual_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).ams


def ams_year_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).gate


def ams_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.ams_summary(_net(spark, tables_dir).ams)


def ams_monotonic_of(net: Network) -> DataFrame:
    return extremes.ams_monotonic_check(net.ams)


def ams_monotonic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ams_monotonic_of(_net(spark, tables_dir))


def ams_partial_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.ams_partial_windows(_net(spark, tables_dir).ams)


def ams_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.ams_histogram(_net(spark, tables_dir).ams)


# -- frequency analysis --------------------------------------------------------


def gev_fit_lmom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).gev_lmom


def gev_fit_mle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).gev_mle


def gev_ks_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = _net(spark, tables_dir)
    return frequency.gev_ks_test(net.ams, net.gev_lmom)


def gev_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = _net(spark, tables_dir)
    return frequency.gev_diagnostics(net.ams, net.gev_lmom, net.ams_lmom, net.settings)


def gev_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = _net(spark, tables_dir)
    return frequency.gev_density_curve(net.ams, net.gev_lmom)


def idf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).idf


def idf_table_mle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir, DEFAULTS.with_(fit_method="mle")).idf


def idf_check_of(net: Network) -> DataFrame:
    return frequency.idf_monotonic_check(net.idf)


def idf_uncertainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How uncertain are the design depths, given how few annual maxima they rest on?"""
    net = _net(spark, tables_dir)
    return frequency.idf_uncertainty(net.ams, net.idf, net.settings)


def idf_monotonic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idf_check_of(_net(spark, tables_dir))


def top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.top_stations(_net(spark, tables_dir).idf)


# -- scaling -------------------------------------------------------------------


def moment_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).scaling


def scaling_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).scaling_class.drop("K_intercept")


def scaling_fit_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = _net(spark, tables_dir)
    return scaling.scaling_fit_points(net.log_moments, net.scaling, net.scaling_class)


# -- design storm ----------------------------------------------------------------


def idf_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).interp.drop("_prev")


def design_storm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).storm


def design_storm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).storm_metrics


# -- basins --------------------------------------------------------------------


def basin_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basin_ops.basin_table_scan(read_table(spark, tables_dir, "basins"))


def basin_tc_kirpich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basin_ops.basin_tc_kirpich(read_table(spark, tables_dir, "basins"))


def basin_tc_from_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basin_ops.basin_tc_from_area(basin_ops.basin_table_scan(read_table(spark, tables_dir, "basins")))


def basin_cn_amc(spark: SparkSession, tables_dir: str, amc: str = "II") -> DataFrame:
    return basin_ops.basin_cn_amc(read_table(spark, tables_dir, "basins"), amc)


def basin_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).basin_valid


def basin_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).basin_lookup


def basin_scenarios(spark: SparkSession, tables_dir: str, mode: str = "single") -> DataFrame:
    stations = read_table(spark, tables_dir, "gauge_files").select("station_id").distinct()
    return basin_ops.basin_scenarios(stations, mode)


def unit_hydrograph(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = _net(spark, tables_dir)
    ok = net.basin_lookup.where(F.col("error").isNull())
    uh = runoff.unit_hydrograph(ok, net.settings)
    return uh.select(
        "station_id", "area_km2", "tc_hr", "tp_hr", "qp_unit_cms_per_mm", "uh_volume_correction", "uh_ordinates",
        "ordinates",
    )


# -- runoff (single default basin) -----------------------------------------------


def effective_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    eff = _net(spark, tables_dir).routed["effective"]
    return eff.select("station_id", "basin", "step", "rain_mm", "cumulative_mm", "eff_mm")


def runoff_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).routed["losses"]


def runoff_convolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).routed["q"]


def hydrograph_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).routed["hydrograph"]


def hydrograph_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).routed["metrics"]


def peak_flow_amc_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-basin flood peak under dry, average and wet antecedent conditions."""
    net = _net(spark, tables_dir)
    label, area, cn, tc = SINGLE_BASIN
    storm = net.storm.join(net.storm_ok, "station_id", "left_semi")
    classes = F.array(
        *[F.struct(F.lit(a).alias("amc"), basin_ops.amc_cn(F.lit(cn), a).alias("cn")) for a in ("I", "II", "III")]
    )
    rows = net.storm_ok.select("station_id", F.explode(classes).alias("c")).select(
        "station_id",
        F.concat(F.lit(label + "_"), F.col("c.amc")).alias("basin"),
        F.lit(area).alias("area_km2"),
        F.col("c.cn").alias("cn"),
        F.lit(tc).alias("tc_hr"),
        F.col("c.amc").alias("amc"),
    )
    routed = runoff.route(storm, rows, net.settings)
    ok = routed["metrics"].where("volume_ok")
    return (
        ok.join(routed["losses"], ["station_id", "basin"])
        .join(rows.select("station_id", "basin", "amc", "cn"), ["station_id", "basin"])
        .select("station_id", "amc", "cn", "total_runoff_mm", "peak_q_cms", "time_to_peak_hr")
    )


def scenario_screening(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flood peaks of every station's design storm on the three archetype catchments.

    Hydrographs and a summary are written to ``out_dir``, or to a fresh folder in the shared work folder.
    """
    settings = DEFAULTS.with_(basin_source="scenarios")
    net = _net(spark, tables_dir, settings)
    ok = net.runoff_ok
    summary = net.run_basins.join(ok, "station_id", "left_semi").groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("runoff__n_basins")
    )
    runs.write_tables(
        {"hydrograph": net.routed["hydrograph"].join(ok, "station_id", "left_semi"), "summary": summary},
        out_dir or work_dir(spark, "scenario_screening"),
        settings.config_hash(),
    )
    m = net.routed["metrics"].join(net.routed["losses"], ["station_id", "basin"])
    return m.join(ok, "station_id", "left_semi").select(
        "station_id",
        "basin",
        "peak_q_cms",
        "time_to_peak_hr",
        "base_time_hr",
        "volume_m3",
        "total_runoff_mm",
        "runoff_coefficient",
    )


def catchment_runoff(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Table mode: each station's storm through its own catchment, or the reason it failed.

    Hydrographs are written to ``out_dir``, or to a fresh folder in the shared work folder.
    """
    net = _net(spark, tables_dir, DEFAULTS.with_(basin_source="table"))
    lookup = net.basin_lookup.join(net.storm_ok, "station_id", "left_semi")
    m = net.routed["metrics"].join(net.routed["losses"], ["station_id", "basin"]).select(
        "station_id", "peak_q_cms", "time_to_peak_hr", "total_runoff_mm", "volume_ok"
    )
    eff_ok = net.routed["effective"].select("station_id").distinct().withColumn("has_eff", F.lit(True))
    j = lookup.join(eff_ok, "station_id", "left").join(m, "station_id", "left")
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("has_eff").isNull(), "negative_increment")
        .when(~F.col("volume_ok"), "volume")
    )
    good = error.isNull()
    clean = j.where(good).select("station_id")
    runs.write_tables(
        {"hydrograph": net.routed["hydrograph"].join(clean, "station_id", "left_semi")},
        out_dir or work_dir(spark, "catchment_runoff"),
        net.settings.config_hash(),
    )
    return j.select(
        "station_id",
        *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("basin", "area_km2", "cn", "tc_hr")],
        F.when(good, F.col("peak_q_cms")).alias("peak_q_cms"),
        F.when(good, F.col("time_to_peak_hr")).alias("time_to_peak_hr"),
        F.when(good, F.col("total_runoff_mm")).alias("total_runoff_mm"),
        error.alias("error"),
    )


def flood_frequency(spark: SparkSession, tables_dir: str, basins: Sequence[tuple[str, float, float, float]] = PLANNED_BASINS) -> DataFrame:
    """Which flood peaks do each station's storms of all return periods cause in the given basins?

    ``basins`` lists label, area (km2), curve number and time of concentration (hours), each label once.
    """
    net = _net(spark, tables_dir)
    return runoff.flood_frequency(spark, net.idf, basins, net.settings)


# -- stages, runs and manifest -----------------------------------------------------


def station_stage_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _net(spark, tables_dir).stage_status


def station_errors(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Why did stages of a station fail or not start?"""
    return station_errors_of(_net(spark, tables_dir, settings))


def station_errors_of(net: Network) -> DataFrame:
    gate = net.gate.where(~F.col("passes")).groupBy("station_id").agg(
        F.concat(
            F.lit("InsufficientDataError: fewer than "),
            F.lit(str(net.settings.min_years)),
            F.lit(" complete years at "),
            F.array_join(F.array_sort(F.collect_list(F.col("duration_hr").cast("string"))), "h, "),
            F.lit("h"),
        ).alias("message")
    ).select("station_id", F.lit("ams").alias("stage"), F.lit(None).cast("string").alias("error_class"), "message")
    read = net.rejected_files.groupBy("station_id").agg(
        F.concat(
            F.lit("SchemaError: "), F.min(F.concat("source_file", F.lit(" "), "reason")),
            F.lit("; files rejected: "), F.count(F.lit(1)).cast("string"),
        ).alias("message")
    ).select("station_id", F.lit("read").alias("stage"), F.lit(None).cast("string").alias("error_class"), "message")
    reasons = gate.unionByName(read)
    if net.settings.basin_source == "table":
        # Without a storm, the stage did not start, whatever its catchment.
        lost = net.basin_lookup.where("error is not null").join(net.storm_ok, "station_id", "left_semi")
        reasons = reasons.unionByName(lost.select("station_id", F.lit("runoff").alias("stage"), F.lit("BasinError").alias("error_class"), F.concat(F.lit("BasinError: "), "error").alias("message")))
    return status_ops.station_errors(net.stage_status, reasons)


def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_manifest(read_table(spark, tables_dir, "manifest_log"))


def failure_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What made stations fail in past runs, and how many still wait for a fix?"""
    return triage_failures(read_table(spark, tables_dir, "manifest_log"))


def first_n_stations(spark: SparkSession, tables_dir: str, n: int = 0) -> DataFrame:
    return runs.first_n_files(read_table(spark, tables_dir, "gauge_files"), n)


def incremental_stations(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    files = runs.first_n_files(read_table(spark, tables_dir, "gauge_files"), limit)
    return runs.incremental_stations(files, read_table(spark, tables_dir, "manifest_log"))


def station_sample(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return runs.station_sample(read_table(spark, tables_dir, "gauge_files"), n, seed)


def station_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.station_run(spark, tables_dir)


def delivery_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take newly delivered station files to each gauge's design rain and flood peak."""
    return runs.delivery_run(spark, read_table(spark, tables_dir, "raw_lines"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_summary(spark, tables_dir)


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per station (failed ones included) with every stage's scalars."""
    net = _net(spark, tables_dir, share_days=True)
    lists = status_ops.stage_lists(net.stage_flags)
    return runs.summary_table(net).join(lists, "station_id").select(
        F.lit(net.settings.config_hash()).alias("config_hash"),
        (F.size("failed_stages") == 0).alias("ok"),
        "*",
    ).drop("stages", "failed_stages")


def station_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.station_csv_export(spark, tables_dir)

