"""The gauge network as a set of lazily built, shared DataFrames.

A :class:`Network` wires the operators into one plan per request. Each layer
is built once per instance and reused by every output that needs it, so a job
that reports several results from the same records shares their scans and
shuffles (Spark reuses identical exchanges within a plan). Small derived
layers (station-years, annual maxima, IDF, storms) are written once to the
shared checkpoint folder and read back, which cuts the lineage for every
later layer.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.operators import basins, design, extremes, frequency, records, runoff, scaling, statistics, status, windows
from hyetos.settings import DEFAULTS, Settings
from hyetos.sources.tables import read_table, work_dir


# Day rows for one task: with their hours they take some 100 MB there.
ROWS_PER_TASK = 250_000


class Network:
    """All stations of one input folder, under one set of settings."""

    def __init__(
        self,
        spark: SparkSession,
        gauge_days: DataFrame,
        gauge_files: DataFrame,
        basins: DataFrame | None = None,
        manifest_log: DataFrame | None = None,
        settings: Settings = DEFAULTS,
        cut_lineage: bool = True,
        share_days: bool = False,
    ) -> None:
        self.spark = spark
        self.gauge_days = gauge_days
        self.gauge_files = gauge_files
        self.basins_raw = basins
        self.manifest_log = manifest_log
        self.settings = settings
        self.cut_lineage = cut_lineage
        self.share_days = share_days

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        cut_lineage: bool = True,
        share_days: bool = False,
    ) -> Network:
        return cls(
            spark,
            read_table(spark, folder, "gauge_days"),
            read_table(spark, folder, "gauge_files"),
            read_table(spark, folder, "basins"),
            read_table(spark, folder, "manifest_log"),
            settings,
            cut_lineage,
            share_days,
        )

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        """Write a small derived table (station-year grain or coarser) and read it back.

        The table goes to a fresh folder under the session's shared checkpoint
        folder. Later layers then plan against a short lineage, scans of it
        prune columns, and a lost executor re-reads the file instead of
        recomputing the hourly work.
        """
        if not self.cut_lineage:
            return df
        path = work_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # -- records -----------------------------------------------------------
    @cached_property
    def file_records(self) -> DataFrame:
        return self._cut(records.file_records(self.gauge_days), "files")

    @cached_property
    def n_tasks(self) -> int:
        """How many tasks day rows are dealt to. Their compressed size would tell Spark little: most hours are dry."""
        n_rows = self.file_records.agg(F.sum("n_rows")).first()[0] or 0
        return max(math.ceil(n_rows / ROWS_PER_TASK), self.spark.sparkContext.defaultParallelism)

    @cached_property
    def rejected_files(self) -> DataFrame:
        return records.file_validation(self.gauge_files, self.file_records)

    @cached_property
    def valid_files(self) -> DataFrame:
        return records.valid_files(self.gauge_files, self.rejected_files)

    @cached_property
    def rows(self) -> DataFrame:
        return records.valid_rows(self.gauge_days, self.valid_files)

    @cached_property
    def crowded(self) -> list[str]:
        """Stations with more rows in a span of years than a task should get. They are few, as each has that many."""
        n_spans = records.span_of(F.max("last_day")) - records.span_of(F.min("first_day")) + 1
        found = self.file_records.groupBy("station_id").agg(F.sum("n_rows").alias("n_rows"), n_spans.alias("n_spans"))
        return [r.station_id for r in found.where((F.col("n_rows") > F.col("n_spans") * ROWS_PER_TASK) & F.col("station_id").isNotNull()).collect()]

    @cached_property
    def thinned(self) -> DataFrame:
        """Rows of valid files, without most copies of days that were delivered very often."""
        return records.thin_out(self.rows, self.crowded, self.n_tasks)

    @cached_property
    def kept(self) -> DataFrame:
        return records.dedup_readings(self.thinned, self.n_tasks)

    @cached_property
    def hours(self) -> DataFrame:
        """The kept days with their 24 values."""
        return records.hours_of(self.kept)

    @cached_property
    def readings(self) -> DataFrame:
        """The days of valid files with their values, in brief, and their place in the source; some are repeated."""
        return records.hours_of(self.thinned, "source_file", "line_no", brief=True)

    @cached_property
    def bounds(self) -> DataFrame:
        """First and last day of every station's record."""
        valid = self.file_records.join(self.valid_files.select("source_file"), "source_file", "left_semi")
        return valid.groupBy("station_id").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))

    @cached_property
    def days(self) -> DataFrame:
        """The dense day grid; persisted (memory, then disk) with ``share_days``, for callers that branch from it."""
        days = records.station_days(self.kept, self.rows)
        if self.share_days:
            days = days.persist(StorageLevel.MEMORY_AND_DISK)
        return days

    def release(self) -> None:
        """Free the shared day grid once the reports that branch from it are written."""
        if self.share_days and "days" in self.__dict__:
            self.days.unpersist()

    # -- years and maxima ----------------------------------------------------
    def station_years(self, durations: tuple[int, ...], series: bool = False) -> DataFrame:
        """Station-years with the largest windows of these durations and, if asked for, the series behind all statistics."""
        years = windows.station_years(self.readings, self.bounds, self.settings, durations, series, self.n_tasks)
        return self._cut(extremes.year_completeness(years, self.settings), "years")

    @cached_property
    def years(self) -> DataFrame:
        """Station-years with the largest window of every duration.

        With ``share_days``, the same pass over the hours also gives the series behind all statistics.
        """
        return self.station_years(self.settings.durations_hr, self.share_days)

    @cached_property
    def series(self) -> DataFrame:
        """Station-years with the series behind the statistics."""
        return self.years if self.share_days else self.station_years((), series=True)

    @cached_property
    def calendar(self) -> DataFrame:
        """Station-years for reports on quality alone; windows are not computed for them."""
        return self.years if self.share_days or "years" in self.__dict__ else self.station_years(())

    @cached_property
    def hourly_windows(self) -> DataFrame:
        return windows.hourly_windows(self.readings, self.bounds, self.settings, self.n_tasks)

    @cached_property
    def maxima(self) -> DataFrame:
        return extremes.window_maxima(self.years)

    @cached_property
    def descriptive_ok(self) -> DataFrame:
        return extremes.descriptive_ok(self.calendar)

    @cached_property
    def gate(self) -> DataFrame:
        return extremes.year_gate(self.maxima, self.descriptive_ok, self.settings)

    @cached_property
    def ams_ok(self) -> DataFrame:
        return extremes.ams_ok(self.gate)

    @cached_property
    def ams(self) -> DataFrame:
        return self._cut(extremes.annual_maxima(self.maxima, self.ams_ok), "ams")

    # -- descriptive statistics ----------------------------------------------
    @cached_property
    def value_counts(self) -> DataFrame:
        if self.share_days:
            return self.scale_counts.where("scale = '1h'").drop("scale")
        return statistics.value_counts(self.days, self.settings)

    @cached_property
    def descriptive(self) -> DataFrame:
        return statistics.descriptive_stats(self.bounds, self.value_counts)

    @cached_property
    def l_moments(self) -> DataFrame:
        return statistics.l_moments(self.value_counts)

    @cached_property
    def blocks(self) -> DataFrame:
        return statistics.block_aggregate(self.days, self.settings, self.bounds)

    @cached_property
    def long_blocks(self) -> DataFrame:
        """The blocks of 7 and 15 days alone."""
        return self._cut(statistics.long_blocks(self.series, self.settings), "blocks")

    @cached_property
    def scale_counts(self) -> DataFrame:
        return self._cut(statistics.scale_counts(self.series, self.long_blocks), "counts")

    @cached_property
    def scale_stats(self) -> DataFrame:
        return statistics.scale_stats(self.scale_counts)

    @cached_property
    def lag1(self) -> DataFrame:
        return statistics.lag1_of_years(self.series, self.long_blocks)

    @cached_property
    def qc(self) -> DataFrame:
        return statistics.qc_report(self.calendar)

    # -- frequency analysis --------------------------------------------------
    @cached_property
    def ams_lmom(self) -> DataFrame:
        return frequency.ams_l_moments(self.ams)

    @cached_property
    def gev_lmom(self) -> DataFrame:
        return frequency.gev_fit_lmom(self.ams_lmom, self.settings)

    @cached_property
    def gev_mle(self) -> DataFrame:
        return frequency.gev_fit_mle(self.ams, self.gev_lmom, self.settings)

    @cached_property
    def gev(self) -> DataFrame:
        """The fits the run uses, by the configured method."""
        if self.settings.fit_method == "mle":
            return self.gev_mle.select("station_id", "duration_hr", "n_years", "mu", "sigma", "xi")
        return self.gev_lmom

    @cached_property
    def gev_ok(self) -> DataFrame:
        return frequency.stations_with_all_durations(self.gev, self.settings)

    @cached_property
    def idf(self) -> DataFrame:
        return self._cut(frequency.idf_table(self.gev, self.settings), "idf")

    # -- scaling -------------------------------------------------------------
    @cached_property
    def log_moments(self) -> DataFrame:
        return scaling.log_moments(self.ams)

    @cached_property
    def scaling(self) -> DataFrame:
        return scaling.moment_scaling(self.log_moments)

    @cached_property
    def scaling_class(self) -> DataFrame:
        return scaling.scaling_class(self.scaling)

    # -- design storm and runoff ---------------------------------------------
    @cached_property
    def interp(self) -> DataFrame:
        return design.idf_interpolation(self.idf, self.settings)

    @cached_property
    def storm(self) -> DataFrame:
        return self._cut(design.design_storm(self.interp, self.settings), "storm")

    @cached_property
    def storm_metrics(self) -> DataFrame:
        return design.design_storm_metrics(self.storm, self.interp, self.settings)

    @cached_property
    def storm_ok(self) -> DataFrame:
        return self.storm_metrics.where("mass_ok").select("station_id")

    @cached_property
    def basin_scan(self) -> DataFrame:
        return basins.basin_table_scan(self.basins_raw, self.settings)

    @cached_property
    def basin_valid(self) -> DataFrame:
        return basins.basin_validation(self.basin_scan, self.settings)

    @cached_property
    def stations(self) -> DataFrame:
        """Every distinct station id of the file listing."""
        return self.gauge_files.select("station_id").distinct()

    @cached_property
    def basin_lookup(self) -> DataFrame:
        return basins.basin_lookup(self.stations, self.basin_valid)

    @cached_property
    def run_basins(self) -> DataFrame:
        """(station, basin) rows the runoff stage routes, for stations with a storm."""
        mode = self.settings.basin_source
        if mode == "table":
            rows = self.basin_lookup.where(F.col("error").isNull()).select(
                "station_id", "basin", "area_km2", "cn", "tc_hr"
            )
            return rows.join(self.storm_ok, "station_id", "left_semi")
        return basins.basin_scenarios(self.storm_ok, mode, self.settings.amc)

    @cached_property
    def routed(self) -> dict[str, DataFrame]:
        return runoff.route(self.storm.join(self.storm_ok, "station_id", "left_semi"), self.run_basins, self.settings)

    @cached_property
    def runoff_ok(self) -> DataFrame:
        """Stations whose every basin routes without error and conserves volume."""
        m = self.routed["metrics"].where("volume_ok").groupBy("station_id").agg(F.count(F.lit(1)).alias("n_ok"))
        want = self.run_basins.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_want"))
        failed_lookup = (
            self.basin_lookup.where(F.col("error").isNotNull()).select("station_id")
            if self.settings.basin_source == "table"
            else None
        )
        ok = want.join(m, "station_id").where(F.col("n_ok") == F.col("n_want")).select("station_id")
        if failed_lookup is not None:
            ok = ok.join(failed_lookup, "station_id", "left_anti")
        return ok

    # -- stage audit ---------------------------------------------------------
    @cached_property
    def stage_flags(self) -> DataFrame:
        return status.stage_flags(
            self.stations,
            self.valid_files.select("station_id").distinct(),
            self.descriptive_ok,
            self.ams_ok,
            self.gev_ok,
            self.storm_ok,
            self.runoff_ok,
        )

    @cached_property
    def stage_status(self) -> DataFrame:
        return status.stage_status(self.stage_flags)
