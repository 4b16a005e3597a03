"""Whole-network runs: resume, file limits, result tables and the manifest.

A run takes every station not yet finished (according to the manifest log)
through the analysis stages, writes the long result tables and a wide
summary, each row stamped with ``station_id`` and ``config_hash``, and only
then appends one manifest record per attempted station.

While a run works, its rows lie in ``<table>/_run-<id>``, which readers of the table
do not see. They become ``<table>/run_id=<id>`` once all are written, and the
manifest comes last. A run that stops midway therefore leaves no rows in the tables, and
its stations are simply processed again. Paths may be any address that Spark can write to.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.operators import frequency
from hyetos.operators import status as status_ops
from hyetos.operators.basins import archetype_basins
from hyetos.plans.network import Network
from hyetos.settings import DEFAULTS, Settings
from hyetos.sources import csv_lines
from hyetos.sources.manifest import manifest_records, manifest_scan
from hyetos.sources.tables import move_folder, path_exists, read_table, stored, work_dir

RESULT_TABLES = ("summary", "ams", "idf", "hydrograph", "scale_stats", "scaling")


def first_n_files(gauge_files: DataFrame, n: int = 0) -> DataFrame:
    """The first n files in binary path order (all when n is 0): source_file, station_id."""
    files = gauge_files.select("source_file", "station_id")
    if n and n > 0:
        # A top-n report: each task keeps its n smallest paths, then one merge of n per task.
        files = files.orderBy("source_file").limit(n)
    return files


def incremental_stations(files: DataFrame, manifest_log: DataFrame) -> DataFrame:
    """Stations of the input files with no successful manifest record, and their file counts."""
    done = manifest_scan(manifest_log).select("station_id")
    return (
        files.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_files"))
        .join(done, "station_id", "left_anti")
    )


def station_sample(gauge_files: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """A repeatable sample of min(n, all) distinct stations: smallest hashes of (seed, id)."""
    ids = gauge_files.select("station_id").distinct()
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("station_id")), 256)
    return ids.orderBy(key, "station_id").limit(max(int(n), 0)).select("station_id")


def restrict(net: Network, stations: DataFrame) -> Network:
    """The same network limited to the given stations' files and rows."""
    files = net.gauge_files.join(stations.select("station_id"), "station_id", "left_semi")
    days = net.gauge_days.join(files.select("source_file"), "source_file", "left_semi")
    return Network(net.spark, days, files, net.basins_raw, net.manifest_log, net.settings, net.cut_lineage, net.share_days)


def _stamp(df: DataFrame, config_hash: str) -> DataFrame:
    rest = [c for c in df.columns if c not in ("config_hash", "run_id")]
    return df.select(F.lit(config_hash).alias("config_hash"), *rest)


def new_run_id() -> str:
    """A run's name; later runs sort after earlier ones."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _write_hidden(df: DataFrame, out_dir: str, name: str, config_hash: str, run_id: str) -> None:
    """Write one run's rows of a table where its readers do not look yet.

    Even a run without rows leaves a file that holds the schema.
    """
    _stamp(df, config_hash).write.parquet(f"{out_dir}/{name}/_run-{run_id}")


def _publish(spark: SparkSession, out_dir: str, names: list[str], run_id: str) -> None:
    """Add a run's finished rows to the tables, as partition ``run_id``."""
    for name in names:
        move_folder(spark, f"{out_dir}/{name}/_run-{run_id}", f"{out_dir}/{name}/run_id={run_id}")


def summary_table(net: Network) -> DataFrame:
    """One wide row per station: every stage's scalars as ``<stage>__<name>``, null where the stage gave none.

    Values per duration carry it in their name (``gev__gev_mu_24h``), those per basin its
    label (``runoff__default__peak_q_cms``; none with a catchment table, where each
    station has one basin). ``processed_at`` is the time of the job.
    """
    from hyetos.plans import catalog

    s = net.settings
    maxima = net.ams.groupBy("station_id").pivot("duration_hr", list(s.durations_hr)).agg(F.max("depth_mm"))
    maxima = maxima.select("station_id", *[F.col(str(d)).alias(f"ams_max_{d}h_mm") for d in s.durations_hr])
    fits = frequency.gev_diagnostics(net.ams, net.gev, net.ams_lmom, s).drop("n_years", "xi").join(net.gev, ["station_id", "duration_hr"])
    scalars = {"mu": "gev_mu", "sigma": "gev_sigma", "xi": "gev_xi", "ks_pvalue": "gev_ks_p", "xi_flagged": "gev_xi_flagged"}
    first = F.first(F.when(F.col("duration_hr") == s.durations_hr[0], F.col("n_years")), ignorenulls=True)
    gev = fits.groupBy("station_id").agg(
        F.lit(s.fit_method).alias("fit_method"), first.alias("n_years"),
        *[F.max(F.when(F.col("duration_hr") == d, F.col(c))).alias(f"{name}_{d}h") for d in s.durations_hr for c, name in scalars.items()],
    )
    n_scales = net.scale_stats.groupBy("station_id").agg(F.count("*").cast("int").alias("n_scales"))
    stages = {
        "descriptive": [catalog.descriptive_profile_of(net)],
        "aggregate": [net.descriptive_ok.join(n_scales, "station_id")],
        "ams": [catalog.ams_monotonic_of(net), maxima],
        "gev": [gev],
        "idf": [catalog.idf_check_of(net)],
        "design_storm": [net.storm_metrics],
        "runoff": [runoff_scalars(net)],
        "scaling": [net.scaling_class.drop("K_intercept")],
    }
    out = net.stations.withColumn("processed_at", F.current_timestamp())
    for stage, tables in stages.items():
        for table in tables:
            named = [F.col(c).alias(f"{stage}__{c}") for c in table.columns if c != "station_id"]
            out = out.join(table.select("station_id", *named), "station_id", "left")
    return out


def runoff_scalars(net: Network) -> DataFrame:
    """Number of basins, and each one's losses, unit hydrograph, flood and own measures, in one row per station."""
    keys = ["station_id", "basin"]
    unit = net.routed["uh"].select(*keys, "tp_hr", "qp_unit_cms_per_mm", "uh_ordinates", "uh_volume_correction")
    found = net.run_basins.select(*keys, "area_km2", "cn", "tc_hr")
    for part in (net.routed["losses"], unit, net.routed["metrics"]):
        found = found.join(part, keys, "left")
    values = [c for c in found.columns if c not in keys]
    n_basins = F.count("*").cast("int").alias("n_basins")
    if net.settings.basin_source == "table":
        return found.groupBy("station_id").agg(n_basins, *[F.first(c).alias(c) for c in values])
    labels = [b[0] for b in archetype_basins(net.settings.basin_source)]
    return found.groupBy("station_id").agg(n_basins, *[F.max(F.when(F.col("basin") == b, F.col(c))).alias(f"{b}__{c}") for b in labels for c in values])


def process(net: Network, out_dir: str, counts: dict[str, DataFrame], scales: bool = True) -> str:
    """Take all stations of ``net`` through the stages, write the results and record each attempt.

    ``counts`` names lists of stations to count in the run's own summary (table
    ``run_summary``), beside those processed with and without success. Returns the run id.
    """
    start = time.time()
    spark, run_id, config_hash = net.spark, new_run_id(), net.settings.config_hash()
    tables = {"ams": net.ams, "idf": net.idf, "hydrograph": net.routed["hydrograph"], "scaling": net.scaling}
    if scales:
        tables["scale_stats"] = net.scale_stats
    for name, df in tables.items():
        _write_hidden(df, out_dir, name, config_hash, run_id)
    lists = stored(spark, status_ops.stage_lists(net.stage_flags), "stage-lists")
    elapsed = (time.time() - start) / max(lists.count(), 1)
    runs = lists.select(
        "station_id", (F.size("failed_stages") == 0).alias("ok"), "stages", "failed_stages", F.lit(config_hash).alias("config_hash"), F.lit(elapsed).alias("elapsed_s")
    )
    _write_hidden(summary_table(net).join(runs.select("station_id", "ok", "elapsed_s"), "station_id"), out_dir, "summary", config_hash, run_id)
    _write_hidden(runs, out_dir, "runs", config_hash, run_id)
    kinds = runs.select(F.when(F.col("ok"), "ok").otherwise("failed").alias("kind"))
    for kind, stations in counts.items():
        kinds = kinds.unionByName(stations.select(F.lit(kind).alias("kind")))
    numbers = [F.count_if(F.col("kind") == k).cast("long").alias(k) for k in (*counts, "ok", "failed")]
    _write_hidden(kinds.agg(*numbers), out_dir, "run_summary", config_hash, run_id)
    _publish(spark, out_dir, [*tables, "summary", "runs", "run_summary"], run_id)

    errors = F.transform("failed_stages", lambda s: F.struct(s.alias("stage"), F.concat(s, F.lit(" did not succeed")).alias("error")))
    recorded = spark.read.parquet(f"{out_dir}/runs/run_id={run_id}").withColumn("errors", errors)
    manifest_records(recorded).write.text(f"{out_dir}/manifest/run_id={run_id}")
    net.release()
    return run_id


def station_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    limit: int = 0,
    resume: bool = True,
) -> DataFrame:
    """Process every unfinished station and record the attempt; returns the run's records.

    Columns: station_id, ok, stages, failed_stages, config_hash, elapsed_s. The
    run's summary is in ``<out_dir>/run_summary``.
    """
    out_dir = out_dir or work_dir(spark, "station_run")
    run_id = _run_unfinished(spark, tables_dir, out_dir, settings, limit, resume)
    return spark.read.parquet(f"{out_dir}/runs/run_id={run_id}").select("station_id", "ok", "stages", "failed_stages", "config_hash", "elapsed_s")


def _run_unfinished(spark: SparkSession, tables_dir: str, out_dir: str, settings: Settings, limit: int, resume: bool) -> str:
    full = Network.from_folder(spark, tables_dir, settings, share_days=True)
    files = first_n_files(full.gauge_files, limit)
    matched = files.select("station_id").distinct()
    done = manifest_scan(full.manifest_log.unionByName(run_manifest(spark, out_dir))).select("station_id")
    # Written first: the manifest that this run appends to must not change its own list.
    skipped = stored(spark, matched.join(done, "station_id", "left_semi") if resume else matched.limit(0), "finished")
    limited_files = full.gauge_files.join(files.select("source_file"), "source_file", "left_semi")
    base = Network(spark, full.gauge_days, limited_files, full.basins_raw, full.manifest_log, settings, share_days=True)
    net = restrict(base, matched.join(skipped, "station_id", "left_anti"))
    return process(net, out_dir, {"matched": matched, "skipped": skipped})


def delivery_run(spark: SparkSession, lines: DataFrame, out_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Take newly delivered station files, given as text ``lines``, through every analysis stage.

    Files with rain text that is no number are rejected like those with bad dates or
    missing columns; other files and stations continue. Result tables and the
    manifest go to ``out_dir``, or to a fresh folder in the shared work folder.

    Returns a row per station of the delivery: n_files, ok, stages, failed_stages, read_error (why the
    first of its files was rejected, if all were), design_rain_mm and peak_q_cms.
    """
    out_dir = out_dir or work_dir(spark, "delivery_run")
    files = stored(spark, csv_lines.station_files(lines), "station-files")
    days = stored(spark, csv_lines.station_rows(lines), "station-rows")
    net = Network(spark, days, files, settings=settings, share_days=True)
    net.rejected_files = stored(spark, net.rejected_files, "rejected-files")
    run_id = process(net, out_dir, {"matched": net.stations, "skipped": net.stations.limit(0)}, scales=False)
    runs = spark.read.parquet(f"{out_dir}/runs/run_id={run_id}")
    reasons = net.rejected_files.groupBy("station_id").agg(F.min_by("reason", "source_file").alias("reason"), F.count("*").alias("n_rejected"))
    counted = files.groupBy("station_id").agg(F.count("*").alias("n_files")).join(reasons, "station_id", "left")
    summary = spark.read.parquet(f"{out_dir}/summary/run_id={run_id}")
    basin = archetype_basins("single")[0][0]
    peaks = summary.select("station_id", F.col("design_storm__design_rain_mm").alias("rain"), F.col(f"runoff__{basin}__peak_q_cms").alias("peak"))
    return runs.join(counted, "station_id").join(peaks, "station_id").select(
        "station_id",
        "n_files",
        "ok",
        "stages",
        "failed_stages",
        F.when(F.col("n_files") == F.col("n_rejected"), F.col("reason")).alias("read_error"),
        F.when(F.array_contains("stages", "design_storm"), F.col("rain")).alias("design_rain_mm"),
        F.when(F.array_contains("stages", "runoff"), F.col("peak")).alias("peak_q_cms"),
    )


def run_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Manifest lines appended by earlier runs into ``out_dir`` (empty when none), as (entry_id, line)."""
    if not path_exists(spark, f"{out_dir}/manifest"):
        return spark.createDataFrame([], "entry_id long, line string")
    lines = spark.read.text(f"{out_dir}/manifest").select(F.col("value").alias("line"))
    return lines.select((F.lit(1 << 40) + F.monotonically_increasing_id()).alias("entry_id"), "line")


def latest_results(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of a result table from each station's latest recorded run only."""
    runs = spark.read.parquet(os.path.join(out_dir, "runs"))
    latest = runs.groupBy("station_id").agg(F.max("run_id").alias("run_id"))
    return spark.read.parquet(os.path.join(out_dir, table)).join(latest, ["station_id", "run_id"], "left_semi")


def run_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS, limit: int = 0) -> DataFrame:
    """Run all unfinished stations; returns how many matched, were skipped as finished, went well and failed."""
    out_dir = work_dir(spark, "station_run")
    run_id = _run_unfinished(spark, tables_dir, out_dir, settings, limit, resume=True)
    return spark.read.parquet(f"{out_dir}/run_summary/run_id={run_id}").select("matched", "skipped", "ok", "failed", "config_hash")


def write_tables(tables: dict[str, DataFrame], out_dir: str, config_hash: str) -> str:
    """Append result tables under ``out_dir/<name>/run_id=<id>``, stamped with the settings hash."""
    run_id = new_run_id()
    for name, df in tables.items():
        _write_hidden(df, out_dir, name, config_hash, run_id)
        _publish(df.sparkSession, out_dir, [name], run_id)
    return run_id


def station_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Write each station's long results as CSV files into one folder per station.

    The files lie in ``<out_dir>/station_id=<id>/table=<name>``, with a header line and their
    rows in the order of their keys. ``out_dir`` must not exist yet. Returns station_id, table,
    n_rows (as counted in the files) and path.
    """
    out_dir = out_dir or work_dir(spark, "station_csv")
    net = Network.from_folder(spark, tables_dir, settings, share_days=True)
    export_csv(
        {
            "ams": (net.ams, ["duration_hr", "year"]),
            "idf": (net.idf, ["duration_hr", "return_period_yr"]),
            "hydrograph": (net.routed["hydrograph"], ["basin", "step"]),
            "scale_stats": (net.scale_stats, ["scale"]),
            "scaling": (net.scaling, ["q"]),
        },
        out_dir,
    )
    net.release()
    # The schema is given, as ids such as 0042 would be read as numbers.
    lines = spark.read.schema("value string, station_id string, table string").text(out_dir)
    path = F.concat(F.lit(f"{out_dir}/station_id="), "station_id", F.lit("/table="), "table")
    return lines.groupBy("station_id", "table").agg((F.count("*") - 1).alias("n_rows")).select("station_id", "table", "n_rows", path.alias("path"))


def export_csv(tables: dict[str, tuple[DataFrame, list[str]]], out_dir: str) -> None:
    """Write tables of different columns, each with its sort keys, by station in one job."""
    lines = []
    for name, (df, keys) in tables.items():
        columns = [c for c in df.columns if c != "station_id"]
        # Numbers sort by value, names by their characters; the header has neither and comes first.
        kinds = dict(df.dtypes)
        place = [F.col(k) if kinds[k] == "string" else F.lit(None).cast("string") for k in keys]
        number = [F.lit(None).cast("double") if kinds[k] == "string" else F.col(k).cast("double") for k in keys]
        order = F.array(*[F.struct(p.alias("name"), n.alias("number")) for p, n in zip(place, number)])
        rows = df.select("station_id", order.alias("place"), F.to_csv(F.struct(*columns)).alias("line"))
        header = df.select("station_id").distinct().select("station_id", F.lit(None).cast(rows.schema["place"].dataType).alias("place"), F.lit(",".join(columns)).alias("line"))
        lines.append(header.unionByName(rows).withColumn("table", F.lit(name)))
    # A line is one value here: no separator or quote that it can hold.
    plain = {"sep": "\u0001", "quote": "", "header": False}
    together = reduce(DataFrame.unionByName, lines).repartition("station_id").sortWithinPartitions("station_id", "table", "place")
    together.select("station_id", "table", "line").write.partitionBy("station_id", "table").options(**plain).csv(out_dir)
