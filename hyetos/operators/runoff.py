"""Curve-number losses, unit hydrographs and flood hydrographs.

Inputs are per-station basin rows ``(station_id, basin, area_km2, cn, tc_hr)``
and the design storm. Every step keys on (station_id, basin), so a basin
shared by all stations (single or scenario mode) never funnels all stations
into one task. Storm and unit hydrograph lengths are fixed by the settings and
the basin, so the per-basin arrays used by the convolution are bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyetos.functions.columns import piecewise_linear
from hyetos.operators.basins import basin_validation
from hyetos.operators.design import design_storm, idf_interpolation
from hyetos.settings import DEFAULTS, UH_SHAPE, Settings
from hyetos.sources.tables import stored

BASIN_KEYS = ["station_id", "basin"]


def effective_rainfall(storm: DataFrame, basins: DataFrame) -> DataFrame:
    """Effective rain per step by the SCS curve-number method on cumulative rain.

    A (station, basin) whose effective increments fall below -1e-9 (possible
    when storm increments are negative) gets no rows; smaller negatives are 0.
    """
    joined = storm.join(basins.select(*BASIN_KEYS, "cn"), "station_id")
    w = Window.partitionBy(*BASIN_KEYS).orderBy("step")
    s = 25400.0 / F.col("cn") - 254.0
    ia = 0.2 * s
    with_p = joined.select(
        *BASIN_KEYS, "step", "rain_mm", "cn", F.sum("rain_mm").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("P")
    ).select("*", s.alias("S_mm"), ia.alias("Ia_mm"))
    pe = F.when(
        F.col("P") > F.col("Ia_mm"),
        F.pow(F.col("P") - F.col("Ia_mm"), 2) / (F.col("P") - F.col("Ia_mm") + F.col("S_mm")),
    ).otherwise(F.lit(0.0))
    with_pe = with_p.select("*", pe.alias("Pe"))
    inc = with_pe.select("*", (F.col("Pe") - F.lag("Pe", 1, 0.0).over(w)).alias("d"))
    bad = inc.groupBy(*BASIN_KEYS).agg(F.min("d").alias("min_d")).where(F.col("min_d") < -1e-9)
    good = inc.join(bad, BASIN_KEYS, "left_anti")
    return good.select(
        *BASIN_KEYS,
        "step",
        "rain_mm",
        F.col("P").alias("cumulative_mm"),
        F.greatest(F.col("d"), F.lit(0.0)).alias("eff_mm"),
        "Pe",
        "S_mm",
        "Ia_mm",
    )


def runoff_losses(eff: DataFrame) -> DataFrame:
    """Storm water balance per station and basin."""
    last = eff.groupBy(*BASIN_KEYS).agg(
        F.max_by("cumulative_mm", "step").alias("total_rain_mm"),
        F.max_by("Pe", "step").alias("total_runoff_mm"),
        F.first("S_mm").alias("S_mm"),
        F.first("Ia_mm").alias("Ia_mm"),
    )
    return last.select(
        *BASIN_KEYS,
        "total_rain_mm",
        "total_runoff_mm",
        (F.col("total_rain_mm") - F.col("total_runoff_mm")).alias("losses_mm"),
        F.when(F.col("total_rain_mm") == 0, F.lit(0.0))
        .otherwise(F.col("total_runoff_mm") / F.col("total_rain_mm"))
        .alias("runoff_coefficient"),
        "S_mm",
        "Ia_mm",
    )


def unit_hydrograph(basins: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """SCS synthetic unit hydrograph per basin row, rescaled to carry 1 mm.

    ``tp = dt/2 + 0.6 tc``, ``Qp = 0.208 A / tp``; ordinates at t = k dt for
    k dt < 5 tp + dt sample the dimensionless shape linearly and are rescaled
    so they sum to 1000 A / (3600 dt). A non-positive raw sum gives no row.
    """
    dt = settings.dt_hr
    tp = dt / 2.0 + 0.6 * F.col("tc_hr")
    base = basins.select(*BASIN_KEYS, "area_km2", "tc_hr", tp.alias("tp_hr"))
    m = F.ceil((5.0 * F.col("tp_hr") + dt) / dt).cast("int")
    pts = base.select("*", F.explode(F.sequence(F.lit(0), m - 1)).alias("k"))
    qp = 0.208 * F.col("area_km2") / F.col("tp_hr")
    shape = piecewise_linear(F.col("k") * dt / F.col("tp_hr"), UH_SHAPE, beyond=0.0)
    raw = pts.select(*BASIN_KEYS, "area_km2", "tc_hr", "tp_hr", "k", (qp * shape).alias("raw"))
    target = 1000.0 * F.col("area_km2") / (3600.0 * dt)
    agg = raw.groupBy(*BASIN_KEYS, "area_km2", "tc_hr", "tp_hr").agg(
        F.sum("raw").alias("raw_sum"),
        F.array_sort(F.collect_list(F.struct("k", "raw"))).alias("pts"),
    )
    ok = agg.where(F.col("raw_sum") > 0).select("*", (target / F.col("raw_sum")).alias("factor"))
    ords = F.transform(F.col("pts"), lambda p: p["raw"] * F.col("factor"))
    return ok.select(
        *BASIN_KEYS,
        "area_km2",
        "tc_hr",
        "tp_hr",
        ords.alias("ordinates"),
        F.col("factor").alias("uh_volume_correction"),
    ).select(
        "*",
        F.array_max("ordinates").alias("qp_unit_cms_per_mm"),
        F.size("ordinates").alias("uh_ordinates"),
    )


def runoff_convolution(eff: DataFrame, uh: DataFrame) -> DataFrame:
    """Full discrete convolution q(k) = sum_i eff(i) uh(k - i), k = 0..n+m-2.

    Each (station, basin) holds its effective rain (n steps) and its unit
    hydrograph (m ordinates) as two short arrays; the convolution runs on
    them inside one row, with no pair explosion across rows.
    """
    rain = eff.groupBy(*BASIN_KEYS).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "eff_mm"))), lambda s: s["eff_mm"]).alias("e")
    )
    both = rain.join(uh.select(*BASIN_KEYS, "ordinates"), BASIN_KEYS)
    n = F.size("e")
    m = F.size("ordinates")

    def q_at(k):
        lo = F.greatest(F.lit(0), k - m + 1)
        hi = F.least(k, n - 1)
        return F.aggregate(
            F.sequence(lo, hi),
            F.lit(0.0),
            lambda acc, i: acc + F.get(F.col("e"), i) * F.get(F.col("ordinates"), k - i),
        )

    q = F.transform(F.sequence(F.lit(0), n + m - 2), q_at)
    return both.select(*BASIN_KEYS, F.posexplode(q).alias("step", "q_cms")).select(
        *BASIN_KEYS, F.col("step").cast("int").alias("step"), "q_cms"
    )


def hydrograph_table(q: DataFrame, storm: DataFrame, eff: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rain, effective rain and discharge on one step axis (0 after the storm)."""
    return (
        q.join(storm.select("station_id", "step", "rain_mm"), ["station_id", "step"], "left")
        .join(eff.select(*BASIN_KEYS, "step", "eff_mm"), [*BASIN_KEYS, "step"], "left")
        .select(
            *BASIN_KEYS,
            "step",
            (F.col("step") * settings.dt_hr).alias("hour"),
            F.coalesce("rain_mm", F.lit(0.0)).alias("rain_mm"),
            F.coalesce("eff_mm", F.lit(0.0)).alias("eff_mm"),
            "q_cms",
        )
    )


def hydrograph_metrics(q: DataFrame, eff: DataFrame, basins: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Peak, time to peak, volume, volume error and base time per station and basin."""
    dt = settings.dt_hr
    w = Window.partitionBy(*BASIN_KEYS)
    with_peak = q.select("*", F.max("q_cms").over(w).alias("peak"))
    agg = with_peak.groupBy(*BASIN_KEYS).agg(
        F.first("peak").alias("peak_q_cms"),
        F.min(F.when(F.col("q_cms") == F.col("peak"), F.col("step"))).alias("peak_step"),
        F.sum("q_cms").alias("sum_q"),
        F.min(F.when(F.col("q_cms") > 0.01 * F.col("peak"), F.col("step"))).alias("first_step"),
        F.max(F.when(F.col("q_cms") > 0.01 * F.col("peak"), F.col("step"))).alias("last_step"),
    )
    eff_sum = eff.groupBy(*BASIN_KEYS).agg(F.sum("eff_mm").alias("sum_eff"))
    joined = agg.join(eff_sum, BASIN_KEYS).join(basins.select(*BASIN_KEYS, "area_km2"), BASIN_KEYS)
    volume = 3600.0 * dt * F.col("sum_q")
    expected = 1000.0 * F.col("area_km2") * F.col("sum_eff")
    error = F.when(expected == 0, F.lit(0.0)).otherwise(F.abs(volume - expected) / expected)
    return joined.select(
        *BASIN_KEYS,
        "peak_q_cms",
        (F.col("peak_step") * dt).alias("time_to_peak_hr"),
        volume.alias("volume_m3"),
        error.alias("volume_error"),
        (error <= 1e-6).alias("volume_ok"),
        F.when(F.col("peak_q_cms") > 0, (F.col("last_step") - F.col("first_step")) * dt)
        .otherwise(F.lit(0.0))
        .alias("base_time_hr"),
    )


def route(storm: DataFrame, basins: DataFrame, settings: Settings = DEFAULTS) -> dict[str, DataFrame]:
    """The whole chain for a table of (station, basin) rows."""
    eff = effective_rainfall(storm, basins)
    uh = unit_hydrograph(basins, settings)
    q = runoff_convolution(eff, uh)
    return {
        "effective": eff,
        "losses": runoff_losses(eff),
        "uh": uh,
        "q": q,
        "hydrograph": hydrograph_table(q, storm, eff, settings),
        "metrics": hydrograph_metrics(q, eff, basins, settings),
    }


def flood_frequency(spark: SparkSession, idf: DataFrame, basins: Sequence[tuple[str, float, float, float]], settings: Settings = DEFAULTS) -> DataFrame:
    """Flood peaks of every station's design storms, for each return period and basin.

    ``basins`` lists (label, area km2, curve number, tc hours), each label once. All
    return periods are one job: a storm's key is its station and period. Each basin's unit hydrograph is
    built once and sent to all storms, as the basins are a list that the caller wrote out.

    Returns station_id, basin, return_period_yr, total_runoff_mm, peak_q_cms, time_to_peak_hr and error: why a
    basin is invalid, or ``negative_increment`` or ``volume``; the values are null then.
    """
    key = F.struct("station_id", "return_period_yr").alias("station_id")
    one_period = F.lit(settings.design_return_period_yr).alias("return_period_yr")
    interp = idf_interpolation(idf.select(key, "duration_hr", one_period, "intensity_mm_hr"), settings)
    storm = stored(spark, design_storm(interp, settings), "storms")

    given = spark.createDataFrame(list(basins), "basin string, area_km2 double, cn double, tc_hr double")
    checked = basin_validation(given.select(F.lit("").alias("station_id"), "*", F.lit(None).cast("string").alias("load_error")), settings)
    unit = unit_hydrograph(checked.where("reason is null"), settings).select("basin", "ordinates")
    labels = F.explode(F.array(*[F.lit(b[0]) for b in basins])).alias("basin")
    wanted = idf.select(key).distinct().select("station_id", labels).join(F.broadcast(checked.drop("station_id", "tp_hr")), "basin")
    usable = wanted.where("reason is null")
    eff = stored(spark, effective_rainfall(storm, usable), "effective-rain")
    q = runoff_convolution(eff, usable.join(F.broadcast(unit), "basin"))
    found = hydrograph_metrics(q, eff, usable, settings).join(runoff_losses(eff), BASIN_KEYS)
    joined = wanted.join(found.select(*BASIN_KEYS, "total_runoff_mm", "peak_q_cms", "time_to_peak_hr", "volume_ok"), BASIN_KEYS, "left")
    error = F.coalesce("reason", F.when(F.col("volume_ok").isNull(), "negative_increment").when(~F.col("volume_ok"), "volume"))
    values = [F.when(error.isNull(), F.col(c)).alias(c) for c in ("total_runoff_mm", "peak_q_cms", "time_to_peak_hr")]
    return joined.select("station_id.station_id", "basin", "station_id.return_period_yr", *values, error.alias("error"))
