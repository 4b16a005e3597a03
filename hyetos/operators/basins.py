"""Catchment tables: loading, derived time of concentration, wetness and validity.

The hand-kept basin table is small next to the gauge data, but it grows with
the number of gauges, so it is joined like any other table (Spark turns the
join into a broadcast at run time when the measured size allows). Every row
is judged on its own: a bad row rejects itself, never the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyetos.settings import DEFAULTS, SCENARIO_BASINS, SINGLE_BASIN, Settings


def kirpich_tc(length_m: Column, slope: Column) -> Column:
    """Kirpich time of concentration in hours (length in m, slope m/m)."""
    return 0.0195 * F.pow(length_m, 0.77) * F.pow(slope, -0.385) / 60.0


def amc_cn(cn: Column, amc: str) -> Column:
    """Curve number adjusted from average (II) to dry (I) or wet (III) conditions."""
    if amc == "I":
        return 4.2 * cn / (10.0 - 0.058 * cn)
    if amc == "II":
        return cn
    if amc == "III":
        return 23.0 * cn / (10.0 + 0.13 * cn)
    raise ValueError(f"amc must be 'I', 'II' or 'III', not {amc!r}")


def basin_tc_kirpich(basins: DataFrame) -> DataFrame:
    rows = basins.where(F.col("tc_hr").isNull() & F.col("length_m").isNotNull() & F.col("slope").isNotNull())
    ok = (F.col("length_m") > 0) & (F.col("slope") > 0)
    return rows.select(
        "station_id",
        "length_m",
        "slope",
        F.when(ok, kirpich_tc(F.col("length_m"), F.col("slope"))).alias("tc_hr"),
        F.when(~ok, F.lit("bad_length_slope")).alias("error"),
    )


def basin_table_scan(basins: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()) -> DataFrame:
    """The basin table with derived tc, its source, basin label and per-row load error, after the columns ``keep``."""
    need = F.col("tc_hr").isNull() & F.col("length_m").isNotNull() & F.col("slope").isNotNull()
    ok = (F.col("length_m") > 0) & (F.col("slope") > 0)
    tc = (
        F.when(F.col("tc_hr").isNotNull(), F.col("tc_hr"))
        .when(need & ok, kirpich_tc(F.col("length_m"), F.col("slope")))
    )
    source = F.when(F.col("tc_hr").isNotNull(), "given").when(need & ok, "kirpich")
    out = basins.select(
        *keep,
        "station_id",
        "region",
        "area_km2",
        "cn",
        tc.alias("tc_hr"),
        source.alias("tc_source"),
        F.coalesce(F.col("label"), F.col("station_id")).alias("basin"),
        F.when(need & ~ok, F.lit("bad_length_slope")).alias("load_error"),
    )
    if settings.tc_from_area:
        a, b = settings.tc_area_coeffs
        fill = F.col("tc_hr").isNull() & F.col("load_error").isNull() & (F.col("area_km2") > 0)
        out = out.withColumns(
            {
                "tc_source": F.when(fill, "area").otherwise(F.col("tc_source")),
                "tc_hr": F.when(fill, a * F.pow(F.col("area_km2"), b)).otherwise(F.col("tc_hr")),
            }
        )
    return out


def basin_tc_from_area(scanned: DataFrame, a: float = 0.5, b: float = 0.38) -> DataFrame:
    rows = scanned.where(F.col("tc_hr").isNull() & F.col("load_error").isNull())
    tc = F.when(F.col("area_km2") > 0, a * F.pow(F.col("area_km2"), b))
    return rows.select("station_id", "area_km2", tc.alias("tc_hr"), F.when(tc.isNotNull(), "area").alias("tc_source"))


def basin_cn_amc(basins: DataFrame, amc: str = "II") -> DataFrame:
    adjusted = amc_cn(F.col("cn"), amc)
    return basins.select("station_id", "cn", F.lit(amc).alias("amc"), adjusted.alias("cn_adjusted"))


def basin_validation(scanned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """First failing reason per row: bad_length_slope, no_tc, area, cn, tp; NULL when valid."""
    dt = settings.dt_hr
    cn = amc_cn(F.col("cn"), settings.amc)
    tp = dt / 2.0 + 0.6 * F.col("tc_hr")
    rows = scanned.select("station_id", "basin", "area_km2", cn.alias("cn"), "tc_hr", tp.alias("tp_hr"), "load_error")
    reason = (
        F.when(F.col("load_error").isNotNull(), F.col("load_error"))
        .when(F.col("tc_hr").isNull(), "no_tc")
        .when(F.col("area_km2").isNull() | ~F.col("area_km2").between(0.05, 250.0), "area")
        .when(F.col("cn").isNull() | ~F.col("cn").between(30.0, 98.0), "cn")
        .when(F.col("tp_hr") < 2 * dt, "tp")
    )
    return rows.select("station_id", "basin", "area_km2", "cn", "tc_hr", "tp_hr", reason.alias("reason"))


def basin_lookup(stations: DataFrame, validated: DataFrame) -> DataFrame:
    """Table mode: each gauge's one catchment, or why there is none usable."""
    per_station = validated.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct("basin", "area_km2", "cn", "tc_hr", "reason")).alias("b"),
    )
    j = stations.join(per_station, "station_id", "left")
    single = F.col("n") == 1
    error = F.when(F.col("n").isNull(), "no_basin").when(F.col("n") >= 2, "duplicate_basin").otherwise(F.col("b.reason"))
    return j.select(
        "station_id",
        F.when(single, F.col("b.basin")).alias("basin"),
        F.when(single, F.col("b.area_km2")).alias("area_km2"),
        F.when(single, F.col("b.cn")).alias("cn"),
        F.when(single, F.col("b.tc_hr")).alias("tc_hr"),
        error.alias("error"),
    )


def archetype_basins(mode: str = "single") -> list[tuple[str, float, float, float]]:
    if mode == "scenarios":
        return list(SCENARIO_BASINS)
    if mode == "single":
        return [SINGLE_BASIN]
    raise ValueError(f"mode must be 'scenarios' or 'single', not {mode!r}")


def basin_scenarios(stations: DataFrame, mode: str = "single", amc: str = "II") -> DataFrame:
    """Every gauge paired with the fixed archetype basins of the mode (a constant expansion)."""
    basins = archetype_basins(mode)
    structs = [
        F.struct(F.lit(b).alias("basin"), F.lit(a).alias("area_km2"), F.lit(c).alias("cn"), F.lit(t).alias("tc_hr"))
        for b, a, c, t in basins
    ]
    rows = stations.select("station_id", F.explode(F.array(*structs)).alias("b"))
    return rows.select(
        "station_id",
        F.col("b.basin").alias("basin"),
        F.col("b.area_km2").alias("area_km2"),
        amc_cn(F.col("b.cn"), amc).alias("cn"),
        F.col("b.tc_hr").alias("tc_hr"),
        F.lit(len(basins)).alias("n_basins"),
    )
