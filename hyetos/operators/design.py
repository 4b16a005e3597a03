"""Design storms from the IDF table.

Each station's storm has ``n = round(duration / dt)`` steps (48 hours at most
at the defaults' scale), so per-station windows here are small and bounded
by the settings, never by the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyetos.settings import DEFAULTS, Settings


def storm_steps(settings: Settings = DEFAULTS) -> int:
    """Number of storm steps, duration / dt rounded half to even."""
    return int(round(settings.storm_duration_hr / settings.dt_hr))


def idf_interpolation(idf: DataFrame, settings: Settings = DEFAULTS, return_period_yr: int | None = None) -> DataFrame:
    """Intensity at every storm step, linear in log duration and log intensity.

    Knots are (ln d, ln max(i, 0.01)) of the station's IDF row for the design
    return period; the first and last segments extend below and above the
    fitted durations.
    """
    period = settings.design_return_period_yr if return_period_yr is None else return_period_yr
    if period not in settings.return_periods_yr:
        raise ValueError(f"return period {period} is not one of the fitted periods {settings.return_periods_yr}")
    ds = sorted(settings.durations_hr)
    knots = idf.where(F.col("return_period_yr") == period).groupBy("station_id").agg(
        *[
            F.log(F.greatest(F.max(F.when(F.col("duration_hr") == d, F.col("intensity_mm_hr"))), F.lit(0.01))).alias(
                f"li{j}"
            )
            for j, d in enumerate(ds)
        ]
    )
    n = storm_steps(settings)
    dt = settings.dt_hr

    def log_intensity(t):
        lt = F.log(t)
        expr = None
        for j in range(len(ds) - 2, -1, -1):
            x0, x1 = math.log(ds[j]), math.log(ds[j + 1])
            seg = F.col(f"li{j}") + (F.col(f"li{j + 1}") - F.col(f"li{j}")) * (lt - x0) / (x1 - x0)
            expr = seg if expr is None else F.when(t <= ds[j + 1], seg).otherwise(expr)
        return expr

    steps = knots.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    t = F.col("step") * dt
    intensity = F.exp(log_intensity(t))
    return steps.select(
        "station_id",
        F.col("step").cast("int").alias("step"),
        t.alias("duration_hr"),
        intensity.alias("intensity_mm_hr"),
        (t * intensity).alias("cumulative_mm"),
        F.when(F.col("step") > 1, (t - dt) * F.exp(log_intensity(t - dt))).otherwise(F.lit(0.0)).alias("_prev"),
    )


def design_storm(interp: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Alternating-block storm: the largest increment at the peak slot, then alternately after and before.

    Slots are 0..n-1; increments sorted descending fill mid, mid+1, mid-1,
    mid+2, ... (skipping slots out of range), mid = floor(n * peak_position)
    clamped to n - 1.
    """
    n = storm_steps(settings)
    mid = min(int(math.floor(n * settings.peak_position)), n - 1)
    inc = interp.select("station_id", "step", (F.col("cumulative_mm") - F.col("_prev")).alias("inc"))
    by_size = Window.partitionBy("station_id").orderBy(F.desc("inc"), F.asc("step"))
    ranked_inc = inc.select("station_id", "inc", F.row_number().over(by_size).alias("r"))
    slot = F.col("step") - 1
    position = F.when(slot > mid, 2 * (slot - mid) - 1).when(slot < mid, 2 * (mid - slot)).otherwise(0)
    by_pos = Window.partitionBy("station_id").orderBy("pos")
    ranked_slot = inc.select("station_id", slot.alias("slot"), position.alias("pos")).select(
        "station_id", "slot", F.row_number().over(by_pos).alias("r")
    )
    return ranked_slot.join(ranked_inc, ["station_id", "r"]).select(
        "station_id",
        F.col("slot").cast("int").alias("step"),
        (F.col("slot") * settings.dt_hr).alias("hour"),
        F.col("inc").alias("rain_mm"),
    )


def design_storm_metrics(storm: DataFrame, interp: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Total and peak block depth; mass_ok when the total equals the IDF depth (rel. 1e-9)."""
    n = storm_steps(settings)
    target = interp.where(F.col("step") == n).select("station_id", F.col("cumulative_mm").alias("target"))
    agg = storm.groupBy("station_id").agg(F.sum("rain_mm").alias("design_rain_mm"), F.max("rain_mm").alias("design_peak_mm"))
    return agg.join(target, "station_id").select(
        "station_id",
        "design_rain_mm",
        "design_peak_mm",
        F.lit(settings.design_return_period_yr).alias("design_return_period_yr"),
        F.lit(settings.storm_duration_hr).alias("design_duration_hr"),
        (F.abs(F.col("design_rain_mm") - F.col("target")) <= 1e-9 * F.abs(F.col("target"))).alias("mass_ok"),
    )
