"""Scaling of annual-maximum moments with duration.

For each station and moment order q, M_q(d) = mean over years of depth^q is
regressed on duration in log-log space: ln M_q(d) = intercept + K_q ln d.
A linear K_q in q means simple scaling; curvature means multiscaling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyetos.settings import MOMENT_ORDERS


def _r2(y: str, x: str) -> Column:
    """Squared Pearson correlation, NULL when either side is constant."""
    vx = F.var_pop(x)
    vy = F.var_pop(y)
    return F.when((vx > 0) & (vy > 0), F.pow(F.covar_pop(y, x), 2) / (vx * vy))


def log_moments(ams: DataFrame, orders=MOMENT_ORDERS) -> DataFrame:
    """station_id, q, duration_hr, M = mean(depth^q), with logs (NULL when M is 0)."""
    m = (
        ams.select("station_id", "duration_hr", "depth_mm", F.explode(F.array(*[F.lit(q) for q in orders])).alias("q"))
        .groupBy("station_id", "q", "duration_hr")
        .agg(F.avg(F.pow("depth_mm", F.col("q"))).alias("M"))
    )
    return m.select(
        "station_id",
        "q",
        "duration_hr",
        "M",
        F.log(F.col("duration_hr").cast("double")).alias("log_duration"),
        F.when(F.col("M") > 0, F.log("M")).alias("log_moment"),
    )


def moment_scaling(moments: DataFrame) -> DataFrame:
    """K_q, intercept and r2 of ln M on ln d; all NULL when some M is 0."""
    fit = moments.groupBy("station_id", "q").agg(
        F.count_if(F.col("log_moment").isNull()).alias("zeros"),
        F.regr_slope("log_moment", "log_duration").alias("K_q"),
        F.regr_intercept("log_moment", "log_duration").alias("intercept"),
        _r2("log_moment", "log_duration").alias("r2"),
    )
    ok = F.col("zeros") == 0
    return fit.select(
        "station_id",
        F.col("q").cast("int").alias("q"),
        F.when(ok, F.col("K_q")).alias("K_q"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
    )


def scaling_class(scaling: DataFrame, orders=MOMENT_ORDERS, threshold: float = 0.99) -> DataFrame:
    """Slope H and linearity r2 of K_q on q; 'simple' when r2 > threshold."""
    complete = scaling.groupBy("station_id").agg(
        F.count("K_q").alias("nk"),
        F.regr_slope("K_q", "q").alias("H"),
        F.regr_intercept("K_q", "q").alias("K_intercept"),
        _r2("K_q", "q").alias("K_linearity_r2"),
    )
    return complete.where(F.col("nk") == len(orders)).select(
        "station_id",
        "H",
        "K_linearity_r2",
        F.when(F.col("K_linearity_r2") > threshold, "simple").otherwise("multiscaling").alias("scaling_type"),
        "K_intercept",
    )


def scaling_fit_points(moments: DataFrame, scaling: DataFrame, classes: DataFrame) -> DataFrame:
    """Observed and fitted log-moments and exponents behind the scaling chart."""
    fit = scaling.where(F.col("K_q").isNotNull())
    joined = moments.join(fit, ["station_id", "q"]).join(classes.select("station_id", "H", "K_intercept"), "station_id", "left")
    return joined.select(
        "station_id",
        "q",
        "duration_hr",
        "log_duration",
        "log_moment",
        (F.col("intercept") + F.col("K_q") * F.col("log_duration")).alias("log_moment_fit"),
        F.col("K_q").alias("k_q"),
        (F.col("K_intercept") + F.col("H") * F.col("q")).alias("k_q_fit"),
    )
