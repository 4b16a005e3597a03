"""Extreme-value fits of the annual maxima and the tables derived from them.

All jobs here work on the small ``ams`` table (one row per station, duration
and year). The L-moment fit, the return levels, the KS statistic and the
densities are column expressions; only the likelihood maximisation and the
exact KS p-value run in Python, per (station, duration) group of a few dozen
values, through Arrow-batched Pandas functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from hyetos.functions import gev_mle
from hyetos.functions.columns import EULER_GAMMA, gamma, gev_cdf, gev_pdf, gev_return_level
from hyetos.functions.kolmogorov import ks_pvalues
from hyetos.operators.statistics import l_moments_from_counts
from hyetos.settings import DEFAULTS, Settings
from hyetos.sources.tables import ship_package

KEYS = ["station_id", "duration_hr"]


def ams_l_moments(ams: DataFrame) -> DataFrame:
    """L-moments of each station's maxima per duration (all sample sizes >= 4)."""
    vc = ams.groupBy(*KEYS, F.col("depth_mm").alias("x")).agg(F.count(F.lit(1)).alias("c"))
    return l_moments_from_counts(vc, KEYS)


def gev_fit_lmom(lmom: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = KEYS) -> DataFrame:
    """GEV parameters by L-moments (Hosking's approximation); failed fits give no row."""
    t3 = F.col("l3") / F.col("l2")
    c = 2.0 / (3.0 + t3) - math.log(2.0) / math.log(3.0)
    k = 7.8590 * c + 2.9554 * c * c
    g = gamma(1.0 + F.col("k"))
    sigma_g = F.col("l2") / math.log(2.0)
    sigma = F.when(F.abs(F.col("k")) < 1e-6, sigma_g).otherwise(
        F.col("l2") * F.col("k") / ((1.0 - F.pow(F.lit(2.0), -F.col("k"))) * g)
    )
    fitted = (
        lmom.where((F.col("n") >= settings.min_years) & (F.col("l2") > 0))
        .select(*keys, "n", "l1", "l2", k.alias("k"))
        .select(*keys, "n", "l1", "k", sigma.alias("sigma"), g.alias("g"))
    )
    mu = F.when(F.abs(F.col("k")) < 1e-6, F.col("l1") - EULER_GAMMA * F.col("sigma")).otherwise(
        F.col("l1") - F.col("sigma") * (1.0 - F.col("g")) / F.col("k")
    )
    xi = F.when(F.abs(F.col("k")) < 1e-6, F.lit(0.0)).otherwise(-F.col("k"))
    out = fitted.select(*keys, F.col("n").alias("n_years"), mu.alias("mu"), "sigma", xi.alias("xi"))
    inf = float("inf")
    ok = F.coalesce(
        ~(F.isnan("mu") | F.isnan("sigma") | F.isnan("xi"))
        & (F.abs("mu") < inf) & (F.abs("sigma") < inf) & (F.abs("xi") < inf) & (F.col("sigma") > 0),
        F.lit(False),
    )
    # The generator keeps the row filter above it, so the optimizer does not
    # copy the whole fit expression into a pushed-down predicate.
    kept = out.select(
        *keys, "n_years", F.explode_outer(F.array(F.when(ok, F.struct("mu", "sigma", "xi")))).alias("fit")
    )
    return kept.where(F.col("fit").isNotNull()).select(*keys, "n_years", "fit.mu", "fit.sigma", "fit.xi")


def stations_with_all_durations(fits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return (
        fits.groupBy("station_id")
        .agg(F.count_distinct("duration_hr").alias("nd"))
        .where(F.col("nd") == len(settings.durations_hr))
        .select("station_id")
    )


def idf_table(fits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Design depth and intensity for every duration and return period."""
    full = fits.join(stations_with_all_durations(fits, settings), "station_id", "left_semi")
    periods = F.array(*[F.lit(t) for t in settings.return_periods_yr])
    rows = full.select(*KEYS, "mu", "sigma", "xi", F.explode(periods).alias("return_period_yr"))
    depth = gev_return_level(F.col("mu"), F.col("sigma"), F.col("xi"), F.col("return_period_yr").cast("double"))
    return rows.select(
        "station_id",
        "duration_hr",
        "return_period_yr",
        (depth / F.col("duration_hr")).alias("intensity_mm_hr"),
        depth.alias("depth_mm"),
    )


def left_out_l_moments(ams: DataFrame) -> DataFrame:
    """L-moments of each sample of maxima without one of its values: a row per value left out (``rank``).

    Values above the one left out move down a rank. Their weighted sums and those
    of the values below come from two window frames, so no sample is copied.
    """
    sample = Window.partitionBy(*KEYS)
    ranked = ams.select(
        *KEYS, F.col("depth_mm").alias("x"), F.row_number().over(sample.orderBy("depth_mm")).alias("rank"), F.count("*").over(sample).alias("size")
    )
    by_rank = sample.orderBy("rank")
    below = by_rank.rowsBetween(Window.unboundedPreceding, -1)
    above = by_rank.rowsBetween(1, Window.unboundedFollowing)

    def weighted(order: int) -> Column:
        """Sum of the remaining values, each times the ways to choose ``order`` smaller ones."""
        ways = [lambda smaller: F.lit(1.0), lambda smaller: smaller, lambda smaller: smaller * (smaller - 1) / 2.0][order]
        parts = F.sum(ways(F.col("rank") - 1) * F.col("x")).over(below), F.sum(ways(F.col("rank") - 2) * F.col("x")).over(above)
        return sum(F.coalesce(part, F.lit(0.0)) for part in parts)

    least = F.least(F.min("x").over(below), F.min("x").over(above))
    greatest = F.greatest(F.max("x").over(below), F.max("x").over(above))
    sums = ranked.select(*KEYS, "rank", (F.col("size") - 1).alias("n"), *[weighted(r).alias(f"s{r}") for r in range(3)], (least == greatest).alias("constant"))
    n = F.col("n")
    b0, b1, b2 = F.col("s0") / n, F.try_divide("s1", n * (n - 1)), F.try_divide(2 * F.col("s2"), n * (n - 1) * (n - 2))
    l2 = F.when(F.col("constant"), 0.0).otherwise(2 * b1 - b0)
    return sums.where("n > 0").select(*KEYS, "rank", "n", b0.alias("l1"), l2.alias("l2"), (6 * b2 - 6 * b1 + b0).alias("l3"))


def idf_uncertainty(ams: DataFrame, idf: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Jackknife standard error of every design depth of ``idf``.

    The distribution is fitted again without each of the maxima in turn. The error
    is null if one of these fits fails.
    """
    fits = gev_fit_lmom(left_out_l_moments(ams), settings.with_(min_years=1), [*KEYS, "rank"])
    periods = F.array(*[F.lit(t) for t in settings.return_periods_yr])
    depth = gev_return_level(F.col("mu"), F.col("sigma"), F.col("xi"), F.col("return_period_yr").cast("double"))
    depths = fits.select("*", F.explode(periods).alias("return_period_yr")).select(*KEYS, "return_period_yr", depth.alias("d"))
    spread = depths.groupBy(*KEYS, "return_period_yr").agg(F.count("d").alias("n_fits"), F.var_pop("d").alias("variance"))
    years = ams.groupBy(*KEYS).agg(F.count("*").alias("n_years"))
    error = F.when(F.col("n_fits") == F.col("n_years"), F.sqrt((F.col("n_years") - 1) * F.col("variance")))
    rows = idf.join(years, KEYS).join(spread, [*KEYS, "return_period_yr"], "left").withColumn("se_mm", error)
    return rows.select(
        *KEYS, "return_period_yr", "n_years", "depth_mm", "se_mm", F.try_divide("se_mm", "depth_mm").alias("relative_se")
    )


def idf_monotonic_check(idf: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Flags: intensity falls with duration and rises with return period (within tol)."""
    by_t = Window.partitionBy("station_id", "return_period_yr").orderBy("duration_hr")
    by_d = Window.partitionBy("station_id", "duration_hr").orderBy("return_period_yr")
    steps = idf.select(
        "station_id",
        (F.col("intensity_mm_hr") - F.lag("intensity_mm_hr").over(by_t)).alias("dd"),
        (F.col("intensity_mm_hr") - F.lag("intensity_mm_hr").over(by_d)).alias("dt"),
    )
    out = steps.groupBy("station_id").agg(
        F.coalesce(F.bool_and(F.coalesce(F.col("dd") <= tol, F.lit(True))), F.lit(True)).alias(
            "idf_decreasing_with_duration"
        ),
        F.coalesce(F.bool_and(F.coalesce(F.col("dt") >= -tol, F.lit(True))), F.lit(True)).alias(
            "idf_increasing_with_return_period"
        ),
    )
    return out.select(
        "*", (F.col("idf_decreasing_with_duration") & F.col("idf_increasing_with_return_period")).alias("idf_monotonic_ok")
    )


def ks_statistic(ams: DataFrame, fits: DataFrame) -> DataFrame:
    """Two-sided KS distance between each fit and its own maxima."""
    w = Window.partitionBy(*KEYS).orderBy("depth_mm")
    joined = ams.join(fits.select(*KEYS, "mu", "sigma", "xi"), KEYS)
    f = gev_cdf(F.col("depth_mm"), F.col("mu"), F.col("sigma"), F.col("xi"))
    ranked = joined.select(*KEYS, f.alias("F"), F.row_number().over(w).alias("j"), F.count(F.lit(1)).over(
        Window.partitionBy(*KEYS)).alias("n"))
    gap = F.greatest(F.col("j") / F.col("n") - F.col("F"), F.col("F") - (F.col("j") - 1) / F.col("n"))
    return ranked.groupBy(*KEYS).agg(F.first("n").cast("long").alias("n_years"), F.max(gap).alias("ks_stat"))


def gev_ks_test(ams: DataFrame, fits: DataFrame) -> DataFrame:
    ship_package(ams.sparkSession)
    ks = ks_statistic(ams, fits)
    pvalue = pandas_udf(ks_pvalues, DoubleType())
    return ks.select(*KEYS, "n_years", "ks_stat", pvalue("n_years", "ks_stat").alias("ks_pvalue"))


def gev_diagnostics(ams: DataFrame, fits: DataFrame, lmom: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    lo, hi = settings.xi_bounds
    ks = gev_ks_test(ams, fits)
    return fits.join(ks.drop("n_years"), KEYS).join(lmom.select(*KEYS, "t3_lskew", "t4_lkurt"), KEYS).select(
        *KEYS,
        "n_years",
        "ks_stat",
        "ks_pvalue",
        F.col("t3_lskew").alias("ams_t3_lskew"),
        F.col("t4_lkurt").alias("ams_t4_lkurt"),
        "xi",
        (~F.col("xi").between(lo, hi)).alias("xi_flagged"),
    )


def gev_fit_mle(ams: DataFrame, lmom_fits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Maximum-likelihood GEV fit per station and duration, started from the L-moment fit.

    One group is one station-duration sample (tens of values), so the
    grouped Pandas job never holds more than one small sample per call.
    """
    ship_package(ams.sparkSession)
    counts = ams.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= settings.min_years)
    sample = ams.join(counts, KEYS, "left_semi").join(
        lmom_fits.select(*KEYS, F.col("mu").alias("mu0"), F.col("sigma").alias("sigma0"), F.col("xi").alias("xi0")),
        KEYS,
        "left",
    )
    return sample.select(*KEYS, "depth_mm", "mu0", "sigma0", "xi0").groupBy(*KEYS).applyInPandas(gev_mle.fit_group, gev_mle.FIT_SCHEMA)


def gev_density_curve(ams: DataFrame, fits: DataFrame, duration_hr: int = 1, points: int = 300) -> DataFrame:
    """Fitted density on ``points`` even points from 0.7 x min to 1.4 x max of the maxima."""
    rng = ams.where(F.col("duration_hr") == duration_hr).groupBy("station_id").agg(
        F.min("depth_mm").alias("lo"), F.max("depth_mm").alias("hi")
    )
    f = fits.where(F.col("duration_hr") == duration_hr).join(rng, "station_id")
    grid = f.select(
        "station_id", "mu", "sigma", "xi", (0.7 * F.col("lo")).alias("a"), (1.4 * F.col("hi")).alias("b"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    x = F.col("a") + F.col("point") * (F.col("b") - F.col("a")) / float(points - 1)
    g = grid.select("station_id", "point", x.alias("x"), "mu", "sigma", "xi")
    return g.select("station_id", "point", "x", gev_pdf(F.col("x"), F.col("mu"), F.col("sigma"), F.col("xi")).alias("density"))


def top_stations(idf: DataFrame, k: int = 20, duration_hr: int = 24, return_period_yr: int = 100) -> DataFrame:
    """The k stations with the highest design intensity (ties by station id)."""
    cand = idf.where((F.col("duration_hr") == duration_hr) & (F.col("return_period_yr") == return_period_yr))
    top = cand.orderBy(F.desc("intensity_mm_hr"), F.asc("station_id")).limit(k)
    # At most k rows remain, so a global ranking window is cheap here.
    w = Window.orderBy(F.desc("intensity_mm_hr"), F.asc("station_id"))
    return top.select(F.row_number().over(w).alias("rank"), "station_id", "intensity_mm_hr", "depth_mm")

