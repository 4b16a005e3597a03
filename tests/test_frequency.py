"""Extreme-value fits and design values against the published sample station."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hyetos.functions import gev_mle
from hyetos.functions.kolmogorov import ks_cdf, ks_pvalue
from hyetos.operators import frequency, scaling
from hyetos.settings import DEFAULTS

# The sample station's 33 one-hour annual maxima (mm), ascending.
SAMPLE_1H = [
    22.1, 23.2, 30.0, 31.4, 34.3, 35.5, 37.0, 37.0, 37.3, 40.5, 40.9, 41.0, 41.1, 41.7, 41.7, 42.2,
    44.2, 44.5, 47.0, 48.2, 50.0, 52.4, 53.2, 57.0, 59.3, 59.5, 59.6, 60.2, 62.3, 65.2, 72.1, 148.8, 192.0,
]


@pytest.fixture(scope="module")
def sample_ams(spark):
    rows = [("S", 1, 1969 + i, x, 1.0) for i, x in enumerate(SAMPLE_1H)]
    return spark.createDataFrame(rows, "station_id string, duration_hr int, year int, depth_mm double, window_completeness double")


def test_lmoment_fit_matches_sample(spark, sample_ams):
    fit = frequency.gev_fit_lmom(frequency.ams_l_moments(sample_ams)).collect()[0]
    assert round(fit.mu, 2) == 39.18 and round(fit.sigma, 1) == 11.5 and round(fit.xi, 4) == 0.3954


def test_return_levels_match_sample(spark, sample_ams):
    fits = frequency.gev_fit_lmom(frequency.ams_l_moments(sample_ams))
    periods = F.array(F.lit(2.0), F.lit(100.0))
    rows = fits.select("*", F.explode(periods).alias("T")).select(
        "T", frequency.gev_return_level(F.col("mu"), F.col("sigma"), F.col("xi"), F.col("T")).alias("depth")
    )
    depth = {r.T: r.depth for r in rows.collect()}
    assert abs(depth[2.0] - 43.71804219667007) < 1e-9
    assert abs(depth[100.0] - 189.3577734127547) < 1e-8


def test_design_depth_errors_match_sample(spark, sample_ams):
    settings = DEFAULTS.with_(durations_hr=(1,), storm_duration_hr=1)
    idf = frequency.idf_table(frequency.gev_fit_lmom(frequency.ams_l_moments(sample_ams), settings), settings)
    error = {r.return_period_yr: r for r in frequency.idf_uncertainty(sample_ams, idf, settings).collect()}
    assert len(error) == 6 and error[2].n_years == 33
    assert abs(error[2].se_mm - 2.397936) < 1e-6 and abs(error[100].se_mm - 77.173720) < 1e-6
    assert error[2].relative_se == error[2].se_mm / error[2].depth_mm


def test_no_design_depth_error_if_a_left_out_fit_fails(spark):
    # Without the one larger value, the sample is constant and has no fit.
    rows = [("S", 1, 1990 + i, 9.0 if i == 7 else 8.1, 1.0) for i in range(20)]
    ams = spark.createDataFrame(rows, "station_id string, duration_hr int, year int, depth_mm double, window_completeness double")
    idf = spark.createDataFrame([("S", 1, 2, 8.2, 8.2)], "station_id string, duration_hr int, return_period_yr int, intensity_mm_hr double, depth_mm double")
    assert [tuple(r) for r in frequency.idf_uncertainty(ams, idf).collect()] == [("S", 1, 2, 20, 8.2, None, None)]


def test_ks_pvalue_matches_sample(spark, sample_ams):
    fits = frequency.gev_fit_lmom(frequency.ams_l_moments(sample_ams))
    ks = frequency.gev_ks_test(sample_ams, fits).collect()[0]
    assert round(ks.ks_pvalue, 4) == 0.5281


def test_ks_exact_distribution_limits():
    assert ks_pvalue(10, 0.0) == 1.0
    assert ks_pvalue(10, 1.0) == 0.0
    # One draw: P(D >= d) = 2 (1 - d) for d in [0.5, 1].
    assert abs(ks_pvalue(1, 0.75) - 0.5) < 1e-12


def test_mle_recovers_known_parameters():
    rng = np.random.default_rng(7)
    mu, sigma, xi = 30.0, 8.0, 0.15
    u = rng.random(400)
    x = mu + sigma / xi * ((-np.log(u)) ** (-xi) - 1.0)
    got = gev_mle.fit(x)
    assert got is not None
    assert abs(got[0] - mu) < 2.0 and abs(got[1] - sigma) < 1.5 and abs(got[2] - xi) < 0.1


def test_mle_is_no_worse_than_lmoments(spark, sample_ams):
    lm = frequency.gev_fit_lmom(frequency.ams_l_moments(sample_ams), frequency.DEFAULTS.with_(min_years=15))
    mle = frequency.gev_fit_mle(sample_ams, lm).collect()[0]
    l0 = lm.collect()[0]
    assert mle.loglik >= gev_mle.loglik(np.array(SAMPLE_1H), l0.mu, l0.sigma, l0.xi) - 1e-9
    assert math.isfinite(mle.loglik)


def test_idf_monotonic_flags(spark):
    rows = [("S", d, t, 100.0 / d + t) for d in (1, 3, 6) for t in (2, 5)]
    idf = spark.createDataFrame(rows, "station_id string, duration_hr int, return_period_yr int, intensity_mm_hr double")
    ok = frequency.idf_monotonic_check(idf).collect()[0]
    assert ok.idf_monotonic_ok
    bumped = idf.withColumn(
        "intensity_mm_hr", F.when((F.col("duration_hr") == 3) & (F.col("return_period_yr") == 2), 1000.0).otherwise(F.col("intensity_mm_hr"))
    )
    assert not frequency.idf_monotonic_check(bumped).collect()[0].idf_monotonic_ok


def test_scaling_reproduces_power_law(spark):
    rows = [("S", d, y, 10.0 * (1 + y % 3) * d**0.4) for d in (1, 3, 6, 12, 24, 48, 72) for y in range(20)]
    ams = spark.createDataFrame(rows, "station_id string, duration_hr int, year int, depth_mm double")
    ks = {r.q: r for r in scaling.moment_scaling(scaling.log_moments(ams)).collect()}
    assert abs(ks[1].K_q - 0.4) < 1e-12 and abs(ks[2].K_q - 0.8) < 1e-12 and abs(ks[1].r2 - 1.0) < 1e-12
    cls = scaling.scaling_class(scaling.moment_scaling(scaling.log_moments(ams))).collect()[0]
    assert cls.scaling_type == "simple" and abs(cls.H - 0.4) < 1e-12


def test_ks_pvalue_of_any_sample_size_and_distance():
    # Both sides of the change of formula agree with the exact distribution.
    for n, d in ((50, 0.28), (50, 0.29), (1000, 0.063), (1000, 0.064)):
        assert ks_pvalue(n, d) == pytest.approx(1 - ks_cdf(n, d), rel=1e-8)
    # One draw: P(D >= d) = 2 (1 - d) from 1/2 on. Far tail of two draws: 2 (1 - d)^2.
    assert ks_pvalue(1, 0.75) == pytest.approx(0.5)
    assert ks_pvalue(2, 0.9) == pytest.approx(0.02)
    assert ks_pvalue(40, 0.9) == pytest.approx(2e-40, rel=0.01)
    assert (ks_pvalue(30, 0.0), ks_pvalue(30, 1.0)) == (1.0, 0.0)


def test_unfinished_search_is_no_fit(monkeypatch):
    x = np.array(SAMPLE_1H)
    assert gev_mle.fit(x) is not None
    # A search that can always gain more never ends in an optimum.
    gains = itertools.count(1)
    monkeypatch.setattr(gev_mle, "_nelder_mead", lambda f, p, step: (p, -float(next(gains))))
    assert gev_mle.fit(x) is None
