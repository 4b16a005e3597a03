"""Column expressions for the maths the jobs need, kept on the JVM side.

Spark has no gamma function, and a few SQL corners (NaN ordering, ``greatest``
skipping NULL, ANSI division errors) need care; the helpers here handle them
once so that every job can stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euler-Mascheroni constant.
EULER_GAMMA = 0.5772156649015329
# Stirling series for ln Gamma(w): coefficients of w^-1, w^-3, w^-5, w^-7, w^-9
# (B_2k / (2k (2k - 1)) for k = 1..5).
STIRLING_COEFFS = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0, 1.0 / 1188.0)
_SHIFT = 10


def _gamma_positive(z: Column) -> Column:
    """Gamma(z) for z > 0: Stirling's series at z + 10, divided by z (z+1) ... (z+9)."""
    w = z + float(_SHIFT)
    series = F.lit(0.0)
    for k, c in enumerate(STIRLING_COEFFS):
        series = series + F.lit(c) / F.pow(w, float(2 * k + 1))
    log_gamma_w = (w - 0.5) * F.log(w) - w + 0.5 * math.log(2 * math.pi) + series
    product = F.lit(1.0)
    for i in range(_SHIFT):
        product = product * (z + float(i))
    return F.exp(log_gamma_w) / product


def gamma(z: Column) -> Column:
    """Gamma function of a double column (relative error about 1e-14), reflection for z <= 0."""
    reflected = F.lit(math.pi) / (F.sin(F.lit(math.pi) * z) * _gamma_positive(1.0 - z))
    return F.when(z > 0, _gamma_positive(z)).otherwise(reflected)


def clean_double(c: Column) -> Column:
    """NaN becomes NULL; everything else is kept."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def gev_z(x: Column, mu: Column, sigma: Column, xi: Column) -> Column:
    """1 + xi (x - mu) / sigma."""
    return 1.0 + xi * (x - mu) / sigma


def gev_cdf(x: Column, mu: Column, sigma: Column, xi: Column, eps: float = 0.0) -> Column:
    """GEV distribution function, clamped to 0 below and 1 above the support.

    ``xi == 0`` (or ``|xi| <= eps``) uses the Gumbel limit.
    """
    z = gev_z(x, mu, sigma, xi)
    gumbel = F.exp(-F.exp(-(x - mu) / sigma))
    inside = F.exp(-F.pow(z, -1.0 / xi))
    outside = F.when(xi > 0, F.lit(0.0)).otherwise(F.lit(1.0))
    general = F.when(z > 0, inside).otherwise(outside)
    return F.when(F.abs(xi) <= eps, gumbel).otherwise(general)


def gev_pdf(x: Column, mu: Column, sigma: Column, xi: Column) -> Column:
    """GEV density, 0 outside the support."""
    z = gev_z(x, mu, sigma, xi)
    t_general = F.pow(z, -1.0 / xi)
    t_gumbel = F.exp(-(x - mu) / sigma)
    dens_general = F.pow(t_general, xi + 1.0) * F.exp(-t_general) / sigma
    dens_gumbel = t_gumbel * F.exp(-t_gumbel) / sigma
    return F.when(xi == 0, dens_gumbel).when(z > 0, dens_general).otherwise(F.lit(0.0))


def gev_return_level(mu: Column, sigma: Column, xi: Column, period: Column) -> Column:
    """Depth exceeded on average once in ``period`` years."""
    y = -F.log(1.0 - 1.0 / period)
    general = mu + (sigma / xi) * (F.pow(y, -xi) - 1.0)
    gumbel = mu - sigma * F.log(y)
    return F.when(F.abs(xi) < 1e-6, gumbel).otherwise(general)


def piecewise_linear(x: Column, knots: Sequence[tuple[float, float]], beyond: float = 0.0) -> Column:
    """Linear interpolation through ``knots`` (ascending x); ``beyond`` past the last knot."""
    expr = F.lit(beyond)
    # Build from the last segment backwards so the first match wins.
    for (x0, y0), (x1, y1) in reversed(list(zip(knots[:-1], knots[1:]))):
        slope = (y1 - y0) / (x1 - x0)
        expr = F.when(x <= x1, F.lit(y0) + (x - x0) * slope).otherwise(expr)
    return F.when(x < knots[0][0], F.lit(knots[0][1])).otherwise(expr)


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from exact integer (decimal) sums; NULL on zero variance."""
    num = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    den = F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double"))
    return F.when((vx > 0) & (vy > 0), num.cast("double") / den)
