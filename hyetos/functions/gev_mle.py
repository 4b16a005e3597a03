"""Maximum-likelihood fit of the generalised extreme value distribution.

Runs inside a grouped Pandas job, one small sample (a station's annual
maxima at one duration) per call. SciPy is not required: a Nelder-Mead
simplex over (mu, log sigma, xi) with restarts, started from the L-moment fit
and from a Gumbel moment fit, minimises the negative log-likelihood under
sigma > 0 and xi > -1.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

_EULER = 0.5772156649015329
# A search starts again from its result until that gains nothing; after this many it has failed.
SEARCHES = 20


def neg_loglik(params: np.ndarray, x: np.ndarray) -> float:
    mu, log_sigma, xi = params
    if not np.isfinite(params).all() or xi <= -1.0:
        return math.inf
    sigma = math.exp(log_sigma)
    y = (x - mu) / sigma
    n = x.size
    if abs(xi) < 1e-9:
        return float(n * log_sigma + y.sum() + np.exp(-y).sum())
    z = 1.0 + xi * y
    if (z <= 0).any():
        return math.inf
    lz = np.log(z)
    return float(n * log_sigma + (1.0 + 1.0 / xi) * lz.sum() + np.exp(-lz / xi).sum())


def _nelder_mead(f, x0: np.ndarray, step: np.ndarray, tol: float = 1e-12, max_iter: int = 2000):
    dim = x0.size
    simplex = [x0] + [x0 + np.eye(dim)[i] * step[i] for i in range(dim)]
    values = [f(p) for p in simplex]
    for _ in range(max_iter):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if np.isfinite(values[-1]) and abs(values[-1] - values[0]) <= tol * (1.0 + abs(values[0])):
            spread = max(np.abs(p - simplex[0]).max() for p in simplex[1:])
            if spread < 1e-10:
                break
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        refl = centroid + (centroid - worst)
        f_refl = f(refl)
        if values[0] <= f_refl < values[-2]:
            simplex[-1], values[-1] = refl, f_refl
            continue
        if f_refl < values[0]:
            exp_ = centroid + 2.0 * (centroid - worst)
            f_exp = f(exp_)
            if f_exp < f_refl:
                simplex[-1], values[-1] = exp_, f_exp
            else:
                simplex[-1], values[-1] = refl, f_refl
            continue
        contr = centroid + 0.5 * (worst - centroid)
        f_contr = f(contr)
        if f_contr < values[-1]:
            simplex[-1], values[-1] = contr, f_contr
            continue
        best = simplex[0]
        simplex = [best] + [best + 0.5 * (p - best) for p in simplex[1:]]
        values = [values[0]] + [f(p) for p in simplex[1:]]
    i = int(np.argmin(values))
    return simplex[i], values[i]


def fit(x: np.ndarray, start: tuple[float, float, float] | None = None) -> tuple[float, float, float, float] | None:
    """(mu, sigma, xi, loglik) maximising the likelihood, or None if no search ends in a finite optimum."""
    x = np.asarray(x, dtype=float)
    if x.size < 2 or not np.isfinite(x).all():
        return None
    sd = float(x.std(ddof=1)) or 1.0
    starts = []
    if start is not None and all(v is not None and math.isfinite(v) for v in start) and start[1] > 0:
        starts.append(np.array([start[0], math.log(start[1]), start[2]]))
    g_sigma = sd * math.sqrt(6.0) / math.pi
    starts.append(np.array([x.mean() - _EULER * g_sigma, math.log(g_sigma), 0.1]))

    def f(p):
        return neg_loglik(p, x)

    best_p, best_v = None, math.inf
    for s in starts:
        if not math.isfinite(f(s)):
            continue
        p, v = s, f(s)
        for _ in range(SEARCHES):
            step = np.array([0.1 * sd, 0.1, 0.05])
            p_new, v_new = _nelder_mead(f, p, step)
            improved = v - v_new
            p, v = p_new, v_new
            if improved < 1e-10:
                # A fresh search from here gains nothing, so this is an optimum.
                if v < best_v:
                    best_p, best_v = p, v
                break
    if best_p is None or not math.isfinite(best_v):
        return None
    mu, log_sigma, xi = (float(v) for v in best_p)
    sigma = math.exp(log_sigma)
    if not (math.isfinite(mu) and math.isfinite(sigma) and sigma > 0 and math.isfinite(xi)):
        return None
    return mu, sigma, xi, -best_v


def loglik(x: np.ndarray, mu: float, sigma: float, xi: float) -> float:
    if sigma is None or not sigma > 0:
        return -math.inf
    return -neg_loglik(np.array([mu, math.log(sigma), xi]), np.asarray(x, dtype=float))


FIT_SCHEMA = "station_id string, duration_hr int, n_years long, mu double, sigma double, xi double, loglik double"
FIT_COLUMNS = ["station_id", "duration_hr", "n_years", "mu", "sigma", "xi", "loglik"]


def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Grouped-map body: one station-duration sample in, at most one fit row out.

    Expects columns station_id, duration_hr, depth_mm and the starting
    parameters mu0, sigma0, xi0 (the L-moment fit, possibly NULL).
    """
    x = pdf["depth_mm"].to_numpy(dtype=float)
    first = pdf.iloc[0]
    start = None
    if pd.notna(first["mu0"]):
        start = (float(first["mu0"]), float(first["sigma0"]), float(first["xi0"]))
    res = fit(x, start)
    if res is None:
        return pd.DataFrame(columns=FIT_COLUMNS)
    mu, sigma, xi, ll = res
    if start is not None:
        ll0 = loglik(x, *start)
        if math.isfinite(ll0) and ll0 > ll:
            mu, sigma, xi, ll = start[0], start[1], start[2], ll0
    return pd.DataFrame(
        [[first["station_id"], int(first["duration_hr"]), int(x.size), mu, sigma, xi, ll]], columns=FIT_COLUMNS
    )
