"""Exact distribution of the one-sample two-sided Kolmogorov-Smirnov statistic.

Marsaglia, Tsang and Wang (2003), "Evaluating Kolmogorov's distribution",
Journal of Statistical Software 8(18): P(D_n < d) is an element of the n-th
power of a (2k-1)-square matrix, k = floor(n d) + 1. Powers are taken by
repeated squaring with a separate decimal exponent so that nothing overflows.

Far in the tail, 1 - P(D_n < d) loses all its digits. There the two one-sided
deviations hardly ever occur together, so the p-value is twice the exact one-sided
one (Birnbaum and Tingey, 1951), a sum of positive terms.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

_BIG = 1e140
_BIG_EXP = 140
# From this n d^2 on, both deviations together add less than a 1e-10th to the p-value.
_TAIL = 4.0


def _matrix(n: int, d: float) -> tuple[np.ndarray, int]:
    k = int(n * d) + 1
    m = 2 * k - 1
    h = k - n * d
    i = np.arange(m)[:, None]
    j = np.arange(m)[None, :]
    mat = (i - j + 1 >= 0).astype(float)
    powers = h ** np.arange(1, m + 1)
    mat[:, 0] -= powers
    mat[m - 1, :] -= powers[::-1]
    if 2 * h - 1 > 0:
        mat[m - 1, 0] += (2 * h - 1) ** m
    # Divide entry (i, j) by (i - j + 1)! where i - j + 1 > 0.
    diff = (i - j + 1).astype(int)
    fact = np.ones_like(mat)
    pos = diff > 0
    fact[pos] = np.exp(-np.array([math.lgamma(v + 1) for v in range(m + 1)]))[diff[pos]]
    return mat * fact, k


def _power(mat: np.ndarray, n: int, k: int) -> tuple[np.ndarray, int]:
    if n == 1:
        return mat.copy(), 0
    half, e_half = _power(mat, n // 2, k)
    out = half @ half
    e = 2 * e_half
    if n % 2:
        out = mat @ out
    if out[k - 1, k - 1] > _BIG:
        out *= 1.0 / _BIG
        e += _BIG_EXP
    return out, e


def ks_cdf(n: int, d: float) -> float:
    """P(D_n < d) for n draws from a continuous distribution."""
    if d <= 0:
        return 0.0
    if d >= 1:
        return 1.0
    mat, k = _matrix(n, d)
    q, e = _power(mat, n, k)
    s = q[k - 1, k - 1]
    for i in range(1, n + 1):
        s = s * i / n
        if s < 1.0 / _BIG:
            s *= _BIG
            e -= _BIG_EXP
    return float(min(1.0, max(0.0, s * 10.0**e)))


def one_sided_pvalue(n: int, d: float) -> float:
    """P(D_n+ >= d), for 0 < d < 1."""
    j = np.arange(int(n * (1 - d)) + 1)
    j = j[1 - d - j / n > 0]
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    ways = log_factorial[n] - log_factorial[j] - log_factorial[n - j]
    return float(d * np.exp(ways + (j - 1) * np.log(d + j / n) + (n - j) * np.log(1 - d - j / n)).sum())


def ks_pvalue(n: int, d: float) -> float:
    """P(D_n >= d): the exact two-sided p-value."""
    n, d = int(n), float(d)
    if 0 < d < 1 and n * d * d >= _TAIL:
        return min(1.0, 2 * one_sided_pvalue(n, d))
    return float(min(1.0, max(0.0, 1.0 - ks_cdf(n, d))))


def ks_pvalues(n: pd.Series, d: pd.Series) -> pd.Series:
    """Vectorised wrapper for a Pandas function: p-values for pairs (n, D)."""
    return pd.Series([ks_pvalue(int(a), float(b)) for a, b in zip(n, d)], dtype="float64")
