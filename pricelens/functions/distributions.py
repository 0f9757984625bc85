"""Distribution functions applied to aggregated statistics on the driver.

Spark computes every row-level sum; these helpers turn a handful of
sufficient statistics into tail probabilities and quantiles. Implemented on
``math``/``numpy`` (continued fraction for the incomplete beta, numerical
integration for the non-central t and studentized range).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STD = NormalDist()


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    return _STD.inv_cdf(p)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta function.

    It is evaluated from the far end, from ever farther, until its value stays.
    """
    def term(n: int) -> float:
        m = n // 2
        if n % 2:
            return -(a + m) * (a + b + m) * x / ((a + n - 1) * (a + n))
        return m * (b - m) * x / ((a + n - 1) * (a + n))

    before, depth = 0.0, 32
    while True:
        value = 1.0
        for n in range(depth, 0, -1):
            value = 1.0 + term(n) / value
        if abs(value - before) <= 1e-15 * abs(value) or depth > 10_000:
            return 1.0 / value
        before, depth = value, 2 * depth


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(lbt) * _beta_fraction(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return tail if t >= 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    return min(1.0, 2.0 * t_sf(abs(t), df))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the tail."""
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_ppf(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while t_sf(hi, df) > 1.0 - p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf(mid, df) > 1.0 - p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with a whole number of degrees of freedom, as a finite sum."""
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, df % 2
    powers = [i + odd / 2.0 for i in range(df // 2)]
    tail = sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1.0)) for p in powers)
    return min(1.0, tail + (math.erfc(math.sqrt(half)) if odd else 0.0))


def _scaled_chi_grid(df: float, points: int = 4001) -> tuple[np.ndarray, np.ndarray]:
    """Grid and weights for s = sqrt(chi2_df / df), integrating to 1."""
    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-12, 1.0 - 14.0 * sd)
    hi = 1.0 + 14.0 * sd + (10.0 if df < 10 else 0.0)
    s = np.linspace(lo, hi, points)
    # density of s: f(s) = 2 df s f_chi2(df s^2)
    k = df / 2.0
    logf = (math.log(2.0 * df) + np.log(s) + (k - 1.0) * np.log(df * s * s) - df * s * s / 2.0
            - k * math.log(2.0) - math.lgamma(k))
    w = np.exp(logf) * (s[1] - s[0])
    return s, w / w.sum()


_PHI_TABLE: tuple[np.ndarray, np.ndarray] | None = None


def _phi_vec(x: np.ndarray) -> np.ndarray:
    """Vectorised normal CDF by interpolation in a fine table (error < 1e-10)."""
    global _PHI_TABLE
    if _PHI_TABLE is None:
        z = np.linspace(-12.0, 12.0, 480_001)
        _PHI_TABLE = (z, np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in z]))
    z, p = _PHI_TABLE
    return np.interp(x, z, p, left=0.0, right=1.0)


def nct_power(d: float, n: int, alpha: float = 0.05) -> float:
    """Two-sided power of a two-sample t-test with n per group at effect size d.

    P(|T| > c) with T non-central t (2n - 2 df, non-centrality d sqrt(n/2)),
    by integrating the normal law over the scaled chi distribution.
    """
    df = 2.0 * n - 2.0
    nc = d * math.sqrt(n / 2.0)
    c = t_ppf(1.0 - alpha / 2.0, df)
    s, w = _scaled_chi_grid(df)
    upper = np.sum(w * _phi_vec(nc - c * s))
    lower = np.sum(w * _phi_vec(-c * s - nc))
    return float(min(1.0, max(0.0, upper + lower)))


def _range_cdf_given_s(q: np.ndarray, k: int, z: np.ndarray, dz: float) -> np.ndarray:
    """P(range of k standard normals <= q) for each q (vector)."""
    pz = np.exp(-z * z / 2.0) / math.sqrt(2.0 * math.pi)
    cz = _phi_vec(z)
    diff = np.clip(cz[None, :] - _phi_vec(z[None, :] - q[:, None]), 0.0, 1.0)
    return k * (diff ** (k - 1)) @ pz * dz


def studentized_range_sf(q: float, k: int, df: float) -> float:
    """P(Q > q) for the studentized range of k means with df degrees of freedom."""
    if q <= 0:
        return 1.0
    z = np.linspace(-8.5, 8.5, 1021)
    dz = z[1] - z[0]
    s, w = _scaled_chi_grid(df, 241)
    cdf = float(np.sum(w * _range_cdf_given_s(q * s, k, z, dz)))
    return float(min(1.0, max(0.0, 1.0 - cdf)))


def studentized_range_ppf(p: float, k: int, df: float) -> float:
    lo, hi = 0.0, 1.0
    while 1.0 - studentized_range_sf(hi, k, df) < p:
        hi *= 2.0
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if 1.0 - studentized_range_sf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-7:
            break
    return 0.5 * (lo + hi)


# Shapiro-Wilk coefficients and p-value (Royston 1992, 1995).
def sw_extreme_coefficients(n: int, m_n: float, m_n1: float, ssq_m: float) -> tuple[float, float, float]:
    """(a_n, a_{n-1}, phi) for n > 3: the two largest weights and the scale
    of the remaining ones (a_i = m_i / sqrt(phi))."""
    u = 1.0 / math.sqrt(n)
    rsm = math.sqrt(ssq_m)
    a_n = m_n / rsm + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
    if n > 5:
        a_n1 = (m_n1 / rsm + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4
                - 3.582633 * u ** 5)
        phi = (ssq_m - 2 * m_n ** 2 - 2 * m_n1 ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
    else:
        phi = (ssq_m - 2 * m_n ** 2) / (1 - 2 * a_n ** 2)
        a_n1 = m_n1 / math.sqrt(phi)
    return a_n, a_n1, phi


def sw_pvalue(w: float, n: int) -> float:
    if n == 3:
        w = max(w, 0.75)
        return max(0.0, min(1.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))))
    one_minus = max(1e-300, 1.0 - w)
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        inner = gamma - math.log(one_minus)
        if inner <= 0:
            return 0.0
        z = (-math.log(inner) - mu) / sigma
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
        z = (math.log(one_minus) - mu) / sigma
    return norm_sf(z)


def normal_scores_table(points: int = 200_001) -> tuple[np.ndarray, np.ndarray]:
    """Grid mapping logit(p) to the normal quantile, for vectorised lookup."""
    z = np.linspace(-9.5, 9.5, points)
    p = np.array([norm_cdf(v) for v in z])
    keep = (p > 0) & (p < 1)
    z, p = z[keep], p[keep]
    return np.log(p) - np.log1p(-p), z


def mann_whitney_exact_sf(u: float, n1: int, n2: int) -> float:
    """P(U >= u) under the null, no ties, from the Gaussian binomial
    coefficients; cost grows with min(n1, n2)^2 * max(n1, n2)."""
    m, n = min(n1, n2), max(n1, n2)
    size = m * n + 1
    c = np.zeros(size)
    c[0] = 1.0
    # prod_{i=1..m} (1 - q^{n+i}) / (1 - q^i)
    for i in range(1, m + 1):
        shift = n + i
        if shift < size:
            c[shift:] = c[shift:] - c[:size - shift].copy()
        for r in range(i):
            c[r::i] = np.cumsum(c[r::i])
    c = np.clip(c, 0, None)
    total = c.sum()
    k = int(math.ceil(u - 1e-9))
    return float(c[max(0, k):].sum() / total) if k < size else 0.0
