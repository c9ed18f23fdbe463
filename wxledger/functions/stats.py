"""Statistical aggregate expressions and significance helpers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation as an aggregate; null for < 2 rows or a constant column.

    ``covar_samp / (stddev_samp * stddev_samp)`` with a safe division, so an
    undefined coefficient is null rather than an error under ANSI mode.
    """
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    # Modified Lentz evaluation of the continued fraction of the incomplete beta.
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def two_sided_t_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t statistic with ``df`` degrees of freedom."""
    return regularized_incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def _p_values(t: pd.Series, df: pd.Series) -> pd.Series:
    out = []
    for tv, dv in zip(t, df):
        if tv is None or dv is None or pd.isna(tv) or pd.isna(dv) or dv <= 0 or math.isinf(tv):
            out.append(None)
        else:
            out.append(two_sided_t_p(float(tv), float(dv)))
    return pd.Series(out, dtype="float64")


_p_value_udf = F.pandas_udf(_p_values, T.DoubleType())


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic, computed in an Arrow-batched helper."""
    return _p_value_udf(t.cast("double"), df.cast("double"))


def lower_gamma(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Distribution function at ``x`` >= 0 of a gamma distribution with scale 1."""
    x, a = np.broadcast_arrays(np.asarray(x, float), np.asarray(shape, float))
    out = np.zeros(x.shape)
    # With a shape this large the cube root is as good as normal.
    large = a > 1e4
    if large.any():
        b = 9 * a[large]
        z = (np.cbrt(x[large] / a[large]) - 1 + 1 / b) * np.sqrt(b)
        out[large] = normal_share(z)
    log_gamma = np.array([math.lgamma(v) for v in a.ravel().tolist()]).reshape(a.shape)
    with np.errstate(divide="ignore"):
        front = np.exp(a * np.log(x) - x - log_gamma)
    low = ~large & (x < a + 1) & (x > 0)
    if low.any():  # the power series
        own, at = a[low], x[low]
        term = total = 1 / own
        while (term > total * 1e-16).any():
            own = own + 1
            term = term * at / own
            total = total + term
        out[low] = total * front[low]
    high = ~large & (x >= a + 1)
    if high.any():  # the upper tail as a continued fraction, from its far end
        own, at = a[high], x[high]
        tail = np.zeros(own.shape)
        for n in range(1000, 0, -1):
            tail = n * (n - own) / (at + 2 * n + 1 - own - tail)
        out[high] = 1 - front[high] / (at + 1 - own - tail)
    return out


def normal_share(z: np.ndarray) -> np.ndarray:
    """Distribution function of the standard normal distribution."""
    half = lower_gamma(np.square(z) / 2, np.float64(0.5)) / 2
    return np.where(z < 0, 0.5 - half, 0.5 + half)


def inverse_normal(share: np.ndarray, most: float = 6.0) -> np.ndarray:
    """Quantiles of the standard normal distribution, limited to ``most`` on both sides."""
    share = np.asarray(share, float)
    upper = np.maximum(share, 1 - share)
    z = np.zeros(share.shape)
    # On the upper half each of Newton's steps stays below the quantile.
    for _ in range(50):
        step = (upper - normal_share(z)) * math.sqrt(2 * math.pi) * np.exp(z * z / 2)
        z = np.minimum(z + step, most)
        if (np.abs(step) < 1e-12).all() or (z == most).all():
            break
    return np.where(share < 0.5, -z, z)


@F.pandas_udf(T.DoubleType())
def gamma_distribution(x: pd.Series, shape: pd.Series) -> pd.Series:
    """Distribution function of a gamma distribution with scale 1; null where an input is."""
    known = x.notna() & shape.notna()
    out = pd.Series(np.nan, x.index)
    out[known] = lower_gamma(x[known].to_numpy(), shape[known].to_numpy())
    return out


@F.pandas_udf(T.DoubleType())
def normal_quantile(share: pd.Series) -> pd.Series:
    """Quantile of the standard normal distribution, between -6 and 6; null where the share is."""
    known = share.notna()
    out = pd.Series(np.nan, share.index)
    out[known] = inverse_normal(share[known].to_numpy())
    return out
