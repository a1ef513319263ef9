"""Normal-distribution functions as native Column arithmetic.

Spark SQL has no normal quantile, so the quantile is Wichura's rational
approximation AS241 (Applied Statistics 37, 1988), accurate to about 1e-16.
Each polynomial is evaluated in Horner form; the coefficients are listed from
the highest power down, as published.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# AS241, central region |p - 0.5| <= 0.425, in r = 0.180625 - q^2.
_CENTRAL_NUM = [
    2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
    4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
    1.3314166789178437745e+2, 3.3871328727963666080e+0,
]
_CENTRAL_DEN = [
    5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
    2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
    4.2313330701600911252e+1, 1.0,
]
# AS241, intermediate tail, r = sqrt(-log(min(p, 1 - p))) - 1.6 with r <= 5.
_NEAR_NUM = [
    7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
    1.27045825245236838258e+0, 3.64784832476320460504e+0, 5.76949722146069140550e+0,
    4.63033784615654529590e+0, 1.42343711074968357734e+0,
]
_NEAR_DEN = [
    1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
    1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e+0,
    2.05319162663775882187e+0, 1.0,
]
# AS241, far tail, r = sqrt(-log(min(p, 1 - p))) - 5.
_FAR_NUM = [
    2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
    2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e+0,
    5.46378491116411436990e+0, 6.65790464350110377720e+0,
]
_FAR_DEN = [
    2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
    7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
    5.99832206555887937690e-1, 1.0,
]


def _horner(x: Column, coefficients: Sequence[float]) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of p; null unless 0 < p < 1."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(r_central, _CENTRAL_NUM) / _horner(r_central, _CENTRAL_DEN)
    tail_p = F.when(q <= 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(F.when(tail_p > 0, tail_p)))
    r_near = r - F.lit(1.6)
    r_far = r - F.lit(5.0)
    tail = F.when(r <= 5.0, _horner(r_near, _NEAR_NUM) / _horner(r_near, _NEAR_DEN)).otherwise(
        _horner(r_far, _FAR_NUM) / _horner(r_far, _FAR_DEN)
    )
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)
    return F.when((p > 0) & (p < 1), value)


def norm_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


def truncated_normal_fit(cutoff: Column, kept_rate: Column, mull_rate: Column, z: Column) -> tuple[Column, Column]:
    """Mean and spread of a latent normal hand quality.

    Players are assumed to mulligan exactly the hands worth less than
    ``cutoff``, the win rate after a mulligan. With mulligan share p and the
    kept hands' win rate m: z = quantile(p), lambda = density(z) / (1 - p)
    (the inverse Mills ratio), stddev = (m - c) / (lambda - z) and
    mean = c - stddev * z. ``z`` is passed in as its own projected column so
    the quantile is computed once. Both results are null unless 0 < p < 1;
    stddev keeps its sign, which is negative when keeping is worse than the
    cutoff.
    """
    valid = (mull_rate > 0) & (mull_rate < 1)
    lam = norm_pdf(z) / (F.lit(1.0) - mull_rate)
    stddev = (kept_rate - cutoff) / (lam - z)
    mean = cutoff - stddev * z
    return F.when(valid, mean), F.when(valid, stddev)
