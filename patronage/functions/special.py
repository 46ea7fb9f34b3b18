"""Log-gamma and digamma on NumPy arrays, for likelihood fits inside tasks.

Neither Spark SQL nor NumPy has them (and SciPy is not assumed).  Both use
the recurrence to shift the argument up by six and then the asymptotic
(Stirling) series, which is accurate to about 1e-10 there; arguments must be
positive.
"""

from __future__ import annotations

import math


_SHIFT = 6
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def np_log_gamma(z):
    """log Gamma(z) elementwise for z > 0."""
    import numpy as np

    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + inv * (
        1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 / 1680))
    )
    shift = np.log(z)
    for i in range(1, _SHIFT):
        shift = shift + np.log(z + i)
    return series - shift


def np_digamma(z):
    """Digamma(z) elementwise for z > 0."""
    import numpy as np

    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = np.log(w) - 0.5 * inv - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 / 240)))
    shift = 0.0
    for i in range(_SHIFT):
        shift = shift + 1.0 / (z + i)
    return series - shift
