"""Equal-width, right-closed histogram bins with interval labels.

The bin rule matches ``pandas.cut(values, bins=n)``:

* ``lo``/``hi`` are the minimum and maximum; when they are equal each moves
  outwards by ``0.001 * |lo|`` (0.001 at zero).
* Edge ``k`` is ``k * ((hi - lo) / n) + lo``; a value's bin is one plus the
  number of inner edges strictly below it, so the maximum lands in the last
  bin and the minimum in the first.
* When ``lo < hi`` the reported lower edge of bin 1 is ``lo - 0.001 * (hi - lo)``.
* Labels read ``(lower, upper]`` with edges rounded to 3 decimals (3
  significant digits below 1), using more digits when two edges would print
  alike.

Spark's ``width_bucket`` is left-closed and puts the maximum in an extra
bucket, so it is not used.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_PRECISION = 3


def bin_of(value: Column, lo: Column, hi: Column, n: int) -> Column:
    """The 1-based, right-closed bin of ``value`` (count of inner edges below it)."""
    step = (hi - lo) / F.lit(float(n))
    below = [F.when(F.lit(float(k)) * step + lo < value, 1).otherwise(0) for k in range(1, n)]
    total = below[0]
    for b in below[1:]:
        total = total + b
    return (total + 1).cast("bigint")


def _round_frac(x: float, precision: int) -> float:
    """Round to ``precision`` decimals, or significant digits when |x| < 1.

    Rounds as ``numpy.around`` does (scale, round half to even, unscale), which
    can differ from Python's ``round`` in the last digit.
    """
    if not math.isfinite(x) or x == 0:
        return x
    frac, whole = math.modf(x)
    if whole == 0:
        digits = -int(math.floor(math.log10(abs(frac)))) - 1 + precision
    else:
        digits = precision
    return float(np.around(x, digits))


def interval_labels(breaks: list[float], precision: int = LABEL_PRECISION) -> list[str]:
    """Labels ``(a, b]`` for consecutive breaks, with enough digits to tell edges apart."""
    chosen = precision
    for p in range(precision, 20):
        rounded = [_round_frac(b, p) for b in breaks]
        if len(set(rounded)) == len(breaks):
            chosen = p
            break
    shown = [_round_frac(b, chosen) for b in breaks]
    return [f"({repr(float(a))}, {repr(float(b))}]" for a, b in zip(shown[:-1], shown[1:])]


def bin_edges(mn: float, mx: float, bins: int) -> tuple[float, float, list[float], list[float]]:
    """``(lo, hi, edges, shown)`` for a range: the edges used to bin and the edges reported.

    ``shown`` differs from ``edges`` only in its first value, lowered by 0.1% of
    the range when ``mn < mx``.
    """
    lo, hi = float(mn), float(mx)
    if lo == hi:
        pad = 0.001 * abs(lo) if lo != 0 else 0.001
        lo, hi = lo - pad, hi + pad
        first = lo
    else:
        first = lo - (hi - lo) * 0.001
    step = (hi - lo) / float(bins)
    edges = [float(k) * step + lo for k in range(bins + 1)]
    return lo, hi, edges, [first] + edges[1:]
