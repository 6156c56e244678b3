"""The two rounding rules used by the features.

``round_exact`` gives the correctly rounded decimal of the computed double, with halves to even
only when the double is exactly halfway (1/80 gives 0.013, 1/16 gives 0.062, 0.0005 gives
0.001). ``round_scaled`` multiplies by a power of ten, rounds halves to even and divides back
(1/80 gives 0.012).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1: splits a double into two halves whose products are exact (Veltkamp).
_SPLITTER = 134217729.0


def _split(a: Column) -> tuple[Column, Column]:
    c = F.lit(_SPLITTER) * a
    hi = c - (c - a)
    return hi, a - hi


def _product_error(a: Column, b: float) -> Column:
    """The rounding error of ``a * b``: ``a * b == fl(a * b) + error`` exactly (Dekker)."""
    a_hi, a_lo = _split(a)
    b_col = F.lit(float(b))
    b_hi, b_lo = _split(b_col)
    p = a * b_col
    return ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo


def round_exact(x: Column, digits: int) -> Column:
    """Correctly rounded decimal of a double, as a double.

    The double's shortest decimal form is rounded. Only when that form sits exactly on a
    half (``...5`` one place past ``digits``) can the binary value lie on either side of it;
    the side is then read from an error-free product ``x * 10^(digits+1)``, and a true tie
    goes to even.
    """
    scale = 10**digits
    dec = x.try_cast("decimal(38,18)")
    scaled = dec * F.lit(scale)
    low = F.floor(scaled)
    visible_tie = (scaled - low) == F.lit(0.5)
    tie_value = (scaled * F.lit(10)).cast("double")  # an integer ending in 5, exact in a double
    c = float(10 ** (digits + 1))
    p = x * F.lit(c)
    side = F.when(p != tie_value, F.signum(p - tie_value)).otherwise(F.signum(_product_error(x, c)))
    magnitude_up = F.when(x >= 0, side > 0).otherwise(side < 0)
    magnitude_down = F.when(x >= 0, side < 0).otherwise(side > 0)
    toward_plus = F.when(x >= 0, low + 1).otherwise(low)
    toward_minus = F.when(x >= 0, low).otherwise(low + 1)
    rounded = (
        F.when(~visible_tie, F.bround(dec, digits))
        .when(magnitude_up, toward_plus / F.lit(scale))
        .when(magnitude_down, toward_minus / F.lit(scale))
        .otherwise(F.bround(dec, digits))
    )
    return F.when(dec.isNull(), x).otherwise(rounded.cast("double"))


def round_scaled(x: Column, digits: int) -> Column:
    """Round by scaling: ``rint(x * 10^digits) / 10^digits``."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from one naive time to another, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)")
