"""Summation and rounding with decimal accuracy and the performance of doubles.

Half-hourly energy values end in 0 or 5 at the fourth decimal, so half of all monthly totals are
ties when rounded to three places. With a plain floating-point sum, row order would break those
ties, and two runs over the same data would publish different results.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Fixed-point scale, since integers add exactly as doubles. 1e6 covers six decimal places; the power
# of two preserves about three more digits without reducing the range of values that lack them.
_STEPS_PER_UNIT = 1e6 * 2**10

# Adds a few ULPs so that ties left just below the midpoint by floating-point error round up.
_TIE_ROUNDING_FACTOR = 1 + 2**-49


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def exact_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum over a group or ``window``, independently of row order and partitioning.

    Exact for the grid operator's three-decimal readings up to about 3e10 MWh per group. Beyond
    that, where an integer sum would overflow, it is as accurate as a plain floating-point sum.
    """
    scaled_sum = F.sum(F.rint(as_column(value) * _STEPS_PER_UNIT))
    return (scaled_sum if window is None else scaled_sum.over(window)) / _STEPS_PER_UNIT


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties away from zero. Never returns negative zero."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * (scale * _TIE_ROUNDING_FACTOR)) / scale + 0.0


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def to_gwh(mwh: Column | str) -> Column:
    """Convert MWh to GWh, rounded to one decimal place for display."""
    return round_half_up(as_column(mwh) / 1000, 1)


def to_percent(fraction: Column | str) -> Column:
    """Convert a fraction to a percentage, rounded to one decimal place for display."""
    return round_half_up(as_column(fraction) * 100, 1)
