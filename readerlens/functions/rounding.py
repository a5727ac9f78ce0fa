"""Rounding and guarded ratios used by the report columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` places, halves away from zero, in double arithmetic.

    ``floor(|x| * 10^d + 0.5) / 10^d`` with the sign restored; it gives the
    same result as SQL engines that scale, round and unscale a double.
    """
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
