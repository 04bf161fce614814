"""Exact integer arithmetic and percentage labels.

Money is in whole units. Ratios that the reports show as integers truncate
toward zero, and never fail on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tdiv(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    num, den = _c(numerator).cast("long"), _c(denominator).cast("long")
    return F.when(den != 0, _div(num, den))


def _div(num: Column, den: Column) -> Column:
    return F.call_function("div", num, den)


def hundredths_half_away(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator in hundredths, rounded half away from zero.

    Computed exactly in decimal integers, so no floating error can move a
    value across a rounding boundary. NULL when the denominator is 0 or NULL.
    """
    num = _c(numerator).cast("decimal(38,0)")
    den = _c(denominator).cast("decimal(38,0)")
    magnitude = _div(F.abs(num) * 20000 + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative, -magnitude).otherwise(magnitude))


def percent_label(hundredths: Column | str) -> Column:
    """Hundredths of a percent as text: two decimals at most, no trailing
    zeros or point, then ``%`` (``50%``, ``12.5%``, ``3.07%``)."""
    h = _c(hundredths)
    mag = F.abs(h)
    whole = _div(mag, F.lit(100)).cast("string")
    frac = (mag % 100).cast("int")
    frac_text = (F.when(frac == 0, F.lit(""))
                 .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("int").cast("string")))
                 .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0"))))
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(h.isNotNull(), F.concat(sign, whole, frac_text, F.lit("%")))


def share_label(part: Column | str, whole: Column | str) -> Column:
    """Share of a whole as a percentage label rounded to two decimals."""
    return percent_label(hundredths_half_away(part, whole))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a real number; NULL when whole is 0 or NULL."""
    return F.try_divide(_c(part).cast("double") * 100.0, _c(whole).cast("double"))
