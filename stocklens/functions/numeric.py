"""Numeric column expressions shared by every analysis.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation, and none of them raises under ANSI
mode: divisions and casts that cannot produce a value give NULL instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDINGS = ("trunc", "floor")


def is_finite(c: Column) -> Column:
    """True when ``c`` is a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def pct_change(first: Column, last: Column) -> Column:
    """Percentage change from ``first`` to ``last`` in double precision.

    The order of operations is fixed (subtract, divide, then multiply by 100)
    because whole-percent results are sensitive to the last bit. A zero
    ``first`` gives NULL rather than an infinity.
    """
    return F.try_divide(last - first, first) * F.lit(100.0)


# Doubles summed as decimals: a double converts through its shortest decimal
# text, so the total does not depend on the order in which rows are added.
EXACT = "decimal(38,18)"


def exact_sum(x: Column) -> Column:
    """Aggregate: the order-independent decimal total of ``x``.

    NULL where a value or the total is too large for the decimal; callers then
    fall back to the double total.
    """
    fitting = x.try_cast(EXACT)
    return F.when(F.count(fitting) == F.count(x), F.try_sum(fitting))


def stable_mean(x: Column) -> Column:
    """Aggregate: the mean of the non-null doubles ``x``, equal for every order of rows."""
    return F.coalesce(F.try_divide(exact_sum(x).cast("double"), F.count(x)), F.avg(x))


def mean_in_units(total: Column, n: Column, places: int) -> Column:
    """``total / n`` in units of ``places`` decimals as a bigint, halves away from zero.

    ``total`` is a decimal. Quotient and remainder are taken without rounding,
    so a mean of exactly half a unit is told from one just below it. NULL
    without rows, and for totals of 10^18 units or more.
    """
    # 17 digits of n leave room for all 18 decimals of the total when both are compared.
    unit = F.nullif(n, F.lit(0)).cast("decimal(17,0)") * F.lit(str(Decimal(1).scaleb(-places))).cast(f"decimal({places + 1},{places})")
    size = F.abs(total)
    units = F.call_function("div", size, unit) + F.when(size % unit >= unit * F.lit("0.5").cast("decimal(1,1)"), 1).otherwise(0)
    return F.when(size < F.lit(Decimal(10) ** (18 - places)), F.when(total < 0, -units).otherwise(units))


def rounded_mean(total: Column, n: Column, places: int, otherwise: Column) -> Column:
    """The exact mean ``total / n`` rounded half away from zero, as a double.

    Where the total is too large to be exact, the mean ``otherwise`` is rounded.
    """
    return F.coalesce(mean_in_units(total, n, places) / F.lit(10.0**places), round_half_up(otherwise, places))


def whole_pct(x: Column, rounding: str = "trunc") -> Column:
    """Make a percentage whole, as a bigint.

    ``trunc`` cuts toward zero (-12.5 gives -12, so -0.4 and 0.4 both give 0);
    ``floor`` takes the largest whole number not above it (-12.5 gives -13).
    Values that do not fit a bigint, or are not finite, give NULL.
    """
    if rounding == "trunc":
        return x.try_cast("bigint")
    if rounding == "floor":
        return F.when(is_finite(x), F.floor(x))
    raise ValueError(f"rounding must be one of {ROUNDINGS}, not {rounding!r}")


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals (Spark's ``round``)."""
    return F.round(x, places)


def fixed_2(x: Column) -> Column:
    """Text with exactly two decimals, half up, never ``-0.00``; NULL stays NULL."""
    r = F.round(x, 2)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r == 0, F.lit("0.00"))
        .otherwise(F.format_string("%.2f", r))
    )
