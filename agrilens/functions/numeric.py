"""Numeric column expressions shared by every figure the dashboard shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """round(x * 10^d) / 10^d, halves going away from zero.

    The product is taken in double precision. ``rint`` rounds half to even,
    so exact halves (where ``x - rint(x)`` is exactly 0.5) are pushed away
    from zero by hand; everything stays a codegen-friendly expression.
    """
    scale = float(10 ** digits)
    x = _col(c) * F.lit(scale) if digits else _col(c).cast("double")
    rounded = F.when(F.abs(x - F.rint(x)) == F.lit(0.5), x + F.signum(x) * F.lit(0.5)).otherwise(F.rint(x))
    return rounded / F.lit(scale) if digits else rounded


def minmax_scale(c: Column | str, lo: Column | str, hi: Column | str, flat: float | Column = 0.0) -> Column:
    """(c - lo) / (hi - lo); ``flat`` when hi = lo; null when c is null."""
    c, lo, hi = _col(c), _col(lo), _col(hi)
    flat_col = flat if isinstance(flat, Column) else F.lit(float(flat))
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, flat_col)
            .otherwise(F.try_divide(c - lo, hi - lo)))


def is_finite(c: Column | str) -> Column:
    """True for a finite number, false for NaN or an infinity, null for null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    """NaN, +infinity and -infinity become null; the input type is kept."""
    c = _col(c)
    return F.when(is_finite(c), c)


def kg_per_ha_to_t_per_ha(c: Column | str) -> Column:
    return _col(c) / F.lit(1000.0)


def kg_per_ha_to_q_per_ha(c: Column | str) -> Column:
    return _col(c) / F.lit(100.0)


def celsius_to_fahrenheit(c: Column | str) -> Column:
    return _col(c) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def decimal_text_to_double(c: Column | str) -> Column:
    """Parse trimmed text that spells a finite decimal number, else null.

    Accepts ``12``, ``-1.5``, ``.5``, ``1.2e+03``; rejects blanks, ``nan``,
    ``inf``, thousands separators and anything else.
    """
    from agrilens.functions.text import strip_space

    t = strip_space(_col(c))
    ok = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    value = F.when(ok, t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
