"""Numeric parsing and rounding as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitlake.functions.text import strip_ws

# A decimal floating-point literal: optional sign, digits with an optional
# point, optional exponent.  ``try_cast`` alone would also accept ``3.5f``,
# ``4d``, hexadecimal and ``Infinity``.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_score(c: Column) -> Column:
    """Text to double; anything that is not a decimal literal becomes NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_LITERAL), s.try_cast("double"))


def round_half_up_mean(c: Column, places: int) -> Column:
    """Mean of a double column rounded half up on its exact decimal value.

    Each value is taken at its shortest decimal form (``3.44`` is 3.44, not
    the nearest binary fraction), summed exactly in decimal and divided, so a
    mean of exactly ``x.xx5`` rounds up on every engine.  NULL when no value.
    """
    dec = c.try_cast("decimal(28,12)")
    return F.round(F.avg(dec), places).cast("double")


def pct_half_up(num: Column, den: Column, places: int) -> Column:
    """``100 * num / den`` rounded half up to ``places`` in exact integer
    arithmetic (no floating-point or decimal-scale error); NULL when ``den`` is 0.

    floor((100 * 10^p * num + den / 2) / den) is computed as
    floor((200 * 10^p * num + den) / (2 * den)) on longs.
    """
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    top = n * F.lit(200 * scale) + d
    bottom = d * F.lit(2)
    whole = (top - F.pmod(top, bottom)).cast("decimal(38,0)") / bottom.cast("decimal(38,0)")
    return F.when(d > 0, whole.cast("long").cast("double") / F.lit(float(scale)))
