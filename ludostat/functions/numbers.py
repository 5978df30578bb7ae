"""Lenient number parsing and exact decimal rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number and nothing else: optional sign, digits, optional fraction and exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def text_to_double(text: Column) -> Column:
    """A plain decimal number in text becomes a double; any other text gives null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def text_to_int(text: Column) -> Column:
    """Like text_to_double, but only integral values inside the int range survive."""
    d = text_to_double(text)
    ok = (d == F.floor(d)) & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX))
    return F.when(ok, d.cast("long").cast("int"))


def round_half_even_exact(x: Column, digits: int = 2) -> Column:
    """Round a double to `digits` places, half to even on its exact binary value.

    The scaled product p = x * 10^digits is rounded to the nearest double. Only when p
    lands exactly on a half can it hide which side of the half the exact product lies
    on, so the product's rounding error is recovered with Dekker's split and decides
    the direction; true ties go to even through rint. 2.675 gives 2.67, 0.125 gives 0.12.
    """
    scale = float(10**digits)
    p = x * F.lit(scale)
    c = x * F.lit(134217729.0)  # 2^27 + 1, the split constant for doubles
    hi = c - (c - x)
    err = (hi * F.lit(scale) - p) + (x - hi) * F.lit(scale)
    on_half = (p - F.floor(p)) == F.lit(0.5)
    rounded = (
        F.when(on_half & (err > 0), F.ceil(p).cast("double"))
        .when(on_half & (err < 0), F.floor(p).cast("double"))
        .otherwise(F.rint(p))
    )
    return rounded / F.lit(scale)
