"""Number formats and small numeric rules."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def format_fixed(value: Column, decimals: int = 10) -> Column:
    """Fixed-point text with exactly ``decimals`` places and no exponent.

    NULL becomes the empty string rather than the text ``null``.
    """
    return F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value)).otherwise(F.lit(""))


def clamp_nonnegative(value: Column) -> Column:
    """max(value, 0); NULL stays NULL."""
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def band_of(h: Column) -> Column:
    """Horizon band: '1_5' for days 1-5, '6_10' for days 6-10."""
    return F.when(h <= 5, F.lit("1_5")).otherwise(F.lit("6_10"))
