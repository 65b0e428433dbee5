"""Turning the log's text cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tidecast.config import PLACEHOLDER

# Plain decimal text with an optional exponent: "12", "-1.5", ".5", "1.234e+02".
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_timestamp(text: Column) -> Column:
    """Date or date-time text to a zone-less UTC timestamp; NULL when unparseable.

    Accepts ``2024-01-01`` (midnight), ``2024-01-01 08:15:03``,
    ``2024-01-01T08:15:03Z`` and ``2024-06-01T09:15:03+01:00`` (converted to
    UTC).  Impossible dates such as ``2024-02-30`` give NULL.  The session time
    zone must be UTC (see :func:`tidecast.session.ensure_utc`).
    """
    return F.try_to_timestamp(text).cast("timestamp_ntz")


def coerce_numeric(text: Column) -> Column:
    """Trimmed decimal text to double; junk, NaN, infinities and overflow become NULL.

    The pattern test runs once per row; NaN and Infinity texts never match it,
    so only an overflowing exponent needs the finiteness test.
    """
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & (F.abs(number) < F.lit(float("inf"))), number)


def is_placeholder_text(text: Column) -> Column:
    """True when the raw text is the -9999 placeholder (``-9999``, ``-9999.0``, ``-9.999e3``)."""
    trimmed = F.trim(text)
    return (trimmed.try_cast("double") == F.lit(PLACEHOLDER)) & trimmed.rlike(DECIMAL_PATTERN)


def is_placeholder(value: Column) -> Column:
    """True for the -9999 placeholder, false for NULL and every other value."""
    return value.eqNullSafe(F.lit(PLACEHOLDER))
