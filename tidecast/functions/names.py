"""Sensor keys and safe column names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def sensor_key(metric_name: Column, coverage: Column) -> Column:
    """``metric_name + "__" + coverage``; NULL if either part is NULL."""
    return F.concat(metric_name, F.lit("__"), coverage)


def clean_name(name: Column) -> Column:
    """A safe lower-case column name.

    In order: digits and parentheses are removed; space and hyphen become
    ``_``; ``%`` becomes ``pct``; every other character that is not a Unicode
    letter, digit or ``_`` is removed; the result is lower-cased.
    """
    out = F.regexp_replace(name, r"[0-9()]", "")
    out = F.regexp_replace(out, r"[ \-]", "_")
    out = F.regexp_replace(out, r"%", "pct")
    out = F.regexp_replace(out, r"[^\p{L}\p{Nd}_]", "")
    return F.lower(out)
