"""Day boundaries and calendar encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F


def noon_day(ts: Column, precision: str = "minute") -> Column:
    """The reporting day of a reading: readings after noon belong to the next day.

    With ``precision="minute"`` the whole minute 12:00 still belongs to the day
    (12:00:59 -> D, 12:01:00 -> D + 1).  With ``precision="second"`` only
    12:00:00 does (12:00:01 -> D + 1).
    """
    if precision == "minute":
        shift = F.expr("INTERVAL '11:59' HOUR TO MINUTE")
    elif precision == "second":
        shift = F.expr("INTERVAL '11:59:59' HOUR TO SECOND")
    else:
        raise ValueError(f"precision must be 'minute' or 'second', not {precision!r}")
    return F.to_date(ts + shift)


def calendar_encoding(day: Column) -> list[Column]:
    """Cyclic weekday and month encodings and a normalised year.

    Weekday counts from Monday = 0; month from January = 0; the year is
    ``(year - 2020) / 5``.  Monday 2024-01-01 gives 0, 1, 0, 1, 0.8.
    """
    dow = F.weekday(day).cast("double")
    month0 = (F.month(day) - 1).cast("double")
    return [
        F.sin(dow * (2 * math.pi / 7)).alias("dow_sin"),
        F.cos(dow * (2 * math.pi / 7)).alias("dow_cos"),
        F.sin(month0 * (2 * math.pi / 12)).alias("month_sin"),
        F.cos(month0 * (2 * math.pi / 12)).alias("month_cos"),
        ((F.year(day) - 2020) / 5.0).alias("year_norm"),
    ]


def week_start(day: Column) -> Column:
    """Monday of the ISO week that holds ``day``."""
    return F.date_sub(day, F.weekday(day))
