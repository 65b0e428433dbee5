"""Typing the raw reading log.

The raw log holds every cell as text.  Typing parses ``dt`` to a UTC
timestamp and ``value`` to a double, drops placeholder rows, and separates
rows whose time cannot be parsed into a quarantine that keeps their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidecast.functions.parse import coerce_numeric, is_placeholder_text, parse_timestamp

TYPED_COLUMNS = ("series_id", "dt", "metric_name", "value", "coverage", "coverage_label", "variable_type", "release")


def parse_log(raw: DataFrame) -> DataFrame:
    """All raw rows with parsed ``dt`` and ``value`` next to the raw text."""
    return raw.select(
        "series_id",
        F.col("dt").alias("dt_text"),
        parse_timestamp(F.col("dt")).alias("dt"),
        "metric_name",
        F.col("value").alias("value_text"),
        coerce_numeric(F.col("value")).alias("value"),
        "coverage",
        "coverage_label",
        "variable_type",
        "release",
    )


def typed_log(raw: DataFrame) -> DataFrame:
    """Rows with a parseable time and without the placeholder, duplicates kept."""
    keep = parse_timestamp(F.col("dt")).isNotNull() & ~F.coalesce(is_placeholder_text(F.col("value")), F.lit(False))
    return parse_log(raw.filter(keep)).select(*TYPED_COLUMNS)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows whose time cannot be parsed, with their raw text, placeholders left out."""
    drop = parse_timestamp(F.col("dt")).isNotNull() | F.coalesce(is_placeholder_text(F.col("value")), F.lit(False))
    return parse_log(raw.filter(~drop)).select(
        "series_id", "dt_text", "metric_name", "value_text", "coverage", "coverage_label", "variable_type", "release"
    )


def as_of(log: DataFrame, anchor, outcome_lag: int = 4) -> DataFrame:
    """Leakage-safe snapshot for anchor day ``anchor``.

    Feature rows are kept up to and including the noon minute of the anchor
    (``dt <= anchor 12:00:59``), matching the minute-precision noon day;
    outcome rows are kept when their calendar date is at most
    ``anchor - outcome_lag``.
    """
    day = F.lit(anchor).cast("date")
    feature_bound = F.to_timestamp_ntz(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 12:00:59")))
    keep_feature = (F.col("variable_type") == "feature") & (F.col("dt") <= feature_bound)
    keep_outcome = (F.col("variable_type") == "outcome") & (F.to_date("dt") <= F.date_sub(day, outcome_lag))
    return log.filter(keep_feature | keep_outcome)
