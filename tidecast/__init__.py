"""tidecast: leakage-safe multi-horizon forecasting over many series, as Spark jobs.

The package turns a raw, dirty log of mixed-frequency readings into daily tables,
builds lag, rolling and calendar features that respect reporting cutoffs, fits
sparse Gaussian-process and elastic-net models per series, blends them with
seasonal baselines, and scores, validates and exports the forecasts.

Layout:

* ``tidecast.sources``   - reading the raw tables, typing the log, writers
* ``tidecast.functions`` - column expressions (parsing, noon day, names, formats)
* ``tidecast.operators`` - DataFrame-to-DataFrame building blocks
* ``tidecast.plans``     - jobs of ``(spark, folder)`` that read the tables and
  return a result DataFrame
* ``tidecast.streaming`` - Structured Streaming versions of the daily roll-up
  and of forecast scoring
"""

__version__ = "0.1.0"
