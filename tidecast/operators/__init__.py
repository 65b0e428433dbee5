"""DataFrame-to-DataFrame building blocks, all keyed by ``series_id``."""
