"""Reading the raw tables and typing the observation log."""
