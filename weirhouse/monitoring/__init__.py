"""Data quality monitoring: freshness, completeness, validity and latency."""
