"""Music service clickstream: JSON event ingestion, plus track and listener analytics."""
