"""Output storage: data lake directories, catalog tables and state tables updated across runs.

All tables assume a single writer at a time.
"""
