"""DataFrame operators shared by the jobs.

All operators assume keys may be heavily skewed. They pre-aggregate before shuffling, and use window
functions only where the partition size is bounded independently of the input row count.
"""
