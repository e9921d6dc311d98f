"""Batch and streaming warehouse jobs on PySpark: ingestion, change data capture, data quality checks and data marts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle functions and models by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
