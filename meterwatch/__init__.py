"""Spark jobs for anomaly detection across fleets of power meters."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
