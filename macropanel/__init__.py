"""Spark jobs that fetch, clean, store and analyse yearly economic indicators by country."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialise the few functions that run in Python workers by value,
# so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
