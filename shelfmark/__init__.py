"""Classify large product catalogs into a category tree with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
