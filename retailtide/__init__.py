"""Retail order-flow analytics for equity markets, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors can run its few Python UDFs without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
