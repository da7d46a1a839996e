"""Tabular classification on Spark: load, profile, encode, split, train, score and compare."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors need NumPy and PyArrow installed, but not tabwright.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
