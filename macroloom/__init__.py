"""Spark jobs for forecast panels, policy-shock event studies and edit reviews."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
