"""Operators that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
