"""Operators that turn raw text and web pages into training data. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
