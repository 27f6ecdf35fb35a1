"""Operators that turn a large corpus of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
