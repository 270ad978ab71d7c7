"""Operators that turn raw documents into training data for language models.

Each takes and returns DataFrames. Unless documented otherwise, an operator preserves all input
rows and columns, treats null text as an empty string, and overwrites input columns that share a
name with an output column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
