"""Operators that turn a raw crawl into training data for language models.

Per-document operators preserve all input columns and append their output columns, overwriting any with the same name.
Operators that compare rows read only the specified columns and return the integer id with their result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
