"""Operators that turn crawled text into training data for language models.

Unless documented otherwise, operators preserve all input columns. An output column overwrites an
input column of the same name; no other name collisions can occur.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
