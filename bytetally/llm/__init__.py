"""Operators that turn a raw text corpus into training data.

Each module contains one DataFrame operator or supporting helpers. ``queries`` applies the operators to a
directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
