"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. A corpus has a ``text`` column and, where an operator
requires it, an integer ``doc_id``. Other columns pass through, except that an output column
overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
