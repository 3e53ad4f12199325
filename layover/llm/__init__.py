"""Operators that prepare a corpus for training a language model. Nothing else in the library depends on them.

They take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns, and read no others unless documented.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
