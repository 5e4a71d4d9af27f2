"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffling; each task processes NumPy and Arrow arrays of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
