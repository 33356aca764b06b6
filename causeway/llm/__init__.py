"""Operators for preparing language-model training data: deduplication, scoring, filtering, packing, sharding.

Functions of this package travel to the executors by value, so the executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
