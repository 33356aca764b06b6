"""causeway: panel preparation, policy evaluation and causal inference on Spark.

Operators take and return Spark DataFrames. Row-level work stays on the
executors; only model-sized aggregates (Gram matrices, coefficient vectors,
tree node tables) reach the Spark driver.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so the executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
